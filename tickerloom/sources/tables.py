"""Parquet tables with atomic overwrite, append and upsert."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerloom.columns import temp_column_name
from tickerloom.operators.skew import MAX_BROADCAST_ROWS
from tickerloom.runtime import ROW_GROUP_BYTES, estimate_sort_partitions
from tickerloom.sources import commits

# Commit kinds. Appends hold new rows; the others hold the full table. Compaction preserves the table's content.
APPEND = "append"
_SNAPSHOT = "snapshot"
_COMPACTED = "compacted"
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "parquet.block.size": ROW_GROUP_BYTES,
    "compression": "zstd",
}
# These tree node fields do not benefit from dictionary encoding.
_TREE_OPTIONS = {
    f"parquet.enable.dictionary#nodes.list.element.{field}": "false"
    for field in ("threshold", "left_child", "right_child", "gain")
}


class Table:
    """A table in ``folder``, made up of its latest snapshot (initially ``name.parquet``) and subsequent appends.

    Each is a folder of plain Parquet, so any tool can read ``live_paths()`` directly. Files are sorted by ``order``,
    and overwrites and compactions also range-partition by it, enabling data skipping for filters on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        keys: Sequence[str] = (),
        order: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.path = f"{str(folder).rstrip('/')}/{name}"
        self.keys = list(keys)
        self.order = order
        self._schema: StructType | None = None
        self._known: list[commits.Commit] = []

    def exists(self) -> bool:
        """Return whether the table has any data paths to read."""
        return bool(self.live_paths())

    def labels(self) -> list[str]:
        """Return all commit labels, oldest first."""
        return [commit.label for commit in self._commits()]

    def live_paths(self) -> list[str]:
        """Return the paths that make up the current version of the table."""
        paths = []
        for commit in reversed(self._commits()):
            paths.append(commit.path)
            if commit.kind != APPEND:
                return paths[::-1]
        initial_path = f"{self.path}.parquet"
        return (
            [initial_path, *paths[::-1]]
            if commits.list_file_statuses(self.spark, initial_path)
            else paths[::-1]
        )

    def only_grows(self) -> bool:
        """Return whether the table is append-only, as required for streaming reads."""
        return all(commit.kind != _SNAPSHOT for commit in self._commits())

    def read(self, required: str = "", optional: str = "") -> DataFrame:
        """Read the current version of the table. Later writes do not affect the result.

        Uses the stored schema by default. Columns in the ``required`` DDL string must exist, while those in
        ``optional`` are read as null from files that lack them.
        """
        paths = self.live_paths()
        if not paths:
            raise FileNotFoundError(f"No table at {self.path} or {self.path}.parquet")
        self._schema = self._schema or self.spark.read.parquet(paths[0]).schema
        schema = StructType.fromDDL(required) if required else self._schema
        missing = [name for name in schema.names if name not in self._schema.names]
        if missing:
            raise ValueError(f"The table at {self.path} lacks the columns {missing}")
        return self.spark.read.schema(
            f"{schema.toDDL()}, {optional}" if optional else schema
        ).parquet(*paths)

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``df`` and return the persisted result."""
        self._write(self._in_ranges(df), _SNAPSHOT, label)
        return self.read()

    def ensure(self, label: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, first overwriting it with ``build_df()`` unless its latest commit has ``label``."""
        return (
            self.read()
            if self.labels()[-1:] == [label]
            else self.replace(build_df(), label)
        )

    def compact(self, df: DataFrame | None = None) -> DataFrame:
        """Compact the table, or an equivalent ``df``, into one folder. The latest label is kept for restarts."""
        df = self.read() if df is None else df
        if self.order:
            df = df.repartitionByRange(
                estimate_sort_partitions(self.read()), self.order, *self.keys
            )
        self._write(df, _COMPACTED, "".join(self.labels()[-1:]))
        return self.read()

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df``, creating the table if needed. No-op if ``label`` is already committed."""
        if self.keys:
            raise ValueError(f"The table at {self.path} has keys; use upsert")
        if label not in self.labels():
            self._write(df, APPEND, label)

    def upsert(
        self, df: DataFrame, label: str, clearing: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all existing rows with matching keys. No-op if ``label`` is already committed.

        Existing rows with keys in ``clearing`` are deleted even if ``df`` has no replacement. If all keys are new,
        as with a new day's bars, the rows are appended. Otherwise the table is rewritten (copy-on-write).
        """
        if not self.keys:
            raise ValueError(f"The table at {self.path} needs keys for an upsert")
        if label in self.labels():
            return
        if not self.exists():
            self.replace(df, label)
            return

        existing_df = self.read()

        def get_retained_rows(staged_df: DataFrame) -> DataFrame | None:
            affected_keys = staged_df.select(self.keys)
            if clearing is not None:
                affected_keys = affected_keys.union(clearing.select(self.keys))
            # Compare keys as a struct to make the join null-safe.
            join_key = F.struct(*self.keys)
            key_alias = temp_column_name()
            distinct_keys = affected_keys.select(join_key.alias(key_alias)).distinct()
            join_condition = join_key == F.col(key_alias)
            if distinct_keys.count() <= MAX_BROADCAST_ROWS:
                distinct_keys = F.broadcast(distinct_keys)
            if (
                self._within(existing_df, affected_keys)
                .join(distinct_keys, join_condition, "left_semi")
                .isEmpty()
            ):
                return None
            return existing_df.join(distinct_keys, join_condition, "left_anti")

        self._write(df.to(existing_df.schema), APPEND, label, get_retained_rows)

    def _within(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Prune ``df`` to a superset of the rows matching ``keys`` via pushdown filters on ``order`` and dates."""
        for name, dtype in keys.dtypes:
            if name == self.order or dtype == "date":
                bounds = (agg_func(name).cast("string") for agg_func in (F.min, F.max))
                has_null, low, high = keys.agg(F.some(F.isnull(name)), *bounds).first()
                in_range = F.col(name).between(
                    F.lit(low).cast(dtype), F.lit(high).cast(dtype)
                )
                df = df if has_null else df.filter(in_range)
        return df

    def _in_ranges(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(self.order, *self.keys) if self.order else df

    def _commits(self) -> list[commits.Commit]:
        self._known = commits.list_commits(self.spark, self.path, self._known)
        return self._known

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str,
        get_retained_rows: Callable[[DataFrame], DataFrame | None] | None = None,
    ) -> None:
        """Commit ``df``, computing and writing it only once.

        For appends, ``get_retained_rows`` receives the staged data. If it returns a DataFrame, the two form a snapshot.
        """
        if kind == APPEND:
            # File streams ignore _SUCCESS markers, so stage the append and rename it once it is complete.
            staging_path = f"{self.path}/draft-{uuid4().hex}"
            self._writer(df).parquet(staging_path)
            if (
                get_retained_rows
                and (
                    retained_df := get_retained_rows(
                        self.spark.read.schema(df.schema).parquet(staging_path)
                    )
                )
                is not None
            ):
                self._writer(retained_df).parquet(staging_path, mode="append")
                kind = _SNAPSHOT
            commits.rename(
                self.spark,
                staging_path,
                commits.next_commit_folder(
                    self.spark, self.path, kind, label, self._known
                ),
            )
        else:
            self._writer(df).parquet(
                commits.next_commit_folder(
                    self.spark, self.path, kind, label, self._known
                )
            )
        self._schema = df.schema

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        options = _WRITE_OPTIONS | (_TREE_OPTIONS if "nodes" in df.columns else {})
        return (
            df.sortWithinPartitions(self.order) if self.order else df
        ).write.options(**options)
