"""Read job inputs and manage output tables and models."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from decimal import Decimal
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators.arrow import create_literal_dataframe
from tickerloom.operators.bars import filter_symbols
from tickerloom.runtime import get_shared_folder
from tickerloom.sources import commits
from tickerloom.sources.database import PriceDatabase
from tickerloom.sources.schemas import SCHEMAS
from tickerloom.sources.tables import APPEND, Table

# Takes a table name and a function that builds its DataFrame, and returns the persisted table.
Stage = Callable[[str, Callable[[], DataFrame]], DataFrame]
# A list of symbols, a DataFrame with a ``symbol`` column, or None for all symbols.
Symbols = Sequence[str] | DataFrame | None


def read_input(
    spark: SparkSession, folder: str, name: str, symbols: Symbols = None
) -> DataFrame:
    """Read an input table with its declared schema, raising if the table or a required column is missing.

    The ``symbols`` filter is pushed down to the source. The price table is read from the
    configured database instead of the folder if ``spark.tickerloom.jdbc.source`` is true.
    """
    if database := PriceDatabase.as_source_of(spark, name):
        return database.read(spark, to_symbol_df(spark, symbols))
    df = Table(spark, folder, name).read(SCHEMAS[name])
    if isinstance(symbols, DataFrame):
        return filter_symbols(df, symbols)
    return df if symbols is None else df.filter(F.col("symbol").isin(list(symbols)))


def to_symbol_df(spark: SparkSession, symbols: Symbols) -> DataFrame | None:
    """Convert a symbol list to a DataFrame. DataFrames and None (all symbols) are returned unchanged."""
    if symbols is None or isinstance(symbols, DataFrame):
        return symbols
    return create_literal_dataframe(spark, zip(symbols), "symbol string")


def stream_input(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream a table from the Parquet files at ``folder/name.parquet`` and its committed appends."""
    table = Table(spark, folder, name)
    if not table.exists():
        raise FileNotFoundError(f"No table at {table.path} or {table.path}.parquet")
    if not table.only_grows():
        raise ValueError(
            f"Rows of the table at {table.path} were changed or removed, which a stream cannot follow"
        )
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(
        f"{folder}/{{{name}.parquet,{name}/{commits.commit_glob(APPEND)}}}"
    )


def compute_fingerprint(
    spark: SparkSession, folder: str, table_names: Sequence[str], *parameters: object
) -> str:
    """Hash the input tables' file metadata (or database version) and the parameters, which may be DataFrames.

    Jobs use the hash as a stage label, so stages are reused on restart and recomputed when inputs change.
    """
    components, paths = list(parameters), []
    for name in table_names:
        if database := PriceDatabase.as_source_of(spark, name):
            components.append(database.version(spark))
        else:
            paths += Table(spark, folder, name).live_paths()
    if paths:
        files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        components.append(files.select("path", "length", "modificationTime"))
    components = [
        _checksum(component) if isinstance(component, DataFrame) else component
        for component in components
    ]
    return hashlib.sha256(repr(components).encode()).hexdigest()[:16]


def _checksum(df: DataFrame) -> Decimal | None:
    return df.agg(F.sum(F.xxhash64(*df.columns).cast("decimal(20)"))).first()[0]


class Output:
    """Output location for a job's tables and models. Defaults to a new folder in the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (
            str(path) if path else f"{get_shared_folder(spark)}/run-{uuid4().hex}"
        )
        self._tables: dict[str, Table] = {}

    def table(
        self, name: str, keys: Sequence[str] = (), order: str | None = None
    ) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return self._tables.setdefault(
            name, Table(self.spark, self.path, name, keys, order)
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the persisted result."""
        return self.table(name).replace(df)

    def stages(self, label: str, prefix: str = "") -> Stage:
        """Return a function that persists stage outputs under ``label`` and reuses those already committed."""
        return lambda name, build_df: self.table(prefix + name).ensure(label, build_df)

    @contextmanager
    def new_version(self, name: str) -> Iterator[str]:
        """Yield the path for a new model version and commit it if the block succeeds."""
        folder = commits.next_commit_folder(self.spark, f"{self.path}/{name}", "model")
        yield folder
        commits.mark_committed(self.spark, folder)

    def latest_version(self, name: str) -> str:
        """Return the path of the latest committed version of a model."""
        versions = commits.list_commits(self.spark, f"{self.path}/{name}")
        if not versions:
            raise FileNotFoundError(f"No model at {self.path}/{name}")
        return versions[-1].path

    def save_model(self, name: str, model: PipelineModel) -> None:
        """Save a new version of an MLlib model."""
        with self.new_version(name) as folder:
            model.save(folder)

    def load_model(self, name: str) -> PipelineModel:
        """Load the latest version of an MLlib model."""
        return PipelineModel.load(self.latest_version(name))
