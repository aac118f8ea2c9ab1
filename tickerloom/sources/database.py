"""JDBC source and sink for the price table.

Supports tables written by this library and any other table with symbol, date and OHLCV columns.
Executors transfer rows and symbol lists directly; the Spark driver only issues a few SQL statements.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickerloom.columns import BAR_COLUMNS, LINEAGE_COLUMNS, PRICE_COLUMNS
from tickerloom.functions.values import parse_iso_date, finite_or_null
from tickerloom.operators.skew import MAX_BROADCAST_ROWS, broadcast_or_skew_join
from tickerloom.runtime import is_local, materialize, materialize_parquet
from tickerloom.sources.schemas import SCHEMAS

SETTINGS_PREFIX = "spark.tickerloom.jdbc."

_TEXT_TYPE = "VARCHAR(1024)"
# Large text types that databases do not support in comparisons or GROUP BY.
_LARGE_TEXT_TYPES = ("CLOB", "NCLOB", "LONG VARCHAR")
# Some JDBC drivers buffer the entire result set in memory unless a fetch size is set.
_FETCH_SIZE = 10_000


@dataclass(frozen=True)
class PriceDatabase:
    """JDBC client for the price table, with a limit on concurrent connections.

    Appends and symbol-filtered reads create a temporary table, in ``scratch_schema`` if set.
    """

    url: str = field(repr=False)
    table: str = "stock_prices"
    connections: int = 8
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    scratch_schema: str | None = None

    @classmethod
    def from_settings(cls, spark: SparkSession) -> PriceDatabase:
        """Build an instance from ``spark.tickerloom.jdbc.*``, including ``user``, ``password`` and ``driver``.

        In local mode, the URL defaults to a new in-memory Derby database. That database is only visible
        within the Spark process, so a cluster requires the URL of an external database.
        """

        def get_setting(name: str) -> str | None:
            return spark.conf.get(SETTINGS_PREFIX + name, None)

        return cls(
            url=get_setting("url") or _create_in_memory_url(spark),
            table=get_setting("table") or cls.table,
            connections=int(get_setting("connections") or cls.connections),
            properties={
                name: get_setting(name)
                for name in ("user", "password", "driver")
                if get_setting(name)
            },
            scratch_schema=get_setting("scratch_schema"),
        )

    @classmethod
    def as_source_of(cls, spark: SparkSession, table: str) -> PriceDatabase | None:
        """Return the database if ``table`` is the price table and ``spark.tickerloom.jdbc.source`` is true."""
        use_jdbc = (
            table == cls.table
            and spark.conf.get(SETTINGS_PREFIX + "source", "false").lower() == "true"
        )
        return cls.from_settings(spark) if use_jdbc else None

    def append(self, prices: DataFrame) -> None:
        """Atomically append price rows, creating the table if needed. Non-finite prices become null.

        Only columns present in the target table are written. A task that fails just after committing is retried,
        so tasks write to a staging table, where a row ID distinguishes retry duplicates from duplicates in the
        input. A single INSERT then loads the target table.
        """
        spark, prices = prices.sparkSession, prices.withColumns(
            {name: finite_or_null(name) for name in PRICE_COLUMNS}
        )
        self._write(prices.limit(0), self.table, "ignore")
        target_fields = {
            name: column
            for name, column in self._columns(spark).items()
            if name in prices.columns
        }
        cast_cols = [
            F.col(name).cast(column.dataType) for name, column in target_fields.items()
        ]
        df = materialize(
            prices.select(*cast_cols, F.monotonically_increasing_id().alias("row_no"))
        )
        source_cols = ", ".join(self._quoted(spark, name) for name in target_fields)
        target_cols = ", ".join(
            self._quoted(spark, column.name) for column in target_fields.values()
        )
        with self._scratch_table(df, "staged_prices") as staging:
            # Spark binds null strings with a type some databases reject for VARCHAR, so omit the date when it is null.
            self._write(df.filter(F.isnotnull("date")), staging, "append")
            self._write(df.filter(F.isnull("date")).drop("date"), staging, "append")
            (n_staged,) = self._query(
                spark, f"SELECT COUNT(*) AS n FROM {staging}"
            ).collect()[0]
            deduplicated = (
                staging
                if n_staged == df.count()
                else f"(SELECT DISTINCT * FROM {staging}) once"
            )
            self._execute(
                spark,
                f"INSERT INTO {self.table} ({target_cols}) SELECT {source_cols} FROM {deduplicated}",
            )

    def read(self, spark: SparkSession, symbols: DataFrame | None = None) -> DataFrame:
        """Materialize prices to shared storage with dates as strings, optionally filtered by ``symbols``.

        The filter is pushed down as a join against a temporary key table, so there is no limit on the number of
        symbols. Missing ``source_rank`` and ``ingest_seq`` default to 0, and undeclared columns are not read.
        """
        columns = {
            name: self._comparable(spark, column)
            for name, column in self._columns(spark).items()
        }
        select_list = ", ".join(
            f"{expr} AS {self._quoted(spark, name)}" for name, expr in columns.items()
        )
        query = f"SELECT {select_list} FROM {self.table}"
        if symbols is None:
            return self._fetch(spark, query)

        keys_df = materialize(symbols.select("symbol").dropna().distinct())
        join_key = self._quoted(spark, "symbol")
        with self._scratch_table(keys_df, "wanted_symbols") as key_table:
            self._write(keys_df, key_table, "append")
            self._execute(
                spark,
                f"CREATE INDEX by_symbol_{uuid4().hex[:16]} ON {key_table} ({join_key})",
            )
            prices = self._fetch(
                spark,
                f"{query} WHERE {columns['symbol']} IN (SELECT k.{join_key} FROM {key_table} k)",
            )
        # Filter again in Spark, since the database collation may ignore case or trailing spaces.
        return broadcast_or_skew_join(
            prices, keys_df, ["symbol"], "left_semi", MAX_BROADCAST_ROWS
        )

    def version(self, spark: SparkSession) -> tuple:
        """Return a table fingerprint that changes when rows are appended or a close price is corrected."""
        close = self._quoted(spark, self._columns(spark)["close"].name)
        stats = self._query(
            spark, f"SELECT COUNT(*) AS n, SUM({close}) AS total FROM {self.table}"
        )
        return self.url, self.table, *stats.collect()[0]

    def _fetch(self, spark: SparkSession, query: str) -> DataFrame:
        df = self._query(spark, query, self._date_ranges(spark, query))
        schema = StructType.fromDDL(SCHEMAS["stock_prices"])
        cast_cols = {
            name: F.col(name).try_cast(schema[name].dataType) for name in df.columns
        }
        for name in LINEAGE_COLUMNS:
            cast_cols[name] = F.coalesce(
                cast_cols.get(name, F.lit(None)), F.lit(0).cast(schema[name].dataType)
            )
        # Clear the column metadata so Spark stops treating strings as the database's CHAR or VARCHAR types.
        return materialize_parquet(
            df.select(
                [
                    cast_cols[name].alias(name, metadata={})
                    for name in schema.names
                    if name in cast_cols
                ]
            )
        )

    def _date_ranges(self, spark: SparkSession, query: str) -> list[str]:
        """Build date predicates that split a query into roughly equal JDBC partitions, regardless of symbol skew."""
        date = self._quoted(spark, "date")
        daily_counts = self._query(
            spark, f"SELECT {date}, COUNT(*) AS n FROM ({query}) q GROUP BY {date}"
        ).toDF("date", "n")
        epoch_day = F.unix_date(parse_iso_date(F.col("date").cast("string")))
        fractions = F.lit([i / self.connections for i in range(self.connections)])
        quantiles = F.percentile(epoch_day, fractions, F.col("n").cast("bigint")).cast(
            "array<int>"
        )
        (start_dates,) = daily_counts.agg(
            F.transform(
                quantiles, lambda day: F.date_from_unix_date(day).cast("string")
            )
        ).first()
        boundaries = sorted(set(start_dates or []))[1:]
        if not boundaries:
            return ["1 = 1"]
        range_predicates = [
            f"{date} >= '{low}' AND {date} < '{high}'"
            for low, high in pairwise(boundaries)
        ]
        return [
            f"{date} < '{boundaries[0]}' OR {date} IS NULL",
            *range_predicates,
            f"{date} >= '{boundaries[-1]}'",
        ]

    def _columns(self, spark: SparkSession) -> dict[str, StructField]:
        """Map canonical column names to the table's fields, ignoring case and column order."""
        fields = {
            column.name.lower(): column
            for column in self._query(spark, f"SELECT * FROM {self.table}").schema
        }
        if missing := [name for name in BAR_COLUMNS if name not in fields]:
            raise ValueError(f"The table {self.table} lacks the columns {missing}")
        return {
            name: fields[name]
            for name in StructType.fromDDL(SCHEMAS["stock_prices"]).names
            if name in fields
        }

    def _comparable(self, spark: SparkSession, column: StructField) -> str:
        name = self._quoted(spark, column.name)
        if column.metadata.get("jdbcClientType", "").upper() in _LARGE_TEXT_TYPES:
            return f"CAST({name} AS {_TEXT_TYPE})"
        needs_date_cast = (
            column.name.lower() == "date"
            and column.dataType.typeName().startswith("timestamp")
        )
        return f"CAST({name} AS DATE)" if needs_date_cast else name

    @contextmanager
    def _scratch_table(self, df: DataFrame, prefix: str) -> Iterator[str]:
        """Create an empty table with the schema of ``df``, yield its name, and drop it on exit."""
        name = ".".join(
            filter(None, [self.scratch_schema, f"{prefix}_{uuid4().hex[:16]}"])
        )
        self._write(df.limit(0), name, "errorifexists")
        try:
            yield name
        finally:
            self._execute(df.sparkSession, f"DROP TABLE {name}")

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        column_types = ", ".join(
            f"{name} {_TEXT_TYPE}" for name, dtype in df.dtypes if dtype == "string"
        )
        options = {
            "createTableColumnTypes": column_types,
            "numPartitions": self.connections,
        }
        df.write.options(**options).jdbc(self.url, table, mode, self.properties)

    def _query(
        self, spark: SparkSession, query: str, predicates: list[str] | None = None
    ) -> DataFrame:
        properties = {
            "fetchsize": str(_FETCH_SIZE),
            "preferTimestampNTZ": "true",
        } | self.properties
        return spark.read.jdbc(
            self.url, f"({query}) answer", predicates=predicates, properties=properties
        )

    def _quoted(self, spark: SparkSession, name: str) -> str:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(name)

    def _execute(self, spark: SparkSession, statement: str) -> None:
        credentials = (self.properties.get(name) for name in ("user", "password"))
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, *credentials)
        ) as connection:
            connection.createStatement().execute(statement)


def _create_in_memory_url(spark: SparkSession) -> str:
    if not is_local(spark):
        raise ValueError(
            f"Set {SETTINGS_PREFIX}url to a database that all executors can reach."
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:prices-{uuid4().hex};create=true"
