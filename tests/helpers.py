"""Helpers for building test tables, computing expected results with DuckDB, and comparing results."""

from collections import defaultdict
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tickerloom.plans import sql
from tickerloom.sources.tables import Table

JOB_PROPERTY = "tested.job"

_TEXT = pa.string()
_NUMBER = pa.float64()
_ID = pa.int64()
_INT = pa.int32()
_DAY, _TIME = pa.date32(), pa.timestamp("us")
_NODE_TYPE = pa.struct(
    dict(
        feature=_TEXT,
        threshold=_NUMBER,
        left_child=_INT,
        right_child=_INT,
        value=_NUMBER,
        gain=_NUMBER,
    )
)
_BAR_FIELDS = dict(
    symbol=_TEXT,
    date=_TEXT,
    open=_NUMBER,
    high=_NUMBER,
    low=_NUMBER,
    close=_NUMBER,
    volume=_ID,
)
TABLE_SCHEMAS = {
    "stock_prices": dict(
        _BAR_FIELDS, source_rank=_INT, ingest_seq=_ID, loaded_at=_TIME
    ),
    "feed_responses": dict(
        response_id=_ID,
        source=_TEXT,
        symbol=_TEXT,
        fetched_at=_TIME,
        status=_INT,
        body=_TEXT,
    ),
    "watchlists": dict(watchlist_id=_ID, symbol=_TEXT),
    "holdings": dict(portfolio_id=_ID, symbol=_TEXT, weight=_NUMBER),
    "return_estimates": dict(symbol=_TEXT, mu=_NUMBER),
    "covariance_estimates": dict(
        portfolio_id=_ID, symbol_a=_TEXT, symbol_b=_TEXT, cov=_NUMBER
    ),
    "headlines": dict(
        headline_id=_ID, symbol=_TEXT, date=_DAY, received_at=_TIME, text=_TEXT
    ),
    "sentiment_replies": dict(
        reply_id=_ID, symbol=_TEXT, date=_DAY, replied_at=_TIME, body=_TEXT
    ),
    "saved_trees": dict(
        symbol=_TEXT, tree_id=_ID, trained_through=_DAY, nodes=pa.list_(_NODE_TYPE)
    ),
    "lexicon": dict(word=_TEXT, score=_INT),
    "forest_grid": dict(
        param_id=_ID,
        n_estimators=_INT,
        max_depth=_INT,
        min_samples_split=_INT,
        min_samples_leaf=_INT,
    ),
}


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(
        [dict(zip(TABLE_SCHEMAS[name], row)) for row in rows],
        pa.schema(TABLE_SCHEMAS[name]),
    )


def write_tables(input_dir, **tables):
    """Append one Parquet file, built from tuples or an Arrow table, to each named table in ``input_dir``."""
    for name, rows in tables.items():
        table_dir = Path(input_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        rows = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
        pq.write_table(
            rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(input_dir)


def read_table(input_dir, name):
    return pq.read_table(Path(input_dir) / f"{name}.parquet")


def weekdays(count, start=date(2023, 1, 2)):
    return list(pd.bdate_range(start, periods=count).date)


def make_price_rows(symbol, closes, days=None, rank=0, load=1):
    """Build price table rows from the given closing prices, on consecutive weekdays by default."""
    return [
        (
            symbol,
            str(day),
            10.0,
            11.0,
            9.0,
            close,
            100 + index,
            rank,
            load,
            datetime(2024, 1 + load % 12, 1),
        )
        for index, (day, close) in enumerate(zip(days or weekdays(len(closes)), closes))
    ]


def query_duckdb(input_dir, query):
    """Run DuckDB SQL over the tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def run_reference_query(input_dir, name):
    return query_duckdb(input_dir, sql.build_statement(name))


def to_pandas(data):
    """Convert a Spark DataFrame or an Arrow table to a pandas DataFrame."""
    return (data if isinstance(data, pa.Table) else data.toArrow()).to_pandas()


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that columns and rows match, ignoring row order. Nulls must match, and NaN never equals null."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda field: field.type == _NUMBER)
    ]
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    ):
        if actual_col.type == _NUMBER:
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


@contextmanager
def stopping_at(table_name, after=0):
    """Allow ``after`` writes to the named table, inject a failure before the next, and expect the block to raise it."""
    original_write, allowed_writes = Table._write, []

    def write_or_fail(table, *args):
        if table.name == table_name:
            if len(allowed_writes) == after:
                raise RuntimeError("stopped for the test")
            allowed_writes.append(table)
        original_write(table, *args)

    with patch.object(Table, "_write", write_or_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


@contextmanager
def recorded_plans():
    """Capture the physical plans of writes, checkpoints and Arrow collects, keyed by the thread's ``JOB_PROPERTY``."""
    plans = defaultdict(list)

    def spy_on(cls, method_name):
        original = getattr(cls, method_name)

        def record_plan(*args):
            df = next(arg for arg in args if isinstance(arg, DataFrame))
            job_name = df.sparkSession.sparkContext.getLocalProperty(JOB_PROPERTY)
            explain = df.sparkSession._jvm.PythonSQLUtils.explainString
            plans[job_name].append(explain(df._jdf.queryExecution(), "formatted"))
            return original(*args)

        return patch.object(cls, method_name, record_plan)

    with spy_on(Table, "_write"), spy_on(DataFrame, "checkpoint"), spy_on(
        DataFrame, "toArrow"
    ):
        yield plans
