"""An upsert writes incoming rows once and rewrites the target table without shuffling it."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from tickerloom.sources.tables import Table


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, tmp_path, "t", ["id"])
    table.replace(spark.range(4).withColumn("value", F.lit("old")))
    return table


def test_upsert_writes_new_rows_without_checkpointing(spark, table):
    with patch.object(
        DataFrame, "checkpoint", side_effect=AssertionError("a second copy")
    ):
        table.upsert(
            spark.range(2, 5).select(F.lit("new").alias("value"), "id"), "change"
        )
    assert dict(table.read().collect()) == {
        0: "old",
        1: "old",
        2: "new",
        3: "new",
        4: "new",
    }


def test_upsert_failure_between_writes_leaves_table_unchanged(spark, table):
    updates_df = spark.range(2, 5).withColumn("value", F.lit("new"))
    writers = [table._writer(updates_df), RuntimeError("stopped for the test")]
    with patch.object(Table, "_writer", side_effect=writers), pytest.raises(
        RuntimeError, match="stopped"
    ):
        table.upsert(updates_df, "change")
    assert dict(table.read().collect()) == dict.fromkeys(range(4), "old")
    table.upsert(updates_df, "change")
    assert table.read().count() == 5
