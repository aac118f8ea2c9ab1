"""Test that skew handling for oversized groups, forced by low per-task limits, matches the standard results."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal
from tickerloom.operators import headlines, ordering, skew
from tickerloom.operators.arrow import create_literal_dataframe
from tickerloom.operators.components import connected_components
from tickerloom.operators.skew import skew_join_with_counts, skew_join
from tickerloom.operators.totals import tree_sum_vectors
from tickerloom.runtime import task_count


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half of the rows have key 0 and a third have value 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 14)
    value = F.when(F.col("id") % 3 == 0, 0.0).otherwise(F.hash("id") / 1e9 + 2)
    return spark.range(90_001).select("id", key.alias("key"), value.alias("value"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, skewed, how):
    lookup_df = create_literal_dataframe(
        spark,
        [(0, "a"), (0, "b"), (3, "c"), (99, "d"), (None, "e")],
        "key bigint, name string",
    )
    df = skewed.withColumn("key", F.nullif("key", F.lit(5)))
    assert_rows_equal(
        skew_join(df, lookup_df, ["key"], how, rows_per_task=1_000),
        df.join(lookup_df, "key", how),
    )


def test_skew_join_with_counts_matches_standard_join_and_preserves_columns(
    skewed, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1_000)
    df = skewed.withColumns({"_salt": F.col("id"), "_copies": F.lit("x")})
    counts_df = skewed.groupBy("key").count()
    assert_rows_equal(
        skew_join_with_counts(df, counts_df, ["key"], "count"),
        df.join(counts_df, "key"),
    )


@pytest.fixture
def without_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_skew_join_distributes_hot_key_across_partitions(
    spark, skewed, without_broadcasts
):
    lookup_df = spark.range(14).select(F.col("id").alias("key"))
    joined_df = skew_join(skewed, lookup_df, ["key"], rows_per_task=1_000).withColumn(
        "task", F.spark_partition_id()
    )
    assert joined_df.filter("key = 0").select("task").distinct().count() == task_count(
        spark
    )


def test_medians_are_exact(skewed):
    df = skewed.withColumn(
        "key",
        F.when(F.col("id") < 21, F.floor(F.sqrt("id")) + 20).otherwise(F.col("key")),
    )
    expected_df = df.groupBy("key").agg(F.median("value").alias("middle"))
    assert_rows_equal(
        ordering.compute_medians(df, ["key"], "value", "middle"),
        expected_df,
        tolerance=1e-15,
    )


def test_sliced_ranks_match_window_ranks(skewed):
    expected_df = ordering.with_ranks(skewed, ["key"], ["value", "id"])
    assert_rows_equal(
        ordering.with_ranks(skewed, ["key"], ["value", "id"], rows_per_task=10).select(
            expected_df.columns
        ),
        expected_df,
    )


def test_sliced_previous_row_matches_window_lag(skewed):
    sliced_df = ordering.with_previous_row(
        skewed, ["key"], "id", largest_group=50_000, rows_per_task=10
    )
    previous_value = F.lag("value").over(Window.partitionBy("key").orderBy("id"))
    assert_rows_equal(
        sliced_df.select("id", "previous.value"),
        skewed.select("id", previous_value.alias("value")),
    )


@pytest.mark.parametrize("edges_per_task", [1, 10_000])
def test_connected_components_handles_long_chains(spark, edges_per_task):
    nodes = [f"S{i:03d}" for i in np.random.default_rng(0).permutation(60)]
    chains = [nodes[:40], nodes[40:58], nodes[58:]]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    components_df = connected_components(
        create_literal_dataframe(spark, edges, "larger string, smaller string"),
        edges_per_task,
    )
    assert sorted(components_df.collect()) == sorted(
        (node, min(chain)) for chain in chains for node in sorted(chain)[1:]
    )


@pytest.mark.parametrize(("n_tasks", "fan_in"), [(1, 2), (9, 2), (9, 100)])
def test_tree_sum_vectors_is_correct_at_any_depth(spark, n_tasks, fan_in):
    def sum_partition(batches):
        return sum(batch["id"].to_numpy().sum() for batch in batches) * np.arange(
            40_000
        )

    assert (
        tree_sum_vectors(spark.range(0, 6, 1, n_tasks), sum_partition, 40_000, fan_in)
        == 15 * np.arange(40_000)
    ).all()


def test_market_wide_headlines_on_skewed_date_are_sorted_in_balanced_chunks(spark):
    key_cols = {
        "symbol": F.lit(None).cast("string"),
        "date": F.lit("2024-01-02").cast("date"),
    }
    headlines_df = spark.range(20_000).withColumns(
        key_cols | {"headline_id": F.xxhash64("id"), "text": F.col("id").cast("string")}
    )
    chunk_sizes = [
        row.n_headlines
        for row in headlines.build_ordered_chunks(headlines_df).collect()
    ]
    assert len(chunk_sizes) == task_count(spark) and max(chunk_sizes) < 2 * min(
        chunk_sizes
    )
    (digest,) = headlines.build_daily_digests(
        headlines_df.union(headlines_df), bytes_per_task=1_000
    ).collect()
    assert digest.request.split("\n")[1:] == [
        row.text for row in headlines_df.orderBy("headline_id").collect()
    ]
