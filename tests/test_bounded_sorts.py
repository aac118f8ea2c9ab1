"""Test that sort parallelism scales with row count, regardless of the session's shuffle partition setting."""

from pyspark.sql import functions as F

from tests.helpers import to_pandas, make_price_rows, write_tables
from tickerloom import runtime
from tickerloom.operators import bars, ordering
from tickerloom.plans.prices import compact_prices
from tickerloom.sources.folders import read_input


def max_partition_size(df):
    return (
        to_pandas(df.withColumn("task", F.spark_partition_id()))["task"]
        .value_counts()
        .max()
    )


def test_compaction_limits_rows_per_sort_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_SORT", 200)
    closes = [float(i) for i in range(1_000)]
    data_dir = write_tables(
        tmp_path,
        stock_prices=[
            row
            for load_id in (1, 2)
            for row in make_price_rows("A", closes, load=load_id)
        ],
    )
    prices_df = read_input(spark, data_dir, "stock_prices").withColumn(
        "n_copies", F.lit(1)
    )
    assert max_partition_size(bars.collapse_duplicates(prices_df)) <= 200
    compacted = to_pandas(
        compact_prices(spark, data_dir, data_dir).withColumn(
            "file", F.input_file_name()
        )
    )
    assert (
        compacted["n_copies"].tolist() == [2] * 1_000
        and compacted["file"].value_counts().max() <= 200
    )


def test_ranking_partition_count_scales_with_column_count(spark):
    df = spark.range(4_000).select(
        "id", (F.col("id") % 40).alias("day"), (-F.col("id")).alias("value")
    )
    ranked_df = ordering.with_ranks(df, ["day"], ["id", "value"], rows_per_task=400)
    actual = to_pandas(ranked_df)
    assert (
        max_partition_size(ranked_df) <= 400
        and (actual["id_rank"] == actual["id"] // 40 + 1).all()
    )
