from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import make_arrow_table, make_price_rows, write_tables
from tickerloom.operators.arrow import create_literal_dataframe
from tickerloom.plans.prices import scan_prices
from tickerloom.sources.folders import compute_fingerprint, read_input
from tickerloom.sources.tables import Table


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_dataframe(
        spark, pairs, "key string, value int"
    ).coalesce(1)


def content(table):
    return sorted(map(tuple, table.read().collect()), key=str)


def test_replace_preserves_snapshot_for_existing_readers(spark, tmp_path, rows):
    table = Table(spark, tmp_path, "t")
    previous_df = table.replace(rows(("a", 1)))
    table.replace(rows(("b", 2)))
    assert content(Table(spark, tmp_path, "t")) == [("b", 2)]
    assert previous_df.first().key == "a"


def test_failed_write_is_never_visible(spark, tmp_path, rows):
    table = Table(spark, tmp_path, "t")
    table.replace(rows(("a", 1)))
    value = F.when(F.col("id") < 3, 0).otherwise(F.raise_error("lost"))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(0, 4, 1, 4).select(
                F.lit("b").alias("key"), value.alias("value")
            )
        )
    assert content(table) == [("a", 1)]


def test_append_is_idempotent_per_label(spark, tmp_path, rows):
    table = Table(spark, tmp_path, "t")
    for label in ["first", "second_try", "first", "second_try"]:
        table.append(rows((label, 1)), label)
    assert content(table) == [("first", 1), ("second_try", 1)]
    table.compact()
    assert content(table) == [("first", 1), ("second_try", 1)]
    assert len(table.live_paths()) == 1 and table.labels()[-1] == "second_try"


def test_failed_append_is_never_visible_and_can_be_retried(spark, tmp_path, rows):
    table = Table(spark, tmp_path, "t")
    with pytest.raises(Exception, match="lost"):
        table.append(
            rows(("a", 1))
            .repartition(2)
            .withColumn("value", F.raise_error("lost").cast("int")),
            "load",
        )
    assert not table.exists()
    table.append(rows(("a", 1)), "load")
    table.append(rows(("b", 1)).withColumn("note", F.lit("kept")), "wider")
    assert dict(table.read("key string", "note string").collect()) == {
        "a": None,
        "b": "kept",
    }


@pytest.mark.parametrize("order", [None, "key"])
def test_upsert_replaces_all_rows_per_key_and_writes_plain_parquet(
    spark, tmp_path, rows, order
):
    table = Table(spark, tmp_path, "t", ["key"], order)
    table.upsert(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)), "start")
    table.upsert(rows(("a", 6)), "change", clearing=rows(("a", 0), ("b", 0)))
    table.upsert(rows((None, 7)), "unnamed")
    assert content(table) == [("a", 6), ("c", 4), (None, 7)]
    for step in [0, 1, 2, 1]:
        table.upsert(rows(("b", step)), f"step{step}")
    table.upsert(rows(), "nothing")
    table.upsert(rows(), "clear", clearing=rows(("c", 0)))
    assert content(Table(spark, tmp_path, "t")) == [("a", 6), ("b", 2), (None, 7)]
    (snapshot_path,) = table.live_paths()
    assert sorted(
        (tuple(row.values()) for row in pq.read_table(snapshot_path).to_pylist()),
        key=str,
    ) == content(table)


def test_upsert_appends_new_dates_and_rewrites_table_only_on_correction(
    spark, tmp_path
):
    table = Table(spark, tmp_path, "t", ["date"], order="date")
    path_counts = []
    for step, day in enumerate([1, 3, 2, 3]):
        table.upsert(
            create_literal_dataframe(
                spark, [(date(2024, 1, day), step)], "date date, value int"
            ),
            f"step{step}",
        )
        path_counts.append(len(table.live_paths()))
    assert path_counts == [1, 2, 3, 1] and [value for _, value in content(table)] == [
        0,
        2,
        3,
    ]


def test_append_extends_plain_parquet_table(spark, tmp_path):
    write_tables(tmp_path, watchlists=[(1, "A")])
    Table(spark, tmp_path, "watchlists").append(
        create_literal_dataframe(spark, [(2, "B")], "watchlist_id long, symbol string"),
        "x",
    )
    assert sorted(read_input(spark, tmp_path, "watchlists").collect()) == [
        (1, "A"),
        (2, "B"),
    ]


def test_scan_prices_raises_on_unreadable_table(spark, tmp_path):
    input_dir = write_tables(tmp_path, watchlists=[(1, "A")])
    with pytest.raises(FileNotFoundError):
        scan_prices(spark, input_dir)
    path = Path(input_dir) / "stock_prices.parquet"
    pq.write_table(
        make_arrow_table("stock_prices", make_price_rows("A", [1.0])).drop_columns(
            "close"
        ),
        path,
    )
    with pytest.raises(ValueError, match="close"):
        scan_prices(spark, input_dir)
    # Deliberately corrupt the file.
    path.write_text("this is not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        scan_prices(spark, input_dir)


def test_fingerprint_changes_with_files_and_parameters(spark, tmp_path):
    write_tables(tmp_path, watchlists=[(1, "A")])
    original = compute_fingerprint(spark, tmp_path, ["watchlists"], 1)
    assert (
        original
        == compute_fingerprint(spark, tmp_path, ["watchlists"], 1)
        != compute_fingerprint(spark, tmp_path, ["watchlists"], 2)
    )
    write_tables(tmp_path, watchlists=[(1, "B")])
    assert original != compute_fingerprint(spark, tmp_path, ["watchlists"], 1)


def test_fingerprint_changes_when_file_is_overwritten_in_place(spark, tmp_path):
    write_tables(tmp_path, watchlists=[(1, "A")])
    original = compute_fingerprint(spark, tmp_path, ["watchlists"])
    pq.write_table(
        make_arrow_table("watchlists", [(1, "B")]),
        tmp_path / "watchlists.parquet" / "part-0.parquet",
    )
    assert original != compute_fingerprint(spark, tmp_path, ["watchlists"])
