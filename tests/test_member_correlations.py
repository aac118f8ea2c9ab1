"""Test computing correlations for a list of symbols by merging per-symbol partial aggregates."""

import numpy as np
import pyarrow as pa

from tests.helpers import assert_rows_equal, weekdays
from tickerloom.operators import market
from tickerloom.operators.arrow import create_literal_dataframe


def test_correlations_from_partial_aggregates_match_pooled_rows(spark):
    row_counts = [40, 25, 1]
    noise = np.random.default_rng(0).normal(size=(3, 66))
    feature_cols = {
        "far_out": 1e6 + noise[0],
        "shifted": np.repeat([0, 50, -9], row_counts) + noise[0] + noise[1],
        "level": np.repeat([0.1, 0.7, 0.1], row_counts),
        "whole": (1e9 * noise[2]).astype(int),
    }
    key_cols = {"symbol": np.repeat(["A", "B", "C"], row_counts), "date": weekdays(66)}
    features_df = spark.createDataFrame(pa.table(key_cols | feature_cols))
    member_rows = [
        (list_id, symbol)
        for list_id, symbols in enumerate(["A", "AB", "AC", "C", "ABCX"])
        for symbol in symbols
    ]
    members_df = create_literal_dataframe(
        spark, member_rows, "list_id bigint, symbol string"
    )
    expected_df = market.column_correlations(
        members_df.join(features_df, "symbol"), ["list_id"], list(feature_cols)
    )
    assert_rows_equal(
        market.member_correlations(
            features_df, members_df, ["list_id"], list(feature_cols)
        ),
        expected_df,
    )
