"""Test that comparing large blocks of synthetic histories in strips matches a brute-force comparison."""

import numpy as np
import pandas as pd
import pytest

from tests.helpers import to_pandas
from tests.test_market_search import (
    make_returns_df,
    collect_pair_correlations,
    reference_correlated_pairs,
)
from tickerloom.operators import clusters, correlation, market_tiles
from tickerloom.operators.market_tiles import SYMBOLS_PER_STRIP, Histories
from tickerloom.operators.series import pack_series


@pytest.fixture(scope="module")
def wide():
    """Generate returns for groups of four correlated symbols with staggered listing dates and missing days."""
    rng = np.random.default_rng(3)
    returns = rng.normal(size=(300, 90))[np.arange(1200) % 300] + 0.45 * rng.normal(
        size=(1200, 90)
    )
    returns[
        (np.arange(90) < rng.integers(0, 26, (1200, 1)))
        | (rng.random(returns.shape) < 0.02)
    ] = np.nan
    return pd.DataFrame(returns.T, pd.bdate_range("2023-01-02", periods=90)).add_prefix(
        "S"
    )


@pytest.fixture(scope="module")
def returns(spark, wide):
    return make_returns_df(spark, wide)


@pytest.fixture
def two_blocks(monkeypatch):
    monkeypatch.setattr(market_tiles, "task_count", lambda spark: 2)


def test_strip_size_limits_matrix_dimensions_without_losing_pairs(
    returns, wide, two_blocks
):
    sizes_df = Histories.of(pack_series(returns), 60).scan(
        lambda tile: {"side": max(tile.corr.shape)}, "side int"
    )
    assert to_pandas(sizes_df)["side"].max() == SYMBOLS_PER_STRIP
    assert collect_pair_correlations(
        correlation.find_strong_pairs(returns)
    ) == pytest.approx(reference_correlated_pairs(wide))


def test_history_replication_is_capped_until_blocks_reach_task_limit(returns):
    histories = Histories.of(pack_series(returns), 60, block_size=20)
    assert to_pandas(histories.tiles().select("symbol")).value_counts().max() == 12
    large_market = histories._replace(n_symbols=10**6, longest=640)
    assert (
        large_market.n_symbols * large_market.longest / large_market.n_blocks
        == 16_000_000
    )


def test_tile_emits_one_edge_per_symbol_regardless_of_strip_count(
    spark, two_blocks, monkeypatch
):
    def spy_connected_components(edges_df):
        edge_counts.append(edges_df.count())
        return original_connected_components(edges_df)

    edge_counts = []
    original_connected_components = clusters.connected_components
    rng = np.random.default_rng(4)
    monkeypatch.setattr(clusters, "connected_components", spy_connected_components)
    correlated_returns = rng.normal(size=(60, 1)) + 0.1 * rng.normal(size=(60, 1200))
    returns_df = make_returns_df(
        spark,
        pd.DataFrame(
            correlated_returns, pd.bdate_range("2023-01-02", periods=60)
        ).add_prefix("S"),
    )
    assert (
        to_pandas(clusters.find_linked_symbols(returns_df))["cluster_symbol"].tolist()
        == ["S0"] * 1199
    )
    assert edge_counts == [2 * 1200 - 3]


def test_top_five_candidates_per_tile_yield_global_top_peers(
    returns, wide, two_blocks, monkeypatch
):
    def spy_scan(*args, **kwargs):
        candidate_dfs.append(original_scan(*args, **kwargs))
        return candidate_dfs[-1]

    candidate_dfs, original_scan = [], Histories.scan
    monkeypatch.setattr(Histories, "scan", spy_scan)
    corr = (
        wide.corr(min_periods=60)
        .round(9)
        .stack()
        .rename_axis(["symbol", "peer"])
        .reset_index(name="corr")
    )
    ranked = corr.query("symbol != peer and corr > 0.1").sort_values(
        ["corr", "peer"], ascending=[False, True]
    )
    actual = (
        to_pandas(correlation.find_closest_peers(returns))
        .query("corr > 0.1")
        .sort_values("peer_rank")
    )
    assert (
        actual.groupby("symbol")["peer"]
        .agg(list)
        .equals(ranked.groupby("symbol")["peer"].agg(list).str[:5])
    )
    assert to_pandas(candidate_dfs[0])["symbol_a"].value_counts().max() == 2 * 5
