"""Test market-wide correlation search on synthetic returns: lossless tile pruning and hashing per trading calendar."""

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.helpers import to_pandas
from tickerloom.kernels.families import Cluster
from tickerloom.kernels.moments import cross_correlations
from tickerloom.operators.correlation import find_closest_peers, find_strong_pairs
from tickerloom.operators.market_tiles import Histories
from tickerloom.operators.pair_search import (
    LshConfig,
    candidate_pairs,
    find_approx_strong_pairs,
    infer_trading_calendars,
)
from tickerloom.operators.series import pack_series
from tickerloom.runtime import materialize

BLOCK_SIZE = 60


def make_returns_df(spark, wide_returns):
    long_returns = (
        wide_returns.rename_axis("date")
        .reset_index()
        .melt("date", var_name="symbol", value_name="ret")
        .dropna()
    )
    return materialize(
        spark.createDataFrame(
            pa.table(dict(long_returns.assign(date=long_returns["date"].dt.date)))
        )
    )


def reference_correlated_pairs(wide_returns):
    corr = wide_returns.corr(min_periods=60).stack()
    return {
        pair: value
        for pair, value in corr[corr.abs() >= 0.8].items()
        if pair[0] < pair[1]
    }


def collect_pair_correlations(pairs_df):
    return (
        to_pandas(pairs_df)
        .set_index(["symbol_a", "symbol_b"], verify_integrity=True)["corr"]
        .to_dict()
    )


@pytest.fixture(scope="module")
def sectors():
    """Generate returns for six sectors with high internal correlation, two of them correlated with each other.

    Includes negatively correlated members, missing days and a few edge-case symbols.
    """
    rng = np.random.default_rng(0)
    days = pd.bdate_range("2023-01-02", periods=300)
    factors = rng.normal(size=(6, 300))
    factors[1] = 0.5 * factors[0] + 0.87 * factors[1]
    returns = factors[np.arange(720) % 6] + rng.normal(size=(720, 300)) * rng.uniform(
        0.2, 0.42, (720, 1)
    )
    returns *= rng.choice([-0.01, 0.02], (720, 1), p=[0.2, 0.8])
    returns[rng.random(returns.shape) < 0.002] = np.nan
    wide_returns = pd.DataFrame(returns.T, days).add_prefix("S")
    wide_returns["between"], wide_returns["noise"], wide_returns["flat"] = (
        factors[0] + factors[1],
        rng.normal(size=300),
        0.0,
    )
    wide_returns["late"] = wide_returns["S3"][-70:]
    # One outlier decorrelates "spiked" from its sector. S2 is missing that day, so the two remain correlated.
    wide_returns["spiked"] = wide_returns["S2"].mask(days == days[9], 50.0)
    wide_returns.loc[days[9], "S2"] = np.nan
    return wide_returns


@pytest.fixture(scope="module")
def exchanges():
    """Generate positively and negatively correlated pairs within and across three trading calendars.

    Includes one symbol that trades on random days.
    """
    rng = np.random.default_rng(1)
    days = pd.date_range("2023-01-02", periods=330)
    calendars = {
        "west": days.weekday < 5,
        "gulf": ~days.weekday.isin([4, 5]),
        "coin": days.weekday < 7,
    }
    columns = {}
    for pair_id, (exchange_a, exchange_b) in enumerate(
        40 * [*combinations(calendars, 2), *zip(calendars, calendars)]
    ):
        base, noise = rng.normal(0, 0.02, (2, len(days)))
        columns[f"{exchange_a} {pair_id} a"] = np.where(
            calendars[exchange_a], base, np.nan
        )
        columns[f"{exchange_b} {pair_id} b"] = np.where(
            calendars[exchange_b], (-1) ** (pair_id // 6) * base + 0.65 * noise, np.nan
        )
    columns["stray"] = np.where(rng.random(len(days)) < 0.5, base, np.nan)
    return pd.DataFrame(columns, days)


@pytest.mark.parametrize("seed", range(20))
def test_cluster_member_correlations_do_not_exceed_upper_bound(seed):
    rng = np.random.default_rng(seed)
    days = np.arange(130).astype("datetime64[D]")
    center, noise = rng.standard_t(2 + seed, (2, 130))
    series = (
        rng.uniform(-1, 1, (400, 1)) * center
        + rng.uniform(-1, 1, (400, 1)) ** 3 * noise
        + rng.normal()
    )
    series[np.arange(400), rng.integers(0, 6, 400)] += rng.choice(
        [0, 0, 5, 100, np.nan], 400
    )
    series[:250, 120:] = series[350:, :50] = series[::7, np.abs(center).argmax()] = (
        np.nan
    )
    unit_center = (center[:120] - center[:120].mean()) / center[:120].std() / 120**0.5
    cluster = Cluster(days[:120], unit_center, radius=0.15)
    members = series[cluster.holds(days, series)]
    bounds = cluster.highest_correlation(days, series)
    assert (np.abs(cross_correlations(series, members)[1]).max(axis=1) <= bounds).all()
    assert seed < 5 or (bounds < 0.8).any()


def test_prunes_tiles_between_distant_clusters_without_losing_pairs(spark, sectors):
    returns_df = make_returns_df(spark, sectors)
    histories = Histories.of(pack_series(returns_df), 60, BLOCK_SIZE)
    assert (
        histories.with_families(0.8).tiles().count() < 0.6 * histories.tiles().count()
    )
    expected = reference_correlated_pairs(sectors)
    assert (
        collect_pair_correlations(find_strong_pairs(returns_df, block_size=BLOCK_SIZE))
        == pytest.approx(expected)
        and ("S2", "spiked") in expected
    )


def test_clustered_peer_search_matches_brute_force(spark, sectors):
    corr = (
        sectors.corr(min_periods=60)
        .round(9)
        .stack()
        .rename_axis(["symbol", "peer"])
        .reset_index(name="corr")
    )
    ranked = corr.query("symbol != peer").sort_values(
        ["corr", "peer"], ascending=[False, True]
    )
    actual = to_pandas(
        find_closest_peers(make_returns_df(spark, sectors), block_size=BLOCK_SIZE)
    ).sort_values("peer_rank")
    assert (
        actual.groupby("symbol")["peer"]
        .agg(list)
        .equals(ranked.groupby("symbol")["peer"].agg(list).str[:5])
    )


def test_each_exchange_is_hashed_on_its_own_calendar(spark, exchanges):
    histories = Histories.of(pack_series(make_returns_df(spark, exchanges)), 60)
    assert sorted(infer_trading_calendars(histories).sessions[3].sum(axis=1)) == [
        60,
        60,
        84,
    ]
    candidates_df, unhashed_df = candidate_pairs(histories, 0.8)
    assert unhashed_df.collect() == [("stray",)] and 230 <= candidates_df.count() < 300


@pytest.mark.parametrize("search", [LshConfig(), LshConfig(sketches_per_cell=150)])
def test_lsh_finds_pairs_within_and_across_calendars(spark, exchanges, search):
    actual = collect_pair_correlations(
        find_approx_strong_pairs(make_returns_df(spark, exchanges), search=search)
    )
    expected = reference_correlated_pairs(exchanges)
    assert len(actual) >= 0.97 * len(expected) > 200 and actual == pytest.approx(
        {pair: expected[pair] for pair in actual}
    )


def test_oversized_lsh_buckets_fall_back_to_exact_search(spark, sectors):
    wide_returns = sectors.iloc[:, ::6]
    lsh_config = LshConfig(sketches_per_bucket=20)
    returns_df = make_returns_df(spark, wide_returns)
    assert (
        candidate_pairs(Histories.of(pack_series(returns_df), 60), 0.8, lsh_config)[
            1
        ].count()
        > 110
    )
    assert collect_pair_correlations(
        find_approx_strong_pairs(returns_df, search=lsh_config)
    ) == pytest.approx(reference_correlated_pairs(wide_returns))
