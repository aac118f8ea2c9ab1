from itertools import product

import numpy as np
import pytest

from tests.helpers import (
    assert_rows_equal,
    run_reference_query,
    to_pandas,
    make_price_rows,
    weekdays,
    write_tables,
)
from tickerloom.kernels.moments import cross_correlations
from tickerloom.operators.market_tiles import Histories
from tickerloom.operators.pair_search import candidate_pairs
from tickerloom.operators.spectrum import compute_eigenpairs
from tickerloom.plans import correlations
from tickerloom.plans.inputs import read_histories


@pytest.fixture(scope="module")
def barely_linked_dir(tmp_path_factory):
    """Write prices for borderline pairs with 60 overlapping days, half correlated at 0.81 and half at -0.81."""
    rng = np.random.default_rng(8)
    days = weekdays(420)
    rows = []
    for pair_id in range(100):
        overlap_basis = (
            np.linalg.qr(np.column_stack([np.ones(60), rng.normal(size=(60, 2))])).Q[
                :, 1:
            ]
            * 0.15
        )
        correlated_returns = (
            (-1) ** pair_id * overlap_basis @ [0.81, np.sqrt(1 - 0.81**2)]
        )
        before_overlap = rng.normal(0, 0.02, 100)
        after_overlap = rng.normal(0, 0.02, 100)
        start = rng.integers(150)
        for prefix, returns, first_day in (
            ("A", [*before_overlap, *overlap_basis[:, 0]], start),
            ("B", [*correlated_returns, *after_overlap], start + 100),
        ):
            closes = 100 * np.cumprod(np.append(1, 1 + np.array(returns)))
            rows += make_price_rows(
                f"{prefix}{pair_id}", closes.tolist(), days[first_day:]
            )
    return write_tables(tmp_path_factory.mktemp("linked"), stock_prices=rows)


SPARSE_DAY_PATTERNS = {
    "third": range(0, 243, 3),
    "fifth": range(0, 405, 5),
    "late": [*range(250), *range(250, 412, 2)],
    "few": [day for day in range(100, 190) if day % 15],
}


def test_search_finds_positive_and_negative_correlations_with_thinly_traded_symbols(
    spark, tmp_path
):
    rng = np.random.default_rng(9)
    days = np.array(weekdays(420))
    rows = []
    for (pattern, traded_days), pair_id in product(
        SPARSE_DAY_PATTERNS.items(), range(20)
    ):
        daily_returns = rng.normal(0, 0.02, 420)
        traded_days = list(traded_days)
        correlated_returns = (-1) ** pair_id * 0.9 * daily_returns + rng.normal(
            0, 0.0087, 420
        )
        listed_days = slice(250 if pattern == "late" else 0, None)
        rows += make_price_rows(
            f"{pattern} {pair_id} A",
            (100 * np.cumprod(1 + daily_returns[listed_days])).tolist(),
            list(days[listed_days]),
        )
        rows += make_price_rows(
            f"{pattern} {pair_id} B",
            (100 * np.cumprod(1 + correlated_returns[traded_days])).tolist(),
            list(days[traded_days]),
        )
    for i in range(40):
        rows += make_price_rows(
            f"daily {i}", (100 * np.cumprod(1 + rng.normal(0, 0.02, 420))).tolist()
        )
    data_dir = write_tables(tmp_path, stock_prices=rows)
    expected = run_reference_query(data_dir, "hidden_correlations")
    assert_rows_equal(correlations.hidden_correlations(spark, data_dir), expected)
    results = to_pandas(
        correlations.approx_hidden_correlations(spark, data_dir)
    ), to_pandas(expected)
    actual, expected = (
        pairs.groupby([pairs["symbol_a"].str[:3], pairs["corr"] > 0]).size()
        for pairs in results
    )
    assert len(expected) == 8 and (actual >= 0.9 * expected).all()


def test_non_overlapping_histories_do_not_share_tiles(spark, tmp_path):
    closes = [100.0 + i % 7 for i in range(70)]
    days = weekdays(200)
    rows = [
        row
        for i in range(40)
        for row in make_price_rows(f"S{i}", closes, days[i % 2 * 100 :])
    ]
    histories = Histories.of(
        read_histories(spark, write_tables(tmp_path, stock_prices=rows)), 60
    )
    tiles = to_pandas(histories.tiles().drop("series"))
    assert (tiles["symbol"].str[1:].astype(int) % 2).groupby(
        tiles["tile"]
    ).nunique().max() == 1


def test_candidate_search_prunes_most_pairs(spark, barely_linked_dir):
    candidates_df, unhashed_df = candidate_pairs(
        Histories.of(read_histories(spark, barely_linked_dir), 60), threshold=0.8
    )
    assert candidates_df.count() < 0.02 * 200 * 199 / 2 and unhashed_df.count() < 20


def test_correlation_is_nan_for_series_constant_on_overlapping_days():
    noise = np.random.default_rng(0).normal(size=70)
    series = np.array(
        [np.append(np.full(70, 0.1), 9.0), np.append(0.1 + 1e-9 * noise, 9.0)]
    )
    n_days, corr = cross_correlations(series, np.append(noise, np.nan)[None])
    assert n_days.ravel().tolist() == [70, 70] and corr.ravel() == pytest.approx(
        [np.nan, 1], abs=1e-9, nan_ok=True
    )


def test_factor_count_does_not_exceed_matrix_rank(spark, tmp_path):
    closes = (100 + np.random.default_rng(0).normal(size=70).cumsum()).tolist()
    data_dir = write_tables(
        tmp_path,
        stock_prices=make_price_rows("A", closes) + make_price_rows("B", closes),
    )
    actual = to_pandas(correlations.return_factors(spark, data_dir))
    assert actual[["factor", "loading", "variance_share"]].to_numpy() == pytest.approx(
        np.array([[1, 0.5**0.5, 1]] * 2)
    )


@pytest.mark.parametrize("wanted", [[0, -1], [-1, -2, -3]])
def test_block_eigensolver_matches_numpy(wanted):
    matrix = np.cov(np.random.default_rng(0).normal(size=(300, 900)))
    eigenvalues, eigenvectors = compute_eigenpairs(
        lambda block: matrix @ block, 300, wanted, width=12
    )
    assert eigenvalues == pytest.approx(np.linalg.eigvalsh(matrix)[wanted], abs=1e-12)
    assert matrix @ eigenvectors == pytest.approx(eigenvectors * eigenvalues, abs=1e-8)
