"""End-to-end job tests on small inputs with hand-calculated results. The chat replies are synthetic."""

from datetime import date

import pytest

from tests.helpers import make_price_rows, write_tables
from tests.odd_market import NOON, make_chat_reply
from tickerloom.plans import allocation, portfolios, scoring, sentiment

PAST_DATE = date(2020, 1, 1)


def make_leaf(value):
    return {"value": value}


def make_linear_prices(symbol, n_bars):
    return make_price_rows(symbol, [100.0 + bar for bar in range(1, n_bars + 1)])


@pytest.fixture(scope="module")
def two_assets(tmp_path_factory):
    """Write inputs for two equally weighted, rising assets. Only the first has positive sentiment."""
    return write_tables(
        tmp_path_factory.mktemp("two_assets"),
        holdings=[(1, "A", 0.5), (1, "B", 0.5)],
        return_estimates=[("A", 0.01), ("B", 0.02)],
        covariance_estimates=[
            (1, "A", "A", 0.1),
            (1, "A", "B", 0.05),
            (1, "B", "A", 0.05),
            (1, "B", "B", 0.2),
        ],
        stock_prices=make_linear_prices("A", 70)
        + make_price_rows("B", [2.0**bar for bar in range(70)]),
        saved_trees=[
            ("A", 0, PAST_DATE, [make_leaf(500.0)]),
            ("B", 0, PAST_DATE, [make_leaf(1e30)]),
        ],
        sentiment_replies=[
            (1, "A", PAST_DATE, NOON.replace(year=2020), make_chat_reply("positive"))
        ],
    )


def test_concentration_and_sharpe_ratio(spark, two_assets):
    assert portfolios.portfolio_hhi(spark, two_assets).first().hhi == 0.5
    metrics = portfolios.portfolio_sharpe(spark, two_assets).first()
    assert metrics[-3:] == pytest.approx((0.015, 0.1, 0.015811), abs=1e-6)


def test_regression_metrics(spark, tmp_path):
    # Closes run from 169 to 172, and their 20-bar SMAs are 9.5 lower. The tree is off by 2 on the last day only.
    nodes = []
    for close in (169.0, 170.0, 171.0):
        split = dict(
            feature="sma_20",
            threshold=close - 9,
            left_child=len(nodes) + 1,
            right_child=len(nodes) + 2,
        )
        nodes += [split, make_leaf(close)]
    input_dir = write_tables(
        tmp_path,
        stock_prices=make_linear_prices("A", 72),
        saved_trees=[("A", 0, PAST_DATE, [*nodes, make_leaf(174.0)])],
    )
    assert scoring.regression_metrics(spark, input_dir).first()[1:] == pytest.approx(
        (4, 1, 0.5, 0.2)
    )


def test_hhi_cap_constrains_optimal_weights(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        holdings=[(1, symbol, 0.25) for symbol in "ABCD"],
        return_estimates=[("A", 0.5), *((symbol, 0.02) for symbol in "BCD")],
        covariance_estimates=[
            (1, a, b, 0.04 * (a == b)) for a in "ABCD" for b in "ABCD"
        ],
    )
    actual_rows = sorted(allocation.hhi_capped_weights(spark, input_dir).collect())
    max_weight = (1 + 3**0.5) / 4
    assert [row.optimal_weight for row in actual_rows] == pytest.approx(
        [max_weight] + 3 * [(1 - max_weight) / 3]
    )
    assert actual_rows[0].hhi == pytest.approx(0.5)


def test_sentiment_gate_flags_usable_and_positive_replies(spark, tmp_path):
    choice = '{"message":{"content":"positive"}}'
    cases = {
        make_chat_reply("positive"): (True, True),
        make_chat_reply("not positive"): (True, True),
        make_chat_reply("Positive"): (True, False),
        make_chat_reply(None): (False, False),
        f'{{"id":1,"id":1,"choices":[{choice}]}}': (True, True),
        f'{{"choices":[{choice},{{"index":1,"index":2}}]}}': (True, True),
        f'{{"choices":[{choice},7,{{"message":[]}}],"seal":{{}}}}': (True, True),
        f'{{"choices":[{choice}]': (False, False),
        f'{{"choices":[{choice}]}} and more': (False, False),
        f'{{"choices":[{choice}]}},{{}}': (False, False),
        f'{{"choices":[{choice}],"usage":NaN}}': (False, False),
        f'{{"choices":{choice}}}': (False, False),
        '{"choices":["' + choice.replace('"', '\\"') + '"]}': (False, False),
    }
    input_dir = write_tables(
        tmp_path,
        sentiment_replies=[
            (i, "A", PAST_DATE, NOON, body) for i, body in enumerate(cases)
        ],
    )
    actual_rows = sorted(sentiment.sentiment_gate(spark, input_dir).collect())
    assert [(row.usable, row.increase_weights) for row in actual_rows] == list(
        cases.values()
    )
