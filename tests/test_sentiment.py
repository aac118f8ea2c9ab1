"""Sentiment tests. All chat models and responses are fakes."""

from uuid import uuid4

import pytest

from tests.helpers import to_pandas, read_table, write_tables
from tests.odd_market import NOON
from tickerloom.operators import chat
from tickerloom.plans.inputs import read_headlines


def make_echo_model(tag, fail_on=None):
    def echo_model(messages):
        system, user = messages
        if fail_on and fail_on in user["content"]:
            raise TimeoutError("no answer")
        return f"\n {tag}|{system['role']}|{user['content']}| "

    return echo_model


def make_fraud_keyword_model(log_dir, fail_on=None):
    """Build a fake model that replies positive unless fraud is mentioned and logs each request to its own file."""
    log_dir.mkdir(exist_ok=True)

    def fraud_keyword_model(messages):
        request = messages[-1]["content"]
        if fail_on and fail_on in request:
            raise TimeoutError("no answer")
        (log_dir / uuid4().hex).write_text(request)
        return "negative, because of fraud" if "fraud" in request else "positive"

    return fraud_keyword_model


def collect_increase_flags(decisions_df):
    return {
        row.symbol: row.increase_weights
        for row in decisions_df.collect()
        if row.symbol in ("AAA", "TWIN")
    }


@pytest.mark.parametrize(
    ("padding", "per_request", "n_levels"), [(20_000, 500, 2), (0, 1, 3)]
)
def test_high_volume_day_is_fully_summarized_within_request_size_limit(
    spark, tmp_path, padding, per_request, n_levels
):
    headline_rows = [
        (i, None, NOON.date(), NOON, f"good {i}" + "!" * padding) for i in range(40)
    ]
    max_request_sizes = []

    def send_requests(requests_df):
        max_request_sizes.append(to_pandas(requests_df)["request"].str.len().max())
        return chat.call_model(requests_df, chat.DryRunModel({"good": 1}))

    headlines_df = read_headlines(
        spark, write_tables(tmp_path, headlines=headline_rows)
    )
    (row,) = chat.summarize_days(
        headlines_df, "any", send_requests, per_request
    ).collect()
    assert row.summary.endswith("score 40.") and row.n_headlines == 40
    assert len(max_request_sizes) == n_levels and max(max_request_sizes) < 250_000
