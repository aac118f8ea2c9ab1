"""Generate one sentiment summary per symbol and day with a caller-supplied chat model.

A day with too much news for one request is split into parts, whose summaries the model combines in a tree
reduction. Every headline contributes to the final summary, and request size stays bounded as news volume grows.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.columns import BAR_KEY
from tickerloom.operators.arrow import Columns, map_slices
from tickerloom.operators.headlines import build_digests
from tickerloom.operators.skew import skew_join
from tickerloom.runtime import materialize

# Takes chat messages, each with a role and content, and returns the response text. It runs on the executors.
ChatModel = Callable[[list[dict[str, str]]], str]

# The system prompt for every request, and the prefix for requests that combine partial summaries.
SYSTEM_PROMPT = "You are a financial analyst."
COMBINE_PROMPT_PREFIX = "Each of these summaries covers a part of one day's news. Give one market sentiment summary of all:"

_HEADLINES_PER_REQUEST = 500
_BYTES_PER_REQUEST = 100_000
_ANSWERS_PER_REQUEST = 16


class DryRunModel:
    """An offline stub that sums lexicon scores, for running the jobs without a hosted model."""

    __name__ = "dry_run_model"

    def __init__(self, scores: Mapping[str, int]):
        self.scores = scores

    def __call__(self, messages: list[dict[str, str]]) -> str:
        first_line, _, body = messages[-1]["content"].partition("\n")
        if first_line == COMBINE_PROMPT_PREFIX:
            score = sum(map(int, re.findall(r"-?\d+", body)))
        else:
            words = (
                "".join(chars)
                for is_word, chars in groupby(body.lower(), str.isalpha)
                if is_word
            )
            score = sum(self.scores.get(word, 0) for word in words)
        return f"Dry run: the tone is {'positive' if score > 0 else 'negative' if score else 'neutral'}, score {score}."


def summarize_days(
    headlines: DataFrame,
    model_name: str,
    get_responses: Callable[[DataFrame], DataFrame],
    headlines_per_request: int = _HEADLINES_PER_REQUEST,
) -> DataFrame:
    """Return ``n_headlines`` and the ``call_model`` output of the final call for each symbol and day.

    ``get_responses`` takes rows of ``call`` and ``request``, and returns ``call_model`` rows for at least those calls.
    ``call`` is a hash of the model name, the symbol and day, and all request inputs. If any call for a day
    fails, that day has an ``error`` and no ``summary``.
    """

    def build_call_id(*inputs: Column | str) -> Column:
        return F.sha2(
            F.to_json(F.struct(F.lit(model_name), *BAR_KEY, "part", *inputs)), 256
        )

    part_key = [*BAR_KEY, "part", "n_parts"]
    requests = build_digests(
        _split_into_parts(headlines, headlines_per_request), part_key
    )
    requests = requests.withColumns(
        {"call": build_call_id("request"), "earlier_error": F.lit(None).cast("string")}
    )
    completed = []
    while True:
        requests = materialize(requests)
        responses = get_responses(
            requests.filter(F.isnull("earlier_error")).select("call", "request")
        )
        results = requests.drop("request").join(responses, "call", "left")
        results = materialize(
            results.withColumn("error", F.coalesce("earlier_error", "error"))
        )
        completed.append(
            results.filter(F.col("n_parts") == 1).drop(
                "part", "n_parts", "earlier_error"
            )
        )
        pending = results.filter(F.col("n_parts") > 1)
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, completed)

        parts = F.array_sort(F.collect_list(F.struct("call", "summary")))
        next_n_parts = F.ceil(F.col("n_parts") / _ANSWERS_PER_REQUEST)
        grouped = pending.withColumns(
            {"part": F.col("part") % next_n_parts, "n_parts": next_n_parts}
        ).groupBy(part_key)
        combined = grouped.agg(
            F.sum("n_headlines").alias("n_headlines"),
            F.min("error").alias("earlier_error"),
            parts.alias("parts"),
        )
        request = F.concat_ws("\n", F.lit(COMBINE_PROMPT_PREFIX), "parts.summary")
        requests = combined.withColumns(
            {"request": request, "call": build_call_id("parts")}
        ).drop("parts")


def to_reply_rows(summaries: DataFrame) -> DataFrame:
    """Convert per-symbol summaries to ``sentiment_replies`` rows. The conversion is deterministic."""
    choice = F.struct(F.struct(F.col("summary").alias("content")).alias("message"))
    return summaries.dropna(subset=["symbol", "summary"]).select(
        F.shiftrightunsigned(F.xxhash64("call"), 1).alias("reply_id"),
        *BAR_KEY,
        F.col("answered_at").alias("replied_at"),
        F.to_json(F.struct("model", F.array(choice).alias("choices"))).alias("body"),
    )


def call_model(
    requests: DataFrame,
    model: ChatModel,
    max_attempts: int = 3,
    backoff_seconds: float = 1.0,
    threads_per_task: int = 4,
) -> DataFrame:
    """Return each ``call`` with its stripped ``summary`` or last attempt's ``error``, and ``answered_at``.

    Retries use exponential backoff starting at ``backoff_seconds``. A failure never stops the other requests.
    """

    def call_with_retries(request: str) -> tuple[str | None, str | None]:
        messages = [
            {"role": "system", "content": SYSTEM_PROMPT},
            {"role": "user", "content": request},
        ]
        for attempt in range(1, max_attempts + 1):
            try:
                return model(messages).strip(), None
            except Exception as error:
                if attempt == max_attempts:
                    return None, f"{type(error).__name__}: {error}"
                time.sleep(backoff_seconds * 2 ** (attempt - 1))
        raise ValueError("At least one attempt is needed")

    def process_batch(batch: pa.Table) -> Columns:
        with ThreadPoolExecutor(threads_per_task) as pool:
            summaries, errors = zip(
                *pool.map(call_with_retries, batch["request"].to_pylist())
            )
        return {
            "call": batch["call"],
            "summary": pa.array(summaries),
            "error": pa.array(errors),
        }

    responses = map_slices(
        requests, process_batch, "call string, summary string, error string"
    )
    return responses.withColumn("answered_at", F.localtimestamp())


def _split_into_parts(headlines: DataFrame, headlines_per_request: int) -> DataFrame:
    """Hash each day's headlines into ``n_parts`` buckets, indexed by ``part``, that roughly meet the request limits."""
    # A struct join key is null-safe, so market-wide news (null symbol) still matches.
    keyed = headlines.withColumn("day", F.struct(*BAR_KEY))
    count = F.count("*")
    required_parts = F.ceil(
        F.greatest(
            count / headlines_per_request,
            F.sum(F.octet_length("text")) / _BYTES_PER_REQUEST,
        )
    )
    multipart_days = (
        keyed.groupBy("day")
        .agg(F.least(required_parts, count).alias("n_parts"))
        .filter(F.col("n_parts") > 1)
    )
    joined = skew_join(keyed, multipart_days, ["day"], "left").fillna(1, "n_parts")
    return joined.withColumn(
        "part", F.pmod(F.xxhash64("headline_id"), F.col("n_parts"))
    )
