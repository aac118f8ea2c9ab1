"""Chat model calls with persisted responses, so that reruns and restarts avoid redundant requests."""

from __future__ import annotations

from pkgutil import resolve_name
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.text import is_positive_summary
from tickerloom.operators import chat
from tickerloom.operators.arrow import repartition_by_keys
from tickerloom.operators.chat import ChatModel
from tickerloom.operators.skew import MAX_BROADCAST_ROWS, split_into_batches
from tickerloom.runtime import materialize
from tickerloom.sources.folders import Output, read_input

CHAT_MODEL_SETTING = "spark.tickerloom.chat.model"

# Commit responses in batches of about this many requests per task to limit the calls lost if the job is interrupted.
_REQUESTS_PER_TASK_PER_BATCH = 2_000


def resolve_chat_model(
    spark: SparkSession, input_dir: str, chat_model: ChatModel | None
) -> ChatModel:
    """Return ``chat_model``, falling back to the configured model, then to a dry-run model using the input lexicon."""
    configured_name = spark.conf.get(CHAT_MODEL_SETTING, None)
    if chat_model or configured_name:
        return chat_model or resolve_name(configured_name)
    lexicon_rows = read_input(spark, input_dir, "lexicon").take(MAX_BROADCAST_ROWS + 1)
    if len(lexicon_rows) > MAX_BROADCAST_ROWS:
        raise ValueError(
            f"A dry run takes a word list of at most {MAX_BROADCAST_ROWS} words"
        )
    return chat.DryRunModel(dict(lexicon_rows))


def summarize(headlines: DataFrame, model: ChatModel, output: Output) -> DataFrame:
    """Run ``summarize_days`` and add ``model`` and ``increase_weights`` columns. Caches calls in ``chat_calls``."""
    calls_table = output.table("chat_calls", ["call"])
    model_name = getattr(model, "__name__", type(model).__name__)

    def fetch_responses(requests: DataFrame) -> DataFrame:
        if calls_table.exists():
            requests = requests.join(
                calls_table.read().filter(F.isnull("error")), "call", "left_anti"
            )
        for batch in split_into_batches(
            requests, ["call"], _REQUESTS_PER_TASK_PER_BATCH
        ):
            calls_table.upsert(
                materialize(
                    chat.call_model(repartition_by_keys(batch, ["call"]), model)
                ),
                uuid4().hex,
            )
        return calls_table.read()

    summaries = chat.summarize_days(materialize(headlines), model_name, fetch_responses)
    return summaries.withColumns(
        {
            "model": F.lit(model_name),
            "increase_weights": is_positive_summary(F.col("summary")),
        }
    )


def append_replies(summaries: DataFrame, output: Output) -> None:
    """Append the stored summaries to ``sentiment_replies``, skipping reply IDs that already exist."""
    table = output.table("sentiment_replies")
    replies = chat.to_reply_rows(summaries)
    table.append(
        (
            replies.join(table.read(), "reply_id", "left_anti")
            if table.exists()
            else replies
        ),
        uuid4().hex,
    )
