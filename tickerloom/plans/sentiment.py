"""Jobs that run sentiment analysis on news headlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.columns import BAR_KEY
from tickerloom.operators import chat, classifier, headlines, replies
from tickerloom.operators.bars import get_bar_keys
from tickerloom.operators.chat import ChatModel
from tickerloom.plans.asking import append_replies, resolve_chat_model, summarize
from tickerloom.plans.inputs import read_headlines, read_verdicts
from tickerloom.runtime import materialize
from tickerloom.sources.folders import Output, read_input


def headline_digest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate headlines into one sentiment analysis request per symbol and day."""
    return headlines.build_daily_digests(read_input(spark, input_dir, "headlines"))


def headline_sentiment(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each symbol's daily headlines with the lexicon. Writes ``headline_sentiment``."""
    return Output(spark, output_dir).publish(
        "headline_sentiment", _compute_lexicon_scores(spark, input_dir)
    )


def hosted_sentiment_summaries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    chat_model: ChatModel | None = None,
) -> DataFrame:
    """Summarize each headline digest with a chat model and write the results to ``sentiment_summaries``.

    Uses ``chat_model``, or the ``module:function`` configured in ``spark.tickerloom.chat.model``. Summaries are
    also appended idempotently to ``sentiment_replies``, which the decision jobs read. Without a model, the job
    is a dry run: a stub model sums the lexicon scores, and no replies are appended. Every call is recorded in
    ``chat_calls``, so a rerun sends only new or previously failed requests.
    """
    output = Output(spark, output_dir)
    model = resolve_chat_model(spark, input_dir, chat_model)
    summaries = output.publish(
        "sentiment_summaries",
        summarize(read_headlines(spark, input_dir), model, output),
    )
    if not isinstance(model, chat.DryRunModel):
        append_replies(summaries, output)
    return summaries.select(
        *BAR_KEY, "n_headlines", "model", "summary", "increase_weights", "error"
    )


def sentiment_gate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the summary from each raw chat reply and flag whether it signals a weight increase."""
    parsed_replies = replies.parse_replies(
        read_input(spark, input_dir, "sentiment_replies")
    )
    return parsed_replies.select(
        "reply_id", *BAR_KEY, "usable", "summary", "increase_weights"
    )


def pending_sentiment_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find digests that were never submitted, or whose replies failed or are stale due to late-arriving headlines."""
    headline_metadata = materialize(read_headlines(spark, input_dir).drop("text"))
    return replies.find_unanswered_days(
        headline_metadata, read_input(spark, input_dir, "sentiment_replies")
    )


def gate_agreement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the monthly agreement rate between lexicon and chat model decisions."""
    return replies.compute_monthly_agreement(
        _compute_lexicon_scores(spark, input_dir), read_verdicts(spark, input_dir)
    )


def sentiment_as_of_bars(spark: SparkSession, input_dir: str) -> DataFrame:
    """As-of join each daily bar to the latest sentiment available by the end of that day."""
    bar_keys = get_bar_keys(read_input(spark, input_dir, "stock_prices"))
    return replies.join_verdicts_as_of(bar_keys, read_verdicts(spark, input_dir))


def sentiment_classifier(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a headline text classifier using the chat model's verdicts as labels, and score all news.

    Writes the model ``sentiment_classifier`` and the table ``classified_news``.
    """
    output = Output(spark, output_dir)
    daily_features = classifier.hash_daily_words(read_headlines(spark, input_dir))
    daily_features = classifier.with_labels(
        daily_features, read_verdicts(spark, input_dir)
    )
    model = classifier.fit_classifier(daily_features.filter(F.col("subset") == "train"))
    output.save_model("sentiment_classifier", model)
    predictions = classifier.classify(model, daily_features).select(
        *BAR_KEY, "subset", "label", "probability", "predicted"
    )
    return output.publish("classified_news", predictions)


def _compute_lexicon_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    return headlines.lexicon_scores(
        read_headlines(spark, input_dir), read_input(spark, input_dir, "lexicon")
    )
