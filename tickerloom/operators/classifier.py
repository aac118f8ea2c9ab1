"""A classifier that predicts the chat model's verdict from the words in a day's headlines."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.columns import BAR_KEY
from tickerloom.functions.text import words
from tickerloom.operators.ordering import with_ranks
from tickerloom.operators.replies import get_latest_verdicts
from tickerloom.runtime import materialize

_N_HASH_BUCKETS = 2**15


def hash_daily_words(headlines: DataFrame) -> DataFrame:
    """Collect the set of hashed ``words`` per symbol and day. The bucket count bounds its size at any news volume."""
    # Uppercasing first also case-folds letters without a single-character uppercase form, such as the sharp s.
    word = F.explode_outer(words(F.upper("text"))).alias("word")
    tokens = headlines.filter(F.isnotnull("symbol")).select(*BAR_KEY, word)
    bucket = F.when(F.isnotnull("word"), F.pmod(F.xxhash64("word"), _N_HASH_BUCKETS))
    return tokens.groupBy(BAR_KEY).agg(F.collect_set(bucket).alias("words"))


def with_labels(daily_words: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add each day's latest verdict as ``label``, and its ``subset``. The last 20% by date and symbol is the test set."""
    labels = get_latest_verdicts(verdicts, BAR_KEY).select(
        *BAR_KEY, F.col("increase_weights").alias("label")
    )
    examples = materialize(daily_words.join(labels, BAR_KEY, "left"))
    day = F.unix_date("date")
    labelled = examples.filter(F.isnotnull("label"))

    # Find the train/test cutoff from daily counts (bounded by the calendar), then rank only that day's symbols.
    daily_counts = sorted(labelled.groupBy(day).count().collect())
    n_train = sum(count for _, count in daily_counts) * 4 // 5
    is_test = F.lit(False)
    for cutoff_day, count in daily_counts:
        if count > n_train:
            ranked = with_ranks(
                labelled.filter(day == cutoff_day).select(BAR_KEY), ["date"], ["symbol"]
            )
            cutoff_symbol = (
                ranked.filter(F.col("symbol_rank") == n_train + 1).first().symbol
            )
            is_test = (day > cutoff_day) | (
                (day == cutoff_day) & (F.col("symbol") >= cutoff_symbol)
            )
            break
        n_train -= count
    return examples.withColumn(
        "subset",
        F.when(F.isnull("label"), "unlabelled")
        .when(is_test, "test")
        .otherwise("train"),
    )


def fit_classifier(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on ``words``. One empty example per class keeps the fit well-defined on any input."""
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.array().cast("array<bigint>").alias("words"), F.col("id").alias("target")
    )
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="present",
            numFeatures=_N_HASH_BUCKETS,
            binary=True,
        ),
        Normalizer(inputCol="present", outputCol="features"),
        LogisticRegression(
            labelCol="target",
            probabilityCol="chances",
            regParam=3e-4,
            standardization=False,
            maxIter=20,
            tol=1e-4,
        ),
    ]
    training = examples.select(
        "words", F.col("label").cast("bigint").alias("target")
    ).unionByName(prior)
    return Pipeline(stages=stages).fit(training)


def classify(model: PipelineModel, daily_words: DataFrame) -> DataFrame:
    """Add the ``probability`` that the chat model would advise increasing weights, and the ``predicted`` verdict."""
    scored = model.transform(daily_words).select(
        *daily_words.columns, vector_to_array(F.col("chances"))[1].alias("probability")
    )
    return scored.withColumn("predicted", F.col("probability") >= 0.5)
