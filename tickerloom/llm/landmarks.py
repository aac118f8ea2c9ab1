"""Select landmark words for the string kernel approximation from a sample of labelled texts.

Randomly chosen landmarks would rarely resemble an insult. Most landmarks are therefore keywords associated with
toxic texts. The rest are similar words from clean texts, which help the classifier separate the two classes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm import frames
from tickerloom.llm.sentences import MAX_WORD_LENGTH, SpanFinder, split_sentences
from tickerloom.llm.string_kernel import LandmarkIndex
from tickerloom.llm.words import get_list_offsets, owners, run_sums, sorted_distinct
from tickerloom.operators.arrow import Columns
from tickerloom.runtime import materialize

_WORD_LENGTHS = (2, MAX_WORD_LENGTH)
_STEM_LENGTHS = (4, 5, 6, 7)
# Added to every word's clean document count so that a rare word cannot appear purely toxic.
_CLEAN_PSEUDOCOUNT = 2
# Minimum keyword purity, as a fraction of the highest purity among the candidates.
_MIN_RELATIVE_PURITY = 0.5
_CANDIDATES_PER_KEYWORD = 4
_COVERED_TEXT_DISCOUNT = 0.7


def count_document_frequencies(sample: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts containing each ``word`` in a sample (``example``, ``label``, ``text``)."""
    is_toxic = F.col("label") == 1
    counts = (
        _explode_distinct_words(sample)
        .groupBy("word")
        .agg(F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("clean"))
    )
    return materialize(counts)


def select_toxic_keywords(
    sample: DataFrame, counts: DataFrame, clean_weight: float, max_keywords: int
) -> pa.Table:
    """Select up to ``max_keywords`` rows of ``counts``, weighting clean texts by ``clean_weight`` relative to toxic ones.

    A word's purity is its toxic fraction, or that of all words sharing one of its prefixes if that is higher.
    Keywords are selected greedily, and each selection down-weights the toxic texts that contain it. This keeps
    words from heavily duplicated texts from displacing the insults found in rarer texts.
    """

    def purity(toxic_count: Column, clean_count: Column) -> Column:
        return (
            toxic_count
            / (toxic_count + clean_weight * (clean_count + _CLEAN_PSEUDOCOUNT))
        ).alias("purity")

    stems = F.array_distinct(
        F.array([F.substring("word", 1, length) for length in _STEM_LENGTHS])
    )
    stemmed = counts.withColumn("stem", F.explode(stems))
    stem_purities = (
        stemmed.groupBy("stem")
        .agg(purity(F.sum("toxic"), F.sum("clean")))
        .filter(F.col("purity") > 0)
    )
    scored = (
        stemmed.filter(F.col("toxic") > 0)
        .join(stem_purities, "stem")
        .groupBy(counts.columns)
    )
    scored = scored.agg(
        F.greatest(F.max("purity"), purity(F.col("toxic"), F.col("clean"))).alias(
            "purity"
        )
    )
    top_words = scored.orderBy(
        F.desc(F.col("purity") ** 4 * F.col("toxic")), "word"
    ).limit(_CANDIDATES_PER_KEYWORD * max_keywords)
    examples_by_word = (
        _explode_distinct_words(sample.filter(F.col("label") == 1))
        .join(F.broadcast(top_words), "word")
        .groupBy(top_words.columns)
    )
    candidates = (
        examples_by_word.agg(F.collect_list("example").alias("examples"))
        .toArrow()
        .sort_by("word")
    )

    example_lists = candidates["examples"].combine_chunks()
    purities = candidates["purity"].to_numpy()
    examples, example_indices = np.unique(
        example_lists.flatten().to_numpy(), return_inverse=True
    )
    word_scores = np.where(
        purities >= _MIN_RELATIVE_PURITY * purities.max(initial=0), purities**4, 0
    )
    example_weights = np.ones(len(examples))
    offsets = get_list_offsets(example_lists)
    selected = []
    while len(selected) < max_keywords and word_scores.any():
        best = int(
            (word_scores * run_sums(example_weights[example_indices], offsets))
            .astype(np.float32)
            .argmax()
        )
        example_weights[
            example_indices[offsets[best] : offsets[best + 1]]
        ] *= _COVERED_TEXT_DISCOUNT
        word_scores[best] = 0
        selected.append(best)
    return candidates.select(counts.columns).take(np.array(selected, int))


def find_similar_clean_words(
    counts: DataFrame, landmarks: LandmarkIndex, max_words: int
) -> list[str]:
    """Return up to ``max_words`` new words that are frequent in clean texts and similar to one of the ``landmarks``."""

    def compute_similarity(words: pa.Array) -> Columns:
        return {"closeness": landmarks.closest(words.to_pylist())}

    clean_words = counts.filter(
        (F.col("clean") > 0) & ~F.col("word").isin(landmarks.words)
    )
    similar_words = frames.with_arrow_columns(
        clean_words, compute_similarity, [F.col("word")], "closeness double"
    ).filter(F.col("closeness") > 0)
    ranked = similar_words.orderBy(
        F.desc(F.col("clean") * F.col("closeness") ** 3), "word"
    )
    return [row.word for row in ranked.limit(max_words).collect()]


def find_clean_fragments(counts: DataFrame, finder: SpanFinder) -> list[str]:
    """Return the words in the sample's clean texts that could also be fragments of one of the finder's keywords."""
    clean_words = counts.filter(F.col("clean") > 0)
    flagged = frames.with_arrow_columns(
        clean_words,
        lambda words: {"fits": finder.fits(words)},
        [F.col("word")],
        "fits boolean",
    )
    return sorted(row.word for row in flagged.filter("fits").collect())


def _explode_distinct_words(sample: DataFrame) -> DataFrame:
    """Return one row per distinct (example, word) pair."""

    def extract_distinct_words(
        examples: pa.Array, labels: pa.Array, texts: pa.Array
    ) -> Columns:
        words, offsets = split_sentences(texts)
        text_indices, codes = np.divmod(
            sorted_distinct(owners(words.bounds[offsets]) << 32 | words.codes), 2**32
        )
        return {
            "word": words.distinct.take(codes),
            "example": examples.take(text_indices),
            "label": labels.take(text_indices),
        }

    occurrences = frames.map_arrow_batches(
        sample, extract_distinct_words, "word string, example long, label int"
    )
    return occurrences.filter(F.length("word").between(*_WORD_LENGTHS))
