"""Rule-based filters for documents that are too short, repetitive, or outliers within their language.

Outliers are detected with the Jensen-Shannon distance (0 to 1) between a document's histogram and its language's
reference distribution. One distance covers character classes, and another covers the language's most common words
plus a bin for all other words. If the language is unknown or has too little data, the character histogram is
compared with the corpus-wide distribution instead.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.columns import temp_column_name
from tickerloom.llm import frames
from tickerloom.llm.words import (
    EncodedWords,
    get_list_offsets,
    mix_hash,
    owners,
    concat_ranges,
    run_starts,
    run_sums,
    split_words,
)
from tickerloom.operators.arrow import Columns
from tickerloom.operators.skew import skew_join
from tickerloom.runtime import materialize

SYMBOLS = "#*$%&|<>"
# Character classes: explicit character sets first, then Unicode categories for all remaining characters.
_EXPLICIT_CLASSES = (SYMBOLS, " ", "\n", ".,;:", "!?")
_CATEGORY_CLASSES = ("Ll", "Lu", "L", "M", "N", "P", "S", "Z", "C")
_N_CLASSES = len(_EXPLICIT_CLASSES) + len(_CATEGORY_CLASSES)
# Scripts differ in case, marks, spacing and punctuation, so these classes are merged when comparing across languages.
_SCRIPT_NEUTRAL_CLASS_MAP = {"L": "Ll", "M": "Ll", " ": "Ll", "P": ".,;:"}
_MAX_BROADCAST_LANGUAGES = 20_000
_REPEAT_WINDOW = 5
_MAX_COMMON_WORD_LENGTH = 64
_RESULT_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, char_distance double, word_distance double"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document must meet to pass the quality rules.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` in repeated windows.
    A histogram is checked only if it has at least ``min_judged_chars`` characters or ``min_judged_words`` words.
    Its distance limit is relaxed by ``noise_allowance`` times the divergence expected from sampling noise at that
    length. Every language with at least ``min_reference_words`` words gets its own reference distribution.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_judged_chars: int = 200
    min_judged_words: int = 50
    max_char_distance: float = 0.25
    max_word_distance: float = 0.3
    noise_allowance: float = 1.0
    n_common_words: int = 32
    min_reference_words: int = 2_000


class LanguageReference(NamedTuple):
    """A language's character class and common word distributions. The last word bin covers all other words."""

    char_shares: np.ndarray
    common_words: list[str]
    word_shares: np.ndarray


@dataclass(frozen=True)
class CorpusReferences:
    """A table of JSON counts (``packed``) per ``lang``, and the corpus character distribution if any text passed."""

    table: DataFrame
    corpus_char_shares: np.ndarray | None

    def __getitem__(self, lang: str) -> LanguageReference:
        row = self.table.filter(F.col("lang") == lang).first()
        if row is None:
            raise KeyError(lang)
        return _unpack_reference(row.packed)


def fit_references(
    documents: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> CorpusReferences:
    """Fit per-language and corpus-wide references from exact counts over all texts that pass the base rules.

    Character frequencies are averaged as square roots, so classes that appear only in junk text stay near zero.
    """
    class_table = _build_char_class_table()

    def count_batch(texts: pa.Array, langs: pa.Array) -> Columns:
        words = split_words(texts)
        langs = langs.dictionary_encode(null_encoding="encode")
        passed = ~_fails_base_rules(
            words.counts(), _count_repeated_words(words), thresholds
        )
        normalized = _normalize_words(words)
        text_ids = words.owners()
        lang_ids = langs.indices.to_numpy().astype(np.int64)
        pairs, word_counts = np.unique(
            (lang_ids[text_ids] << 32 | normalized.codes)[passed[text_ids]],
            return_counts=True,
        )
        char_counts = _char_histograms(texts, class_table)[passed]
        class_counts = np.zeros((len(langs.dictionary), _N_CLASSES), int)
        np.add.at(
            class_counts,
            lang_ids[passed],
            np.sqrt(char_counts * char_counts.sum(axis=1, keepdims=True)).astype(int),
        )
        # Each output row holds the count for either a word or a character class.
        class_lang_ids, class_ids = np.divmod(np.arange(class_counts.size), _N_CLASSES)
        return {
            "lang": langs.dictionary.take(np.append(pairs >> 32, class_lang_ids)),
            "word": pa.concat_arrays(
                [
                    normalized.distinct.take(pairs % 2**32),
                    pa.nulls(class_counts.size, texts.type),
                ]
            ),
            "char_class": np.append(np.full(len(pairs), np.nan), class_ids),
            "count": np.append(word_counts, class_counts),
        }

    texts = documents.select(frames.sanitized_text(), F.col("lang").cast("string"))
    partial_counts = frames.map_arrow_batches(
        texts, count_batch, "lang string, word string, char_class int, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "word", "char_class").agg(
            F.sum("count").alias("count")
        )
    )
    word_totals = counts.filter(F.col("word").isNotNull())
    lang_sizes = (
        word_totals.groupBy("lang")
        .agg(F.sum("count").alias("n"))
        .filter(F.col("n") >= thresholds.min_reference_words)
    )

    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    ranked = word_totals.filter(F.length("word") <= _MAX_COMMON_WORD_LENGTH).withColumn(
        "place", rank
    )
    top_words = ranked.filter(F.col("place") <= thresholds.n_common_words).groupBy(
        "lang"
    )
    top_words = top_words.agg(
        F.sort_array(F.collect_list(F.struct("place", "word", "count"))).alias("common")
    )
    char_totals = counts.filter(F.col("word").isNull())
    chars_by_lang = char_totals.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("char_class", "count"))).alias("chars")
    )
    fields = {
        "n": "n",
        "chars": "chars.count",
        "words": "common.word",
        "counts": "common.count",
    }
    packed = F.to_json(
        F.struct(*(F.col(column).alias(name) for name, column in fields.items()))
    )
    reference_df = (
        lang_sizes.join(chars_by_lang, "lang")
        .join(top_words, "lang", "left")
        .select("lang", packed.alias("packed"))
    )

    corpus_totals = [
        total
        for _, total in sorted(char_totals.groupBy("char_class").sum("count").collect())
    ]
    return CorpusReferences(
        materialize(reference_df),
        _char_shares(corpus_totals) if any(corpus_totals) else None,
    )


def with_rule_verdicts(
    documents: DataFrame,
    references: CorpusReferences,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics over each full text and the ``kept`` flag, replacing columns of the same names.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters in ``SYMBOLS``, ``n_dup_lines``
    the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words in 5-word windows that
    occur more than once. A null or empty text has no words, so it is ``base_failed``. A distance is null and
    ignored if the text is too short. If ``lang`` is null or has no reference, the character distribution is
    compared with the corpus and the word distance is null. Thresholds are inclusive. Rows are evaluated
    independently, and are shuffled only if the reference table is too large to broadcast.
    """
    class_table = _build_char_class_table()
    corpus_probs = references.corpus_char_shares

    def evaluate_batch(texts: pa.Array, packed: pa.Array) -> Columns:
        words = split_words(texts)
        char_counts = _char_histograms(texts, class_table)
        n_words = words.counts()
        n_repeats = _count_repeated_words(words)
        base_failed = _fails_base_rules(n_words, n_repeats, thresholds)
        normalized = _normalize_words(words)
        n_chars = char_counts.sum(axis=1)
        passed = ~base_failed
        char_distance, word_distance = np.full((2, len(texts)), np.nan)

        def apply_distance_rule(
            histograms: np.ndarray,
            reference_probs: np.ndarray,
            rows: np.ndarray,
            max_distance: float,
        ) -> np.ndarray:
            distances = jensen_shannon_distance(histograms, reference_probs)
            sampling_noise = (len(reference_probs) - 1) / (
                8 * np.log(2) * histograms.sum(axis=1)
            )
            passed[rows] &= (
                distances**2
                <= max_distance**2 + thresholds.noise_allowance * sampling_noise
            )
            return distances

        for reference, group_rows in _group_by_reference(packed):
            rows = group_rows[
                n_chars[group_rows] >= max(thresholds.min_judged_chars, 1)
            ]
            if reference is not None:
                char_distance[rows] = apply_distance_rule(
                    char_counts[rows],
                    reference.char_shares,
                    rows,
                    thresholds.max_char_distance,
                )
                rows = group_rows[
                    n_words[group_rows] >= max(thresholds.min_judged_words, 1)
                ]
                word_counts = _word_histograms(normalized, rows, reference.common_words)
                word_distance[rows] = apply_distance_rule(
                    word_counts,
                    reference.word_shares,
                    rows,
                    thresholds.max_word_distance,
                )
            elif corpus_probs is not None:
                merged_counts = _merge_script_classes(char_counts[rows])
                merged_probs = _merge_script_classes(corpus_probs)
                char_distance[rows] = apply_distance_rule(
                    merged_counts, merged_probs, rows, thresholds.max_char_distance
                )
        return {
            "n_words": n_words,
            "word_chars": words.sum_by_text(pc.utf8_length(words.distinct).to_numpy()),
            "n_symbols": char_counts[:, _EXPLICIT_CLASSES.index(SYMBOLS)],
            "n_dup_lines": _count_duplicate_lines(texts),
            "n_repeat_words": n_repeats,
            "base_failed": base_failed,
            "kept": passed,
            "char_distance": char_distance,
            "word_distance": word_distance,
        }

    join_key = temp_column_name()
    packed_col = temp_column_name()
    keyed_df = documents.withColumn(join_key, F.col("lang").cast("string"))
    reference_df = references.table.toDF(join_key, packed_col)
    if reference_df.count() <= _MAX_BROADCAST_LANGUAGES:
        joined_df = keyed_df.join(F.broadcast(reference_df), join_key, "left")
    else:
        joined_df = skew_join(
            keyed_df, reference_df, [join_key], "left", spread_by=["text"]
        )
    return frames.with_arrow_columns(
        joined_df,
        evaluate_batch,
        [frames.sanitized_text(), F.col(packed_col)],
        _RESULT_SCHEMA,
    ).drop(join_key, packed_col)


def jensen_shannon_distance(
    histograms: np.ndarray, reference_probs: np.ndarray
) -> np.ndarray:
    """Return the Jensen-Shannon distance between each row of counts and the distribution ``reference_probs``."""

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    probs = histograms / histograms.sum(axis=1, keepdims=True)
    return np.sqrt(
        np.maximum(
            entropy((probs + reference_probs) / 2)
            - (entropy(probs) + entropy(reference_probs)) / 2,
            0,
        )
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    class_ids = {
        name: class_id
        for class_id, name in enumerate(_CATEGORY_CLASSES, len(_EXPLICIT_CLASSES))
    }
    categories = (
        unicodedata.category(chr(code_point))
        for code_point in range(sys.maxunicode + 1)
    )
    table = np.fromiter(
        (class_ids.get(category) or class_ids[category[0]] for category in categories),
        np.uint8,
    )
    for class_id, chars in enumerate(_EXPLICIT_CLASSES):
        table[list(map(ord, chars))] = class_id
    return table


def _char_histograms(texts: pa.Array, class_table: np.ndarray) -> np.ndarray:
    encoded_texts = (
        np.frombuffer(text.encode("utf-32-le"), np.uint32) for text in texts.to_pylist()
    )
    return np.array(
        [
            np.bincount(class_table.take(code_points), minlength=_N_CLASSES)
            for code_points in encoded_texts
        ]
    )


def _word_histograms(
    words: EncodedWords, rows: np.ndarray, common_words: list[str]
) -> np.ndarray:
    """Count each common word in the texts at ``rows``, with a final bin for all other words."""
    lengths = words.counts()[rows]
    n_bins = len(common_words) + 1
    tokens = words.distinct.take(
        words.codes[concat_ranges(words.bounds[rows], lengths)]
    )
    bins = (
        pc.index_in(tokens, pa.array(common_words, pa.string()))
        .fill_null(n_bins - 1)
        .to_numpy()
    )
    flat_indices = np.repeat(np.arange(len(rows)) * n_bins, lengths) + bins
    return np.bincount(flat_indices, minlength=len(rows) * n_bins).reshape(-1, n_bins)


def _merge_script_classes(class_values: np.ndarray) -> np.ndarray:
    """Merge the counts or frequencies of character classes that only distinguish between scripts."""
    names = np.array(
        [
            _SCRIPT_NEUTRAL_CLASS_MAP.get(name, name)
            for name in _EXPLICIT_CLASSES + _CATEGORY_CLASSES
        ]
    )
    return class_values @ (names[:, None] == np.unique(names))


def _char_shares(sqrt_sums: list[int]) -> np.ndarray:
    squares = np.array(sqrt_sums, float) ** 2
    return squares / squares.sum()


def _unpack_reference(packed: str) -> LanguageReference:
    fields = {"words": [], "counts": []} | json.loads(packed)
    word_probs = (
        np.array([*fields["counts"], fields["n"] - sum(fields["counts"])]) / fields["n"]
    )
    return LanguageReference(_char_shares(fields["chars"]), fields["words"], word_probs)


def _group_by_reference(
    packed: pa.Array,
) -> Iterator[tuple[LanguageReference | None, np.ndarray]]:
    encoded = packed.dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    for code, reference_json in enumerate(encoded.dictionary.to_pylist()):
        yield (
            None if reference_json is None else _unpack_reference(reference_json)
        ), np.flatnonzero(codes == code)


def _normalize_words(words: EncodedWords) -> EncodedWords:
    """Lowercase the words and strip leading and trailing punctuation."""
    encoded = pc.utf8_trim(
        pc.utf8_lower(words.distinct), ".,;:!?\"'()"
    ).dictionary_encode()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy()[words.codes], words.bounds
    )


def _fails_base_rules(
    n_words: np.ndarray, n_repeats: np.ndarray, thresholds: QualityThresholds
) -> np.ndarray:
    return (n_words < thresholds.min_words) | (
        100 * n_repeats > thresholds.max_repeat_percent * n_words
    )


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    """Count the words covered by windows that repeat within each text. Windows are compared by 64-bit hash."""
    text_ids = words.owners()
    codes = words.codes.astype(np.uint64)
    n_windows = max(len(codes) - _REPEAT_WINDOW + 1, 0)
    hashes = mix_hash(
        np.ones(n_windows, np.uint64),
        text_ids[:n_windows].astype(np.uint64) << np.uint64(32),
    )
    for offset in range(_REPEAT_WINDOW):
        hashes = mix_hash(hashes, codes[offset : offset + n_windows])
    starts = np.flatnonzero(text_ids[:n_windows] == text_ids[_REPEAT_WINDOW - 1 :])
    starts = starts[np.argsort(hashes[starts])]
    duplicates = np.flatnonzero(~run_starts(hashes[starts]))
    repeated_starts = np.append(starts[duplicates], starts[duplicates - 1])
    covered = np.zeros(len(codes), bool)
    for offset in range(_REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return run_sums(covered, words.bounds)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    flat_lines = lines.flatten()
    non_blank = pc.binary_length(pc.ascii_trim_whitespace(flat_lines)).to_numpy() > 0
    keys = np.sort(
        (
            owners(get_list_offsets(lines)) << 32
            | flat_lines.dictionary_encode().indices.to_numpy()
        )[non_blank]
    )
    return np.bincount(keys[~run_starts(keys)] >> 32, minlength=len(texts))
