"""Score whole documents with a GRU language model trained on the cluster.

A text's tokens are its ASCII-lowercased words plus an end token. The network's input and output symbols are the end
token, each shortlisted word, and hashed classes for all other words. A class's probability is split among its words
by exact, smoothed corpus counts, so the model is a distribution over all training tokens. An out-of-vocabulary word
is scored as an additional member of its class.

Training uses every training document. Passages are hash-partitioned into shards of bounded size, and shards are
assigned to rounds of increasing size. All shards in a round start from the same weights and run truncated
backpropagation, after which their weights are averaged. More text therefore means more steps, and the result is
independent of the input partitioning.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm import frames
from tickerloom.llm.gru import END_SYMBOL, Adam, Network
from tickerloom.llm.words import EncodedWords, lengths_to_offsets, run_sums, split_words
from tickerloom.operators.arrow import Columns, repartition_by_keys
from tickerloom.operators.totals import tree_sum_vectors
from tickerloom.runtime import materialize_parquet

_FIRST_WORD_ID = END_SYMBOL + 1
# Words are never empty, so the empty string can represent the end token in the counts table.
_END_TOKEN = ""
_LEVELS_PER_DOUBLING = 8
_MIN_BATCH_SIZE = 32
_TOKENS_PER_PASSAGE = 4_096
# A text cannot be split across parallel sequences, so one long text limits the parallelism within an Arrow batch.
# Encoded symbols are small enough to pool several batches.
_PARALLEL_BATCHES = 12
# A rare word's suffix best indicates its language and role. A hash of the whole word picks one of a few adjacent classes.
_ENDING_BYTES, _CLASSES_PER_ENDING = 3, 2


@dataclass(frozen=True)
class Settings:
    """Model and training hyperparameters.

    Words outside the ``shortlist`` are hashed into ``hashed_classes``. Backpropagation is truncated after ``window``
    tokens, and a shard holds about ``steps_per_round`` such windows at a batch size of ``lanes``. The counts of at most
    ``shipped_words`` frequent words of up to ``longest_shipped_word`` bytes are shipped in the task closure, and the
    shortlist is the most frequent of these. Counts for all other words are looked up with a join, so those two limits
    do not affect results as long as they cover the shortlist.
    """

    units: int = 16
    shortlist: int = 2_048
    hashed_classes: int = 2_048
    n_classes: int = 48
    window: int = 16
    lanes: int = 512
    steps_per_round: int = 256
    learning_rate: float = 0.03
    smoothing: float = 0.1
    shipped_words: int = 250_000
    longest_shipped_word: int = 64
    seed: int = 0


class _Vocabulary(NamedTuple):
    """The frequent words in descending order of count, plus totals over all training tokens."""

    words: pa.Array
    counts: np.ndarray
    n_ends: int
    n_tokens: int
    n_distinct: int


class _Alphabet(NamedTuple):
    """The network's symbols: the end token, the top ``n_listed`` vocabulary words, and the hashed classes (``of_class``)."""

    n_listed: int
    of_class: np.ndarray

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that holds every symbol."""
        return np.min_scalar_type(self.of_class.max())

    def spell(
        self, words: EncodedWords, vocab_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text as symbols followed by the end symbol, and return the symbols and text offsets."""
        word_bytes = words.distinct.cast(pa.binary())
        suffixes = pc.binary_slice(word_bytes, -_ENDING_BYTES).dictionary_encode()
        hashes = (
            _crc32(suffixes.dictionary)[suffixes.indices.to_numpy()]
            + _crc32(word_bytes) % _CLASSES_PER_ENDING
        )
        word_symbols = np.where(
            vocab_indices < self.n_listed,
            _FIRST_WORD_ID + vocab_indices,
            self.of_class[hashes % len(self.of_class)],
        )
        symbols = np.insert(
            word_symbols.astype(self.dtype)[words.codes], words.bounds[1:], END_SYMBOL
        )
        return symbols, words.bounds + np.arange(len(words.bounds))


class LanguageModel(NamedTuple):
    """A trained model. ``counts`` is the materialized table of every training ``token`` with its ``count``."""

    settings: Settings
    counts: DataFrame
    vocabulary: _Vocabulary
    alphabet: _Alphabet
    network: Network
    weights: np.ndarray


def fit_language_model(
    documents: DataFrame, settings: Settings = Settings()
) -> LanguageModel:
    """Train a model on the full ``text`` of all documents; ``doc_id`` is only used for sharding.

    A null text is treated as empty and so has one token. Duplicate rows count once per occurrence. The model does
    not depend on row order or partitioning.
    """
    counts = materialize_parquet(_count_tokens(documents))
    vocabulary = _build_vocabulary(counts, settings)
    shortlist = pa.concat_arrays([vocabulary.words[: settings.shortlist]])
    shortlist_masses = (
        np.append(vocabulary.n_ends, vocabulary.counts[: len(shortlist)])
        + settings.smoothing
    )
    class_masses = _compute_class_masses(counts, shortlist, settings)
    # All classes with no training words map to the unknown token's symbol.
    masses = np.concatenate(
        [shortlist_masses, class_masses[class_masses > 0], [settings.smoothing]]
    )
    is_used = class_masses > 0
    alphabet = _Alphabet(
        len(shortlist),
        len(shortlist_masses)
        + np.where(is_used, np.cumsum(is_used) - 1, is_used.sum()),
    )
    network = Network(masses / masses.sum(), settings.units, settings.n_classes)

    n_shards = math.ceil(
        vocabulary.n_tokens
        / (settings.steps_per_round * settings.window * settings.lanes)
    )
    weights = network.initial_weights(settings.seed)
    round_starts = get_round_starts(n_shards)
    shards = (
        _build_shards(documents, shortlist, alphabet, n_shards, round_starts)
        if n_shards
        else None
    )
    for round_index in range(len(round_starts)):
        learning_rates = settings.learning_rate * (
            1 - np.array([round_index, round_index + 1]) / len(round_starts)
        )
        weights = _train_round(
            shards.filter(F.col("round") == round_index),
            network,
            weights,
            alphabet,
            learning_rates,
            settings,
        )
    return LanguageModel(settings, counts, vocabulary, alphabet, network, weights)


def get_round_starts(n_shards: int) -> list[int]:
    """Return the first shard of each round. Round r has about r * r shards, so later rounds can saturate any cluster."""
    n_rounds = min(math.ceil(math.cbrt(3 * n_shards)), n_shards)
    return sorted(
        {
            math.ceil(n_shards * round_index**3 / n_rounds**3)
            for round_index in range(n_rounds)
        }
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the whole text, with the hidden state carried through texts of any
    length. ``base_score`` is the same under the smoothed unigram counts alone, and ``n_known`` counts the tokens
    seen in training. A null text is treated as empty. Null ids and duplicate rows each produce a row, and other
    columns are ignored. A model trained on no documents has only the unknown token and scores every text as 0.
    """
    settings, counts, vocabulary, alphabet, network, weights = model
    smoothing = settings.smoothing
    n_shipped = len(vocabulary.words)
    # Store scores as log-probability gains over the unknown token, so words unmatched by the join need no row.
    gains = np.append(np.log10(1 + vocabulary.counts / smoothing), 0)

    def encode_batch(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        words = split_words(pc.ascii_lower(batch["text"]))
        vocab_indices = words.places_in(vocabulary.words)
        symbols, offsets = alphabet.spell(words, vocab_indices)
        needs_lookup = vocab_indices == n_shipped
        n_lookup_words = words.sum_by_text(needs_lookup)
        lookup_words = words.distinct.take(words.codes[needs_lookup[words.codes]])
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": words.counts() - n_lookup_words + (vocabulary.n_ends > 0),
            "gain": words.sum_by_text(gains[vocab_indices])
            + math.log10(1 + vocabulary.n_ends / smoothing),
            "others": pa.ListArray.from_arrays(
                lengths_to_offsets(n_lookup_words), lookup_words
            ),
            "by_priors": run_sums(np.log(network.priors)[symbols], offsets),
        }
        return pa.record_batch(columns), symbols

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = map(encode_batch, batches)
        while buffered := list(islice(encoded, _PARALLEL_BATCHES)):
            rows, symbols = zip(*buffered)
            rows = pa.concat_batches(rows)
            log_likelihoods = network.log_likelihoods(
                weights, np.concatenate(symbols), lengths_to_offsets(rows["n_tokens"])
            )
            yield rows.append_column("by_network", pa.array(log_likelihoods))

    texts = frames.limit_arrow_batch_size(
        documents.select("doc_id", frames.sanitized_text().alias("text"))
    )
    schema = "n_tokens bigint, n_known bigint, gain double, others array<string>, by_priors double, by_network double"
    scored = texts.mapInArrow(
        score_batches, f"{texts.select('doc_id').schema.toNullable().toDDL()}, {schema}"
    )
    context_gain = (F.col("by_network") - F.col("by_priors")) / math.log(10)
    scored = materialize_parquet(
        scored.withColumns(
            {"context": context_gain, "row": F.monotonically_increasing_id()}
        )
    )
    matched_tokens = scored.select("row", F.explode("others").alias("token")).join(
        counts, "token"
    )
    gain = F.log10(1 + F.col("count") / smoothing)
    lookup_totals = matched_tokens.groupBy("row").agg(
        F.count("*").alias("more_known"), F.sum(gain).alias("more_gain")
    )

    unknown_log_prob = math.log10(smoothing / _smoothed_total(vocabulary, settings))
    base_score = (
        F.col("n_tokens") * unknown_log_prob
        + F.col("gain")
        + F.coalesce("more_gain", F.lit(0.0))
    )
    n_known = F.col("n_known") + F.coalesce("more_known", F.lit(0))
    return scored.join(lookup_totals, "row", "left").select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        base_score.alias("base_score"),
        (base_score + scored.context).alias("score"),
    )


def _smoothed_total(vocabulary: _Vocabulary, settings: Settings) -> float:
    return vocabulary.n_tokens + settings.smoothing * (vocabulary.n_distinct + 1)


def _count_tokens(documents: DataFrame) -> DataFrame:
    def count_batch_tokens(texts: pa.Array) -> Columns:
        words = split_words(pc.ascii_lower(texts))
        tokens = pa.concat_arrays([words.distinct, pa.array([_END_TOKEN])])
        return {
            "token": tokens,
            "count": np.append(np.bincount(words.codes), len(texts)),
        }

    partial_counts = frames.map_arrow_batches(
        documents.select(frames.sanitized_text()),
        count_batch_tokens,
        "token string, count bigint",
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _build_vocabulary(counts: DataFrame, settings: Settings) -> _Vocabulary:
    """Collect the token totals and the words to ship with tasks, using a histogram to find the frequency cutoff."""
    token, count = F.col("token"), F.col("count")
    level = F.floor(F.log2(count) * _LEVELS_PER_DOUBLING)
    aggregations = [
        F.count("*").alias("n"),
        F.sum(count).alias("tokens"),
        F.sum(F.when(token == _END_TOKEN, count)),
    ]
    histogram = sorted(
        counts.groupBy(level.alias("level")).agg(*aggregations).collect(), reverse=True
    )
    n_levels = np.searchsorted(
        np.cumsum([row.n for row in histogram]), settings.shipped_words, side="right"
    )
    min_level = histogram[n_levels - 1].level if n_levels else math.inf
    frequent_words = counts.filter(
        (level >= min_level)
        & F.octet_length(token).between(1, settings.longest_shipped_word)
    )
    frequent_words = frequent_words.toArrow().sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    n_distinct, n_tokens, n_ends = (
        sum(row[column] or 0 for row in histogram) for column in (1, 2, 3)
    )
    return _Vocabulary(
        frequent_words["token"].combine_chunks(),
        frequent_words["count"].to_numpy(),
        n_ends,
        n_tokens,
        n_distinct,
    )


def _crc32(word_bytes: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(zlib.crc32, word_bytes.to_numpy(zero_copy_only=False)),
        np.int64,
        len(word_bytes),
    )


def _compute_class_masses(
    counts: DataFrame, shortlist: pa.Array, settings: Settings
) -> np.ndarray:
    """Sum the smoothed counts of non-shortlisted words per class. The hashing must match ``_Alphabet.spell``."""
    token_bytes = F.col("token").cast("binary")
    masses = np.zeros(settings.hashed_classes)
    hashes = (
        F.crc32(F.substring(token_bytes, -_ENDING_BYTES, _ENDING_BYTES))
        + F.crc32(token_bytes) % _CLASSES_PER_ENDING
    )
    shortlist_df = counts.sparkSession.createDataFrame(
        pa.table({"token": [_END_TOKEN, *shortlist.to_pylist()]})
    )
    rare_words = counts.join(F.broadcast(shortlist_df), "token", "left_anti")
    for class_id, n_tokens, n_words in (
        rare_words.groupBy(hashes % len(masses))
        .agg(F.sum("count"), F.count("*"))
        .collect()
    ):
        masses[class_id] = n_tokens + settings.smoothing * n_words
    return masses


def _build_shards(
    documents: DataFrame,
    shortlist: pa.Array,
    alphabet: _Alphabet,
    n_shards: int,
    round_starts: list[int],
) -> DataFrame:
    """Materialize one row per shard, with its ``round`` and its encoded ``passages`` in deterministic hash order."""

    def split_passages(texts: pa.Array) -> Columns:
        words = split_words(pc.ascii_lower(texts))
        symbols, offsets = alphabet.spell(words, words.places_in(shortlist))
        split_points = (
            [*range(start, end, _TOKENS_PER_PASSAGE), end]
            for start, end in pairwise(offsets)
        )
        return {
            "passages": pa.array(
                [
                    [symbols[a:b].tobytes() for a, b in pairwise(points)]
                    for points in split_points
                ]
            )
        }

    encoded = frames.with_arrow_columns(
        documents, split_passages, [frames.sanitized_text()], "passages array<binary>"
    )
    passages = encoded.select(
        "doc_id", F.posexplode("passages").alias("place", "passage")
    )
    hashed = passages.select(F.xxhash64(*passages.columns).alias("draw"), "passage")
    by_shard = repartition_by_keys(
        hashed.withColumn("shard", F.pmod("draw", n_shards)), ["shard"]
    ).groupBy("shard")
    shards = by_shard.agg(
        F.sort_array(F.collect_list(F.struct("draw", "passage")))["passage"].alias(
            "passages"
        )
    )
    n_rounds_started = F.size(
        F.filter(F.lit(round_starts), lambda start: start <= F.col("shard"))
    )
    return materialize_parquet(
        shards.select("passages", (n_rounds_started - 1).alias("round")), "round"
    )


def _train_round(
    shards: DataFrame,
    network: Network,
    weights: np.ndarray,
    alphabet: _Alphabet,
    learning_rates: np.ndarray,
    settings: Settings,
) -> np.ndarray:
    """Train each shard from ``weights``, decaying linearly between the two ``learning_rates``, and average the results."""

    def train_shard(symbols: np.ndarray) -> np.ndarray:
        optimizer = Adam(weights.copy())
        window = settings.window
        batch_size = max(
            len(symbols) // (window * settings.steps_per_round), _MIN_BATCH_SIZE
        )
        seq_length = -(-len(symbols) // batch_size)
        # Each sequence starts one symbol early; the first wraps around to the end of the last passage.
        sequences = symbols.take(
            np.arange(-1, seq_length)[:, None] + seq_length * np.arange(batch_size),
            mode="wrap",
        )
        state = np.zeros((network.units, batch_size), weights.dtype)
        for step in range(0, seq_length, window):
            _, gradient, state = network.gradient(
                optimizer.weights, sequences[step : step + window + 1], state
            )
            optimizer.step(
                gradient / (window * batch_size),
                np.interp(step, [0, seq_length], learning_rates).item(),
            )
        return optimizer.weights

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(network.size + 1)
        for passages in (shard for batch in batches for shard in batch["passages"]):
            total += np.append(
                train_shard(np.frombuffer(b"".join(passages.as_py()), alphabet.dtype)),
                1,
            )
        return total

    total = tree_sum_vectors(
        frames.limit_arrow_batch_size(shards), train_partition, network.size + 1
    )
    return (total[:-1] / total[-1]).astype(weights.dtype) if total[-1] else weights
