"""Test encoding, decoding and token counting against the reference tokenizer libraries."""

import hashlib
import random
import struct
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.helpers import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tickerloom.llm import bpe, frames, queries
from tickerloom.llm.merge_tree import MergeRules
from tickerloom.llm.queries import get_tokenizer_path
from tickerloom.llm.token_counts import CACHE_TABLE, count_tokens
from tickerloom.llm.words import lengths_to_offsets
from tickerloom.sources.tables import Table

JSON_TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def make_random_texts():
    """Return edge cases and random Unicode texts, oversampling characters that affect splitting and casing."""
    rng = random.Random(0)
    code_points = [
        *range(0x3100),
        *rng.sample(range(0x3100, 0xD800), 2_000),
        *rng.sample(range(0xE000, 0x20000), 4_000),
    ]
    alphabet = [
        *map(chr, code_points),
        *[" ", "\n", "'s", "Σ", "a", "e", "\u0301", "1", "<|endoftext|>"] * 1_000,
    ]
    return [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(400)),
    ]


def reference_bpe_merge(symbols, rules):
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(rules)}
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]:
        rank, pos = min(candidates)
        symbols = [*symbols[:pos], rules[rank][2], *symbols[pos + 2 :]]
    return symbols


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(0, 4)] * 3), max_size=14),
    st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=5),
    st.sampled_from([1, 40]),
)
def test_merge_tree_applies_leftmost_lowest_rank_merge_in_small_and_large_batches(
    rules, pieces, n_copies
):
    symbols = np.array(sum(pieces * n_copies, []), np.int64)
    merges = MergeRules(np.array(rules, np.int64).reshape(-1, 3))
    tokens, offsets = merges.apply(
        symbols, lengths_to_offsets([len(piece) for piece in pieces * n_copies])
    )
    expected = [reference_bpe_merge(piece, rules) for piece in pieces] * n_copies
    assert [part.tolist() for part in np.split(tokens, offsets[1:-1])] == expected


@pytest.mark.parametrize("name", JSON_TOKENIZERS)
def test_ids_and_decoded_texts_match_reference_tokenizer(spark, name):
    texts = make_random_texts()
    path = get_tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    for row in bpe.with_decoded_text(
        bpe.with_token_ids(documents(spark, texts), path), path
    ).collect():
        assert row.ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == tokenizer.decode(row.ids, skip_special_tokens=False)
        assert name.startswith("word") or row.decoded == (row.text or "")


@pytest.mark.parametrize("name", JSON_TOKENIZERS)
def test_decoding_skips_null_and_unknown_ids(spark, name):
    df = spark.createDataFrame(
        [(None,), ([70, None, -5, 10**6, 160, 71],)], "ids array<int>"
    )
    decoded = [
        row.decoded
        for row in bpe.with_decoded_text(df, get_tokenizer_path(name)).collect()
    ]
    assert decoded == [
        "",
        Tokenizer.from_file(get_tokenizer_path(name)).decode([70, 160, 71]),
    ]


def test_rejects_unsupported_tokenizer_type(spark, tmp_path):
    (tmp_path / "other.json").write_text(
        '{"model": {"type": "Unigram"}, "added_tokens": []}'
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        bpe.with_token_ids(documents(spark, ["a"]), tmp_path / "other.json")


def test_round_trip_digests(spark, corpus):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TRAINING_TOKENIZER))
    expected = []
    for row in read_table(corpus, "documents").to_pylist():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(
        map(tuple, queries.bpe_round_trip(spark, corpus).collect())
    ) == sorted(expected)


def test_counts_match_sentencepiece(spark, corpus):
    tokenizer = sentencepiece.SentencePieceProcessor(
        get_tokenizer_path(queries.COUNTING_TOKENIZER)
    )
    expected = []
    for row in read_table(corpus, "documents").to_pylist():
        count = len(tokenizer.encode(row["text"] or ""))
        expected.append(
            (row["doc_id"], len((row["text"] or "").encode()), count, count > 4096)
        )
    assert sorted(map(tuple, queries.token_counts(spark, corpus).collect())) == sorted(
        expected
    )


def test_texts_share_cache_entry_only_if_equivalent_for_tokenizer(spark, tmp_path):
    texts = ["Big  Café", "big cafe\u0301", "<|endoftext|>", "<|ENDOFTEXT|>"]
    for name in JSON_TOKENIZERS:
        tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
        actual = sorted(
            count_tokens(
                documents(spark, texts), get_tokenizer_path(name), tmp_path
            ).collect()
        )
        assert [row.n_tokens for row in actual] == list(
            map(len, tokenizer.encode_batch(texts, add_special_tokens=False))
        )
    entry_counts = (
        Table(spark, tmp_path, CACHE_TABLE)
        .read()
        .groupBy("tokenizer")
        .count()
        .collect()
    )
    assert sorted(row["count"] for row in entry_counts) == [3, 4]


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    path = Path(get_tokenizer_path(queries.COUNTING_TOKENIZER))
    cache = Table(spark, tmp_path, CACHE_TABLE)
    count_tokens(
        documents(spark, ["old", "old", "old", "older"], [1, 1, 2, 3]), path, tmp_path
    )
    assert cache.read().count() == 2
    # Overwrite the cached counts with a sentinel value to identify cache hits.
    cache.replace(cache.read().withColumn("n_tokens", F.lit(99).cast("bigint")))
    for _ in range(2):
        actual = sorted(
            count_tokens(
                documents(spark, ["old", "new", "new"]), path, tmp_path
            ).collect()
        )
        assert (
            [row.n_tokens for row in actual] == [99, 1, 1]
            and cache.read().count() == 3
            and len(cache.labels()) == 3
        )


@pytest.mark.parametrize(
    ("broadcast_keys", "join"), [(100, "BroadcastHashJoin"), (0, "ShuffledHashJoin")]
)
def test_fetches_each_representative_once_with_either_join_strategy(
    spark, capsys, broadcast_keys, join
):
    df = documents(spark, ["a", "a", "a", "b", "b", None], [2, 2, 5, None, 4, None])
    representatives = frames.select_representatives(
        df.withColumn("key", frames.document_key()), "text"
    )
    result = frames.fetch_representative_rows(
        df, representatives, "n_rows", broadcast_keys=broadcast_keys
    ).select("n_rows", "doc_id", "text")
    result.explain()
    assert join in capsys.readouterr().out
    assert sorted(map(tuple, result.collect())) == [
        (1, None, None),
        (2, 4, "b"),
        (3, 2, "a"),
    ]
