"""Token counting with a content-hash cache, so that no text is tokenized twice."""

from __future__ import annotations

import hashlib
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm import frames
from tickerloom.operators.arrow import Columns, create_literal_dataframe
from tickerloom.operators.skew import skew_join
from tickerloom.runtime import materialize
from tickerloom.sources.folders import Output

CACHE_TABLE = "token_count_cache"
_CACHE_SCHEMA = "tokenizer string, content binary, n_tokens bigint"


def count_tokens(
    documents: DataFrame, tokenizer_path: str, cache_dir: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row's full text, without adding special tokens.

    ``tokenizer_path`` is a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file. The cache is a table in
    ``cache_dir``, by default a new one in the shared folder. It is keyed by two hashes: one of the tokenizer file
    and library version, and one of the text after that tokenizer's normalization. One document is tokenized per
    uncached hash, and the new counts are appended in a single atomic write.

    Null text is treated as empty. Rows with null ids and duplicate rows are preserved, and other columns are ignored.
    Empty input returns no rows and leaves the cache unchanged.
    """
    spark = documents.sparkSession
    tokenizer = _load_tokenizer(tokenizer_path)
    cache = Output(spark, cache_dir).table(CACHE_TABLE)

    def hash_batch(texts: pa.Array) -> Columns:
        contents = (tokenizer.normalized(text).encode() for text in texts.to_pylist())
        return {
            "content": pa.array(
                [hashlib.sha256(content).digest() for content in contents]
            )
        }

    def count_batch_tokens(texts: pa.Array) -> Columns:
        return {
            "n_tokens": pa.array([tokenizer.count(text) for text in texts.to_pylist()])
        }

    def read_cache() -> DataFrame:
        entries = (
            cache.read()
            if cache.exists()
            else create_literal_dataframe(spark, [], _CACHE_SCHEMA)
        )
        return entries.filter(F.col("tokenizer") == tokenizer.version).select(
            "content", "n_tokens"
        )

    text = frames.sanitized_text()
    keyed = documents.select(
        frames.document_key().alias("key"),
        F.octet_length(text).alias("n_bytes"),
        "text",
    )
    hashed = materialize(
        frames.with_arrow_columns(keyed, hash_batch, [text], "content binary").drop(
            "text"
        )
    )
    cache_misses = materialize(
        frames.select_representatives(hashed, "content").join(
            read_cache(), "content", "left_anti"
        )
    )
    if not cache_misses.isEmpty():
        uncached_docs = frames.fetch_representative_rows(
            documents.select("doc_id", "text"), cache_misses, "content"
        )
        new_counts = frames.with_arrow_columns(
            uncached_docs, count_batch_tokens, [text], "n_tokens bigint"
        )
        cache.append(
            new_counts.select(
                F.lit(tokenizer.version).alias("tokenizer"), "content", "n_tokens"
            ),
            uuid4().hex,
        )

    # Deduplicate the cache, since concurrent runs may append the same entry.
    joined = skew_join(hashed, read_cache().distinct(), ["content"], "left")
    return joined.select("key.doc_id", F.col("n_bytes").cast("bigint"), "n_tokens")


class _SentencePieceCounter:
    def __init__(self, model: bytes):
        self.version = _tokenizer_fingerprint(sentencepiece.__version__, model)
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def normalized(self, text: str) -> str:
        return self.processor.normalize(text)

    def count(self, text: str) -> int:
        return len(self.processor.encode(text))


class _HuggingFaceCounter:
    def __init__(self, model: bytes):
        self.version = _tokenizer_fingerprint(tokenizers.__version__, model)
        self.tokenizer = tokenizers.Tokenizer.from_buffer(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]

    def normalized(self, text: str) -> str:
        # Added tokens are matched before normalization, so a text containing one must be keyed by its raw form.
        if self.tokenizer.normalizer is None or any(
            token in text for token in self.added
        ):
            return f"as given:{text}"
        return f"normalized:{self.tokenizer.normalizer.normalize_str(text)}"

    def count(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))


def _load_tokenizer(tokenizer_path: str) -> _SentencePieceCounter | _HuggingFaceCounter:
    path = Path(tokenizer_path)
    counters_by_suffix = {".model": _SentencePieceCounter, ".json": _HuggingFaceCounter}
    if path.suffix not in counters_by_suffix:
        raise ValueError(f"{path} is neither a .model nor a .json tokenizer.")
    return counters_by_suffix[path.suffix](path.read_bytes())


def _tokenizer_fingerprint(library_version: str, model: bytes) -> str:
    return hashlib.sha256(f"{library_version}\n".encode() + model).hexdigest()
