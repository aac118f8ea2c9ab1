"""Encoding texts into token ids and back, with the vocabulary of a byte-level BPE ``tokenizer.json``.

The ids and texts equal those of the ``tokenizers`` library without added special tokens, truncation or
padding. That library only normalizes and splits the text into pieces; ``merge_tree`` does the merging.
Both directions are map-only jobs.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerloom.llm import frames
from tickerloom.llm.merge_tree import MergeRules
from tickerloom.llm.words import (
    WordCache,
    EncodedWords,
    lengths_to_offsets,
    get_list_offsets,
    split_words,
)
from tickerloom.operators.arrow import Columns

# Split pattern for vocabularies with an end-of-word suffix. Its pre-tokens never contain whitespace.
_SPACELESS_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Normalizers whose output for a whitespace-delimited word does not depend on the surrounding text.
_WORD_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def with_token_ids(documents_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of the full ``text``.

    Null or empty text yields no tokens, and a special token's string is encoded as that token. Rows are encoded
    independently, so duplicate rows and all other columns are preserved, and empty input gives empty output.
    """
    encoder = _Encoder(_read_settings(tokenizer_path))
    return frames.with_arrow_columns(
        documents_df, encoder.encode, [frames.sanitized_text()], "ids array<int>"
    )


def with_decoded_text(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace the ``decoded`` column with the text decoded from ``ids``, keeping special tokens.

    A null ``ids`` array decodes to an empty string; null and unknown ids are skipped. If the tokenizer
    has no decoder, the token strings are joined with spaces.
    """
    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array().cast("array<int>"))
    return frames.with_arrow_columns(
        df, _make_decoder(_read_settings(tokenizer_path)), [ids], "decoded string"
    )


def with_round_trip(documents_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Combine ``with_token_ids`` and ``with_decoded_text``, using one Python worker per task instead of two."""
    settings = _read_settings(tokenizer_path)
    encoder = _Encoder(settings)
    decode = _make_decoder(settings)

    def encode_and_decode(texts: pa.Array) -> Columns:
        encoded = encoder.encode(texts)
        return encoded | decode(encoded["ids"])

    return frames.with_arrow_columns(
        documents_df,
        encode_and_decode,
        [frames.sanitized_text()],
        "ids array<int>, decoded string",
    )


def _make_decoder(settings: dict) -> Callable[[pa.ListArray], Columns]:
    """Return a function that decodes batches of token ids."""
    id_to_token = {
        token_id: token
        for token, token_id in (
            settings["model"]["vocab"] | _get_special_token_ids(settings)
        ).items()
    }
    vocab = [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)]
    as_bytes = settings["decoder"] is not None
    if as_bytes:
        char_to_byte = {
            char: bytes([byte]) for byte, char in enumerate(_build_byte_alphabet())
        }
        vocab = [
            token
            and b"".join(char_to_byte.get(char) or char.encode() for char in token)
            for token in vocab
        ]
    vocab = pa.array(vocab)

    def decode(ids: pa.ListArray) -> Columns:
        flat_ids = ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
        tokens = vocab.take(np.minimum(flat_ids, len(vocab) - 1))
        offsets = (
            lengths_to_offsets(tokens.is_valid())[get_list_offsets(ids)]
            if tokens.null_count
            else get_list_offsets(ids)
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null()),
            b"" if as_bytes else " ",
        )
        if as_bytes:
            joined = pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()]
            )
        return {"decoded": joined}

    return decode


class _Encoder:
    """Batch text encoder. Where the tokenizer allows it, BPE merges run only once per distinct word."""

    def __init__(self, settings: dict):
        model = settings["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = MergeRules(
            np.array(
                [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
            ).reshape(-1, 3)
        )
        alphabet = _build_byte_alphabet()
        self.inner_ids, self.final_ids = np.zeros((2, ord(max(alphabet)) + 1), np.int64)
        for char in alphabet:
            self.inner_ids[ord(char)], self.final_ids[ord(char)] = (
                vocab[char],
                vocab[char + suffix],
            )
        self.special_ids = _get_special_token_ids(settings)
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.special = re.compile(
            "(" + ("|".join(map(re.escape, longest_first)) or "(?!)") + ")"
        )
        splitter_settings = settings | {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self.splitter = Tokenizer.from_str(json.dumps(splitter_settings))
        self.word_by_word = _splits_at_white_space(settings)
        self.packed_ids = WordCache(self._pack)

    def encode(self, texts: pa.Array) -> Columns:
        """Return the token ``ids`` of each text."""
        unsplit_texts = EncodedWords(
            texts, np.arange(len(texts)), np.arange(len(texts) + 1)
        )
        chunks = split_words(texts) if self.word_by_word else unsplit_texts
        packed = self.packed_ids.of(chunks.distinct)
        token_counts = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        id_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(token_counts), np.frombuffer(b"".join(packed), np.int32)
        )
        return {
            "ids": pa.ListArray.from_arrays(
                lengths_to_offsets(chunks.sum_by_text(token_counts)),
                id_lists.take(chunks.codes).values,
            )
        }

    def _pack(self, chunks: list[str]) -> list[bytes]:
        """Return each text chunk's token ids, serialized as 32-bit integers."""
        tokens, offsets = self._tokens(chunks)
        data = tokens.astype(np.int32).tobytes()
        byte_offsets = (4 * offsets).tolist()
        return [data[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])]

    def _tokens(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all chunks as one flat array, and the chunk offsets into it."""
        normalizer = self.splitter.normalizer
        pre_tokenize = self.splitter.pre_tokenizer.pre_tokenize_str
        pre_tokens = []
        special_ids_by_index = {}
        chunk_offsets = [0]
        for chunk in chunks:
            for part in self.special.split(chunk):
                if part in self.special_ids:
                    # Any single-symbol pre-token works as a placeholder for a special token.
                    special_ids_by_index[len(pre_tokens)] = self.special_ids[part]
                    pre_tokens.append("!")
                elif part:
                    pre_tokens += [
                        pre_token
                        for pre_token, _ in pre_tokenize(
                            normalizer.normalize_str(part) if normalizer else part
                        )
                    ]
            chunk_offsets.append(len(pre_tokens))

        code_points = np.frombuffer("".join(pre_tokens).encode("utf-16-le"), np.uint16)
        offsets = lengths_to_offsets(
            np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        )
        symbols = self.inner_ids[code_points]
        symbols[offsets[1:] - 1] = self.final_ids[code_points[offsets[1:] - 1]]
        symbols[offsets[list(special_ids_by_index)]] = list(
            special_ids_by_index.values()
        )
        tokens, offsets = self.merges.apply(symbols, offsets)
        return tokens, offsets[chunk_offsets]


def _read_settings(tokenizer_path: str) -> dict:
    """Load a tokenizer file, raising ``ValueError`` for unsupported options that would produce different ids here."""
    settings = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    model = settings["model"]
    added_tokens = settings["added_tokens"]
    is_supported = (
        model["type"] == "BPE"
        and [
            step["type"]
            for step in _get_stage_steps(settings["pre_tokenizer"], "pretokenizers")
        ][-1:]
        == ["ByteLevel"]
        and all(
            step["type"] == "ByteLevel"
            for step in _get_stage_steps(settings["decoder"], "decoders")
        )
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
    )
    if not is_supported:
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer.")
    return settings


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def _get_special_token_ids(settings: dict) -> dict[str, int]:
    return {token["content"]: token["id"] for token in settings["added_tokens"]}


def _splits_at_white_space(settings: dict) -> bool:
    """Return whether encoding a text is equivalent to concatenating the token ids of its words."""
    return (
        _get_stage_steps(settings["pre_tokenizer"], "pretokenizers")[0]
        == _SPACELESS_SPLIT
        and all(
            step in _WORD_LOCAL_NORMALIZERS
            for step in _get_stage_steps(settings["normalizer"], "normalizers")
        )
        and not any(
            re.search(r"\s", token) for token in _get_special_token_ids(settings)
        )
    )


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    invisible_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible_bytes.index(byte) if byte in invisible_bytes else byte)
        for byte in range(256)
    ]
