"""Sentence splitting and word normalization that undoes common obfuscations."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.words import (
    WordCache,
    EncodedWords,
    lengths_to_offsets,
    concat_ranges,
    sorted_distinct,
    split_words,
)

# The model sums over a sentence's words, so long unpunctuated text is split into several sentences.
_WORDS_PER_SENTENCE = 32
# Longer runs of letters are treated as concatenated words and searched letter by letter instead.
MAX_WORD_LENGTH = 40
_MIN_SPACED_LETTERS = 3
_MIN_CANDIDATE_LETTERS = 4
_LONG_SUSPECT_LENGTH = 6
_PROBE_LENGTH = 3
# Match levels of a span against the keywords: no match, substring, prefix, full match.
_UNLIKE, _PART, _START, _WHOLE = range(4)

# Additional words recovered from a text: their start positions and their strings.
CandidateWords = tuple[np.ndarray, pa.Array]


class Sentences(NamedTuple):
    """The distinct words of each sentence and each text's sentence offsets. Every text has at least one sentence."""

    words: EncodedWords
    bounds: np.ndarray


class SpanFinder:
    """Finds spans of adjacent fragments that the kernel should also score as a single word.

    A span matches if it spells one of the ``keywords``, however it is split. Long keywords also match with one
    inserted letter; for short ones, harmless phrases such as "more on" would cause too many false positives.
    Spans that consist only of ``common_words`` are ignored.
    """

    def __init__(self, keywords: Sequence[str], common_words: Sequence[str] = ()):
        targets = {word for word in keywords if len(word) >= _MIN_CANDIDATE_LETTERS}
        prefixes = {word[:end] for word in targets for end in range(1, len(word) + 1)}
        substrings = {
            prefix[start:] for prefix in prefixes for start in range(len(prefix) + 1)
        }

        def get_match_level(span: str) -> int:
            variants = [span, *(span[:i] + span[i + 1 :] for i in range(len(span)))]
            if targets.intersection(
                variants if len(span) > _LONG_SUSPECT_LENGTH else [span]
            ):
                return _WHOLE
            return (
                _UNLIKE
                if substrings.isdisjoint(variants)
                else _PART if prefixes.isdisjoint(variants) else _START
            )

        self.likeness = WordCache(lambda spans: list(map(get_match_level, spans)))
        self.short_parts = pa.array(
            [substring for substring in substrings if len(substring) <= _PROBE_LENGTH],
            pa.string(),
        )
        self.ordinary = pa.array(common_words, pa.string())

    def fits(self, fragments: pa.Array) -> np.ndarray:
        """Return whether each fragment can be part of a matching span."""
        return self._rate(fragments) != _UNLIKE

    def find(
        self, fragments: pa.Array, codes: np.ndarray, sentence_ids: np.ndarray
    ) -> Iterator[CandidateWords]:
        """Yield the matching spans in the sequence ``fragments[codes]``. Spans never cross sentence boundaries."""
        fragment_levels = self._rate(fragments)[codes]
        cumulative_uncommon = lengths_to_offsets(
            ~pc.is_in(fragments, self.ordinary).to_numpy(zero_copy_only=False)[codes]
        )
        can_extend = np.append(
            (fragment_levels[1:] >= _PART) & (sentence_ids[1:] == sentence_ids[:-1]),
            False,
        )
        starts = ends = np.flatnonzero((fragment_levels >= _START) & can_extend)
        spans = fragments.take(codes[starts])
        while len(starts):
            ends = ends + 1
            spans = pc.binary_join_element_wise(spans, fragments.take(codes[ends]), "")
            encoded = spans.dictionary_encode()
            span_levels = self._rate(encoded.dictionary)[encoded.indices.to_numpy()]
            is_match = (span_levels == _WHOLE) & (
                cumulative_uncommon[ends + 1] > cumulative_uncommon[starts]
            )
            yield starts[is_match], spans.filter(is_match)
            is_active = (span_levels >= _START) & can_extend[ends]
            starts = starts[is_active]
            ends = ends[is_active]
            spans = spans.filter(is_active)

    def _rate(self, spans: pa.Array) -> np.ndarray:
        """Return each span's match level. Two probes prefilter most words, as an inserted letter breaks at most one."""
        probes = (
            pc.utf8_slice_codeunits(spans, start, start + _PROBE_LENGTH)
            for start in (0, _PROBE_LENGTH)
        )
        is_candidate = np.any(
            [pc.is_in(probe, self.short_parts) for probe in probes], axis=0
        )
        levels = np.zeros(len(spans))
        levels[is_candidate] = self.likeness.of(spans.filter(is_candidate))
        return levels.astype(np.int8)


def split_sentences(texts: pa.Array, finder: SpanFinder | None = None) -> Sentences:
    """Split texts at line breaks and sentence-ending punctuation.

    Words are reduced to lowercase letters, elongations are collapsed, and spaced-out letters are joined into a word.
    Each sentence also includes the fragments of words with internal punctuation and the spans matched by ``finder``.
    """
    tokens = split_words(
        pc.binary_join_element_wise(pc.replace_substring(texts, "\n", " . "), ".", " ")
    )
    is_end = np.any(
        [pc.ends_with(tokens.distinct, terminator) for terminator in ".!?"], axis=0
    )[tokens.codes]
    normalized, fragments = _normalize_letters(tokens.distinct)
    lengths = pc.utf8_length(normalized).to_numpy()[tokens.codes]

    # A terminator that directly follows another does not start a new sentence.
    is_start = np.append(True, is_end[:-1]) & ~(is_end & (lengths == 0))
    is_start[tokens.bounds[:-1]] = True
    unsplit_ids = np.cumsum(is_start) - 1
    sentence_ids = (
        np.cumsum(
            (np.arange(len(is_start)) - np.flatnonzero(is_start)[unsplit_ids])
            % _WORDS_PER_SENTENCE
            == 0
        )
        - 1
    )

    spaced_words = _find_spaced_words(normalized, tokens.codes, lengths == 1)
    positions, candidates = zip(
        spaced_words,
        *_find_fragment_words(fragments, tokens.codes, unsplit_ids, finder),
    )
    encoded = pa.concat_arrays([normalized, *candidates]).dictionary_encode()
    codes = encoded.indices.to_numpy()[
        np.append(tokens.codes, np.arange(len(normalized), len(encoded)))
    ]
    word_sentence_ids = np.append(sentence_ids, sentence_ids[np.concatenate(positions)])
    word_sentence_ids, codes = np.divmod(
        sorted_distinct(word_sentence_ids << 32 | codes), 2**32
    )
    words = EncodedWords(
        encoded.dictionary, codes, lengths_to_offsets(np.bincount(word_sentence_ids))
    )
    return Sentences(
        words, np.append(sentence_ids[tokens.bounds[:-1]], sentence_ids[-1] + 1)
    )


def _normalize_letters(words: pa.Array) -> tuple[pa.Array, EncodedWords]:
    """Reduce words to lowercase letters and collapse elongations. Return the joined words and their fragments."""
    words = pc.utf8_lower(pc.utf8_rtrim(words, ".,!?"))
    non_alpha = pc.invert(pc.utf8_is_alpha(words))
    words = _transform_selected(
        words,
        non_alpha,
        lambda subset: pc.replace_substring_regex(subset, r"\PL+", " "),
    )
    elongated = pc.match_substring_regex(
        words, "|".join(3 * letter for letter in string.ascii_lowercase)
    )
    words = _transform_selected(
        words,
        elongated,
        lambda subset: [
            re.sub(r"([a-z])\1{2,}", r"\1", word) for word in subset.to_pylist()
        ],
    )
    joined = pc.replace_substring(words, " ", "")
    too_long = pc.greater(pc.utf8_length(joined), MAX_WORD_LENGTH)

    def split_long_runs(word: str) -> str:
        return " ".join(
            " ".join(run) if len(run) > MAX_WORD_LENGTH else run for run in word.split()
        )

    words = _transform_selected(
        words, too_long, lambda subset: list(map(split_long_runs, subset.to_pylist()))
    )
    return pc.if_else(too_long, "", joined), split_words(words)


def _transform_selected(
    words: pa.Array, mask: pa.Array, transform: Callable[[pa.Array], Sequence[str]]
) -> pa.Array:
    """Apply an expensive ``transform`` only to the words selected by ``mask``."""
    return pc.replace_with_mask(
        words, mask, pa.array(transform(words.filter(mask)), words.type)
    )


def _find_fragment_words(
    fragments: EncodedWords,
    codes: np.ndarray,
    sentence_ids: np.ndarray,
    finder: SpanFinder | None,
) -> Iterator[CandidateWords]:
    """Yield candidate words within and across the tokens in ``codes``, given each token's ``fragments``."""
    n_fragments = fragments.counts()[codes]
    lengths = pc.utf8_length(fragments.distinct).to_numpy()
    positions = np.repeat(np.arange(len(codes)), n_fragments)
    fragment_codes = fragments.codes[
        concat_ranges(fragments.bounds[codes], n_fragments)
    ]
    is_subword = (n_fragments > 1)[positions] & (lengths >= _MIN_CANDIDATE_LETTERS)[
        fragment_codes
    ]
    yield positions[is_subword], fragments.distinct.take(fragment_codes[is_subword])
    for starts, spans in (
        finder.find(fragments.distinct, fragment_codes, sentence_ids[positions])
        if finder
        else ()
    ):
        yield positions[starts], spans


def _find_spaced_words(
    words: pa.Array, codes: np.ndarray, is_single_letter: np.ndarray
) -> CandidateWords:
    """Join runs of single-letter tokens into candidate words."""
    starts, stops = (
        np.flatnonzero(np.diff(is_single_letter, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    starts, lengths = np.array([starts, stops - starts])[
        :, stops - starts >= _MIN_SPACED_LETTERS
    ]
    runs = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), words.take(codes[concat_ranges(starts, lengths)])
    )
    return starts, pc.binary_join(runs, "")
