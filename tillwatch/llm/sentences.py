"""Sentence segmentation and normalization of obfuscated words."""

import re
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from tillwatch.llm.arrays import concat_ranges
from tillwatch.llm.words import Words, build_byte_mask, join_texts

# Longer sentences are split into chunks of at most this many words for scoring.
MAX_WORDS = 12

_SENTENCE_TERMINATORS = build_byte_mask(b".!?")
_TRAILING_PUNCTUATION = build_byte_mask(b".,!?")
_NOT_ALPHANUMERIC = re.compile(r"[\W_]+")
_REPEATED_CHARS = re.compile(r"(.)\1\1+")


def plain(word: str) -> str:
    """Lowercase a word, strip punctuation, and collapse runs of 3+ identical characters to one."""
    cleaned = (
        word.lower() if word.isalnum() else _NOT_ALPHANUMERIC.sub("", word.lower())
    )
    return (
        _REPEATED_CHARS.sub(r"\1", cleaned)
        if _REPEATED_CHARS.search(cleaned)
        else cleaned
    )


@dataclass(frozen=True)
class Sentences:
    """Sentences in a batch of texts, split at newlines and at ``.!?`` followed by whitespace.

    Attributes:
        words: all words. Four or more consecutive single characters ("l i k e") form one word.
        word_bounds: per-sentence offsets into the words.
        text_bounds: per-text offsets into the sentences.
    """

    words: Words
    word_bounds: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split texts into sentences. The texts must not be null."""
        words = Words.split(texts)
        codes = np.frombuffer(join_texts(texts, b" ")[0], np.uint8)
        has_trailing_punct = _TRAILING_PUNCTUATION[codes[words.ends - 1]] & (
            words.ends - words.starts > 1
        )
        words = _join_spaced_letters(
            replace(words, ends=words.ends - has_trailing_punct)
        )
        is_sentence_end = (
            _SENTENCE_TERMINATORS[codes[words.ends - 1]]
            | _SENTENCE_TERMINATORS[codes[words.ends]]
        )
        is_sentence_start = np.append(True, is_sentence_end)
        is_sentence_start[
            np.searchsorted(words.starts, np.flatnonzero(codes == ord("\n")))
        ] = True
        is_sentence_start[words.bounds] = True

        offsets = np.flatnonzero(is_sentence_start)
        chunk_counts = -(-np.diff(offsets) // MAX_WORDS)
        starts = (
            np.repeat(offsets[:-1], chunk_counts)
            + concat_ranges(0, chunk_counts) * MAX_WORDS
        )
        word_bounds = np.append(starts, offsets[-1])
        return cls(words, word_bounds, np.searchsorted(word_bounds, words.bounds))


def _join_spaced_letters(words: Words) -> Words:
    is_single_char = words.ends - words.starts == 1
    joins_previous = np.zeros(len(is_single_char) + 3, bool)
    joins_previous[1 : len(is_single_char)] = is_single_char[1:] & is_single_char[:-1]
    joins_previous[words.bounds] = False
    merge_starts = np.flatnonzero(
        joins_previous[:-2] & joins_previous[1:-1] & joins_previous[2:]
    )
    is_boundary = np.ones(len(is_single_char) + 1, bool)
    is_boundary[merge_starts[:, None] + np.arange(3)] = False
    return replace(
        words, starts=words.starts[is_boundary[:-1]], ends=words.ends[is_boundary[1:]]
    )
