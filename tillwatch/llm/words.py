"""Tokenization into spans of a shared buffer, which avoids allocating an object per word."""

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tillwatch.llm.arrays import lengths_to_offsets, mix64

SPACE = ord(" ")

# Words up to this many bytes use vectorized hashing, eight bytes at a time.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LENGTH_SEEDS = mix64(np.arange(1, _SHORT_WORD_BYTES + 2, dtype=np.uint64))


def _build_normalization_table(separators: bytes) -> bytes:
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


# Byte translation tables that lowercase A-Z and replace word separators with spaces.
WHITESPACE_TRANSLATION = _build_normalization_table(string.whitespace.encode())
PUNCTUATION_TRANSLATION = _build_normalization_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def build_byte_mask(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for ``members``."""
    return np.isin(np.arange(256), list(members))


LETTERS = build_byte_mask(string.ascii_letters.encode())


def join_texts(texts: pa.Array, separator: bytes) -> tuple[bytes, np.ndarray]:
    """Return a space-padded UTF-8 buffer of ``separator``-prefixed texts, and their offsets."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    lengths = np.array([len(text) + len(separator) for text in encoded], np.int64)
    return separator.join([b"", *encoded, b" " * 8]), lengths_to_offsets(lengths) + len(
        separator
    )


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as offsets into one buffer.

    Attributes:
        data: the concatenated texts, followed by at least eight bytes of padding.
        origins: the start offset of each text in ``data``, plus a final sentinel offset.
        starts: the start offset of each word in ``data``.
        ends: the exclusive end offset of each word.
    """

    data: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, translation: bytes = WHITESPACE_TRANSLATION
    ) -> "Words":
        """Lowercase and tokenize non-null texts. Every word in ``data`` is surrounded by spaces."""
        data, text_offsets = join_texts(texts, b" ")
        data = data.translate(translation)
        in_word = np.frombuffer(data, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        return cls(data, text_offsets, boundaries[::2] + 1, boundaries[1::2] + 1)

    @property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.ends, self.origins, "right")

    def spell(self, indices: np.ndarray | slice = slice(None)) -> list[str]:
        """Decode the words at ``indices`` to strings."""
        data = self.data
        spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [data[start:end].decode(errors="replace") for start, end in spans]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        prefixes = uint64_view[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = mix64(prefixes ^ _LENGTH_SEEDS.take(lengths, mode="clip"))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            blocks = uint64_view[self.starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ blocks)
            pending = pending[remaining > 8]
        for index in pending.tolist():
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes


class WordCache:
    """A fixed-size, direct-mapped cache of one number per word. Collisions evict the old entry."""

    def __init__(self, dtype: type, slot_bits: int = 22):
        self._shift = 64 - slot_bits
        self._hashes = np.zeros(2**slot_bits, np.uint64)
        self._values = np.zeros(2**slot_bits, dtype)

    def look_up(
        self, words: Words, compute: Callable[[list[str]], np.ndarray]
    ) -> np.ndarray:
        """Return each word's value, calling ``compute`` on the deduplicated cache misses."""
        hashes = words.hashes()
        slots = (hashes >> self._shift).view(np.int64)
        values = self._values.take(slots)
        misses = np.flatnonzero(self._hashes.take(slots) != hashes)
        if len(misses):
            _, first_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            new = misses[first_indices]
            values[misses] = compute(words.spell(new))[inverse]
            self._hashes[slots[new]], self._values[slots[new]] = (
                hashes[new],
                values[new],
            )
        return values
