"""Encode texts as subword token ids using a ``tokenizers`` file."""

import json
import os
import re
from array import array
from functools import cached_property
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tillwatch.llm.arrays import lengths_to_offsets, concat_ranges
from tillwatch.llm.words import (
    LETTERS,
    SPACE,
    WordCache,
    Words,
    build_byte_mask,
    join_texts,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A worker clears its word cache once it holds more than this many token ids.
MAX_REMEMBERED_IDS = 12 * 2**20

# Byte-level pre-tokenization pattern (for one word per line), and the character-to-byte mapping
# used in tokenizer files.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\n"
_SHOWN = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
_BYTE_OF = {chr(byte): byte for byte in _SHOWN} | {
    chr(code): byte
    for code, byte in enumerate(sorted(set(range(256)) - set(_SHOWN)), 256)
}

# Matches words with no special tokens, whose characters have the same category in every Unicode
# version.
_IS_ORDINARY = re.compile(r" ?[!-;=-~\xa1-\u036f\u0400-\u04ff]{1,100}").fullmatch

_VISIBLE = bytes(range(0x21, 0x7F))

# In UTF-8, all non-ASCII whitespace starts with one of these bytes.
_WHITESPACE_LEADS = b"\xc2\xe1\xe2\xe3"
_STARTS_VISIBLE = build_byte_mask(
    _VISIBLE + bytes(range(0xC2, 0x100))
) & ~build_byte_mask(_WHITESPACE_LEADS)


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    """Return the path of the named tokenizer file under ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class SubwordEncoder:
    """A faster, cached equivalent of ``Tokenizer.encode(text, add_special_tokens=False).ids``.

    Byte-level tokenizers never merge across the start of a word, so texts are split there and only
    uncached words are tokenized. Other tokenizers fall back to encoding whole texts. Broadcast the
    encoder so that executors don't need the tokenizer file and can reuse the cache across tasks.
    """

    def __init__(self, path: str | None = None):
        self._definition = Path(path or get_tokenizer_path()).read_text(
            encoding="utf-8"
        )
        self._memo: WordCache | None = None
        self._remembered = array("I")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @property
    def vocabulary_size(self) -> int:
        """The number of tokens in the vocabulary."""
        return self._tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids and per-text offsets."""
        if self._can_cut:
            return self.encode_words(_split_at_token_boundaries(texts))
        ids_per_text = [*map(self._ids_of, texts.to_pylist())]
        ids = np.fromiter(chain.from_iterable(ids_per_text), np.uint32)
        return ids, lengths_to_offsets(np.array([*map(len, ids_per_text)], np.int64))

    def encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word independently and return ids and offsets as ``encode`` does."""
        if self._memo is None or len(self._remembered) > MAX_REMEMBERED_IDS:
            self._memo, self._remembered = WordCache(np.int64), array("I")
        spans = self._memo.look_up(words, self._remember)
        counts = spans & 0xFFFFFFFF
        ids = np.frombuffer(self._remembered, np.uint32).take(
            concat_ranges(spans >> 32, counts)
        )
        return ids, lengths_to_offsets(counts)[words.bounds]

    def _remember(self, words: list[str]) -> np.ndarray:
        """Tokenize words, cache their ids, and return spans packed as ``offset << 32 | count``."""
        use_fast_path = np.array([*map(bool, map(_IS_ORDINARY, words))]) & bool(
            self._ranked_merges
        )
        spans = np.zeros(len(words), np.int64)
        if use_fast_path.any():
            lines = "\n".join([*compress(words, use_fast_path.tolist()), ""])
            ids = self._ranked_merges.encode_to_numpy(lines, disallowed_special=())
            line_ends = np.flatnonzero(ids == ids[-1])
            counts = np.diff(line_ends, prepend=-1) - 1
            spans[use_fast_path] = (
                len(self._remembered) + lengths_to_offsets(counts)[:-1]
            ) << 32 | counts
            self._remembered.frombytes(np.delete(ids, line_ends).tobytes())
        for index in np.flatnonzero(~use_fast_path).tolist():
            ids = self._ids_of(words[index])
            spans[index] = len(self._remembered) << 32 | len(ids)
            self._remembered.extend(ids)
        return spans

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def _ranked_merges(self) -> tiktoken.Encoding | None:
        """The equivalent ``tiktoken`` encoding, or None if the tokenizer is incompatible.

        ``tiktoken`` ranks merges by token id, so the ids must follow the merge order.
        """
        model = json.loads(self._definition)["model"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        if (
            not self._can_cut
            or "merges" not in model
            or any(map(model.get, unsupported_options))
        ):
            return None
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merged_tokens = ["".join(pair) for pair in pairs]
        ids = [model["vocab"][token] for token in merged_tokens]
        if ids != sorted(set(ids)) or not _BYTE_OF.keys() <= model["vocab"].keys():
            return None
        tokens = [*_BYTE_OF, *merged_tokens]
        ranks = {
            bytes(map(_BYTE_OF.get, token)): model["vocab"][token] for token in tokens
        }
        return tiktoken.Encoding(
            "own", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _can_cut(self) -> bool:
        """Whether the tokenizer is compatible with ``_split_at_token_boundaries``."""
        definition = json.loads(self._definition)
        pre_tokenizer = definition.get("pre_tokenizer") or {}
        return (
            definition.get("normalizer") is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and all(map(_is_plain_added_token, definition.get("added_tokens", ())))
        )


def _is_plain_added_token(token: dict) -> bool:
    is_never_split = token["content"].startswith("<") and not set(
        token["content"]
    ) & set(" \n.,")
    return is_never_split and not any(
        token.get(flag) for flag in ("lstrip", "rstrip", "single_word")
    )


def _split_at_token_boundaries(texts: pa.Array) -> Words:
    """Split before a word's leading space, around a lone newline, and between a letter and ``.,``."""
    data, text_offsets = join_texts(texts, b"")
    codes = np.frombuffer(data, np.uint8)
    word_start_mask = _STARTS_VISIBLE & ~build_byte_mask(b"<")
    spaces = np.flatnonzero(codes[: text_offsets[-1]] == SPACE)
    newlines = np.flatnonzero(codes == ord("\n"))
    newlines = newlines[
        build_byte_mask(_VISIBLE)[codes[newlines - 1]]
        & word_start_mask[codes[newlines + 1]]
    ]
    punctuation = np.flatnonzero((codes == ord(".")) | (codes == ord(",")))

    is_boundary = np.zeros(len(codes), bool)
    is_boundary[spaces[word_start_mask[codes[spaces + 1]]]] = True
    is_boundary[punctuation[LETTERS[codes[punctuation - 1]]]] = True
    is_boundary[newlines] = is_boundary[newlines + 1] = is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words(data, text_offsets, boundaries[:-1], boundaries[1:])
