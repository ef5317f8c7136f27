"""Detect benchmark contamination in a corpus using an Aho-Corasick automaton."""

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, partial
from itertools import chain, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    lengths_to_offsets,
    lookup_sorted,
    concat_ranges,
    run_offsets,
)
from tillwatch.llm.batches import Columns, annotate, pack_binary_rows
from tillwatch.llm.words import PUNCTUATION_TRANSLATION, SPACE, Words
from tillwatch.workspace import IterationState

WINDOW_WORDS = 10

# Maximum benchmark text per automaton. With ten-word windows a worker needs about 20 times as much
# memory.
AUTOMATON_BYTES = 16 * 2**20

# The automaton scans a state's edges linearly, so word ids are reduced modulo this alphabet size.
_SYMBOLS = 63

_SPANS = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_FOUND = f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS}"

Span = tuple[int, int, int, int]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Flag the words in each document that match a word window (n-gram) from a benchmark item.

    Both inputs are normalised the same way: A-Z is lower-cased, and any non-alphanumeric ASCII
    character separates words. A field shorter than a window is treated as one window. All items
    are compiled into one automaton, which scans each document once, without a shuffle.

    A null or empty text has no words and is not contaminated. Duplicate documents each keep their
    row, while duplicate items count once. An item with a null id flags words but is omitted from
    ``item_ids``, and an item with no words matches nothing. An empty benchmark flags no documents,
    and an empty corpus returns no rows.

    Args:
        benchmark: ``item_id`` and the ``fields`` to search for, such as a question and its answer.
        automaton_bytes: the maximum size of benchmark text to broadcast at once. A larger benchmark
            gives the same result in several passes, each of which reads and rewrites the documents.

    Returns:
        The documents with ``n_words``, ``n_hit`` (words in any matched window), ``item_ids``
        (sorted strings), ``contaminated`` and ``spans``. A span is a run of matched words, given as
        zero-based, end-exclusive offsets in both words and code points of the original text. Input
        columns with these names are replaced.
    """
    sc = documents.sparkSession.sparkContext
    empty_cols = {
        "item_ids": F.array().cast("array<string>"),
        "spans": F.array().cast(_SPANS),
    }
    result_df = documents.withColumns(empty_cols)
    state = None
    for batch_index, items in enumerate(
        _batch_benchmark_items(benchmark, fields, automaton_bytes)
    ):
        if batch_index == 1:
            state = IterationState(result_df)
        elif state:
            state.advance(result_df)
        scan = partial(_scan, sc.broadcast(WindowMatcher(items, window_words)))
        result_df = annotate(
            state.rows if state else result_df, scan, _FOUND, also=list(empty_cols)
        )
    return result_df.withColumn("contaminated", F.col("n_hit") > 0)


class WindowMatcher:
    """An index of benchmark word windows, built lazily in the process that uses it."""

    def __init__(self, items: Sequence[tuple[str | None, str]], window_words: int):
        self._items = items
        self._window_words = window_words

    @cached_property
    def index(self) -> "_WindowIndex":
        """The automaton and window lookup tables, built on first access."""
        return _WindowIndex(self._items, self._window_words)


class _Windows(NamedTuple):
    """Sorted fixed-width windows of word ids, with the index of each window's source item."""

    keys: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, offsets: np.ndarray, items: np.ndarray, width: int
    ) -> "_Windows":
        counts = np.diff(offsets)[items] - width + 1
        keys = _window_keys(ids, concat_ranges(offsets[items], counts), width)
        item_indices = np.repeat(items.astype(np.int32), counts)[keys.argsort()]
        keys.sort()
        return cls(keys, item_indices)

    def owners_at(self, places: np.ndarray) -> list[int]:
        """Return the indices of the items that contain any of the given windows.

        ``places`` holds the position of each window's first occurrence in ``keys``.
        """
        places = np.unique(places)
        counts = np.searchsorted(self.keys, self.keys[places], "right") - places
        return np.unique(self.owners[concat_ranges(places, counts)]).tolist()


class _WindowIndex:
    """An automaton over word ids, with at most one state per word of the benchmark items.

    Items are split into half-window blocks, so that every window contains a complete block. An item
    shorter than a window is a single block. The automaton finds candidate blocks, and the windows
    around each are then verified by exact comparison with the items' word ids.
    """

    def __init__(self, items: Sequence[tuple[str | None, str]], window_words: int):
        self._item_ids = [item_id for item_id, _ in items]
        self._width = window_words
        self._block = (window_words + 1) // 2
        self._vocabulary: dict[bytes, int] = {}
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        encoded = [self._add(text) for _, text in items]
        self._automaton.make_automaton()

        ids = np.concatenate([np.zeros(0, np.uint32), *encoded])
        offsets = lengths_to_offsets(
            np.array([len(item) for item in encoded], np.int64)
        )
        widths = np.minimum(np.diff(offsets), window_words)
        self._windows = {
            width: _Windows.of(ids, offsets, np.flatnonzero(widths == width), width)
            for width in np.unique(widths[widths > 0]).tolist()
        }

    def matches(self, words: Words) -> Iterator[tuple[int, np.ndarray, int, set[str]]]:
        """Yield (row, start word offsets, width, item ids) for each text and width with matches."""
        if not self._windows:
            return
        ids, offsets = self._ids_of(words), words.bounds
        blocks = np.fromiter(
            chain.from_iterable(self._automaton.iter(_encode_word_ids(ids))), np.int64
        )
        last_indices, lengths = blocks.reshape(-1, 2).T
        for width, windows in self._windows.items():
            block_size = self._block if width == self._width else width
            min_starts = last_indices[lengths == block_size] + 1 - width
            starts = np.unique(
                (min_starts[:, None] + np.arange(width - block_size + 1)).clip(0)
            )
            rows = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + width <= offsets[rows + 1]
            if not in_bounds.any():
                continue
            positions = lookup_sorted(
                windows.keys, _window_keys(ids, starts[in_bounds], width)
            )
            is_hit = positions < len(windows.keys)
            starts = starts[in_bounds][is_hit]
            rows = rows[in_bounds][is_hit]
            positions = positions[is_hit]
            for lo, hi in pairwise(run_offsets(rows).tolist()):
                row, item_indices = rows[lo], windows.owners_at(positions[lo:hi])
                item_ids = {self._item_ids[index] for index in item_indices} - {None}
                yield row, starts[lo:hi] - offsets[row], width, item_ids

    def _add(self, text: str) -> np.ndarray:
        """Index an item's words and blocks, and return its one-based word ids."""
        words = text.encode().translate(PUNCTUATION_TRANSLATION).split()
        vocab = self._vocabulary
        ids = np.array(
            [vocab.setdefault(word, len(vocab) + 1) for word in words], np.uint32
        )
        if encoded := _encode_word_ids(ids):
            block_size = self._block if len(ids) >= self._width else len(ids)
            for start in range(0, len(ids) - block_size + 1, block_size):
                self._automaton.add_word(encoded[start : start + block_size])
        return ids

    def _ids_of(self, words: Words) -> np.ndarray:
        """Look up the id of each word, using 0 for out-of-vocabulary words."""
        text_bytes = np.frombuffer(words.data, np.uint8)
        word_array = pack_binary_rows(
            text_bytes[text_bytes != SPACE],
            lengths_to_offsets(words.ends - words.starts),
        )
        encoded = word_array.dictionary_encode()
        ids = [self._vocabulary.get(word, 0) for word in encoded.dictionary.to_pylist()]
        return np.array(ids, np.uint32)[encoded.indices.to_numpy()]


def _encode_word_ids(ids: np.ndarray) -> str:
    """Encode each word id as one character. Unknown words get a sentinel that no block contains."""
    return np.where(ids > 0, ids % _SYMBOLS + 2, 1).astype(np.uint8).tobytes().decode()


def _window_keys(ids: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a byte string key for the window at each offset in ``starts``."""
    windows = np.lib.stride_tricks.sliding_window_view(ids, width)[starts]
    return windows.view(f"S{width * ids.itemsize}").ravel()


def _batch_benchmark_items(
    benchmark: DataFrame, fields: Sequence[str], max_bytes: int
) -> Iterator[list[tuple]]:
    """Yield batches of distinct (item id, text) pairs with at most ``max_bytes`` of text.

    An oversized text gets its own batch. At least one batch is yielded, even if it is empty.
    """
    texts = F.explode(F.array(*[F.col(field).cast("string") for field in fields]))
    items = benchmark.select(F.col("item_id").cast("string"), texts.alias("text"))
    batch, batch_bytes = [], 0
    for item_id, text in items.filter(F.col("text") != "").distinct().toLocalIterator():
        if batch and batch_bytes + len(text.encode()) > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append((item_id, text))
        batch_bytes += len(text.encode())
    yield batch


def _scan(
    matcher: Broadcast, texts: pa.Array, item_ids: pa.Array, spans: pa.Array
) -> Columns:
    """Scan texts with one automaton and merge its matches with those from previous passes."""
    words = Words.split(texts, PUNCTUATION_TRANSLATION)
    offsets = words.bounds
    items = [set(previous) for previous in item_ids.to_pylist()]
    row_spans = [
        [tuple(span.values()) for span in previous] for previous in spans.to_pylist()
    ]
    for row, starts, width, matched_ids in matcher.value.index.matches(words):
        items[row].update(matched_ids)
        row_spans[row] = _merge_spans(
            [
                *row_spans[row],
                *_to_char_spans(words, row, offsets[row], starts, starts + width),
            ]
        )
    return {
        "n_words": np.diff(offsets),
        "n_hit": [sum(end - start for start, end, _, _ in row) for row in row_spans],
        "item_ids": [sorted(row) for row in items],
        "spans": row_spans,
    }


def _to_char_spans(
    words: Words, row: int, word_offset: int, starts: np.ndarray, ends: np.ndarray
) -> Iterable[Span]:
    """Convert word ranges to spans that include code point offsets into the original text."""
    byte_offset = words.origins[row]
    text_bytes = np.frombuffer(words.data, np.uint8)[
        byte_offset : words.origins[row + 1]
    ]
    code_point_offsets = lengths_to_offsets(text_bytes & 0xC0 != 0x80)
    char_starts = code_point_offsets[words.starts[word_offset + starts] - byte_offset]
    char_ends = code_point_offsets[words.ends[word_offset + ends - 1] - byte_offset]
    return zip(starts.tolist(), ends.tolist(), char_starts.tolist(), char_ends.tolist())


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for first_word, end_word, start, end in sorted(spans):
        if not merged or first_word > merged[-1][1]:
            merged.append((first_word, end_word, start, end))
        elif end_word > merged[-1][1]:
            merged[-1] = (merged[-1][0], end_word, merged[-1][2], end)
    return merged
