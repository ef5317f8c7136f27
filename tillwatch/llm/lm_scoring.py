"""Score documents with a self-attention model and a unigram baseline, both trained in this module.

Both models lowercase A-Z, split on ASCII whitespace and append an end-of-sequence (EOS) token.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import lengths_to_offsets, row_sums
from tillwatch.llm.attention import (
    WINDOWS_PER_BATCH,
    AttentionModel,
    ModelShape,
    Trainer,
    Windows,
)
from tillwatch.llm.batches import (
    Columns,
    annotate,
    map_groups,
    map_slices,
    text_or_empty,
)
from tillwatch.llm.sampling import bounded_sample
from tillwatch.llm.subwords import SubwordEncoder
from tillwatch.llm.words import LETTERS, Words, build_byte_mask
from tillwatch.operators.joins import HotKeys
from tillwatch.workspace import materialize

SMOOTHING = 0.5

# Maximum number of word counts to broadcast (16 bytes each). Rarer words are looked up with a join.
MAX_BROADCAST_WORDS = 2**20

_WARM_UP_RATE, _RATE = 0.1, 0.01
_WORDS_PER_COUNT_BATCH = 2**22
_MIN_BLOCKS, _MAX_BLOCK_PARAMETERS = 64, 2**11
_REPLICAS_PER_TASK = 1024
_TRAILING_PUNCTUATION = build_byte_mask(b".,")

_REPLICA_SCHEMA = "copy long, block int, weight long, mean binary"
_SCORE_SCHEMA = "score double, n_subwords long, words long, known long, gain double, rare array<long>"


@dataclass(frozen=True)
class WordCounts:
    """Word frequency statistics for the training corpus.

    Attributes:
        table: ``word`` (a 64-bit hash) and its ``count``.
        ends: number of EOS tokens, one per text.
        tokens: total number of words and EOS tokens.
        distinct: vocabulary size, including EOS if it occurs.
        words_from: maps power-of-two thresholds to the number of words with at least that count.
    """

    table: DataFrame
    ends: int
    tokens: int
    distinct: int
    words_from: dict[int, int]


@dataclass(frozen=True)
class LanguageScorer:
    """A trained attention model with its tokenizer, and the word counts of its training texts."""

    model: AttentionModel
    encoder: Broadcast
    counts: WordCounts

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        tokenizer_path: str | None = None,
        shape: ModelShape = ModelShape(),
        warm_up_bytes: int = 4 * 2**20,
        warm_up_steps: int = 600,
    ) -> "LanguageScorer":
        """Train on all tokens of all texts, treating nulls as empty and keeping duplicate rows.

        The first pass counts words and subwords. In the second, each task trains a model replica
        on its whole partition, and the replicas are averaged, weighted by token count. The model
        therefore depends slightly on the partitioning. Empty input leaves it untrained.

        Args:
            warm_up_bytes: maximum size of the warm-up sample. Replicas can be averaged only if
                they start from a shared, roughly trained model.
            warm_up_steps: maximum number of warm-up steps.
        """
        sc = documents.sparkSession.sparkContext
        texts = documents.select(text_or_empty())
        local_encoder = SubwordEncoder(tokenizer_path)
        encoder = sc.broadcast(local_encoder)
        counts, id_counts = _count(texts, encoder, local_encoder.vocabulary_size)
        model = AttentionModel.untrained(id_counts, shape)

        sample = bounded_sample(
            texts.withColumn("all", F.lit(0)), "all", *[warm_up_bytes] * 2
        )
        sample_texts = pa.array(
            sorted(row.text for row in sample.collect()), pa.string()
        )
        model = _warm_up(
            model, _windows(model, local_encoder, sample_texts), warm_up_steps
        )

        train_replica = partial(_train_replica, sc.broadcast(model), encoder)
        if (
            average := _weighted_average(
                map_slices(texts, train_replica, _REPLICA_SCHEMA)
            )
        ) is not None:
            model = replace(model, parameters=average)
        return cls(model, encoder, counts)

    def score(
        self, documents: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
    ) -> DataFrame:
        """Score the full text of each row. Null or blank text is scored as a single EOS token.

        Returns:
            Per row: ``doc_id``; ``score``, the model's log10 probability over ``n_subwords``
            subwords; ``base_score``, the smoothed unigram log10 probability over ``n_tokens``
            tokens; ``n_known``, the number of those tokens seen in training; and ``train_tokens``,
            the token count of the training corpus.
        """
        sc = documents.sparkSession.sparkContext
        counts = self.counts
        cutoffs = [
            cutoff
            for cutoff, n in counts.words_from.items()
            if n <= max_broadcast_words
        ]
        is_frequent = F.col("count") >= min(cutoffs, default=counts.tokens + 1)
        frequent = sc.broadcast(
            _FrequentWords(counts.table.filter(is_frequent).toArrow())
        )

        score_batch = partial(
            _score_texts, sc.broadcast(self.model), self.encoder, frequent
        )
        scored = annotate(
            documents.select("doc_id", "text"), score_batch, _SCORE_SCHEMA
        ).drop("text")
        scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
        rare_totals = _rare_word_totals(scored, counts.table.filter(~is_frequent))

        oov_log_prob = math.log10(
            SMOOTHING / (counts.tokens + SMOOTHING * (counts.distinct + 1))
        )
        n_tokens = F.col("words") + 1
        n_known = (
            F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(counts.ends > 0)
        )
        gain = (
            F.col("gain")
            + F.coalesce("rare_gain", F.lit(0.0))
            + float(_log_frequency_gain(counts.ends))
        )
        return scored.join(rare_totals, "row", "left").select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            n_known.alias("n_known"),
            F.lit(counts.tokens).cast("long").alias("train_tokens"),
            (n_tokens * oov_log_prob + gain).alias("base_score"),
            "score",
            "n_subwords",
        )


@dataclass(frozen=True)
class _FrequentWords:
    table: pa.Table

    def gains(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the log-frequency gain of each word hash, defaulting to 0 if it is missing."""
        index, gains = self._lookup
        return gains[index.get_indexer(hashes)]

    @cached_property
    def _lookup(self) -> tuple[pd.Index, np.ndarray]:
        gains = np.append(_log_frequency_gain(self.table["count"].to_numpy()), 0)
        return pd.Index(self.table["word"].to_numpy()), gains


def _log_frequency_gain(count: np.ndarray | int) -> np.ndarray:
    """Return a token's smoothed log10 frequency minus that of an out-of-vocabulary token."""
    return np.log10(count / SMOOTHING + 1)


def _encode_subwords(
    encoder: SubwordEncoder, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each word with its leading space, returning subword ids and per-text offsets.

    A trailing period or comma is tokenized separately anyway, so splitting it off first greatly
    reduces the number of distinct words.
    """
    codes = np.frombuffer(words.data, np.uint8)
    punctuated = np.flatnonzero(_TRAILING_PUNCTUATION[codes[words.ends - 1]])
    punctuated = punctuated[LETTERS[codes[words.ends[punctuated] - 2]]]
    split_offsets = words.ends[punctuated] - 1
    starts = np.insert(words.starts - 1, punctuated + 1, split_offsets)
    ends = np.insert(words.ends, punctuated, split_offsets)
    return encoder.encode_words(replace(words, starts=starts, ends=ends))


def _windows(
    model: AttentionModel, encoder: SubwordEncoder, texts: pa.Array
) -> Windows:
    return model.windows(*_encode_subwords(encoder, Words.split(texts)))[0]


def _count(
    texts: DataFrame, encoder: Broadcast, eos_id: int
) -> tuple[WordCounts, np.ndarray]:
    """Count occurrences of each word and of each subword id up to and including ``eos_id``."""
    partial_counts = map_slices(
        texts, partial(_count_tokens, encoder), "is_word boolean, key long, count long"
    )
    totals = materialize(
        partial_counts.groupBy("is_word", "key").agg(F.sum("count").alias("count"))
    )
    id_totals = totals.filter(~F.col("is_word")).toArrow()
    id_counts = np.zeros(eos_id + 1)
    id_counts[id_totals["key"].to_numpy()] = id_totals["count"].to_numpy()

    word_counts = totals.filter("is_word").select(F.col("key").alias("word"), "count")
    exponent = F.length(F.bin("count")) - 1
    histogram = (
        word_counts.groupBy(exponent).agg(F.count("*"), F.sum("count")).collect()
    )
    n_words_by_cutoff = {
        2**min_exp: sum(n for exp, n, _ in histogram if exp >= min_exp)
        for min_exp, _, _ in histogram
    }
    n_texts = int(id_counts[eos_id])
    n_tokens = n_texts + sum(occurrences for _, _, occurrences in histogram)
    vocabulary_size = int(n_texts > 0) + max(n_words_by_cutoff.values(), default=0)
    return (
        WordCounts(word_counts, n_texts, n_tokens, vocabulary_size, n_words_by_cutoff),
        id_counts,
    )


def _count_tokens(
    encoder: Broadcast, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def to_columns(is_word: bool, keys: np.ndarray, counts: np.ndarray) -> Columns:
        return {
            "is_word": np.full(len(keys), is_word),
            "key": keys.view(np.int64),
            "count": counts,
        }

    id_counts = np.zeros(encoder.value.vocabulary_size + 1, np.int64)
    hash_buffer = []
    for batch in slices:
        words = Words.split(batch["text"])
        id_counts += np.bincount(
            _encode_subwords(encoder.value, words)[0], minlength=len(id_counts)
        )
        id_counts[-1] += len(batch)
        hash_buffer.append(words.hashes())
        if sum(map(len, hash_buffer)) >= _WORDS_PER_COUNT_BATCH:
            yield to_columns(
                True, *np.unique(np.concatenate(hash_buffer), return_counts=True)
            )
            hash_buffer = []
    if hash_buffer:
        yield to_columns(
            True, *np.unique(np.concatenate(hash_buffer), return_counts=True)
        )
    yield to_columns(False, np.flatnonzero(id_counts), id_counts[id_counts > 0])


def _warm_up(model: AttentionModel, windows: Windows, max_steps: int) -> AttentionModel:
    trainer = Trainer(model)
    rng = np.random.default_rng(0)
    n_windows = len(windows.symbols)
    batch_size = min(WINDOWS_PER_BATCH // 4, n_windows // 16 + 1)
    steps = min(max_steps, n_windows)
    for step in range(steps):
        batch = windows.take(rng.integers(n_windows, size=batch_size))
        trainer.step(batch, _RATE + (_WARM_UP_RATE - _RATE) * (1 - step / steps))
    return trainer.model


def _train_replica(
    start: Broadcast, encoder: Broadcast, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Train a replica for one epoch on a partition and yield its parameters in blocks."""
    trainer = Trainer(start.value)
    rng = np.random.default_rng(0)
    for batch in slices:
        windows = _windows(trainer.model, encoder.value, batch["text"])
        shuffled = rng.permutation(len(windows.symbols))
        for window_indices in np.array_split(
            shuffled, math.ceil(len(shuffled) / WINDOWS_PER_BATCH)
        ):
            trainer.step(windows.take(window_indices), _RATE)
    if trainer.tokens:
        parameters = trainer.model.parameters
        block_count = max(
            _MIN_BLOCKS, math.ceil(len(parameters) / _MAX_BLOCK_PARAMETERS)
        )
        blocks = np.array_split(parameters, block_count)
        yield {
            "copy": [TaskContext.get().partitionId()] * len(blocks),
            "block": range(len(blocks)),
            "weight": [trainer.tokens] * len(blocks),
            "mean": [block.tobytes() for block in blocks],
        }


def _weighted_average(replicas: DataFrame) -> np.ndarray | None:
    """Average the replicas with a per-block tree aggregation, so each task gets only a few MB."""

    def average_block(group: pa.Table) -> Columns:
        group = group.sort_by("copy")
        means = [np.frombuffer(mean, np.float32) for mean in group["mean"].to_pylist()]
        weights = group["weight"].to_numpy()
        mean = np.average(means, axis=0, weights=weights).astype(np.float32)
        key = {"copy": group["parent"][:1], "block": group["block"][:1]}
        return key | {"weight": [weights.sum()], "mean": [mean.tobytes()]}

    replicas = materialize(replicas)
    max_replica_id = replicas.agg(F.max("copy")).first()[0]
    if max_replica_id is None:
        return None
    while max_replica_id > 0:
        max_replica_id //= _REPLICAS_PER_TASK
        grouped = replicas.withColumn(
            "parent", F.expr(f"copy DIV {_REPLICAS_PER_TASK}")
        )
        replicas = map_groups(
            grouped, ["parent", "block"], average_block, _REPLICA_SCHEMA
        )
    blocks = sorted(replicas.select("block", "mean").collect())
    return np.frombuffer(b"".join(mean for _, mean in blocks), np.float32)


def _score_texts(
    model: Broadcast, encoder: Broadcast, frequent: Broadcast, texts: pa.Array
) -> Columns:
    words = Words.split(texts)
    ids, id_offsets = _encode_subwords(encoder.value, words)
    hashes = words.hashes().view(np.int64)
    word_offsets = words.bounds
    gains = frequent.value.gains(hashes)
    rare_counts = row_sums(gains == 0, word_offsets, np.int64)
    return {
        "score": model.value.log_probabilities(ids, id_offsets) / math.log(10),
        "n_subwords": np.diff(id_offsets) + 1,
        "words": np.diff(word_offsets),
        "known": np.diff(word_offsets) - rare_counts,
        "gain": row_sums(gains, word_offsets),
        "rare": pa.ListArray.from_arrays(
            lengths_to_offsets(rare_counts), hashes[gains == 0]
        ),
    }


def _rare_word_totals(scored: DataFrame, rare_counts: DataFrame) -> DataFrame:
    """Count each row's rare words that were seen in training and sum their gains.

    The join is salted against skew: a word that is rare in training may be in most scored texts.
    """
    occurrences = scored.select("row", F.explode("rare").alias("word"))
    hot_keys = HotKeys(occurrences, ["word"])
    matched = hot_keys.spread(occurrences, ["row"]).join(
        hot_keys.replicate(rare_counts), ["word", *hot_keys.salts]
    )
    gain = F.sum(F.log10(F.col("count") / SMOOTHING + 1))
    return matched.groupBy("row").agg(
        F.count("*").alias("rare_known"), gain.alias("rare_gain")
    )
