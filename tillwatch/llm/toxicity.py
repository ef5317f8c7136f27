"""Toxicity classification using a sentence-level SVM with a subsequence string kernel.

The kernel between two sentences is the sum of the kernels between their words, approximated using
landmark words. A sentence's margin is therefore the bias plus one score per word, and workers cache
these scores. Logistic regression converts a document's sentence margins into its toxicity score.
"""

import random
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import lengths_to_offsets, row_sums
from tillwatch.llm.batches import Columns, annotate, map_slices
from tillwatch.llm.sampling import bounded_sample
from tillwatch.llm.sentences import Sentences, plain
from tillwatch.llm.string_kernel import Landmarks, SubsequenceKernel, fit_svm
from tillwatch.llm.words import WordCache
from tillwatch.operators.joins import Lookup
from tillwatch.workspace import materialize, scratch_scope

_MAX_LANDMARK_CHARACTERS = 40
_OBFUSCATIONS_PER_WORD = 24
_SENTENCES_PER_TEXT = 4
_SENTENCES_PER_BLOCK = 1024

# Log-likelihood ratio at which a word-label association is significant, even among a million words.
_SIGNIFICANCE_THRESHOLD = 15

# The bias is fixed so that a sentence resembling no landmark lies on the clean-class margin.
_BIAS = -1.0

# Sentences above this margin may be toxic: they are used for training and add to the text's score.
_UNCERTAIN_SCORE_THRESHOLD = -0.5

# Initial calibration weights for ``SentenceSvm.evidence``: only the maximum margin contributes.
_UNCALIBRATED_WEIGHTS = np.array([0.0, 3.0, 0.0, 0.0])

# A sentence's normalized words, sorted by descending toxicity.
Sentence = tuple[str, ...]


@dataclass(frozen=True)
class SentenceSvm:
    """SVM whose sentence margin is the bias plus a weighted sum of word-landmark similarities."""

    landmarks: Landmarks
    weights: np.ndarray

    @classmethod
    def guess(
        cls, seed_scores: dict[str, float], kernel: SubsequenceKernel
    ) -> "SentenceSvm":
        """Build an initial model that scores words by their similarity to scored seed words."""
        landmarks = Landmarks(tuple(seed_scores), kernel)
        density = landmarks.similarities(landmarks.words).sum(axis=1).clip(1)
        return cls(
            landmarks, np.array([*seed_scores.values()], np.float32) / np.sqrt(density)
        )

    @classmethod
    def fit(
        cls,
        toxic: Sequence[Sentence],
        clean: Sequence[Sentence],
        landmarks: Landmarks,
        cost: float,
    ) -> "SentenceSvm":
        """Fit the SVM on the Nystroem features of labelled sentences."""
        sentences = [*toxic, *clean]
        whitening = landmarks.whitening().astype(np.float32)
        features = np.zeros((len(sentences), whitening.shape[1]), np.float32)
        for start in range(0, len(sentences), _SENTENCES_PER_BLOCK):
            block = sentences[start : start + _SENTENCES_PER_BLOCK]
            words = pa.array(
                chain.from_iterable(block), pa.string()
            ).dictionary_encode()
            word_similarities = landmarks.similarities(words.dictionary.to_pylist())
            word_ids = np.split(
                words.indices.to_numpy(), lengths_to_offsets([*map(len, block)])[1:-1]
            )
            sentence_similarities = np.array(
                [word_similarities[ids].sum(axis=0) for ids in word_ids]
            )
            features[start : start + len(block)] = sentence_similarities @ whitening
        weights = fit_svm(features, np.arange(len(sentences)) < len(toxic), _BIAS, cost)
        return cls(landmarks, (whitening @ weights).astype(np.float32))

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Compute the calibration features for each text.

        The columns are an intercept, the maximum sentence margin (clipped), log1p of the total
        margin in excess of the uncertainty threshold, and log1p of the sentence count.
        """
        sentences = Sentences.of(texts)
        margins = row_sums(self.word_values(sentences), sentences.word_bounds) + _BIAS
        offsets = sentences.text_bounds
        counts = np.diff(sentences.text_bounds)
        max_margins = np.full(len(texts), -np.inf)
        max_margins[counts > 0] = np.maximum.reduceat(margins, offsets[:-1][counts > 0])
        excess_margins = row_sums(
            (margins - _UNCERTAIN_SCORE_THRESHOLD).clip(0), offsets
        )
        intercept = np.ones(len(texts))
        return np.column_stack(
            [
                intercept,
                max_margins.clip(-1, 1),
                np.log1p(excess_margins),
                np.log1p(counts),
            ]
        )

    def word_values(self, sentences: Sentences) -> np.ndarray:
        """Return each word's contribution to its sentence's margin. Consecutive repeats score 0."""

        def score_words(words: list[str]) -> np.ndarray:
            return self.landmarks.weighted_sums([*map(plain, words)], self.weights)

        scores = self._memo.look_up(sentences.words, score_words)
        is_repeat = np.zeros(len(scores) + 1, bool)
        is_repeat[1:-1] = scores[1:] == scores[:-1]
        is_repeat[sentences.word_bounds] = False
        return np.where(is_repeat[:-1], 0, scores)

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(np.float32)


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence SVM and the calibration weights that map its output to a toxicity probability."""

    svm: SentenceSvm
    calibration: np.ndarray

    @classmethod
    def train(
        cls,
        labelled_df: DataFrame,
        landmark_count: int = 640,
        cost: float = 1.0,
        passes: int = 2,
        max_class_bytes: int = 6 * 2**20,
        kernel: SubsequenceKernel = SubsequenceKernel(),
    ) -> "ToxicityModel":
        """Train on ``text`` and ``toxic`` (0 or 1). A text may be a sentence or a whole document.

        Uses multiple-instance learning (Andrews et al., 2002): a clean text has only clean
        sentences, and a toxic text has at least one toxic sentence. Each pass selects every text's
        highest-scoring sentences, assigns them the text's label, and refits the SVM. The first pass
        is seeded with the words most associated with toxic texts. Landmarks are chosen from the
        top-scoring words of the selected sentences in both classes.

        Rows containing nulls are dropped, and the rest are deduplicated. If either class is missing
        or has no words, the model predicts clean for every text.

        Args:
            cost: SVM penalty (C), which trades training error against margin width.
            max_class_bytes: Maximum bytes of text to sample per label.
        """
        sc = labelled_df.sparkSession.sparkContext
        examples_df = labelled_df.select(
            F.col("toxic").cast("int").alias("toxic"), "text"
        )
        valid_df = examples_df.filter("toxic IN (0, 1)")
        with scratch_scope():
            sample_df = materialize(
                bounded_sample(valid_df, "toxic", max_class_bytes, 2 * max_class_bytes)
            )
            seed_scores = _score_toxic_words(sample_df, landmark_count // 2)
            svm, clean = SentenceSvm.guess(seed_scores, kernel), set()
            if not seed_scores:
                return cls(svm, _UNCALIBRATED_WEIGHTS)
            for pass_index in range(passes):
                select_sentences = partial(
                    _select_most_toxic_sentences, sc.broadcast(svm), pass_index == 0
                )
                top_sentences = map_slices(
                    sample_df, select_sentences, "toxic int, words array<string>"
                ).collect()
                toxic = sorted(
                    {tuple(words) for label, words in top_sentences if label}
                )
                clean |= {tuple(words) for label, words in top_sentences if not label}
                landmarks = Landmarks(
                    _select_leading_words(toxic, sorted(clean), landmark_count), kernel
                )
                svm = SentenceSvm.fit(
                    [*toxic, *_obfuscate_sentences(toxic)],
                    sorted(clean),
                    landmarks,
                    cost,
                )

            compute_features = partial(_compute_evidence, sc.broadcast(svm))
            features_df = annotate(
                sample_df, compute_features, "evidence array<double>"
            ).select("evidence", "toxic")
            return cls(
                svm, _calibrate(*map(np.array, zip(*sorted(features_df.collect()))))
            )

    def score(self, documents: DataFrame) -> DataFrame:
        """Score each document independently using all of its sentences, without a shuffle.

        Returns:
            The documents with ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5).
            Null or blank texts score 0.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        scored_df = annotate(
            documents,
            lambda texts: broadcast_model.value.predict(texts),
            "score double",
        )
        return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def predict(self, texts: pa.Array) -> Columns:
        """Return the toxicity ``score`` of each text."""
        features = self.svm.evidence(texts)
        return {"score": _sigmoid(features @ self.calibration) * (features[:, -1] > 0)}


def with_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text`` and ``toxic`` for labelled documents, using each document's maximum label."""
    valid_labels = labels.select("doc_id", "toxic").dropna()
    label_lookup = Lookup.of(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), ["doc_id"]
    )
    return label_lookup.attach(
        documents.select("doc_id", "text"), spread_by="text"
    ).drop("doc_id")


def _score_toxic_words(sample_df: DataFrame, max_words: int) -> dict[str, float]:
    """Return the top words, scored by significance-weighted association with the toxic label."""
    label_counts = dict(sample_df.groupBy("toxic").count().collect())
    if len(label_counts) < 2:
        return {}
    partial_counts_df = map_slices(
        sample_df, _count_document_frequencies, "word string, toxic long, texts long"
    )
    counts_df = partial_counts_df.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "texts"))
    )
    base_rate = label_counts[1] / (label_counts[0] + label_counts[1])
    toxic_rate = F.col("toxic") / F.col("texts")
    log_likelihood_ratio = F.col("toxic") * F.log(
        toxic_rate / base_rate
    ) + F.zeroifnull(
        (F.col("texts") - F.col("toxic")) * F.log((1 - toxic_rate) / (1 - base_rate))
    )
    confidence = F.least(F.lit(1), log_likelihood_ratio / _SIGNIFICANCE_THRESHOLD) ** 2
    score = confidence * (toxic_rate - base_rate) / (1 - base_rate)
    ranked_df = counts_df.filter(toxic_rate > base_rate).orderBy(
        score.desc(), F.desc("toxic"), F.hash("word")
    )
    return dict(ranked_df.limit(max_words).select("word", score).collect())


def _count_document_frequencies(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each word's toxic and total document frequencies, per batch."""
    for batch in slices:
        words = Sentences.of(batch["text"]).words
        _, first_indices, word_ids = np.unique(
            words.hashes(), return_index=True, return_inverse=True
        )
        encoded_words = pa.array(
            [*map(plain, words.spell(first_indices))], pa.string()
        ).dictionary_encode()
        word_ids = encoded_words.indices.to_numpy()[word_ids]
        counts = np.zeros((2, len(encoded_words.dictionary)), np.int64)
        for label, (start, end) in zip(
            batch["toxic"].to_pylist(), pairwise(words.bounds)
        ):
            counts[label, word_ids[start:end]] += 1
        lengths = np.array(
            [len(word) for word in encoded_words.dictionary.to_pylist()], np.int64
        )
        valid_ids = np.flatnonzero(
            (lengths > 0) & (lengths <= _MAX_LANDMARK_CHARACTERS)
        )
        yield {
            "word": encoded_words.dictionary.take(valid_ids),
            "toxic": counts[1, valid_ids],
            "texts": counts.sum(axis=0)[valid_ids],
        }


def _select_most_toxic_sentences(
    svm: Broadcast, by_worst_word: bool, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each text's top-scoring sentence, plus the next few above the uncertainty threshold.

    ``by_worst_word`` uses max pooling instead of sum pooling. This is needed until the SVM has been
    trained on clean sentences, because the scores of harmless words would otherwise accumulate.
    """
    pooling_op = np.maximum if by_worst_word else np.add
    for batch in slices:
        sentences = Sentences.of(batch["text"])
        scores = svm.value.word_values(sentences)
        offsets = sentences.word_bounds
        margins = pooling_op.reduceat(scores, offsets[:-1]) + _BIAS
        selected = {"toxic": [], "words": []}
        for label, (start, end) in zip(
            batch["toxic"].to_pylist(), pairwise(sentences.text_bounds)
        ):
            top_indices = start + np.argsort(-margins[start:end])[:_SENTENCES_PER_TEXT]
            for index in top_indices[
                : max(
                    1,
                    np.count_nonzero(margins[top_indices] > _UNCERTAIN_SCORE_THRESHOLD),
                )
            ]:
                order = offsets[index] + np.argsort(
                    -scores[offsets[index] : offsets[index + 1]]
                )
                selected["toxic"].append(label)
                selected["words"].append(
                    [*dict.fromkeys(map(plain, sentences.words.spell(order)))]
                )
        yield selected


def _select_leading_words(
    toxic: Sequence[Sentence], clean: Sequence[Sentence], max_words: int
) -> Sentence:
    """Select the most common top-scoring words: up to half from ``toxic``, the rest from ``clean``."""
    selected: dict[str, int] = {}
    for sentences, limit in ((toxic, max_words // 2), (clean, max_words)):
        top_word_counts = Counter(
            words[0][:_MAX_LANDMARK_CHARACTERS] for words in sentences
        )
        selected |= top_word_counts.most_common(limit - len(selected))
    return tuple(selected)


def _obfuscate_sentences(toxic: Iterable[Sentence]) -> Iterator[Sentence]:
    """Augment sentences whose top-scoring word recurs by inserting a random digit into that word."""
    rng, seen_counts = random.Random(0), Counter()
    for word, *other_words in toxic:
        if 0 < seen_counts[word] <= _OBFUSCATIONS_PER_WORD and len(word) > 3:
            position = rng.randrange(1, len(word))
            yield (
                word[:position] + rng.choice("0123456789") + word[position:],
                *other_words,
            )
        seen_counts[word] += 1


def _compute_evidence(svm: Broadcast, texts: pa.Array) -> Columns:
    return {"evidence": svm.value.evidence(texts).tolist()}


def _calibrate(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with a standard normal prior around the uncalibrated weights."""
    weights = _UNCALIBRATED_WEIGHTS.copy()
    # Use an upper bound on the Hessian so that steps never overshoot, even on separable data.
    inv_hessian_bound = np.linalg.inv(features.T @ features / 4 + np.eye(len(weights)))
    while True:
        gradient = (
            features.T @ (labels - _sigmoid(features @ weights))
            + _UNCALIBRATED_WEIGHTS
            - weights
        )
        if np.abs(gradient).max() < 1e-3:
            return weights
        weights += inv_hessian_bound @ gradient


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
