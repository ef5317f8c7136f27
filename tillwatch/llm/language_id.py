"""Language identification using character model cross-entropy, with calibrated rejection."""

import math
import pickle
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import Columns, annotate, map_groups
from tillwatch.llm.kneser_ney import CharacterModel, Grams
from tillwatch.llm.sampling import bounded_sample

UNDETERMINED = "und"

# Below this many characters, sampling noise affects cross-entropy more than the topic does.
_SHORT_TEXT_LENGTH = 200

# Minimum tolerance in bits above the median, even if the calibration texts have little variance.
_MIN_TOLERANCE = 0.5

_MIN_CALIBRATION_TEXTS = 10

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


@dataclass(frozen=True)
class Language:
    """A language's character model, median cross-entropy and rejection tolerance.

    Attributes:
        ceiling: Upper bound on accepted cross-entropy, regardless of text length.
    """

    name: str
    model: CharacterModel
    usual_bits: float
    tolerance: float
    ceiling: float = math.inf

    @classmethod
    def fit(
        cls, name: str, texts: Sequence[str], order: int, false_rejections: float
    ) -> "Language":
        """Fit on half of the texts and calibrate on the held-out half.

        For small samples, fit on all texts and use leave-one-out calibration. A small sample can
        vary so much that the calibrated threshold would accept any input, so the threshold is
        also capped at the sample's unigram entropy.
        """
        texts = sorted(texts, key=lambda text: (zlib.crc32(text.encode()), text))
        if len(texts) >= 2 * _MIN_CALIBRATION_TEXTS:
            model = CharacterModel.fit(Grams.of(texts[::2], order))
            holdout = Grams.of(texts[1::2], order)
            entropies = model.cross_entropies(holdout)
            return cls(name, model, *_calibrate(entropies, holdout, false_rejections))
        ngrams = Grams.of(texts, order)
        model = CharacterModel.fit(ngrams)
        ceiling = _unigram_entropy(ngrams)
        entropies = (
            _leave_one_out_cross_entropy(texts, order)
            if len(texts) > 1
            else np.array([ceiling])
        )
        return cls(
            name, model, *_calibrate(entropies, ngrams, false_rejections), ceiling
        )

    def limit(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum accepted cross-entropy for each text length."""
        return np.minimum(
            self.usual_bits + self.tolerance * _tolerance_scale(lengths), self.ceiling
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one character model per language, sorted by name."""

    languages: tuple[Language, ...]
    order: int

    @classmethod
    def train(
        cls,
        training_df: DataFrame,
        order: int = 4,
        false_rejections: float = 0.001,
        language_bytes: int = 4 * 2**20,
        total_bytes: int = 256 * 2**20,
    ) -> "LanguageIdentifier":
        """Train on a sample of the ``text`` and ``lang`` columns, with one task per language.

        Rows with no language label or no letters are ignored, and texts are deduplicated. Languages
        with fewer than twenty texts get their rejection threshold from leave-one-out calibration.

        Args:
            order: Number of characters per n-gram.
            false_rejections: Target false rejection rate for each language.
            language_bytes: Maximum bytes of text sampled per language.
            total_bytes: Maximum bytes of text sampled overall, which bounds total model size.
        """
        labelled_df = training_df.select(
            F.col("lang").cast("string").alias("lang"), "text"
        )
        valid_df = labelled_df.filter(F.col("text").rlike(r"\p{L}"))
        sample = bounded_sample(valid_df, "lang", language_bytes, total_bytes)
        fit_fn = partial(_fit_language, order, false_rejections)
        model_rows = map_groups(
            sample, ["lang"], fit_fn, "lang string, language binary"
        ).collect()
        return cls(
            tuple(pickle.loads(serialized) for _, serialized in sorted(model_rows)),
            order,
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Predict each document's language from its full text alone, without a shuffle.

        Returns:
            The documents with ``lang_pred``, the language with the lowest ``cross_entropy`` in bits
            per character (ties broken by name); ``score``, its posterior probability; and
            ``rejected``, true if the cross-entropy exceeds that language's threshold. Null text or
            text without letters is labelled ``und`` and rejected, with score 0 and null
            cross-entropy. If no languages were trained, all other texts are also ``und`` but are
            not rejected. All rows are kept, and existing columns with these names are overwritten.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        return annotate(
            documents,
            lambda texts: broadcast_model.value.predict(texts.to_pylist()),
            _PREDICTION_SCHEMA,
        )

    def predict(self, texts: Sequence[str]) -> Columns:
        """Compute the prediction columns described in ``identify`` for a batch of texts."""
        ngrams = Grams.of(texts, self.order)
        lengths = np.diff(ngrams.bounds)
        if not self.languages:
            defaults = {"lang_pred": UNDETERMINED, "score": 0, "cross_entropy": None}
            columns = {name: [value] * len(texts) for name, value in defaults.items()}
            return columns | {"rejected": lengths == 0}

        entropies = np.array(
            [language.model.cross_entropies(ngrams) for language in self.languages]
        )
        thresholds = np.array([language.limit(lengths) for language in self.languages])
        names = np.array([language.name for language in self.languages], object)
        best_index = entropies.argmin(axis=0)
        min_entropy = entropies.min(axis=0)
        has_letter = lengths > 0
        return {
            "lang_pred": np.where(has_letter, names[best_index], UNDETERMINED),
            "score": has_letter
            / np.exp2((min_entropy - entropies) * lengths).sum(axis=0),
            "cross_entropy": pa.array(min_entropy, mask=~has_letter),
            "rejected": ~has_letter
            | (min_entropy > thresholds[best_index, np.arange(len(texts))]),
        }


def _fit_language(order: int, false_rejections: float, sample: pa.Table) -> Columns:
    name = sample["lang"][0].as_py()
    language = Language.fit(name, sample["text"].to_pylist(), order, false_rejections)
    return {"lang": [name], "language": [pickle.dumps(language)]}


def _calibrate(
    entropies: np.ndarray, ngrams: Grams, false_rejections: float
) -> tuple[float, float]:
    """Compute the median cross-entropy and rejection tolerance from held-out cross-entropies."""
    median_entropy = float(np.median(entropies))
    deviations = (entropies - median_entropy) / _tolerance_scale(np.diff(ngrams.bounds))
    tolerance = float(np.quantile(deviations, 1 - false_rejections, method="higher"))
    return median_entropy, max(tolerance, _MIN_TOLERANCE)


def _leave_one_out_cross_entropy(texts: Sequence[str], order: int) -> np.ndarray:
    """Return each text's cross-entropy under a model trained on all the other texts."""
    entropies = []
    for i, text in enumerate(texts):
        model = CharacterModel.fit(Grams.of([*texts[:i], *texts[i + 1 :]], order))
        entropies.append(model.cross_entropies(Grams.of([text], order)))
    return np.concatenate(entropies)


def _unigram_entropy(ngrams: Grams) -> float:
    """Return unigram entropy in bits, counting each distinct n-gram once to ignore repetition."""
    frequencies = np.unique(ngrams.distinct[:, -1], return_counts=True)[1] / len(
        ngrams.distinct
    )
    return float(-frequencies @ np.log2(frequencies))


def _tolerance_scale(lengths: np.ndarray) -> np.ndarray:
    """Estimate the standard deviation of cross-entropy at each length, relative to long texts."""
    return np.sqrt(1 + _SHORT_TEXT_LENGTH / np.maximum(lengths, 1))
