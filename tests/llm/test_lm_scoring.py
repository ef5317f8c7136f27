"""Test the attention model and the unigram baseline against reference implementations."""

import math
import random
from collections import Counter
from dataclasses import replace
from unittest import mock

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    documents_from_texts,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tillwatch.llm.attention import AttentionModel, ModelShape
from tillwatch.llm.lm_scoring import LanguageScorer

MODEL_SHAPE = ModelShape(width=4, window=6, stride=4, symbols=7, classes=3)
ID_COUNTS = np.array([9.0, 0, 30, 1, 4, 4, 0, 17, 2, 5])
END = len(ID_COUNTS) - 1


@pytest.fixture
def model():
    untrained = AttentionModel.untrained(ID_COUNTS, MODEL_SHAPE)
    return replace(
        untrained,
        parameters=np.random.default_rng(1).normal(0, 0.7, len(untrained.parameters)),
    )


def next_id_probabilities(model, context):
    """Compute the reference next-token distribution for a single context."""
    weights = model.split(model.parameters)
    vocabulary = model.vocabulary
    embeddings = weights.embedding[vocabulary.symbol_of[context]]
    attention = np.exp(
        embeddings @ (embeddings[-1] @ weights.query)
        + weights.distance[: len(embeddings)][::-1]
    )
    hidden = np.tanh(
        embeddings[-1] + attention / attention.sum() @ embeddings @ weights.value
    )
    class_scores = np.exp(weights.class_output @ hidden) * vocabulary.class_frequency
    symbol_scores = np.exp(weights.symbol_output @ hidden) * vocabulary.frequency
    class_scale = (
        class_scores
        / class_scores.sum()
        / np.bincount(vocabulary.class_of, symbol_scores)
    )
    symbol_probs = symbol_scores * class_scale[vocabulary.class_of]
    return symbol_probs[vocabulary.symbol_of] * np.exp(vocabulary.log_share)


def test_windows_score_each_token_once_from_left_context(model):
    sequences = [
        np.random.default_rng(length).integers(END, size=length) for length in range(14)
    ]
    bounds = np.cumsum([0, *map(len, sequences)])
    pad_length = MODEL_SHAPE.window - MODEL_SHAPE.stride + 1
    for sequence, score in zip(
        sequences, model.log_probabilities(np.concatenate(sequences), bounds)
    ):
        padded = [*[END] * pad_length, *sequence, END]
        expected = 0
        for pos in range(len(sequence) + 1):
            context = padded[pos - pos % MODEL_SHAPE.stride : pos + pad_length]
            probabilities = next_id_probabilities(model, context)
            assert probabilities.sum() == pytest.approx(1)
            expected += math.log(probabilities[padded[pos + pad_length]])
        assert score == pytest.approx(expected)


def test_gradients_match_finite_differences(model):
    ids = np.random.default_rng(2).integers(END, size=30)
    windows, _ = model.windows(ids, np.array([0, 11, 11, 30]))
    gradient = np.zeros_like(model.parameters)
    model.evaluate(windows, gradient)

    def evaluate_perturbed(delta):
        return (
            replace(model, parameters=model.parameters + delta).evaluate(windows).sum()
        )

    expected = [
        (evaluate_perturbed(step) - evaluate_perturbed(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(expected, abs=1e-5)


def test_hierarchical_softmax_uses_one_pass_per_class(model):
    windows, _ = model.windows(np.arange(END), np.array([0, END]))
    with mock.patch.object(np, "exp2", wraps=np.exp2) as exp2:
        model.evaluate(windows, np.zeros_like(model.parameters))
    assert exp2.call_count == 1 + len(model.vocabulary.class_frequency)


def test_multi_block_batch_matches_per_window_evaluation(model):
    ids = np.random.default_rng(5).integers(END, size=1200)
    windows, _ = model.windows(ids, np.array([0, 501, 501, 1200]))
    batch_gradient, summed_gradient = np.zeros((2, len(model.parameters)))
    window_scores = [
        model.evaluate(windows.take([i]), summed_gradient)
        for i in range(len(windows.symbols))
    ]
    assert model.evaluate(windows, batch_gradient) == pytest.approx(
        np.concatenate(window_scores)
    )
    assert batch_gradient == pytest.approx(summed_gradient)


@pytest.mark.parametrize("unseen", [0, 100])
def test_each_training_token_id_has_unique_symbol(unseen):
    counts = np.append(np.zeros(unseen), np.ones(50_258 - unseen))
    model = AttentionModel.untrained(counts)
    symbol_of = model.vocabulary.symbol_of
    assert (np.bincount(symbol_of)[symbol_of[unseen:]] == 1).all()
    score = model.log_probabilities(np.full(5000, 50_000), np.array([0, 5000]))
    assert score == pytest.approx([-5001 * math.log(counts.sum())], rel=1e-4)


@pytest.mark.parametrize("broadcast_words", [0, 30, 10**6])
def test_baseline_matches_reference_for_any_broadcast_size(trained, broadcast_words):
    scorer, train_rows, test_rows = trained
    counts = Counter(token for row in train_rows for token in [*words_of(row[1]), None])
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text, *_ in test_rows:
        tokens = [*words_of(text), None]
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        known_count = sum(token in counts for token in tokens)
        expected.append(
            (doc_id, len(tokens), known_count, counts.total(), round(base_score, 4))
        )

    test_df = with_conflicting_columns(
        documents(scorer.counts.table.sparkSession, test_rows)
    )
    rows = scorer.score(test_df, broadcast_words).collect()
    assert Counter((*row[:4], round(row.base_score, 4)) for row in rows) == Counter(
        expected
    )
    assert all(-math.inf < row.score < 0 for row in rows)


@pytest.fixture(scope="module")
def trained(cramped):
    rng = random.Random(3)
    unseen_rows = [
        (100 + i, f"x {generate_text(rng, 20, 'south')} unseen") for i in range(200)
    ]
    train_df = with_conflicting_columns(documents(cramped, edge_case_rows()))
    return (
        LanguageScorer.train(train_df, warm_up_steps=5),
        edge_case_rows(),
        [*edge_case_rows(), *unseen_rows],
    )


def test_attention_learns_non_adjacent_dependencies(spark):
    rng = random.Random(4)
    noun_by_color = {"red": "apple", "blue": "sky", "green": "grass", "white": "snow"}

    def generate_phrases(is_correct):
        colors = rng.choices(list(noun_by_color), k=30)
        nouns = map(
            noun_by_color.get,
            colors if is_correct else rng.choices(list(noun_by_color), k=30),
        )
        return " ".join(f"{color} is the {noun}" for color, noun in zip(colors, nouns))

    scorer = LanguageScorer.train(
        documents_from_texts(
            spark, [generate_phrases(True) for _ in range(300)]
        ).repartition(3)
    )
    test_df = documents_from_texts(spark, [generate_phrases(i < 10) for i in range(20)])
    rows = scorer.score(test_df).orderBy("doc_id").collect()
    assert min(row.score for row in rows[:10]) > max(row.score for row in rows[10:])
    assert all(row.score > row.base_score / 3 for row in rows[:10])


def test_empty_tables(odd, nothing):
    scorer = LanguageScorer.train(nothing)
    assert scorer.score(nothing).collect() == []
    for row in scorer.score(odd).collect():
        assert (row.n_known, row.train_tokens, row.base_score) == (
            0,
            0,
            0,
        ) and row.score < 0
