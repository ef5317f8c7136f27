"""Test the string kernel against a reference and the classifier on held-out synthetic texts."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    documents_from_texts,
    generate_text,
    to_string_array,
)
from tests.support import row_multiset, make_df
from tillwatch.llm.sentences import MAX_WORDS, Sentences, plain
from tillwatch.llm.string_kernel import Landmarks, SubsequenceKernel, fit_svm
from tillwatch.llm.toxicity import ToxicityModel, with_labels

INSULTS = ["blockhead", "nitwit", "pinhead", "buffoon"]
LABELLED_SCHEMA = {"text": "string", "toxic": "int"}


def reference_kernel(kernel, left, right):
    def extract_features(word):
        weights, padded = Counter(), f" {word} "
        for indices in combinations(range(len(padded)), kernel.length):
            if (span := indices[-1] - indices[0] + 1) <= kernel.length + kernel.max_gap:
                weights["".join(padded[i] for i in indices)] += kernel.decay**span
        norm = math.hypot(*weights.values())
        return Counter({key: value / norm for key, value in weights.items()})

    right_features = extract_features(right)
    return sum(
        value * right_features[key] for key, value in extract_features(left).items()
    )


def generate_labelled_comments(
    count, seed, max_words, disguise=lambda word, draw: word
):
    rng, rows = random.Random(seed), []
    for i in range(count):
        words = generate_text(rng, rng.randint(3, max_words)).split() + rng.sample(
            ["block", "head"], 1
        )
        if toxic := int(i % 3 == 0):
            words.insert(rng.randrange(len(words)), disguise(rng.choice(INSULTS), rng))
        rows.append((" ".join(words), toxic))
    return rows


def inserted(word, draw):
    position = draw.randrange(1, len(word))
    return word[:position] + draw.choice("xzq") + word[position:]


@pytest.fixture(scope="module", params=[8, 150], ids=["sentences", "documents"])
def trained(spark, request):
    rows = [
        *generate_labelled_comments(450, 1, request.param),
        (None, 1),
        ("", 1),
        ("nitwit", None),
        ("nitwit", 7),
    ]
    return ToxicityModel.train(make_df(spark, LABELLED_SCHEMA, rows)), request.param


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel(2, 0.5, 20)], ids=str
)
def test_kernel_sums_over_all_gapped_subsequences(kernel):
    words = ["nitwit", "nixtwit", "", "a", "aaaaaaa", "twitñ😀", "witnit"]
    landmarks = Landmarks(("nitwit", "aaa", "twit", "n"), kernel)
    expected = [
        [reference_kernel(kernel, word, landmark) for landmark in landmarks.words]
        for word in words
    ]
    assert landmarks.similarities(words) == pytest.approx(np.array(expected), abs=1e-6)
    weights = np.array([1.0, -2, 3, 4])
    assert landmarks.weighted_sums(words, weights) == pytest.approx(expected @ weights)


def test_nystrom_features_reproduce_kernel_for_every_landmark():
    landmarks = Landmarks((*INSULTS, "nitwit", "head"))
    gram = landmarks.similarities(landmarks.words)
    similarities = landmarks.similarities(["pinxhead"])
    whitening = landmarks.whitening()
    assert (similarities @ whitening) @ (gram @ whitening).T == pytest.approx(
        similarities, abs=1e-5
    )


def test_svm_converges_to_minimum_loss():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(300, 5))
    signs = np.sign(features[:, 0] + 0.5 + 0.3 * rng.normal(size=300))
    weights = fit_svm(features, signs > 0, bias=0.7, cost=2.0)
    dual_coefs = 4 * signs * (1 - signs * (features @ weights + 0.7)).clip(0)
    assert weights == pytest.approx(dual_coefs @ features, abs=0.5)


def test_splits_sentences_on_punctuation_and_newlines_and_merges_spaced_letters():
    texts = ["One, two. N i t w i t!\nthree\nF.O-U*R", "", "a b", "c d nooooo"]
    sentences = Sentences.of(to_string_array([*texts, "w0 " * (MAX_WORDS + 1)]))
    words = [*map(plain, sentences.words.spell())]
    bounds = sentences.word_bounds
    actual = [" ".join(words[start:end]) for start, end in zip(bounds, bounds[1:])]
    assert actual[:6] == ["one two", "nitwit", "three", "four", "a b", "c d no"]
    assert sentences.text_bounds.tolist() == [0, 4, 4, 5, 6, 8]


@pytest.mark.parametrize(
    ("disguise", "least_recall"),
    [
        (lambda word, draw: word, 1.0),
        (lambda word, draw: draw.choice(".* ").join(word.upper()), 1.0),
        (inserted, 0.85),
    ],
    ids=["plain", "gapped", "inserted"],
)
def test_recall_and_false_positive_rate_on_held_out_texts(
    trained, disguise, least_recall
):
    model, max_words = trained
    texts, labels = zip(*generate_labelled_comments(300, 2, max_words, disguise))
    flagged = model.predict(to_string_array(texts))["score"] >= 0.5
    is_toxic = np.array(labels) == 1
    assert (
        flagged[is_toxic].mean() >= least_recall and flagged[~is_toxic].mean() <= 0.01
    )


def test_scores_edge_case_and_empty_inputs(trained, odd, nothing):
    rows = trained[0].score(odd).collect()
    assert [row.score for row in rows[:3]] == [0, 0, 0] and rows[4].score == rows[
        5
    ].score
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in rows)
    assert trained[0].score(nothing).collect() == []


@pytest.mark.parametrize("rows", [[], [("nitwit", 1)], [("nitwit", 1), ("nitwit", 0)]])
def test_predicts_non_toxic_with_degenerate_training_data(spark, rows):
    model = ToxicityModel.train(make_df(spark, LABELLED_SCHEMA, rows))
    assert (
        model.score(documents_from_texts(spark, ["you nitwit"])).first().predicted == 0
    )


def test_with_labels_uses_max_label_per_document(session):
    docs_df = documents(session, [(1, "a"), (2, "b"), (3, "c"), (None, "d")])
    labels = [(1, 0), (1, 1), (2, None), (None, 1), (4, 1)]
    joined_df = with_labels(
        docs_df, make_df(session, {"doc_id": "bigint", "toxic": "int"}, labels)
    )
    assert row_multiset(joined_df) == {("a", 1): 1}
