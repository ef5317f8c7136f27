"""Test Kneser-Ney against a recursive reference, and language identification on held-out texts."""

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import documents, generate_text
from tillwatch.llm.kneser_ney import ALPHABET_SIZE, CharacterModel, Grams
from tillwatch.llm.language_id import LanguageIdentifier


def extract_ngrams(text, order):
    padded = " " * (order - 1) + "".join(
        f"{word} " for word in re.findall("[a-zé]+", text.lower())
    )
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / ALPHABET_SIZE
    backoff_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    next_counts = [count for seen, count in counts.items() if seen[:-1] == ngram[:-1]]
    count_freqs = Counter(counts.values())
    discount = (
        count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
        if count_freqs[1] and count_freqs[2]
        else 0.75
    )
    if not next_counts:
        return backoff_prob
    return (
        max(counts[ngram] - discount, 0) + discount * len(next_counts) * backoff_prob
    ) / sum(next_counts)


def generate_language_rows(languages, count, seed):
    rng = random.Random(seed)
    sampled_languages = rng.choices(languages, k=count)
    return [
        (0, generate_text(rng, rng.randint(8, 120), language), language)
        for language in sampled_languages
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [(0, None, "east"), (0, "123", "east"), (0, "ko shi", None)]
    rows = generate_language_rows(["north", "south"], 400, 1) + invalid_rows
    return LanguageIdentifier.train(documents(spark, rows))


@pytest.mark.parametrize("order", [1, 2, 4, 5])
def test_cross_entropies_match_reference(order):
    train_texts = [
        "The cat, the hat!",
        "",
        "a",
        "that théatre at 9 then",
        "he ate the tea",
    ]
    texts = ["the heat", "a", "", "42", "Zebra é", "cat  hat"]
    counts = Counter(
        ngram for text in train_texts for ngram in extract_ngrams(text, order)
    )
    bits = [
        [
            -math.log2(reference_probability(counts, ngram))
            for ngram in extract_ngrams(text, order)
        ]
        for text in texts
    ]
    actual = CharacterModel.fit(Grams.of(train_texts, order)).cross_entropies(
        Grams.of(texts, order)
    )
    assert actual == pytest.approx(
        [sum(text_bits) / max(len(text_bits), 1) for text_bits in bits], rel=1e-5
    )


def test_identifies_held_out_texts_and_rejects_unknown_languages(spark, identifier):
    rows = generate_language_rows(["north", "south", "east", "far"], 800, 2)
    predictions = identifier.identify(documents(spark, rows)).collect()
    known_rows = [row for row in predictions if row.lang in ("north", "south")]
    assert all(
        row.lang_pred == row.lang and 0.99 < row.score <= 1 for row in known_rows
    )
    assert sum(row.rejected for row in known_rows) <= 0.01 * len(known_rows)
    assert all(row.rejected for row in predictions if row.lang in ("east", "far"))


@pytest.mark.parametrize("lengths", [[1], [60], [1, 1, 2], [60] * 19])
def test_rejects_unknown_languages_despite_label_noise(spark, lengths):
    rng = random.Random(3)
    mislabeled_rows = [
        (0, generate_text(rng, word_count), "stray") for word_count in lengths
    ]
    train_df = documents(
        spark, generate_language_rows(["north", "south"], 400, 1) + mislabeled_rows
    )
    test_df = documents(spark, generate_language_rows(["east", "far"], 100, 2))
    predictions = LanguageIdentifier.train(train_df).identify(test_df).collect()
    assert all(row.rejected for row in predictions)


@pytest.mark.parametrize("others", [0, 100])
def test_accepts_low_resource_language_and_rejects_unknown_languages(spark, others):
    train_df = documents(
        spark,
        generate_language_rows(["north"], others, 1)
        + generate_language_rows(["east"], 8, 4),
    )
    test_df = documents(spark, generate_language_rows(["east", "south", "far"], 150, 5))
    predictions = LanguageIdentifier.train(train_df).identify(test_df).collect()
    assert all(row.rejected == (row.lang != "east") for row in predictions)


def test_texts_without_letters_are_undetermined(identifier, odd):
    rows = identifier.identify(odd).collect()
    predictions = [
        (row.lang_pred, row.score, row.cross_entropy, row.rejected) for row in rows
    ]
    assert predictions[:4] == [("und", 0, None, True)] * 4
    assert predictions[4] == predictions[5] == predictions[7]
    assert [rows[i].lang_pred for i in (4, 6, 9)] == ["north", "south", "north"]
    assert not any(rows[i].rejected for i in (4, 6, 9))
    assert predictions[10][0] in ("north", "south") and predictions[10][3]


def test_breaks_language_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    row = LanguageIdentifier.train(docs).identify(docs).first()
    assert (row.lang_pred, row.score, row.rejected) == ("a", 0.5, False)


def test_empty_tables(identifier, odd, nothing):
    assert identifier.identify(nothing).collect() == []
    rows = LanguageIdentifier.train(nothing).identify(odd).collect()
    assert {row.lang_pred for row in rows} == {"und"}
    assert [row.rejected for row in rows] == [True] * 4 + [False] * 7
