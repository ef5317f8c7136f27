"""Tests for word splitting, subword encoding and sampling."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    to_string_array,
    words_of,
)
from tests.support import row_multiset
from tillwatch.llm import sampling, subwords
from tillwatch.llm.subwords import SubwordEncoder, get_tokenizer_path
from tillwatch.llm.words import WordCache, Words

FRAGMENTS = [*" \n\t.,'<aZé9😀\x00\x1c\x85\xa0 　", "  ", "'s", " the", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4
)


@pytest.fixture(scope="module")
def encoder():
    return SubwordEncoder()


def rows_of(values, bounds):
    return [values[start:end].tolist() for start, end in zip(bounds, bounds[1:])]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_splitting_matches_reference(texts):
    words = Words.split(to_string_array(texts))
    assert rows_of(np.array(words.spell(), object), words.bounds) == [
        *map(words_of, texts)
    ]


def test_word_hash_uses_all_bytes_and_ignores_context():
    distinct_words = [
        "a" * length + suffix for length in range(45) for suffix in ("a", "b", "\0")
    ]
    hashes = (
        Words.split(
            to_string_array([" ".join(distinct_words), "\n".join(distinct_words[::-1])])
        )
        .hashes()
        .tolist()
    )
    assert len(set(hashes)) == len(distinct_words) and hashes == hashes[::-1]


def test_word_cache_returns_correct_values_after_eviction():
    cache = WordCache(np.int64, slot_bits=3)
    rng = random.Random(1)
    for _ in range(3):
        words = Words.split(to_string_array([generate_text(rng, 200)]))
        lengths = cache.look_up(words, lambda misses: np.array([*map(len, misses)]))
        assert lengths.tolist() == [*map(len, words.spell())]


@settings(deadline=None, database=None, max_examples=400)
@given(TEXTS)
def test_subword_ids_match_reference_tokenizer(encoder, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert rows_of(*encoder.encode(to_string_array(texts))) == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_each_tokenizer_after_cache_eviction(monkeypatch, name):
    monkeypatch.setattr(subwords, "MAX_REMEMBERED_IDS", 10)
    subword_encoder = SubwordEncoder(get_tokenizer_path(name))
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    for _, text, _, _ in edge_case_rows()[1:]:
        expected = reference.encode(text, add_special_tokens=False).ids
        assert rows_of(*subword_encoder.encode(to_string_array([text]))) == [expected]


def test_sample_is_bounded_per_label_and_independent_of_partitioning(spark):
    rng = random.Random(2)
    rows = [(0, generate_text(rng, 50), "many") for _ in range(300)] + [
        (0, "copy", "many")
    ] * 500
    docs = documents(
        spark, [*rows, (0, "all", "few"), (0, "of it", "few"), (0, None, "few")]
    )
    sample, repartitioned_sample = (
        row_multiset(sampling.bounded_sample(df, "lang", 20_000, 30_000))
        for df in (docs, docs.repartition(3))
    )
    size_bytes = sum(
        len(text.encode()) + sampling.ROW_BYTES
        for label, text in sample
        if label == "many"
    )
    assert sample == repartitioned_sample and 10_000 < size_bytes <= 15_000
    assert {text for label, text in sample if label == "few"} == {"all", "of it"}


def test_rejects_high_cardinality_label_column(spark):
    df = spark.range(sampling.MAX_CLASSES + 1).selectExpr("id", "'word' AS text")
    with pytest.raises(ValueError, match="more than"):
        sampling.bounded_sample(df, "id", 1, 1)
