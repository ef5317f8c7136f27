"""Test the decontamination automaton against a brute-force n-gram search."""

import random
import re

import pytest

from tests.llm.corpus import (
    documents,
    documents_from_texts,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df
from tillwatch.llm import decontamination
from tillwatch.llm.decontamination import find_contamination

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}


def find_word_matches(text):
    return list(WORD_PATTERN.finditer((text or "").encode().lower().decode()))


def expected_contamination(text, items, width):
    matches = find_word_matches(text)
    words = [match[0] for match in matches]
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = [match[0] for match in find_word_matches(item_text)]
        size = min(width, len(item_words))
        windows = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit_positions.update(range(i, i + size))
                item_ids.add(item_id)
    span_starts = sorted(pos for pos in hit_positions if pos - 1 not in hit_positions)
    span_ends = sorted(pos for pos in hit_positions if pos + 1 not in hit_positions)
    spans = [
        (a, b + 1, matches[a].start(), matches[b].end())
        for a, b in zip(span_starts, span_ends)
    ]
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        spans,
        bool(hit_positions),
    )


@pytest.mark.parametrize("automaton_bytes", [10**6, 90])
def test_single_and_multi_pass_results_match_brute_force(spark, automaton_bytes):
    rng = random.Random(1)

    def generate_noisy_text(word_count):
        words = rng.choices(["a", "AB", "é", "É", "b1", "😀"], k=word_count)
        return "".join(
            word + rng.choice([" ", ", ", "\n", "_", "--"]) for word in words
        )

    items = [(i, generate_noisy_text(rng.randint(3, 9))) for i in range(5, 15)]
    items += [(1, None), (2, "?!"), (None, "12 34"), (3, "46"), items[0], (5, "w ord")]
    rows = [*edge_case_rows(), *((100 + i, generate_noisy_text(i)) for i in range(60))]
    results = find_contamination(
        with_conflicting_columns(documents(spark, rows)),
        with_conflicting_columns(make_df(spark, BENCHMARK_SCHEMA, items)),
        window_words=4,
        automaton_bytes=automaton_bytes,
    ).collect()

    assert (
        len(results) == len(rows) and 10 < sum(row.contaminated for row in results) < 60
    )
    for row in results:
        actual = (
            row.n_words,
            row.n_hit,
            row.item_ids,
            [*map(tuple, row.spans)],
            row.contaminated,
        )
        assert actual == expected_contamination(row.text, items, 4)


@pytest.mark.parametrize("width", [1, 3, 10])
def test_detects_excerpts_at_any_offset(spark, width):
    words = [f"w{i}" for i in range(150)]
    items = [
        (1, " ".join(words)),
        (2, " ".join(words[3:20])),
        (3, " ".join(words[70:75])),
    ]
    texts = [
        " ".join(words[i : i + size]) for i in range(150) for size in (width - 1, width)
    ]
    texts.append(" ".join(words[:5] + words[68:73]))
    benchmark = make_df(spark, BENCHMARK_SCHEMA, items)
    for row in find_contamination(
        documents_from_texts(spark, texts), benchmark, window_words=width
    ).collect():
        actual = (
            row.n_words,
            row.n_hit,
            row.item_ids,
            [*map(tuple, row.spans)],
            row.contaminated,
        )
        assert actual == expected_contamination(row.text, items, width)


def test_multi_megabyte_benchmark_uses_single_pass(spark, monkeypatch):
    rng = random.Random(2)
    items = [(i, generate_text(rng, 200)) for i in range(2000)]
    assert sum(len(text) for _, text in items) > 2 * 2**20
    monkeypatch.setattr(
        decontamination, "IterationState", lambda _: pytest.fail("a second pass")
    )
    docs = documents_from_texts(
        spark, [items[0][1], items[-1][1], generate_text(rng, 200)]
    )
    results = find_contamination(
        docs, make_df(spark, BENCHMARK_SCHEMA, items)
    ).collect()
    assert [(row.n_hit, row.item_ids) for row in results] == [
        (200, ["0"]),
        (200, ["1999"]),
        (0, []),
    ]


def test_reports_spans_for_question_and_answer_columns(spark):
    schema = {"item_id": "string", "question": "string", "answer": "string"}
    benchmark = make_df(spark, schema, [("q1", "Who wrote it?", "Nobody knows")])
    text = (
        "Ünrelated… WHO  wrote -- it? Somebody knows, nobody\nknows. Who wrote its end?"
    )
    row = find_contamination(
        documents_from_texts(spark, [text]), benchmark, ["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHO  wrote -- it",
        "nobody\nknows",
    ]
    assert row.item_ids == ["q1"]


def test_empty_tables(spark, odd, nothing):
    assert (
        find_contamination(odd, make_df(spark, BENCHMARK_SCHEMA, []))
        .filter("contaminated")
        .isEmpty()
    )
    assert find_contamination(
        nothing, make_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
    ).isEmpty()
