"""Test winnowing against the published algorithm and verify its guarantees."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents_from_texts, edge_case_rows, generate_text
from tests.support import physical_plan
from tillwatch.llm.winnowing import (
    WinnowingConfig,
    fingerprint_documents,
    jaccard_similarity,
    shared_positions,
)


def reference_rolling_hashes(tokens, k):
    """Compute rolling k-gram hashes sequentially, as signed 64-bit integers."""
    hashes, state = [], 0
    for i, token in enumerate(tokens):
        outgoing = tokens[i - k] << k if i >= k else 0
        state = (state << 1 ^ outgoing ^ token) % 2**64
        hashes.append(state - (state >> 63 << 64))
    return hashes[k - 1 :] or hashes[-1:]


def reference_winnow(hashes, window_size):
    fingerprints = {}
    for start in range(max(len(hashes) - window_size + 1, bool(hashes))):
        indices = range(start, min(start + window_size, len(hashes)))
        position = min(indices, key=lambda i: (hashes[i], -i))
        fingerprints[position] = hashes[position]
    return list(fingerprints.items())


@pytest.mark.parametrize(
    "method",
    [WinnowingConfig(), WinnowingConfig(1, 1), WinnowingConfig(7, 3, True)],
    ids=str,
)
def test_fingerprints_match_reference_implementation(spark, method):
    rng = random.Random(1)
    texts_with_ties = [" ".join(rng.choices("ab", k=length)) for length in range(40)]
    docs_df = documents_from_texts(
        spark, [*texts_with_ties, "same " * 30, *(row[1] for row in edge_case_rows())]
    )
    tokens = method.token_hashes(F.col("text")).alias("tokens")
    for row in (
        fingerprint_documents(docs_df, method).select("fingerprints", tokens).collect()
    ):
        expected = reference_winnow(
            reference_rolling_hashes(row.tokens, method.k), method.window
        )
        assert [tuple(fingerprint) for fingerprint in row.fingerprints] == expected


def test_fingerprints_match_published_example(spark):
    hashes = F.lit([77, 74, 42, 17, 98, 50, 17, 98, 8, 88, 67, 39, 77, 74, 42, 17, 98])
    fingerprints = (
        spark.range(1).select(WinnowingConfig(window=4).select(hashes)).first()[0]
    )
    assert [tuple(fingerprint) for fingerprint in fingerprints] == [
        (3, 17),
        (6, 17),
        (8, 8),
        (11, 39),
        (15, 17),
    ]


def test_locates_matches_at_guarantee_threshold_and_ignores_matches_shorter_than_k(
    spark,
):
    config, rows = WinnowingConfig(), []
    for start in range(40):
        for length in (config.guarantee, config.k - 1):
            shared_tokens = [f"s{start}-{i}" for i in range(length)]
            left_tokens = (
                [f"l{i}" for i in range(start)] + shared_tokens + ["end", "of", "left"]
            )
            rows.append(
                (
                    start,
                    length,
                    " ".join(left_tokens),
                    "\n".join(["R"] * 9 + shared_tokens).upper(),
                )
            )
    pairs_df = spark.createDataFrame(
        rows, "start int, length int, left string, right string"
    )
    positions_col = shared_positions(
        *(config.fingerprints(F.col(side)) for side in ("left", "right"))
    )
    for start, length, positions in pairs_df.select(
        "start", "length", positions_col
    ).collect():
        assert bool(positions) == (length == config.guarantee)
        assert all(
            start <= position <= start + length - config.k for position in positions
        )


def test_jaccard_similarity_of_identical_unrelated_and_overlapping_texts(spark):
    rng, config = random.Random(2), WinnowingConfig()
    text_a, text_b, text_c = (generate_text(rng, 400) for _ in range(3))
    rows = [
        (text_a, text_a),
        (None, ""),
        (text_a, text_b),
        (text_a, None),
        (f"{text_a} {text_b}", f"{text_a} {text_c}"),
    ]
    pairs_df = spark.createDataFrame(rows, "left string, right string")
    similarity = jaccard_similarity(
        *(config.fingerprints(F.col(side)) for side in ("left", "right"))
    )
    actual = [row[0] for row in pairs_df.select(similarity).collect()]
    assert actual == [1, 1, 0, 0, pytest.approx(1 / 3, abs=0.05)]


def test_handles_edge_case_and_empty_inputs_without_python_udf_or_shuffle(odd, nothing):
    result_df = fingerprint_documents(odd)
    assert result_df.columns == odd.columns
    assert [bool(row.fingerprints) for row in result_df.collect()] == [False] * 3 + [
        True
    ] * 8
    assert not any(node in physical_plan(result_df) for node in ("Python", "Exchange"))
    assert fingerprint_documents(nothing).collect() == []
