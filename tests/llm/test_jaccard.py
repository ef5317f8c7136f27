"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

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
from tests.support import row_multiset
from tillwatch.llm import shingles
from tillwatch.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from tillwatch.llm.skip_join import (
    OverlapCounter,
    PrefixIndex,
    TokenSet,
    find_similar_sets,
)


def near_duplicate_rows():
    """Build near-duplicate clusters, edit chains, a shared passage, exact duplicates and edge cases."""
    rng, texts = random.Random(1), []
    passage = generate_text(rng, 40)

    def apply_random_edit(text):
        words = text.split()
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = rng.choices(
            ["p", "q"], k=rng.randint(0, 1)
        )
        return " ".join(words)

    for size in (70, 12, 5, 2, 2):
        cluster = [generate_text(rng, rng.randint(45, 90))]
        while len(cluster) < size:
            cluster.append(apply_random_edit(rng.choice([cluster[0], cluster[-1]])))
        texts += cluster
    texts += [f"{passage} {generate_text(rng, length)}" for length in range(30)]
    texts += [
        *texts[:1] * 40,
        "a b",
        "A\nb",
        "b a",
        "a b a b a b a",
        "a b a b a b a b a b",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts, 100), *(row[:2] for row in edge_case_rows())]


def brute_force_groups(rows, width, threshold):
    """Return (ID, shingle count, lowest ID in the connected component, degree) for each row."""
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (words_of(text) for _, text in rows)
    ]
    groups = [{i} for i in range(len(rows))]
    degrees = Counter()
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= threshold * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            degrees.update([i, j])
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    min_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (row[0], len(shingle_sets[i]), min_ids[i], degrees[i])
        for i, row in enumerate(rows)
    ]


def make_token_set(tokens, extra_weight=0):
    tokens = np.array(sorted(tokens))
    weights = tokens % 3 + 1
    return TokenSet(int(weights.sum()) + extra_weight, tokens, weights)


def test_groups_and_degrees_match_brute_force(spark):
    rows = near_duplicate_rows()
    groups_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows)), 4, 0.85
    )
    assert row_multiset(groups_df) == Counter(
        brute_force_groups(rows, 4, Fraction(85, 100))
    )


def test_tiling_bucketing_and_salting_preserve_results(cramped, monkeypatch):
    monkeypatch.setattr(shingles, "SHINGLES_PER_TASK", 8_000)
    rows = near_duplicate_rows()
    docs = documents(cramped, rows).repartition(3)
    groups_df = near_duplicate_groups(docs, 2, 0.6, block_tokens=3_000)
    assert row_multiset(groups_df) == Counter(
        brute_force_groups(rows, 2, Fraction(6, 10))
    )


def test_skewed_shingle_is_spread_across_partitions(cramped, monkeypatch):
    monkeypatch.setattr(shingles, "SHINGLES_PER_TASK", 200)
    docs = documents_from_texts(cramped, [f"common w{i}" for i in range(400)])
    tokens = shingles.shared_tokens(docs, 1, 400, 800)
    partition_counts = row_multiset(tokens.selectExpr("token", "spark_partition_id()"))
    assert partition_counts.total() == 400 and max(partition_counts.values()) < 150
    assert len({token for token, _ in partition_counts}) == 1


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(105)]
    boundary_cases = [(20, words[:104]), (21, words[:84]), (22, words[21:])]
    rows = near_duplicate_rows() + [
        (doc_id, " ".join(doc_words)) for doc_id, doc_words in boundary_cases
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    min_ids = {
        min_id for _, _, min_id, _ in brute_force_groups(rows, 5, Fraction(8, 10))
    }
    assert {20, 21, 22} & min_ids == {20, 22}
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in [*min_ids, 5]
    )


def test_empty_input_blank_texts_and_invalid_threshold(spark, nothing):
    assert near_duplicate_groups(nothing).collect() == []
    groups_df = near_duplicate_groups(documents_from_texts(spark, [None, "", " "]))
    assert set(row_multiset(groups_df)) == {
        (doc_id, 0, doc_id, 0) for doc_id in range(3)
    }
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_groups(nothing, threshold=0)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(17, 20), Fraction(1)])
def test_token_partitioned_joins_emit_each_pair_once(threshold):
    rng = random.Random(2)
    token_samples = [rng.sample(range(9), rng.randint(4, 9)) for _ in range(80)]
    token_sets = [make_token_set(tokens, rng.randint(0, 1)) for tokens in token_samples]
    expected = Counter()
    for (i, left), (j, right) in combinations(enumerate(token_sets), 2):
        overlap = int(left.weights[np.isin(left.tokens, right.tokens)].sum())
        expected[i, j] += overlap >= threshold * (left.size + right.size - overlap)
    actual = Counter(
        (match, probe)
        for masks in (
            [token_set.tokens % 2 == partition for token_set in token_sets]
            for partition in (0, 1)
        )
        for probe, matches in find_similar_sets(
            token_sets, token_sets, threshold, masks
        )
        for match in matches
    )
    assert actual == +expected and actual


def test_prefix_index_prunes_candidates_by_position():
    token_sets = [
        make_token_set(range(0, 3 * count, 3), 20 - count)
        for count in (20, 19, 18, 17, 16)
    ]
    assert PrefixIndex(token_sets, Fraction(8, 10)).candidates(token_sets[0])[
        0
    ].tolist() == [0, 1, 2]


def test_overlaps_are_computed_incrementally_for_similar_sets():
    counter = OverlapCounter([make_token_set(range(start, 100)) for start in range(10)])
    counter.overlaps(make_token_set(range(100)))
    initial_reads = counter.entries_read
    similar_set = make_token_set(range(99))
    overlaps = counter.overlaps(similar_set)
    assert counter.entries_read - initial_reads == 10 < initial_reads
    assert overlaps.tolist() == [
        similar_set.weights[start:].sum() for start in range(10)
    ]
