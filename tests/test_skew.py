"""Test window and join results and partition balance when one key holds a third of the rows."""

import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, make_df, collect_as_dict, physical_plan
from tillwatch.operators import ordered
from tillwatch.operators.joins import HotKeys, Lookup, join_in_tiles
from tillwatch.session import BROADCAST_BYTE_LIMIT, GROUP_ROW_LIMIT

COLUMNS = {"key": "string", "rank": "double", "id": "bigint", "value": "bigint"}


def skewed_rows(hot_key, count=3_000):
    rng = random.Random(3)
    return [
        (
            hot_key if row_id % 3 == 0 else f"key {rng.randrange(300)}",
            rng.choice([None, math.nan, -0.0, 0.0, -math.inf, rng.random()]),
            row_id,
            rng.choice([None, 1, -5]),
        )
        for row_id in range(count)
    ]


def max_partition_share(df, key):
    """Return the largest fraction of a key's rows in any single partition."""
    rows = row_multiset(df.withColumn("task", F.spark_partition_id()))
    partition_counts = Counter(row[-1] for row in rows.elements() if row[0] == key)
    return max(partition_counts.values()) / partition_counts.total()


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_skew_aware_windows_match_standard_windows(spark, cramped, hot_key):
    measures = {
        "place": ordered.place(),
        "so_far": ordered.running_sum("value"),
        "total": ordered.group_sum("value"),
        "before": ordered.previous_row("id"),
        "after": ordered.next_row("id"),
    }
    standard_df, skew_aware_df = (
        ordered.over_groups(
            make_df(session, COLUMNS, skewed_rows(hot_key)),
            ["key"],
            ["rank", -F.col("id")],
            measures,
        ).selectExpr(
            "key", "id", "place", "so_far", "total", "before.id AS a", "after.id AS b"
        )
        for session in (spark, cramped)
    )
    assert row_multiset(skew_aware_df) == row_multiset(standard_df)
    assert max_partition_share(standard_df, hot_key) == 1
    assert max_partition_share(skew_aware_df, hot_key) < 0.5


def test_global_running_sum(session):
    df = session.range(500).repartition(3)
    result_df, total = ordered.add_global_running_sum(
        df, [-F.col("id")], F.col("id"), "so_far"
    )
    ids_desc = range(499, -1, -1)
    assert collect_as_dict(result_df, "id", "so_far") == dict(
        zip(ids_desc, accumulate(ids_desc))
    )
    assert total == sum(ids_desc)


def test_top_k_rows_are_numbered_consecutively(session):
    top_df = ordered.number_top_k(
        session.range(500).repartition(3), [-F.col("id")], 200, "n"
    )
    assert collect_as_dict(top_df, "n", "id") == {n: 500 - n for n in range(1, 201)}


def test_explode_range_distributes_large_range_across_partitions(cramped):
    ranges = [("long", 3, 2_003), ("one", 7, 7)]
    df = make_df(
        cramped, {"key": "string", "first": "bigint", "last": "bigint"}, ranges
    )
    exploded_df = ordered.explode_range(df, F.col("first"), F.col("last"), "n", tasks=4)
    assert row_multiset(exploded_df, "key", "n") == Counter(
        (key, n) for key, first, last in ranges for n in range(first, last + 1)
    )
    assert max_partition_share(exploded_df, "long") < 0.5


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_dict_lookup(session, how):
    rows = skewed_rows(None)
    labels = {None: "none", "": "empty", "key 1": "one", "unused": "?"}
    lookup_df = make_df(session, {"key": "string", "label": "string"}, labels.items())
    joined_df = Lookup.of(lookup_df, ["key"]).attach(
        make_df(session, COLUMNS, rows), "id", how
    )
    expected = {
        "inner": [(row_id, labels[key]) for key, _, row_id, _ in rows if key in labels],
        "left": [(row_id, labels.get(key)) for key, _, row_id, _ in rows],
        "left_semi": [(row_id,) for key, _, row_id, _ in rows if key in labels],
        "left_anti": [(row_id,) for key, _, row_id, _ in rows if key not in labels],
    }
    assert row_multiset(joined_df.drop("key", "rank", "value")) == Counter(
        expected[how]
    )


def test_shuffle_lookup_distributes_hot_key_across_partitions(cramped):
    df = make_df(cramped, COLUMNS, skewed_rows("hot"))
    joined_df = Lookup.of(df.groupBy("key").count(), ["key"]).attach(df, "id")
    assert max_partition_share(joined_df, "hot") < 0.5


def test_lookup_is_broadcast_only_within_size_limit(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTE_LIMIT, "100000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    for row_count, is_broadcast in ((100, True), (2_000, False)):
        lookup_df = session.range(row_count).withColumn(
            "compressible", F.lit("x" * 100)
        )
        joined_df = Lookup.of(lookup_df, ["id"]).attach(session.range(10), "id")
        assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast


def test_hot_keys_match_across_integer_widths(cramped):
    df = cramped.range(600).withColumn("key", F.col("id") % 2)
    lookup_df = cramped.range(2).select(F.col("id").cast("int").alias("key"))
    assert len(HotKeys(df, ["key"]).sizes) == 2
    assert Lookup.of(lookup_df, ["key"]).attach(df, "id").count() == 600


def test_hot_keys_beyond_inline_limit_are_also_salted(cramped, monkeypatch):
    monkeypatch.setattr("tillwatch.operators.joins.LISTED_HOT_KEYS", 2)
    df = cramped.range(2_020).selectExpr("if(id < 2000, id % 5, id) AS key", "id")
    hot = HotKeys(df, ["key"])
    salt_counts = Counter(
        key for key, _ in row_multiset(hot.spread(df, ["id"]), "key", *hot.salts)
    )
    assert [salt_counts[key] for key in (*range(5), 2_000)] == [8] * 5 + [1]
    assert hot.only_hot(df).count() == hot.row_count == 2_000
    assert row_multiset(
        Lookup.of(df.select("key").distinct(), ["key"]).attach(df, "id")
    ) == row_multiset(df)
    ranked_df = ordered.over_groups(df, ["key"], ["id"], {"place": ordered.place()})
    assert ranked_df.filter("place = if(id < 2000, id DIV 5 + 1, 1)").count() == 2_020


def test_tiled_join_emits_each_pair_once_and_splits_hot_key_even_if_broadcastable(
    spark,
):
    session = spark.newSession()
    session.conf.set(GROUP_ROW_LIMIT, "50")
    left = [("hot", n) for n in range(120)] + [("cold", 0), ("left only", 0), (None, 0)]
    right = [("hot", n) for n in range(90)] + [("cold", 1), ("cold", 2), (None, 0)]
    joined_df = join_in_tiles(
        make_df(session, {"key": "string", "a": "int"}, left),
        make_df(session, {"key": "string", "b": "int"}, right),
        ["key"],
    )
    assert row_multiset(joined_df) == Counter(
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key and key == right_key
    )
    assert max_partition_share(joined_df, "hot") < 0.5
