"""Exact Jaccard similarity self-join on word shingles, and near-duplicate document clustering.

1. Deduplicate identical shingle sets and count shingle frequencies over the corpus (``shingles``).
2. Prune sets with too many unshared shingles to reach the threshold. This removes most sets.
3. Apply prefix filtering: assign each remaining set to the cells (buckets) of its rarest tokens,
   so that any two similar sets share a cell.
4. Split large cells into tiles and join each tile in memory (``skip_join``). Each tile returns a
   spanning forest and link counts instead of materializing pairs.
5. Merge the forests into connected components.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.graph.components import connected_components
from tillwatch.llm.arrays import lengths_to_offsets, run_offsets
from tillwatch.llm.batches import Columns, annotate, map_groups
from tillwatch.llm.shingles import ShingleSets, shared_tokens
from tillwatch.llm.skip_join import TokenSet, find_similar_sets
from tillwatch.operators.joins import Lookup
from tillwatch.session import get_shuffle_partitions
from tillwatch.workspace import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Target token count per block (one side of a tile). Each set adds _PER_SET_OVERHEAD to the count.
BLOCK_TOKENS = 400_000
_PER_SET_OVERHEAD = 400


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A-Z is lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words yields one shingle. Null or blank text yields none and is never linked.
    Each row is a separate document, so duplicate rows are linked to each other. The threshold is
    inclusive. Only ``doc_id`` and ``text`` are used, and empty input produces empty output.

    Returns:
        One row per input row, with ``doc_id``, ``n_shingles``, ``n_links`` (the number of other
        rows it is linked to) and ``component_id``, the smallest ID in its connected component.
        ``component_id`` is null only if every ID in the component is null.
    """
    members = _assign_groups(documents, shingle_words, threshold, block_tokens)
    component_id = F.col("first.doc_id").alias("component_id")
    return members.select("doc_id", "n_shingles", component_id, "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, choosing the smallest ID.

    Rows with null or blank text are always kept. The output has the same columns as the input.
    """
    keys = ["doc_id", "text_hash"]
    members = _assign_groups(documents, shingle_words, threshold, block_tokens)
    linked = members.filter(F.col("n_links") > 0)
    key_counts = linked.groupBy(
        *keys, (F.col("first") == _dedup_sort_key()).alias("is_first")
    ).count()
    duplicate_keys = Lookup.of(
        key_counts.filter("NOT is_first OR count > 1").drop("count"), keys
    )

    keyed_df = documents.select(F.struct("*").alias("row"), *_row_key_columns())
    deduped_df = duplicate_keys.attach(keyed_df, spread_by="doc_id", how="left_anti")
    if not (tied_keys := duplicate_keys.table.filter("is_first")).isEmpty():
        tied_df = Lookup.of(tied_keys, keys).attach(
            keyed_df, spread_by="doc_id", how="left_semi"
        )
        deduped_df = deduped_df.unionByName(tied_df.dropDuplicates(keys))
    return deduped_df.select("row.*")


def _row_key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _dedup_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", "text_hash")


def _assign_groups(
    documents: DataFrame, shingle_words: int, threshold: float, block_tokens: int
) -> DataFrame:
    """Return each row's key columns, ``n_shingles``, ``n_links`` and its group's ``first`` row."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )

    def compute_shingle_columns(texts: pa.Array) -> Columns:
        sets = ShingleSets.of(texts, shingle_words)
        return {"set_id": sets.set_ids.view(np.int64), "n_shingles": sets.sizes}

    texts = documents.select(*_row_key_columns(), "text")
    members = materialize(
        annotate(texts, compute_shingle_columns, "set_id long, n_shingles long").drop(
            "text"
        )
    )
    sets = materialize(
        members.filter(F.col("n_shingles") > 0)
        .groupBy("set_id", F.col("n_shingles").alias("size"))
        .agg(F.count("*").alias("copies"), F.min(_dedup_sort_key()).alias("first"))
    )
    set_count, shingle_count = sets.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()
    tokens = shared_tokens(documents, shingle_words, set_count, shingle_count)
    forests = _join_sets(
        sets, tokens, Fraction(threshold).limit_denominator(10**6), block_tokens
    )
    groups = Lookup.of(_resolve_components(sets, materialize(forests)), ["set_id"])
    return groups.attach(members, spread_by="doc_id", how="left").withColumns(
        {
            "first": F.coalesce("first", _dedup_sort_key()),
            "n_links": F.coalesce("n_links", F.lit(0)),
        }
    )


def _join_sets(
    sets: DataFrame, tokens: DataFrame, threshold: Fraction, block_tokens: int
) -> DataFrame:
    """Return ``set_id``, tree ``root`` and linked row count (``links``) per tile and linked set."""
    num_partitions = get_shuffle_partitions(sets.sparkSession)
    entries = F.sort_array(F.collect_list(F.struct("token", "weight", "cell")))
    candidates = materialize(
        tokens.repartition("set_id")
        .groupBy("set_id", "token", "cell")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("set_id")
        .agg(entries.alias("entries"), F.sum("weight").alias("shared"))
        .join(sets.drop("first"), "set_id")
        .filter(_meets_threshold(F.col("shared"), threshold))
        .withColumn("cells", _prefix_cells(threshold))
        .withColumn("load", F.size("entries") + _PER_SET_OVERHEAD)
    )
    cell_assignments = candidates.withColumn("cell", F.explode("cells"))
    num_blocks = F.least(F.ceil(F.sum("load") / block_tokens), F.count("*"))
    cell_stats = cell_assignments.groupBy("cell").agg(
        F.count("*").alias("sets"), num_blocks.alias("blocks")
    )
    shared_cells = Lookup.of(
        cell_stats.filter(F.col("sets") > 1).drop("sets"), ["cell"]
    )
    tiled = (
        shared_cells.attach(cell_assignments, spread_by="set_id")
        .withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select("cell", "low", "high", "block", "set_id", "size", "copies", "entries")
    )
    tile_keys = ("cell", "low", "high")
    join_fn = partial(_join_tile, threshold)
    return map_groups(
        tiled.repartition(num_partitions, *tile_keys),
        tile_keys,
        join_fn,
        "set_id long, root long, links long",
    )


def _meets_threshold(overlap: Column, threshold: Fraction) -> Column:
    return overlap * threshold.denominator >= F.col("size") * threshold.numerator


def _prefix_cells(threshold: Fraction) -> Column:
    """Return the cells of the prefix tokens, where the remaining weight still meets the threshold."""

    def extend_prefix(acc: Column, entry: Column) -> Column:
        length = acc["length"] + _meets_threshold(acc["left"], threshold).cast("int")
        return F.struct(
            (acc["left"] - entry["weight"]).alias("left"), length.alias("length")
        )

    initial = F.struct(F.col("shared").alias("left"), F.lit(0).alias("length"))
    prefix_length = F.aggregate("entries", initial, extend_prefix)["length"]
    return F.array_distinct(F.slice("entries.cell", 1, prefix_length))


def _join_tile(threshold: Fraction, tile: pa.Table) -> Columns:
    """Join the tile's two blocks, or self-join if it has only one."""
    tile = tile.sort_by(
        [(column, "ascending") for column in ("block", "size", "set_id")]
    )
    entries = tile["entries"].combine_chunks()
    tokens, weights, cells = (field.to_numpy() for field in entries.flatten().flatten())
    spans = [
        slice(*span)
        for span in pairwise(lengths_to_offsets(entries.value_lengths().to_numpy()))
    ]
    sizes = tile["size"].to_pylist()
    cell = tile["cell"][0].as_py()
    sets = [
        TokenSet(size, tokens[span], weights[span]) for size, span in zip(sizes, spans)
    ]
    cell_masks = [cells[span] == cell for span in spans]

    probe_offset, probes, indexed = 0, sets, sets
    if tile["low"][0] != tile["high"][0]:
        probe_offset = run_offsets(tile["block"].to_numpy())[1]
        probes = sets[probe_offset:]
        indexed = sets[:probe_offset]

    row_counts = tile["copies"].to_numpy()
    set_ids = tile["set_id"].to_numpy()
    roots = set_ids.copy()
    links = np.zeros(len(sets), np.int64)
    for i, matches in find_similar_sets(
        probes, indexed, threshold, cell_masks[probe_offset:]
    ):
        probe_index = probe_offset + i
        links[probe_index] += row_counts[matches].sum()
        links[matches] += row_counts[probe_index]
        merged_roots = np.unique(np.append(roots[matches], roots[probe_index]))
        roots[np.isin(roots, merged_roots)] = merged_roots[0]
    return {
        "set_id": set_ids[links > 0],
        "root": roots[links > 0],
        "links": links[links > 0],
    }


def _resolve_components(sets: DataFrame, forests: DataFrame) -> DataFrame:
    """Return the per-row link count and the component's ``first`` row for each set with links."""
    edges = forests.select("set_id", "root").filter(F.col("set_id") != F.col("root"))
    components = connected_components(edges).withColumnRenamed("node", "set_id")
    link_counts = forests.groupBy("set_id").agg(F.sum("links").alias("links"))
    linked = materialize(
        sets.join(link_counts.join(components, "set_id"), "set_id", "left")
        .withColumn("leader", F.coalesce("leader", "set_id"))
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .filter(F.col("n_links") > 0)
    )
    representatives = Lookup.of(
        linked.groupBy("leader").agg(F.min("first").alias("first")), ["leader"]
    )
    resolved = representatives.attach(linked.drop("first"), spread_by="set_id")
    return resolved.select("set_id", "first", "n_links")
