"""Incrementally maintained token totals by source, language and tokenizer version.

Each change record carries before and after row images, so updating the totals never rescans the
corpus and batches can be applied in any order.
"""

import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.batches import Columns, annotate
from tillwatch.llm.subwords import SubwordEncoder, get_tokenizer_path
from tillwatch.store.table import Table

KEYS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_documents", "n_tokens")

_ROW_IMAGE_SCHEMA = (
    "struct<source: string, lang: string, tokenizer_version: string, n_tokens: long>"
)


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens`` for the full text (0 if null or empty) and ``tokenizer_version``.

    The version combines the tokenizer's file name and content hash, so counts from different
    vocabularies are never aggregated together by accident.
    """
    tokenizer_file = Path(tokenizer_path or get_tokenizer_path())
    version = f"{tokenizer_file.stem}@{hashlib.sha256(tokenizer_file.read_bytes()).hexdigest()[:8]}"
    encoder = documents.sparkSession.sparkContext.broadcast(
        SubwordEncoder(str(tokenizer_file))
    )

    def count_batch_tokens(texts: pa.Array) -> Columns:
        return {"n_tokens": np.diff(encoder.value.encode(texts)[1])}

    return annotate(documents, count_batch_tokens, "n_tokens long").withColumn(
        KEYS[2], F.lit(version)
    )


def build_insert_changes(counts_df: DataFrame) -> DataFrame:
    """Build insert change records from documents with the ``KEYS`` and ``n_tokens`` columns."""
    return _changes(counts_df, F.lit(None), _build_row_image())


def build_delete_changes(counts_df: DataFrame) -> DataFrame:
    """Build delete change records. Documents must carry their previously recorded keys and counts."""
    return _changes(counts_df, _build_row_image(), F.lit(None))


def build_update_changes(counts_df: DataFrame, **new_values: Column) -> DataFrame:
    """Build update change records that set new values for ``n_tokens`` or the key columns."""
    return _changes(counts_df, _build_row_image(), _build_row_image(**new_values))


def compute_signed_deltas(changes: DataFrame) -> DataFrame:
    """Aggregate nullable ``before`` and ``after`` row images into net deltas per key."""
    images = F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("image")),
        F.struct(F.lit(1).alias("sign"), F.col("after").alias("image")),
    )
    signed_df = changes.select(F.inline(images)).filter(F.col("image").isNotNull())
    token_delta = F.col("sign") * F.coalesce("image.n_tokens", F.lit(0))
    keys = [f"image.{key}" for key in KEYS]
    return _sum_by_keys(
        signed_df.select(*keys, "sign", token_delta).toDF(*KEYS, *MEASURES)
    )


class TokenCountStore:
    """Token totals persisted in a directory. Only one job may commit at a time.

    Null keys form their own groups, null counts are treated as 0, and change records are not
    deduplicated. Totals can be temporarily negative if a delete arrives before its insert. Groups
    whose totals are all zero are dropped.
    """

    def __init__(self, spark: SparkSession, path: str):
        columns = dict.fromkeys(KEYS, "string") | dict.fromkeys(MEASURES, "bigint")
        self._table = Table(spark, path, columns)

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Apply a batch of changes idempotently, skipping an already committed ``batch_id``.

        The new totals and the batch id are written atomically, so it is safe to retry after any
        failure. Returns whether this call applied the batch.
        """
        label = f"batch-{hashlib.sha256(batch_id.encode()).hexdigest()[:32]}"
        if self._table.has(label):
            return False
        self._table.replace(
            _sum_by_keys(self.totals().unionByName(compute_signed_deltas(changes))),
            label,
        )
        return True

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` by source, language and tokenizer version."""
        return self._table.read()

    def rollup(self) -> DataFrame:
        """Return the totals plus per-tokenizer subtotals across sources, languages and both.

        ``all_sources`` and ``all_languages`` distinguish subtotals from groups with a null key.
        """
        source, lang, version = KEYS
        grouping_sets = [
            [source, lang, version],
            [source, version],
            [lang, version],
            [version],
        ]
        return (
            self.totals()
            .groupingSets(grouping_sets, *KEYS)
            .agg(
                (F.grouping(source) == 1).alias("all_sources"),
                (F.grouping(lang) == 1).alias("all_languages"),
                *(F.sum(name).alias(name) for name in MEASURES),
            )
        )


def _build_row_image(**new_values: Column) -> Column:
    fields = (*KEYS, "n_tokens")
    if unknown_fields := set(new_values) - set(fields):
        raise ValueError(f"only {fields} can be revised, not {sorted(unknown_fields)}")
    return F.struct(*(new_values.get(name, F.col(name)).alias(name) for name in fields))


def _changes(counts_df: DataFrame, before: Column, after: Column) -> DataFrame:
    return counts_df.select(
        before.cast(_ROW_IMAGE_SCHEMA).alias("before"),
        after.cast(_ROW_IMAGE_SCHEMA).alias("after"),
    )


def _sum_by_keys(df: DataFrame) -> DataFrame:
    totals_df = df.groupBy(*KEYS).agg(*(F.sum(name).alias(name) for name in MEASURES))
    return totals_df.filter("n_documents != 0 OR n_tokens != 0")
