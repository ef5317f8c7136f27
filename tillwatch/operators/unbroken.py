"""Rank each chunk's customers within its input partition to avoid a shuffle."""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import LOW_BITS, combine_high_low_sums

_RANKED_SCHEMA = (
    "chunk_seq long, merchant_id string, customer_name string, transaction_count long, "
    "priced_count long, high long, low long, place long, customer_count long, chunk_count long, "
    "male_count long, female_count long"
)


def rank_within_partitions(payments: DataFrame) -> DataFrame:
    """Return one row per chunk, merchant and customer with its totals, rank and merchant totals.

    Args:
        payments: Rows with ``chunk_seq``, ``merchant_id``, ``customer_name``, ``cents``,
            ``is_male`` and ``is_female``. Each chunk's rows must be contiguous within a single
            partition. A task holds one chunk in memory at a time.
    """
    group_keys = ["chunk_seq", "merchant_id", "customer_name"]
    payment_aggs = [
        ([], "count_all"),
        ("low", "count"),
        ("high", "sum"),
        ("low", "sum"),
    ]
    gender_aggs = [("is_male", "max"), ("is_female", "max")]
    sort_order = {
        "merchant_no": "ascending",
        "count_all": "descending",
        "customer_name": "ascending",
    }

    # Nested functions are pickled by value, so executors don't need this package installed.
    def split_by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = np.flatnonzero(np.diff(batch["chunk_seq"].to_numpy())) + 1
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    def rank_chunk(chunk: pa.Table) -> pa.Table:
        pairs = chunk.group_by(group_keys, use_threads=False).aggregate(
            payment_aggs + gender_aggs
        )
        merchant_codes = (
            pairs["merchant_id"].combine_chunks().dictionary_encode("encode").indices
        )
        pairs = pairs.append_column("merchant_no", merchant_codes)
        pairs = pairs.sort_by(list(sort_order.items()), null_placement="at_start")
        merchant_idx = pairs["merchant_no"].to_numpy()
        group_sizes = np.bincount(merchant_idx)
        group_offsets = np.cumsum(group_sizes) - group_sizes

        def sum_by_merchant(name: str) -> np.ndarray:
            return np.add.reduceat(
                pairs[name].to_numpy(), group_offsets, dtype=np.int64
            )[merchant_idx]

        metrics = {
            "transaction_count": pairs["count_all"],
            "priced_count": pairs["low_count"],
            "high": pairs["high_sum"],
            "low": pairs["low_sum"],
            "place": np.arange(1, len(pairs) + 1) - group_offsets[merchant_idx],
            "customer_count": group_sizes[merchant_idx],
            "chunk_count": sum_by_merchant("count_all"),
            "male_count": sum_by_merchant("is_male_max"),
            "female_count": sum_by_merchant("is_female_max"),
        }
        return pa.table({name: pairs[name] for name in group_keys} | metrics)

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk in groupby(
            split_by_chunk(batches), lambda batch: batch["chunk_seq"][0].as_py()
        ):
            yield from rank_chunk(pa.Table.from_batches(list(chunk))).to_batches()

    prepared = payments.withColumns(
        {
            "chunk_seq": F.col("chunk_seq").cast("bigint"),
            "high": F.shiftright("cents", LOW_BITS),
            "low": F.col("cents").bitwiseAND(2**LOW_BITS - 1),
        }
    )
    ranked = prepared.drop("cents").mapInArrow(rank_partition, _RANKED_SCHEMA)
    total = combine_high_low_sums(F.col("high"), F.col("low"))
    return ranked.withColumn("total_amount", total).drop("high", "low")
