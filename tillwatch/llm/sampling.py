"""Stratified training samples with a size limit that is independent of the corpus."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_CLASSES = 512

# Per-row overhead added to the text size, so that the byte budget also limits the row count.
ROW_BYTES = 256

_HASH_BITS = 40
_LEVELS_PER_HALVING = 8


def bounded_sample(
    df: DataFrame, label_col: str, max_class_bytes: int, max_total_bytes: int
) -> DataFrame:
    """Sample distinct, untruncated labelled texts within per-class and total byte budgets.

    Texts are hashed into a few hundred log-scale buckets (levels). Only the level sizes are
    collected, and each class greedily takes the levels that fit its budget, least probable first.
    The sample is therefore independent of partitioning, and a class within budget is included in
    full. Rows with a null text or label are dropped.

    Raises:
        ValueError: if there are more than ``MAX_CLASSES`` labels.
    """
    text_hash = F.pmod(F.xxhash64("text"), F.lit(2**_HASH_BITS)) + 1
    level_expr = F.floor(F.log2(text_hash) * _LEVELS_PER_HALVING).alias("level")
    labelled = (
        df.select(label_col, "text").dropna().select(label_col, level_expr, "text")
    )
    sizes = labelled.groupBy(label_col, "level").agg(
        F.sum(F.octet_length("text") + ROW_BYTES)
    )
    level_sizes = sizes.limit(
        MAX_CLASSES * (_HASH_BITS * _LEVELS_PER_HALVING + 1) + 1
    ).collect()
    class_count = len({row[label_col] for row in level_sizes})
    if class_count > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} values")

    budget = min(max_class_bytes, max_total_bytes // max(class_count, 1))
    used_bytes, selected_keys = Counter(), []
    for label, level, size in sorted(level_sizes):
        if used_bytes[label] + size <= budget:
            used_bytes[label] += size
            selected_keys.append(f"{level}:{label}")
    is_selected = F.concat_ws(":", "level", label_col).isin(selected_keys)
    return labelled.filter(is_selected).select(label_col, "text").distinct()
