"""Skew-tolerant window functions for ordered groups that may be too large for one task.

A standard window sorts each group in a single task. This module range-partitions large groups
into consecutive slices and evaluates the window within each slice. Cross-slice state (totals and
boundary rows) is propagated through one summary row per slice.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.operators.joins import HotKeys, join_null_safe
from tillwatch.session import MIN_TASKS, get_group_row_limit, get_shuffle_partitions
from tillwatch.workspace import materialize

Order = Sequence[Column | str]

# Slice boundaries are randomly sampled, so several slices per task are needed to balance the load.
SLICES_PER_TASK = 16

_SLICE = "_slice"
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed for per-slice evaluation.

    Attributes:
        within: Evaluates the function over one slice, or over an entire group.
        summary: Aggregates a slice into the state other slices need, given the sort key.
        across: Computes a slice's carry-over value from all slice summaries in its group.
        combine: Merges ``within`` and the nullable ``across`` into the final result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative sum of ``value``, including the current row."""
    return WindowMeasure(
        within=lambda rows: F.sum(value).over(rows.rowsBetween(_START, 0)),
        summary=lambda _: F.sum(value),
        across=lambda total, window: F.sum(total).over(window.rowsBetween(_START, -1)),
        combine=lambda local_sum, offset: F.coalesce(
            local_sum + offset, local_sum, offset
        ),
    )


def place() -> WindowMeasure:
    """Return a measure for the 1-based row number within each group."""
    return running_sum(F.lit(1))


def group_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum of ``value`` over each row's entire group."""
    return WindowMeasure(
        within=lambda rows: F.sum(value).over(rows.rowsBetween(_START, _END)),
        summary=lambda _: F.sum(value),
        across=lambda total, window: F.sum(total).over(
            window.rowsBetween(_START, _END)
        ),
        combine=lambda local_sum, group_total: F.coalesce(group_total, local_sum),
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Return a lag measure for ``columns`` as a struct; null on a group's first row."""
    return WindowMeasure(
        within=lambda rows: F.lag(F.struct(*columns)).over(rows),
        summary=lambda sort_key: F.max_by(F.struct(*columns), sort_key),
        across=lambda last_row, window: F.lag(last_row).over(window),
        combine=F.coalesce,
    )


def next_row(*columns: str) -> WindowMeasure:
    """Return a lead measure for ``columns`` as a struct; null on a group's last row."""
    return WindowMeasure(
        within=lambda rows: F.lead(F.struct(*columns)).over(rows),
        summary=lambda sort_key: F.min_by(F.struct(*columns), sort_key),
        across=lambda first_row, window: F.lead(first_row).over(window),
        combine=F.coalesce,
    )


def over_groups(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    measures: Mapping[str, WindowMeasure],
    largest_group: int | None = None,
    rescan: bool = False,
) -> DataFrame:
    """Add one column per measure, over a window partitioned on ``by`` and sorted on ``order``.

    ``order`` is ascending with nulls first and should be unique within a group, because ties go
    to the same slice. ``largest_group`` is an optional upper bound on rows per group. If it is
    omitted or exceeds the group row limit, group sizes are measured and oversized groups are
    sliced. In that case the input is materialized first; set ``rescan`` to skip this when the
    input is a simple scan that is cheaper to repeat.
    """
    if largest_group is None or largest_group > get_group_row_limit(rows.sparkSession):
        rows = rows if rescan else materialize(rows)
        hot_keys = HotKeys(rows, by)
        if hot_keys.sizes:
            return _apply_window_over_slices(
                _with_slice(rows, by, order, hot_keys), by, order, measures, hot_keys
            )
    window = Window.partitionBy(*by).orderBy(*order)
    return rows.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )


def add_global_running_sum(
    rows: DataFrame, order: Order, value: Column, output_col: str
) -> tuple[DataFrame, int]:
    """Add a global running sum of the non-null integer ``value``, sorted by ``order``.

    Returns the DataFrame with the new column, and the grand total. Only one total per slice is
    collected to the driver, and there are at most as many slices as shuffle partitions.
    """
    # Materialize to freeze the sampled range boundaries, so a retried task sees the same slices.
    sliced = materialize(
        rows.repartitionByRange(*order).withColumn(_SLICE, F.spark_partition_id())
    )
    totals_by_slice = dict(sliced.groupBy(_SLICE).agg(F.sum(value)).collect())
    totals = [
        totals_by_slice.get(i, 0) for i in range(max(totals_by_slice, default=0) + 1)
    ]
    offsets = list(accumulate(totals, initial=0))
    slice_offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        F.col(_SLICE)
    ]
    local_sum = running_sum(value).within(Window.partitionBy(_SLICE).orderBy(*order))
    repartitioned = sliced.repartitionById(max(MIN_TASKS, len(totals)), _SLICE)
    return (
        repartitioned.withColumn(output_col, slice_offset + local_sum).drop(_SLICE),
        offsets[-1],
    )


def add_global_row_number(
    rows: DataFrame, order: Order, output_col: str
) -> tuple[DataFrame, int]:
    """Add a 1-based global row number by ``order``. Returns the DataFrame and its row count."""
    return add_global_running_sum(rows, order, F.lit(1), output_col)


def number_top_k(rows: DataFrame, order: Order, k: int, output_col: str) -> DataFrame:
    """Return the first ``k`` rows by ``order``, numbered from 1. Small ``k`` uses sort + limit."""
    if k > get_group_row_limit(rows.sparkSession):
        return add_global_row_number(rows, order, output_col)[0].filter(
            F.col(output_col) <= k
        )
    top_k = rows.orderBy(*order).limit(k).coalesce(1).sortWithinPartitions(*order)
    return top_k.withColumn(output_col, F.monotonically_increasing_id() + 1)


def explode_range(
    rows: DataFrame, start: Column, end: Column, output_col: str, tasks: int
) -> DataFrame:
    """Explode each row into one row per integer in ``[start, end]``. Requires ``end >= start``.

    Long ranges are split into subranges to avoid oversized arrays and skewed tasks. ``tasks`` is
    explicit because Spark would otherwise size the partitions from the small pre-explode input.
    """
    step = get_group_row_limit(rows.sparkSession)
    subranges = rows.withColumn("_run", F.explode(F.sequence(start, end, F.lit(step))))
    values = F.sequence("_run", F.least(F.col("_run") + (step - 1), end))
    return (
        subranges.repartition(tasks, *subranges.columns)
        .withColumn(output_col, F.explode(values))
        .drop("_run")
    )


def _with_slice(
    rows: DataFrame, by: Sequence[str], order: Order, hot_keys: HotKeys
) -> DataFrame:
    """Add a slice ID, splitting hot-key groups at randomly sampled sort keys.

    The number of boundaries is bounded by the shuffle partition count, regardless of row count.
    Once the boundaries are materialized, a row's slice depends only on its values. All other
    groups form a single slice each.
    """
    spark = rows.sparkSession
    sort_key = F.struct(*order)
    hot_row_count = hot_keys.row_count
    tasks = min(
        math.ceil(hot_row_count / get_group_row_limit(spark)),
        get_shuffle_partitions(spark),
    )
    max_boundaries = 2 * SLICES_PER_TASK * tasks
    sampled = rows.sample(
        fraction=min(1.0, SLICES_PER_TASK * tasks / hot_row_count), seed=1
    )
    boundaries = materialize(
        hot_keys.only_hot(sampled)
        .select(*by, sort_key.alias("_border"))
        .limit(max_boundaries)
        .groupBy(*by)
        .agg(F.sort_array(F.collect_list("_border")).alias("_borders"))
    )

    # Binary search for the number of boundaries <= the row's sort key, one projection per step.
    sliced = join_null_safe(rows, F.broadcast(boundaries), by, "left").withColumn(
        _SLICE, F.lit(0)
    )
    for power in reversed(range(max_boundaries.bit_length())):
        candidate = F.col(_SLICE) + 2**power
        reaches_boundary = F.get("_borders", candidate - 1) <= sort_key
        sliced = sliced.withColumn(
            _SLICE, F.when(reaches_boundary, candidate).otherwise(F.col(_SLICE))
        )
    return sliced.drop("_borders")


def _apply_window_over_slices(
    sliced: DataFrame,
    by: Sequence[str],
    order: Order,
    measures: Mapping[str, WindowMeasure],
    hot_keys: HotKeys,
) -> DataFrame:
    slice_window = Window.partitionBy(*by, _SLICE).orderBy(*order)
    partials = sliced.withColumns(
        {name: measure.within(slice_window) for name, measure in measures.items()}
    )

    # One row per slice of a hot-key group, so the size is bounded like the slice boundaries.
    summaries = [
        measure.summary(F.struct(*order)).alias(name)
        for name, measure in measures.items()
    ]
    group_window = Window.partitionBy(*by).orderBy(_SLICE)
    carryover_cols = [
        measure.across(F.col(name), group_window).alias(name)
        for name, measure in measures.items()
    ]
    carryover = (
        hot_keys.only_hot(sliced)
        .groupBy(*by, _SLICE)
        .agg(*summaries)
        .select(*by, _SLICE, F.struct(*carryover_cols).alias("_carried"))
    )

    result_cols = {
        name: measure.combine(F.col(name), F.col("_carried")[name]).cast(
            partials.schema[name].dataType
        )
        for name, measure in measures.items()
    }
    joined = join_null_safe(partials, F.broadcast(carryover), [*by, _SLICE], "left")
    return joined.withColumns(result_cols).drop(_SLICE, "_carried")
