"""Exact arithmetic on monetary amounts and integers.

Amounts are rounded half up to the nearest cent. Null, NaN and amounts that overflow ``MONEY_TYPE``
are treated as missing. Sums are exact, so they don't depend on how the rows are partitioned.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(15,2)"
MONEY_TOTAL_TYPE = "decimal(25,2)"

_CENT = Decimal("0.01")
LOW_BITS = 20


def money(name: str = "amount") -> Column:
    """Cast an amount to ``MONEY_TYPE``, returning null if it is missing."""
    return F.col(name).try_cast(MONEY_TYPE)


def cents(name: str = "amount") -> Column:
    """Return ``money`` as integer cents, which are far cheaper to shuffle, sort and sum.

    Most amounts are already whole cents and take a fast path that avoids the decimal cast.
    """
    return F.expr(
        f"""CASE WHEN rint(`{name}` * 100) / 100 = `{name}` AND abs(`{name}`) < 1E13
            THEN try_cast(rint(`{name}` * 100) AS bigint)
            ELSE CAST(try_cast(`{name}` AS {MONEY_TYPE}) * 100 AS bigint) END"""
    )


def cents_as_money(name: str) -> Column:
    """Convert a ``cents`` column to ``MONEY_TYPE``."""
    return (F.col(name) * _CENT).cast(MONEY_TYPE)


def sum_cents(name: str = "cents") -> Column:
    """Sum a ``cents`` column as ``MONEY_TOTAL_TYPE``, returning null if all values are missing.

    The high and low bits are summed separately. Very large amounts would overflow a single bigint,
    and summing wide decimals row by row doubles the cost of an aggregation.
    """
    high_sum = F.sum(F.shiftright(name, LOW_BITS))
    low_sum = F.sum(F.col(name).bitwiseAND(2**LOW_BITS - 1))
    return combine_high_low_sums(high_sum, low_sum)


def combine_high_low_sums(high_sum: Column, low_sum: Column) -> Column:
    """Combine the high and low sums of cents, split at ``LOW_BITS``, as ``MONEY_TOTAL_TYPE``."""
    return (high_sum * (_CENT * 2**LOW_BITS) + low_sum * _CENT).cast(MONEY_TOTAL_TYPE)


def total_or_zero(total: Column) -> Column:
    """Cast a total to ``MONEY_TOTAL_TYPE``, replacing null with zero."""
    return F.coalesce(total, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def is_finite(name: str) -> Column:
    """Return whether a floating-point column is finite. Spark orders NaN above infinity."""
    return (F.col(name) > float("-inf")) & (F.col(name) < float("inf"))


def floor_div(value: Column, divisor: int) -> Column:
    """Compute ``floor(value / divisor)`` in integer arithmetic, exact for any bigint."""
    truncated = F.call_function("div", value, F.lit(divisor))
    return truncated - (value % divisor < 0).cast("bigint")


def ceil_div(value: Column, divisor: int) -> Column:
    """Compute ``ceil(value / divisor)`` in integer arithmetic."""
    return floor_div(value + (divisor - 1), divisor)


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)
