"""The three detection patterns and their thresholds."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.numbers import floor_div


@dataclass(frozen=True)
class Pattern:
    """A pattern's ID in the detection table and the action it triggers."""

    pattern_id: str
    action_type: str

    def tags(self) -> list[Column]:
        """Return the literal ``pattern_id`` and ``action_type`` columns for this pattern."""
        return [
            F.lit(self.pattern_id).alias("pattern_id"),
            F.lit(self.action_type).alias("action_type"),
        ]


UPGRADE = Pattern("PatId1", "UPGRADE")
CHILD = Pattern("PatId2", "CHILD")
DEI_NEEDED = Pattern("PatId3", "DEI-NEEDED")


@dataclass(frozen=True)
class Rules:
    """Thresholds and predicates for the three patterns, shared by batch and streaming jobs.

    Attributes:
        busy_above: UPGRADE applies to merchants with more payments than this.
        one_in: UPGRADE selects one in this many customers, then one in this many weights.
        min_payments: CHILD requires at least this many payments to one merchant.
        mean_below: CHILD requires a mean amount below this.
        females_above: DEI-NEEDED requires more female customers than this.
    """

    busy_above: int = 10_000
    one_in: int = 100
    min_payments: int = 50
    mean_below: int = 30
    females_above: int = 100

    def is_busy(self, total_payments: Column) -> Column:
        """Check whether a merchant's payment count makes it eligible for UPGRADE."""
        return total_payments > self.busy_above

    def share_of(self, count: Column) -> Column:
        """Return the UPGRADE rank cutoff: ``count // one_in``, with a minimum of 1."""
        return F.greatest(F.lit(1), floor_div(count, self.one_in))

    def is_small_ticket(
        self, payment_count: Column, amount_count: Column, total_amount: Column
    ) -> Column:
        """Evaluate the CHILD rule. ``amount_count`` is the number of non-null amounts.

        Comparing totals avoids division, so a mean exactly at the threshold never matches.
        """
        return (payment_count >= self.min_payments) & (
            total_amount < amount_count * self.mean_below
        )

    def needs_dei(self, male_count: Column, female_count: Column) -> Column:
        """Evaluate the DEI-NEEDED rule on a merchant's distinct customer counts by gender."""
        return (female_count > self.females_above) & (female_count < male_count)


DEFAULT_RULES = Rules()
