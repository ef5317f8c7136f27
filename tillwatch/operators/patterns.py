"""Pattern detectors: standalone CHILD and DEI-NEEDED, and a single pass that also runs UPGRADE."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.operators import activity, upgrade
from tillwatch.operators.chunking import Chunks, as_one_chunk
from tillwatch.operators.ledger import CHUNK_MERCHANT_KEYS
from tillwatch.operators.ordered import explode_range
from tillwatch.parallel import run_concurrently
from tillwatch.rules import CHILD, DEFAULT_RULES, DEI_NEEDED, UPGRADE, Rules
from tillwatch.workspace import materialize

log = logging.getLogger(__name__)

DETECTION_COLUMNS = ["pattern_id", "action_type", "customer_name", "merchant_id"]


@dataclass(frozen=True)
class Findings:
    """Results of running all three detectors on a set of chunks.

    Attributes:
        digest: Summary of the evaluated chunks, from ``materialize_chunk_summary``.
        ledger: Running total and eligibility per chunk and non-null merchant.
        tallies: One row per ``chunk_seq`` and distinct ``DETECTION_COLUMNS``, with its
            ``detection_count``. Only UPGRADE can produce duplicate detections within a chunk.
    """

    digest: Chunks
    ledger: DataFrame
    tallies: DataFrame

    @property
    def detections(self) -> DataFrame:
        """One row per detection, with ``pick_no`` distinguishing duplicates."""
        count = F.col("detection_count")
        exploded = explode_range(
            self.tallies, F.lit(1), count, "pick_no", self.digest.tasks
        )
        return exploded.drop("detection_count")

    @property
    def merchant_counts(self) -> DataFrame:
        """Payment count (``chunk_count``) per chunk and merchant, including the null merchant."""
        return activity.get_merchant_rows(self.digest.rows).select(
            *CHUNK_MERCHANT_KEYS, "chunk_count"
        )


def detect_small_ticket(chunks: Chunks, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Detect CHILD: customers making frequent, low-value payments to one merchant in a chunk."""
    avg_amount = F.col("total_amount").cast("double") / F.col("priced_count")
    return (
        activity.aggregate_pair_activity(chunks, *activity.amount_aggregates())
        .filter(activity.is_small_ticket(rules))
        .select(
            "chunk_seq",
            "customer_name",
            "merchant_id",
            "transaction_count",
            avg_amount.alias("avg_amount"),
            *CHILD.tags(),
        )
    )


def detect_gender_gap(chunks: Chunks, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Detect DEI-NEEDED: merchants with many female customers in a chunk, but more male ones."""
    return (
        activity.aggregate_pair_activity(chunks, *activity.gender_aggregates())
        .groupBy(*CHUNK_MERCHANT_KEYS)
        .agg(
            F.sum("is_male").alias("male_count"),
            F.sum("is_female").alias("female_count"),
        )
        .transform(_with_gender_gap, rules)
    )


def detect_all(
    chunks: Chunks,
    importance: DataFrame,
    opening_totals: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> Findings:
    """Run all three detectors on every chunk with a single scan of the payments."""
    summary, weights = run_concurrently(
        importance.sparkSession,
        lambda: materialize_chunk_summary(chunks, rules),
        lambda: upgrade.Weights.of(importance),
    )
    return detect_from_summary(summary, weights, opening_totals, rules)


def materialize_chunk_summary(chunks: Chunks, rules: Rules) -> Chunks:
    """Return ``chunks`` with its rows replaced by the materialized ``summarize_chunks`` output."""
    return replace(chunks, rows=materialize(activity.summarize_chunks(chunks, rules)))


def detect_from_summary(
    summary: Chunks, weights: upgrade.Weights, opening_totals: DataFrame, rules: Rules
) -> Findings:
    """Derive all findings from the output of ``materialize_chunk_summary``."""
    ledger = upgrade.build_ledger_from_ranked(summary, opening_totals, rules)
    prefiltered = upgrade.prefilter_eligible_merchants(summary, opening_totals, rules)
    candidates = upgrade.get_eligible_top_customers(
        prefiltered,
        upgrade.build_ledger_from_ranked(prefiltered, opening_totals, rules),
        rules,
    )
    upgrades = upgrade.get_picked_customers(candidates, weights, rules).select(
        "*", *UPGRADE.tags()
    )
    small_tickets = summary.rows.filter("small_ticket").select("*", *CHILD.tags())
    gender_gaps = _with_gender_gap(activity.get_merchant_rows(summary.rows), rules)

    columns = ["chunk_seq", *DETECTION_COLUMNS]
    detection_counts = (
        upgrades.select(*columns, F.col("rows_taken").alias("detection_count"))
        .union(small_tickets.select(*columns, F.lit(1)))
        .union(gender_gaps.select(*columns, F.lit(1)))
    )
    return Findings(summary, ledger, detection_counts)


def detect_as_one_chunk(
    payments: DataFrame,
    importance: DataFrame,
    opening_totals: DataFrame,
    rules: Rules = DEFAULT_RULES,
    strict: bool = True,
) -> DataFrame:
    """Return the detections for ``payments`` evaluated as a single chunk, regardless of size.

    Raises ``MissingColumnsError`` if a required column is missing. With ``strict=False``, logs
    the error and returns an empty result instead.
    """
    layout = schemas.PAYMENT_FILE_LAYOUT
    try:
        payments = schemas.conform_to_schema(payments, layout.columns, layout.name)
    except schemas.MissingColumnsError as error:
        if strict:
            raise
        log.error("nothing detected: %s", error)
        payments = payments.sparkSession.createDataFrame(
            [], schemas.to_ddl(layout.columns)
        )
    findings = detect_all(as_one_chunk(payments), importance, opening_totals, rules)
    return findings.detections.select(*DETECTION_COLUMNS)


def _with_gender_gap(merchants: DataFrame, rules: Rules) -> DataFrame:
    flagged = merchants.filter(
        rules.needs_dei(F.col("male_count"), F.col("female_count"))
    )
    return flagged.select("*", *DEI_NEEDED.tags(), F.lit("").alias("customer_name"))
