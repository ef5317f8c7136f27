"""Boundary tests for reports, with hand-computed expected values."""

from decimal import Decimal

from tests.support import at, row_multiset, make_df, importance, opening, paid, payments
from tillwatch import schemas
from tillwatch.operators import customers, detection_table, findings, merchants, spend
from tillwatch.operators.chunking import split_into_chunks
from tillwatch.operators.patterns import detect_all
from tillwatch.rules import Rules


def stored_detections(spark, rows):
    """Build detections for one run and pattern from (id, second, customer, processed) tuples."""
    detection_rows = [
        (
            detection_id,
            at(0),
            second and at(second),
            "PatId2",
            "CHILD",
            customer,
            "M",
            processed,
        )
        for detection_id, second, customer, processed in rows
    ]
    return make_df(spark, schemas.STORED_DETECTION_SCHEMA, detection_rows)


def test_velocity_looks_back_exactly_23_hours(spark):
    rows = paid(18, step=0, amount=1.0) + paid(1, merchant=None, step=22, amount=None)
    rows += (
        paid(1, merchant="N", step=23, amount=0.005)
        + paid(17, step=24)
        + paid(30, "", step=1)
    )
    assert row_multiset(customers.compute_velocity(payments(spark, rows))) == {
        ("C", 23, 20, 2, Decimal("18.01")): 1
    }


def test_late_arriving_rows_and_reverted_values_create_new_versions(spark):
    events = [(1, "F"), (5, "F"), (5, "M"), (3, "M"), (2, None), (1, "F")]
    rows = [
        row
        for step, gender in events
        for row in paid(step=step, gender=gender, zipcodeori="z")
    ]
    history = customers.build_attribute_history(payments(spark, rows))
    assert sorted(row_multiset(history.drop("customer", "zipcodeori"))) == [
        (1, "F", 1, 3, 2),
        (2, "M", 3, 5, 1),
        (3, "F", 5, 5, 1),
        (4, "M", 5, None, 1),
    ]


def test_outliers_must_exceed_iqr_fence_and_require_30_amounts_per_merchant(spark):
    # Q1 and Q3 are the 8th and 23rd of 30 amounts, so the upper fence is 23 + 3 * 15 = 68.
    amounts = [*map(float, range(1, 29)), 68.0, 68.01]
    rows = [row for amount in amounts for row in paid(amount=amount)]
    rows += [
        row
        for amount in [*amounts[:28], 999.0, None]
        for row in paid(1, "C", "few", amount)
    ]
    outliers = merchants.find_amount_outliers(payments(spark, rows))
    assert list(row_multiset(outliers, "merchant", "amount", "q1", "q3")) == [
        ("M", Decimal("68.01"), 8, 23)
    ]


def test_cohort_is_earliest_week_regardless_of_row_order(spark):
    events = [
        ("a", 336),
        ("a", 167),
        ("b", 0),
        ("b", 1),
        ("c", 168),
        ("d", -1),
        ("", 0),
    ]
    rows = [row for customer, step in events for row in paid(1, customer, step=step)]
    assert sorted(row_multiset(merchants.retention(payments(spark, rows)))) == [
        ("M", -1, 0, 1, 1, 1.0),
        ("M", 0, 0, 2, 2, 1.0),
        ("M", 0, 2, 1, 2, 0.5),
        ("M", 1, 0, 1, 1, 1.0),
    ]


def test_cube_distinguishes_nulls_from_subtotals_and_counts_distinct_customers(spark):
    rows = paid(1, amount=1.0, gender="F", age=29, fraud=1)
    rows += paid(1, amount=None, gender="f", age=-1)
    cube = row_multiset(spend.build_spend_cube(payments(spark, rows)))
    assert cube.total() == 14
    assert {
        (0, None, "F", 20, 1, 1, 1, Decimal(1)),
        (0, None, "other", -10, 1, 1, 0, None),
        (3, None, None, None, 2, 1, 1, Decimal(1)),
        (7, None, None, None, 2, 1, 1, Decimal(1)),
    } <= cube.keys()


def test_action_is_open_only_if_newer_than_last_processed_detection(spark):
    rows = [
        ("done", 5, "C", True),
        ("same time", 5, "C", False),
        ("next", 6, "C", False),
    ]
    rows += [("z", 8, "C", False), ("y", 8, "C", False), ("unknown", 9, "C", None)]
    rows += [("nameless", 1, None, False), ("blank", 2, "", True)]
    assert row_multiset(
        detection_table.get_open_actions(stored_detections(spark, rows))
    ) == {
        ("CHILD", "C", "M", 2, at(6), at(8), "y"): 1,
        ("CHILD", None, "M", 1, at(1), at(1), "nameless"): 1,
    }


def test_run_report_uses_lower_median_delay_of_distinct_detections(spark):
    rows = [("a", 1, "C", False), ("b", 2, "", False), ("c", 7, None, False)]
    rows += [
        ("d", None, "D", False),
        *((detection_id, 9, "C", False) for detection_id in "efg"),
    ]
    report = detection_table.build_run_report(stored_detections(spark, rows))
    assert list(row_multiset(report)) == [
        (at(0), "PatId2", 7, 5, 1, 2, 2_000_000, 9_000_000)
    ]


def test_chunk_without_detection_ends_streak(spark):
    rows = [row for amount in (1.0, 1.0, 99.0, 1.0) for row in paid(2, amount=amount)]
    chunks = split_into_chunks(payments(spark, rows), 2)
    result = detect_all(
        chunks, importance(spark), opening(spark), Rules(min_payments=2)
    )
    assert sorted(row_multiset(findings.find_streaks(result))) == [
        ("PatId2", "C", "M", 0, 1, 2, False),
        ("PatId2", "C", "M", 3, 3, 1, True),
    ]
