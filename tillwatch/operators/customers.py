"""Customer-level reports. All of them exclude payments without a customer ID."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import (
    MONEY_TOTAL_TYPE,
    cents,
    is_finite,
    indicator,
    sum_cents,
    total_or_zero,
)
from tillwatch.functions.text import is_non_empty
from tillwatch.functions.times import STEPS_PER_DAY, day_of_step
from tillwatch.operators.joins import Lookup
from tillwatch.operators.ordered import (
    group_sum,
    next_row,
    over_groups,
    place,
    previous_row,
)

ATTRIBUTES = ["gender", "zipcodeori"]


def build_profiles(payments: DataFrame, importance: DataFrame) -> DataFrame:
    """Summarize each customer's spending, top merchant, latest gender and importance weights."""
    valid_payments = payments.filter(is_non_empty("customer"))
    rank_key = F.when(
        F.col("merchant").isNotNull(), F.struct(-F.col("visits"), "merchant")
    )
    activity_stats = (
        valid_payments.groupBy("customer", "merchant")
        .agg(F.count("*").alias("visits"))
        .groupBy("customer")
        .agg(
            F.sum("visits").alias("payment_count"),
            F.count("merchant").alias("merchant_count"),
            F.min_by("merchant", rank_key).alias("top_merchant"),
        )
    )
    # Grouping by gender first keeps strings out of the aggregation buffer, which avoids a sort.
    last_seen = F.when(F.col("gender").isNotNull(), F.max("row_no"))
    spending = (
        valid_payments.withColumn("cents", cents())
        .groupBy("customer", "gender")
        .agg(sum_cents().alias("spent"), last_seen.alias("last_seen"))
        .groupBy("customer")
        .agg(
            F.sum("spent").cast(MONEY_TOTAL_TYPE).alias("total_amount"),
            F.max_by("gender", "last_seen").alias("last_gender"),
        )
    )
    weights = importance.groupBy(F.col("source").alias("customer")).agg(
        F.count("*").alias("importance_rows"),
        F.avg(F.when(is_finite("weight"), F.col("weight"))).alias("mean_weight"),
    )
    return (
        activity_stats.join(spending, "customer")
        .join(weights, "customer", "left")
        .select(
            "customer",
            "payment_count",
            "merchant_count",
            "total_amount",
            "top_merchant",
            "last_gender",
            F.zeroifnull("importance_rows").alias("importance_rows"),
            "mean_weight",
        )
    )


def build_attribute_history(payments: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's gender and postal code, in event time.

    A version is valid from its first payment (``from_step``) until the next version starts.
    """
    df = payments.filter(is_non_empty("customer")).select(
        "customer", "step", "row_no", *ATTRIBUTES
    )
    with_previous = over_groups(
        df.dropna(),
        by=["customer"],
        order=["step", "row_no"],
        measures={
            "payment_no": place(),
            "payment_total": group_sum(F.lit(1)),
            "before": previous_row(*ATTRIBUTES),
        },
        rescan=True,
    )
    changes = with_previous.filter(
        ~F.col("before").eqNullSafe(F.struct(*ATTRIBUTES))
    ).drop("before")
    versions = over_groups(
        changes,
        by=["customer"],
        order=["payment_no"],
        measures={"version_no": place(), "after": next_row("step", "payment_no")},
    )
    next_payment_no = F.coalesce("after.payment_no", F.col("payment_total") + 1)
    return versions.select(
        "customer",
        "version_no",
        *ATTRIBUTES,
        F.col("step").alias("from_step"),
        F.col("after.step").alias("to_step"),
        (next_payment_no - F.col("payment_no")).alias("payment_count"),
    )


def compute_velocity(payments: DataFrame, min_payments: int = 20) -> DataFrame:
    """Return each customer's active hours with at least ``min_payments`` in the trailing 24 hours.

    Windows run over hourly aggregates, so they are bounded by the time range, not payment volume.
    """
    valid_payments = payments.filter(
        is_non_empty("customer") & F.col("step").isNotNull()
    )
    valid_payments = valid_payments.withColumn("day_no", day_of_step())
    # A 24-hour window spans at most two days, so one of them must hold at least half the payments.
    daily_counts = valid_payments.groupBy("customer", "day_no").count()
    candidate_days = daily_counts.filter(2 * F.col("count") >= min_payments)
    day_range = F.explode(F.sequence(F.col("day_no") - 1, F.col("day_no") + 1)).alias(
        "day_no"
    )
    visits = (
        Lookup.of(
            candidate_days.select("customer", day_range).distinct(),
            ["customer", "day_no"],
        )
        .attach(valid_payments, spread_by="row_no", how="left_semi")
        .withColumn("cents", cents())
        .groupBy("customer", "merchant", "step")
        .agg(F.count("*").alias("paid"), sum_cents().alias("spent"))
    )

    # Sessionize visits with a one-day gap. A merchant enters the window at a session's first visit
    # and exits a day after its last. Entries minus exits gives the distinct merchant count.
    by_merchant = Window.partitionBy("customer", "merchant").orderBy("step")
    non_null = indicator(F.col("merchant").isNotNull())
    has_prev = indicator(
        F.col("step") - F.lag("step").over(by_merchant) < STEPS_PER_DAY
    )
    has_next = indicator(
        F.lead("step").over(by_merchant) - F.col("step") < STEPS_PER_DAY
    )
    hourly_totals = (
        visits.withColumns(
            {"came": non_null * (1 - has_prev), "went": non_null * (1 - has_next)}
        )
        .groupBy("customer", "step")
        .agg(*[F.sum(name).alias(name) for name in ("paid", "spent", "came", "went")])
    )

    by_hour = Window.partitionBy("customer").orderBy("step")
    trailing_day = by_hour.rangeBetween(1 - STEPS_PER_DAY, 0)
    entries = F.sum("came").over(by_hour.rangeBetween(Window.unboundedPreceding, 0))
    exits = F.sum("went").over(
        by_hour.rangeBetween(Window.unboundedPreceding, -STEPS_PER_DAY)
    )
    return hourly_totals.select(
        "customer",
        "step",
        F.sum("paid").over(trailing_day).alias("payment_count"),
        (entries - F.coalesce(exits, F.lit(0))).alias("merchant_count"),
        total_or_zero(F.sum("spent").over(trailing_day)).alias("total_amount"),
    ).filter(F.col("payment_count") >= min_payments)
