"""Weekly acquisition cohorts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff

from martloom.functions.columns import alias_columns
from martloom.functions.dates import week_start_date
from martloom.functions.ratios import percent, rounded
from martloom.operators.web.sessions import (
    USER_COLUMN,
    any_event,
    is_event,
    sum_over_purchases,
)


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute retention, repurchase rate and USD revenue per cohort and week, starting at week 0.

    A user's cohort is the week of their first visit or purchase. Events are aggregated by user and week before the
    cohort is assigned, so even a shared browser id has only one row per week in its window partition.
    """
    user_weeks = (
        events.filter(
            is_event("session_start", "purchase") & col(USER_COLUMN).isNotNull()
        )
        .groupBy(USER_COLUMN, week_start_date("local_date").alias("week"))
        .agg(
            any_event(is_event("session_start")).alias("visited"),
            any_event(is_event("purchase")).alias("bought"),
            sum_over_purchases("revenue_usd").alias("revenue"),
        )
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(USER_COLUMN)))
    )
    cohort_weeks = user_weeks.groupBy("cohort_week", "week").agg(
        *alias_columns(
            active_users=count("*"),
            retained_users=count_if("visited"),
            repurchase_users=count_if("bought"),
            revenue=rounded(F.sum("revenue"), 2),
        )
    )
    # Every cohort member is active in week 0, so the maximum of active_users is the cohort size.
    with_cohort_size = cohort_weeks.withColumn(
        "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
    )
    return with_cohort_size.select(
        "cohort_week",
        (datediff("week", "cohort_week") / 7).cast("int").alias("week_number"),
        "cohort_size",
        "retained_users",
        rounded(percent("retained_users", "cohort_size"), 2).alias(
            "retention_rate_pct"
        ),
        "repurchase_users",
        rounded(percent("repurchase_users", "cohort_size"), 2).alias(
            "repurchase_rate_pct"
        ),
        "revenue",
    )
