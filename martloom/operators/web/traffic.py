"""Traffic and sales by day, channel, visitor type and hour."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    dayofweek,
    element_at,
    lit,
    lower,
    when,
)

from martloom.functions.columns import alias_columns, or_zero, sum_columns
from martloom.functions.dates import DateRange, local_date, local_hour
from martloom.functions.ratios import percent, ratio, rounded
from martloom.operators.web.sessions import (
    CHANNEL_KEY,
    SALES_MEASURES,
    SESSION_KEY,
    SHOPPING_STEPS,
    USER_COLUMN,
    event_counts,
    event_measures,
    count_identified_sessions,
    purchase_amount_or_zero,
    aggregate_sessions,
    sum_over_purchases,
    sales_rates,
    aggregate_traffic,
)
from martloom.settings import SHOP_TIME_ZONE
from martloom.sources.tables import is_in_final_shards

KPI_KEYS = ("event_date", *CHANNEL_KEY, "device", "country")
KPI_MEASURES = (*SHOPPING_STEPS, "revenue", "units_sold")
ROLLUP_DAYS = 90


def build_traffic_facts(
    events: DataFrame, time_zone: str = SHOP_TIME_ZONE, carried: Sequence[str] = ()
) -> DataFrame:
    """Build event-level facts for the KPI, visitor-type and hourly marts, with local dates and USD revenue.

    A visitor is new if the event falls on the local date of their first touch, or if the first-touch time is null.
    Columns in ``carried`` are passed through.
    """
    is_returning = local_date("first_touch_time", time_zone) != col("local_date")
    return events.withColumn("event_date", col("local_date")).select(
        *(*KPI_KEYS, *SESSION_KEY, *carried),
        when(is_returning, "returning").otherwise("new").alias("user_type"),
        local_hour("event_time", time_zone).alias("hour_of_day"),
        *alias_columns(
            event_measures("revenue_usd"), units_sold=purchase_amount_or_zero("units")
        ),
    )


def daily_kpi(facts: DataFrame) -> DataFrame:
    """Aggregate ``build_traffic_facts`` output into shop KPIs by date, channel, device and country."""
    abandonment_pct = percent(col("add_to_carts") - col("purchases"), "add_to_carts")
    totals = aggregate_traffic(
        facts, KPI_KEYS, count_identified_sessions(), KPI_MEASURES
    )
    return totals.withColumns(
        sales_rates() | {"cart_abandonment_pct": rounded(abandonment_pct, 2)}
    )


def daily_kpi_rollup(
    kpi: DataFrame, run_date: date, days: int = ROLLUP_DAYS
) -> DataFrame:
    """Roll up ``daily_kpi`` output to shop-wide daily KPIs.

    Users and sessions are counted once per input row they appear in, without deduplication. Abandonment here is
    relative to checkouts rather than add-to-carts.
    """
    abandonment_pct = percent(col("checkouts") - col("purchases"), "checkouts")
    return (
        kpi.filter(DateRange.through_today(run_date, days).holds())
        .groupBy("event_date")
        .agg(*sum_columns("sessions", "users", *KPI_MEASURES))
        .withColumns(
            sales_rates() | {"cart_abandonment_pct": rounded(abandonment_pct, 1)}
        )
    )


def build_new_vs_returning(facts: DataFrame) -> DataFrame:
    """Aggregate ``build_traffic_facts`` output into daily traffic and sales by visitor type."""
    totals = aggregate_traffic(
        facts,
        ["event_date", "user_type"],
        count_identified_sessions(),
        [*SHOPPING_STEPS, "revenue"],
    )
    return totals.withColumns(
        sales_rates() | {"sessions_per_user": rounded(ratio("sessions", "users"), 2)}
    )


def build_time_heatmap(facts: DataFrame) -> DataFrame:
    """Aggregate ``build_traffic_facts`` output by weekday (1 is Sunday) and hour.

    A session is counted in every weekday-hour cell in which it has an event.
    """
    with_weekday = facts.withColumn("day_of_week_num", dayofweek("event_date"))
    weekday_names = lit(
        ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
    )
    return aggregate_traffic(
        with_weekday,
        ["day_of_week_num", "hour_of_day"],
        count_identified_sessions(),
        SALES_MEASURES,
    ).select(
        "day_of_week_num",
        element_at(weekday_names, col("day_of_week_num")).alias("day_of_week"),
        *("hour_of_day", "users", "sessions", "add_to_carts", "purchases"),
        *alias_columns(
            revenue=rounded("revenue", 2),
            cvr_session_pct=rounded(percent("purchases", "sessions"), 3),
        ),
    )


def channel_deep(events: DataFrame, run_date: date, days: int = 60) -> DataFrame:
    """Aggregate session quality and KRW sales by reported date and lower-cased channel, as input to the ad marts."""
    keys = ("event_date", *CHANNEL_KEY)
    session_events = events.filter(
        is_in_final_shards(DateRange.through_today(run_date, days))
        & col("session_id").isNotNull()
    )
    measures = event_counts("page_views", "add_to_carts", "checkouts", "purchases") | {
        "revenue": sum_over_purchases("revenue_krw")
    }
    sessions = aggregate_sessions(
        session_events.withColumns({column: lower(column) for column in CHANNEL_KEY}),
        keys,
        measures | {"engaged_msec": or_zero(F.sum("engagement_time_msec"))},
    )
    session_metrics = alias_columns(
        sessions=count("*"),
        users=count_distinct(USER_COLUMN),
        avg_session_duration=avg("engaged_msec") / 1000,
        bounce_rate=percent(count_if(col("page_views") <= 1), count("*")),
    )
    return (
        sessions.groupBy(*keys)
        .agg(*session_metrics, *sum_columns(*measures))
        .withColumn("cvr_pct", percent("purchases", "sessions"))
    )
