"""Web analytics marts. Each job rebuilds a mart, overwrites its table and returns the stored result."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martloom.functions.dates import DateRange
from martloom.operators.web import (
    attribution,
    audience,
    buyers,
    cohorts,
    engagement,
    funnel,
    landing,
    traffic,
)
from martloom.operators.web.sessions import (
    SALES_MEASURES,
    preaggregate_facts,
    select_visits_and_purchases,
)
from martloom.plans.workspace import Mart, Workspace
from martloom.settings import Run
from martloom.sources.warehouse import BY_DAY, Table

# Intermediate datasets shared by several marts. They are never stored as tables and are computed once per refresh.
TRAFFIC_FACTS = Mart(
    Table("traffic_facts"),
    lambda ws: traffic.build_traffic_facts(ws.events, ws.run.time_zone),
    condense=lambda facts: preaggregate_facts(facts, traffic.KPI_MEASURES),
)
PROFILE_FACTS = Mart(
    Table("profile_facts"),
    lambda ws: audience.build_profile_facts(ws.events, ws.run_date),
    condense=lambda facts: preaggregate_facts(facts, SALES_MEASURES),
)
VISITS_AND_PURCHASES = Mart(
    Table("visits_and_purchases"), lambda ws: select_visits_and_purchases(ws.events)
)


def get_traffic_for_days(
    ws: Workspace,
    mart: Mart,
    transform: Callable[[DataFrame], DataFrame],
    days: DateRange,
) -> DataFrame:
    """Read a date range from a daily traffic mart if it is stored, otherwise build it from only that range's events."""
    if ws.has(mart):
        return ws.rows(mart).filter(days.holds())
    return transform(traffic.build_traffic_facts(ws.events_on(days), ws.run.time_zone))


def _build_daily_kpi_rollup(ws: Workspace) -> DataFrame:
    days = DateRange.through_today(ws.run_date, traffic.ROLLUP_DAYS)
    return traffic.daily_kpi_rollup(
        get_traffic_for_days(ws, DAILY_KPI, traffic.daily_kpi, days), ws.run_date
    )


DAILY_KPI = Mart(
    Table("daily_kpi", BY_DAY, cluster_by=("source", "medium")),
    lambda ws: traffic.daily_kpi(ws.rows(TRAFFIC_FACTS)),
)
DAILY_KPI_ROLLUP = Mart(Table("daily_kpi_rollup"), _build_daily_kpi_rollup)
FUNNEL_DROPOFF = Mart(
    Table("funnel_dropoff", BY_DAY), lambda ws: funnel.funnel_dropoff(ws.events)
)
COHORT_RETENTION = Mart(
    Table("cohort_retention", ("cohort_week",)),
    lambda ws: cohorts.cohort_retention(ws.rows(VISITS_AND_PURCHASES)),
)
MULTI_TOUCH_ATTRIBUTION = Mart(
    Table("multi_touch_attribution", BY_DAY),
    lambda ws: attribution.compute_multi_touch_attribution(
        ws.rows(VISITS_AND_PURCHASES)
    ),
)
USER_RFM = Mart(
    Table("user_rfm"),
    lambda ws: buyers.user_rfm(
        buyers.aggregate_buyer_metrics(ws.rows(VISITS_AND_PURCHASES))
    ),
)
NEW_VS_RETURNING = Mart(
    Table("new_vs_returning", BY_DAY, cluster_by=("user_type",)),
    lambda ws: traffic.build_new_vs_returning(ws.rows(TRAFFIC_FACTS)),
)
TIME_HEATMAP = Mart(
    Table("time_heatmap", cluster_by=("day_of_week_num", "hour_of_day")),
    lambda ws: traffic.build_time_heatmap(ws.rows(TRAFFIC_FACTS)),
)
ENGAGEMENT_TIERS = Mart(
    Table("engagement_tiers", BY_DAY),
    lambda ws: engagement.engagement_tiers(ws.events, ws.run_date),
)
REFERRAL_CHANNELS = Mart(
    Table("referral_channels", BY_DAY),
    lambda ws: engagement.build_referral_channels(
        ws.events, ws.run_date, ws.rules["ai_referrer"], ws.rules["messenger_referrer"]
    ),
)
SITE_DEMOGRAPHICS = Mart(
    Table("site_demographics", BY_DAY),
    lambda ws: audience.build_site_demographics(ws.rows(PROFILE_FACTS)),
)
INTEREST_AFFINITY = Mart(
    Table("interest_affinity", BY_DAY),
    lambda ws: audience.interest_affinity(ws.rows(PROFILE_FACTS)),
)
CHANNEL_DEEP = Mart(
    Table("channel_deep", BY_DAY),
    lambda ws: traffic.channel_deep(ws.events, ws.run_date),
)
LANDING_PERFORMANCE = Mart(
    Table("landing_performance", BY_DAY),
    lambda ws: landing.landing_performance(
        landing.build_landing_sessions(ws.events, ws.run_date)
    ),
)


def daily_kpi(spark: SparkSession, input_dir: str, run: Run = Run()) -> DataFrame:
    """Compute daily shop KPIs by traffic source, device and country."""
    return Workspace(spark, input_dir, run).store(DAILY_KPI)


def funnel_dropoff(spark: SparkSession, input_dir: str, run: Run = Run()) -> DataFrame:
    """Build daily purchase, payment-method and login funnels, with the drop-off at each step."""
    return Workspace(spark, input_dir, run).store(FUNNEL_DROPOFF)


def cohort_retention(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Compute retention, repeat purchases and revenue for weekly acquisition cohorts in each subsequent week."""
    return Workspace(spark, input_dir, run).store(COHORT_RETENTION)


def multi_touch_attribution(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Attribute purchase revenue to prior visits using first-touch, last-touch, linear and position-based models."""
    return Workspace(spark, input_dir, run).store(MULTI_TOUCH_ATTRIBUTION)


def user_rfm(spark: SparkSession, input_dir: str, run: Run = Run()) -> DataFrame:
    """Compute each buyer's lifetime value, exact RFM (recency, frequency, monetary) quintiles and segment."""
    return Workspace(spark, input_dir, run).store(USER_RFM)


def new_vs_returning(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Aggregate daily traffic and sales for new and returning visitors."""
    return Workspace(spark, input_dir, run).store(NEW_VS_RETURNING)


def time_heatmap(spark: SparkSession, input_dir: str, run: Run = Run()) -> DataFrame:
    """Aggregate traffic and sales by local day of week and hour."""
    return Workspace(spark, input_dir, run).store(TIME_HEATMAP)


def engagement_tiers(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Classify yesterday's sessions into high, medium and low engagement tiers."""
    return Workspace(spark, input_dir, run).store(ENGAGEMENT_TIERS)


def referral_channels(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Aggregate yesterday's traffic and conversions from AI assistants, messengers, dark social and other channels."""
    return Workspace(spark, input_dir, run).store(REFERRAL_CHANNELS)


def site_demographics(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Aggregate 30 days of traffic and sales by age, gender, location and device."""
    return Workspace(spark, input_dir, run).store(SITE_DEMOGRAPHICS)


def interest_affinity(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Aggregate 30 days of traffic and sales by affinity, in-market segment and life event."""
    return Workspace(spark, input_dir, run).store(INTEREST_AFFINITY)


def channel_deep(spark: SparkSession, input_dir: str, run: Run = Run()) -> DataFrame:
    """Aggregate 60 days of session quality metrics and sales by source, medium and campaign."""
    return Workspace(spark, input_dir, run).store(CHANNEL_DEEP)


def landing_performance(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Aggregate session engagement, scroll depth and sales by landing page."""
    return Workspace(spark, input_dir, run).store(LANDING_PERFORMANCE)
