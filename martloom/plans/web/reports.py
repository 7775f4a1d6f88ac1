"""Read-only reports on the web events and marts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from martloom.functions.dates import DateRange
from martloom.operators import periods
from martloom.operators.ingest import events
from martloom.operators.periods import Period
from martloom.operators.web import audience, buyers, funnel, landing, patterns, traffic
from martloom.plans.web import marts
from martloom.plans.workspace import Mart, Workspace
from martloom.settings import Run
from martloom.sources.scratch import materialize
from martloom.sources.tables import is_reported_on, scan_events


def _resolve_period_end(ws: Workspace, mart: Mart, period: Period) -> Period:
    """Default the period's end to the traffic mart's latest date, without building the mart."""
    if ws.has(mart):
        return period.anchored(ws.rows(mart), likely=DateRange.since(ws.run_date, 2))
    return replace(period, end=period.end or ws.latest_event_day())


def _get_recent_landing_sessions(ws: Workspace, days: int) -> DataFrame:
    recent_events = scan_events(ws.spark, ws.input_dir).filter(
        is_reported_on(DateRange.since(ws.run_date, days))
    )
    return landing.build_landing_sessions(
        events.flatten_events(recent_events, ws.run.time_zone), ws.run_date
    )


def flatten_events(spark: SparkSession, input_dir: str, run: Run = Run()) -> DataFrame:
    """Flatten the events from the final shards in the run's load range into a single typed table."""
    flat_events = events.flatten_events(
        scan_events(spark, input_dir, run.load_range), run.time_zone
    )
    return flat_events.drop("outbound", "transaction_id")


def daily_kpi_rollup(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Return shop-wide daily KPIs for the last 90 days."""
    return Workspace(spark, input_dir, run).rows(marts.DAILY_KPI_ROLLUP)


def period_overlay(
    spark: SparkSession, input_dir: str, run: Run = Run(), period: Period = Period()
) -> DataFrame:
    """Align each traffic source's daily metrics for the last seven days with the previous seven."""
    ws = Workspace(spark, input_dir, run)
    period = _resolve_period_end(ws, marts.DAILY_KPI, period)
    kpi = marts.get_traffic_for_days(
        ws,
        marts.DAILY_KPI,
        traffic.daily_kpi,
        DateRange(period.previous_days.first, period.end),
    )
    return periods.period_overlay(
        materialize(kpi), ["source"], ["sessions", "purchases", "revenue"], period
    )


def funnel_diagnosis(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Identify each funnel's worst-performing step per day and report day-over-day changes."""
    return funnel.diagnose_funnels(
        Workspace(spark, input_dir, run).rows(marts.FUNNEL_DROPOFF)
    )


def visitor_mix(
    spark: SparkSession, input_dir: str, run: Run = Run(), period: Period = Period()
) -> DataFrame:
    """Report whether new or returning visitors led on each metric in the last week."""
    ws = Workspace(spark, input_dir, run)
    period = _resolve_period_end(ws, marts.NEW_VS_RETURNING, period)
    visitors = marts.get_traffic_for_days(
        ws, marts.NEW_VS_RETURNING, traffic.build_new_vs_returning, period.current_days
    )
    return patterns.visitor_mix(visitors, period)


def heatmap_peaks(spark: SparkSession, input_dir: str, run: Run = Run()) -> DataFrame:
    """Build the full weekday-by-hour grid for each metric and rank its cells, hours and weekdays."""
    return patterns.find_heatmap_peaks(
        Workspace(spark, input_dir, run).rows(marts.TIME_HEATMAP)
    )


def demographic_breakdown(
    spark: SparkSession, input_dir: str, run: Run = Run(), period: Period = Period()
) -> DataFrame:
    """Break down last week's metrics by age, gender, age and gender combined, and top regions, with overall totals."""
    ws = Workspace(spark, input_dir, run)
    return audience.demographic_breakdown(
        *ws.period_of(marts.SITE_DEMOGRAPHICS, period, compared=False)
    )


def interest_ranking(
    spark: SparkSession, input_dir: str, run: Run = Run(), period: Period = Period()
) -> DataFrame:
    """Return last week's top 20 interests of each type, ranked by user count."""
    ws = Workspace(spark, input_dir, run)
    return audience.interest_ranking(
        *ws.period_of(marts.INTEREST_AFFINITY, period, compared=False)
    )


def landing_rates(spark: SparkSession, input_dir: str, run: Run = Run()) -> DataFrame:
    """Compute daily bounce, scroll-depth, add-to-cart and checkout rates and average order value per landing page."""
    return landing.landing_rates(
        Workspace(spark, input_dir, run).rows(marts.LANDING_PERFORMANCE)
    )


def landing_scorecard(
    spark: SparkSession, input_dir: str, run: Run = Run(), days: int = 7
) -> DataFrame:
    """Rate each landing page and the site overall on last week's engagement, bounce and conversion metrics."""
    return landing.landing_scorecard(
        _get_recent_landing_sessions(Workspace(spark, input_dir, run), days),
        run.run_date,
        days,
    )


def landing_scroll_funnel(
    spark: SparkSession, input_dir: str, run: Run = Run(), days: int = 7
) -> DataFrame:
    """Build last week's funnel from entry through scrolling to purchase for each landing page."""
    ws = Workspace(spark, input_dir, run)
    mart = marts.LANDING_PERFORMANCE
    pages = (
        ws.rows(mart)
        if ws.has(mart)
        else landing.landing_performance(_get_recent_landing_sessions(ws, days))
    )
    return landing.landing_scroll_funnel(pages, ws.run_date, days)


def approx_landing_top_content(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Estimate the top ad content by session count per landing page and day, using a sketch."""
    ws = Workspace(spark, input_dir, run)
    return landing.approx_landing_top_content(
        landing.build_landing_sessions(ws.events, ws.run_date)
    )


def approx_audience_reach(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Estimate distinct user and session counts per source by day, by week and overall."""
    return audience.approx_audience_reach(Workspace(spark, input_dir, run).events)


def approx_rfm_scores(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Compute RFM scores from approximate quintiles. Buyers with tied values get the same score."""
    return buyers.approx_rfm_scores(
        buyers.aggregate_buyer_metrics(Workspace(spark, input_dir, run).events)
    )
