"""Read-only reports on the social-ad marts."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martloom.operators import metrics, periods
from martloom.operators.ad_search import AdSearch, search_ads
from martloom.operators.periods import Period
from martloom.operators.social import (
    adsets,
    appeals,
    budget,
    fatigue,
    journeys,
    overview,
    reconciliation,
)
from martloom.plans.loads.social import CREATIVE_CATALOG
from martloom.plans.social import marts
from martloom.plans.workspace import Workspace
from martloom.settings import Run
from martloom.sources.scratch import materialize

log = logging.getLogger(__name__)

CHANNEL_LEVELS = {
    "campaign": ["utm_source", "utm_campaign"],
    "source": ["utm_source"],
    "total": [],
}
ROLLED_UP_METRICS = (
    *("impressions", "clicks", "spend_krw", "platform_revenue"),
    *("users", "sessions", "add_to_carts", "purchases", "ga_revenue"),
    *("cpc", "cpm", "ctr_pct", "cac_krw", "cpa_krw", "roas", "platform_roas"),
    *("aov", "session_cvr_pct", "cart_abandonment_pct", "ltv_estimate_krw"),
)
COMPARED_METRICS = (
    *("spend_krw", "sessions", "purchases", "ga_revenue"),
    *("cpc", "cpa_krw", "roas", "ctr_pct", "session_cvr_pct"),
)
ACTIVE_STILLS = AdSearch(
    ("ad_name",), "spend_krw", "Still", {"effective_status": "ACTIVE"}
)
FATIGUE_SEARCHES = {
    "all": fatigue.FatigueSearch(),
    "critical": fatigue.FatigueSearch("CRITICAL", sort_by="ctr_change_pct"),
    "healthy_stills": fatigue.FatigueSearch("HEALTHY", "Still", "r7_spend"),
}


def _build_creative_gallery(ws: Workspace, period: Period) -> DataFrame:
    performance, period = ws.period_of(marts.CREATIVE_PERFORMANCE, period)
    return overview.creative_gallery(performance, ws.rows(CREATIVE_CATALOG), period)


def _build_creative_rollup(ws: Workspace, period: Period) -> DataFrame:
    performance, period = ws.period_of(marts.CREATIVE_PERFORMANCE, period)
    return adsets.build_creative_rollup(performance, ws.rows(CREATIVE_CATALOG), period)


def _build_creative_leaderboard(ws: Workspace) -> DataFrame:
    return overview.creative_leaderboard(
        ws.insights, ws.rows(CREATIVE_CATALOG), ws.run_date
    )


def _build_segment_ranking(ws: Workspace) -> DataFrame:
    breakdowns = (
        marts.CREATIVE_DEMOGRAPHICS,
        marts.CREATIVE_PLACEMENT,
        marts.CREATIVE_REGION,
    )
    return overview.segment_ranking(*map(ws.rows, breakdowns), ws.run_date)


def _build_budget_plan(ws: Workspace) -> DataFrame:
    return budget.build_placement_budget_plan(
        ws.rows(marts.CREATIVE_PLACEMENT), ws.run_date
    )


def metric_rollup(spark: SparkSession, input_dir: str, run: Run = Run()) -> DataFrame:
    """Roll up channel spend and performance by campaign, by source and overall, recomputing ratios from the sums."""
    channels = Workspace(spark, input_dir, run).rows(marts.CHANNEL_WITH_SPEND)
    selected_metrics = metrics.get_standard_metrics(
        *ROLLED_UP_METRICS, revenue="ga_revenue"
    )
    return metrics.roll_up_metrics(channels, CHANNEL_LEVELS, selected_metrics)


def period_compare(
    spark: SparkSession, input_dir: str, run: Run = Run(), period: Period = Period()
) -> DataFrame:
    """Compare each channel's last seven days with the previous seven, flagging favorable and unfavorable changes."""
    channels, period = Workspace(spark, input_dir, run).period_of(
        marts.CHANNEL_WITH_SPEND, period
    )
    selected_metrics = metrics.get_standard_metrics(
        *COMPARED_METRICS, revenue="ga_revenue"
    )
    return periods.period_compare(channels, ["utm_source"], selected_metrics, period)


def creative_appeal_tags(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Return each ad's format and the appeals (messaging themes) found in its copy."""
    return Workspace(spark, input_dir, run).rows(marts.CREATIVE_APPEAL_TAGS)


def appeal_scorecard(
    spark: SparkSession,
    input_dir: str,
    run: Run = Run(),
    period: Period = Period(days=30),
) -> DataFrame:
    """Rank appeals over 30 days, flagging those that attract low-converting clicks or should be retired."""
    performance, period = Workspace(spark, input_dir, run).period_of(
        marts.APPEAL_PERFORMANCE, period, compared=False
    )
    return appeals.appeal_scorecard(performance, period)


def appeal_by_format(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Compare image and video ROAS for last week's top ten appeals by sales."""
    return appeals.appeal_by_format(
        Workspace(spark, input_dir, run).rows(marts.APPEAL_PERFORMANCE), run.run_date
    )


def creative_rollup(
    spark: SparkSession, input_dir: str, run: Run = Run(), period: Period = Period()
) -> DataFrame:
    """Roll up performance by ad, ad set and account for the latest and previous weeks."""
    return _build_creative_rollup(Workspace(spark, input_dir, run), period).drop(
        "adset_id"
    )


def creative_verdicts(
    spark: SparkSession, input_dir: str, run: Run = Run(), period: Period = Period()
) -> DataFrame:
    """Evaluate each ad against the others in its ad set and against its own previous week."""
    return adsets.build_creative_verdicts(
        materialize(_build_creative_rollup(Workspace(spark, input_dir, run), period))
    )


def adset_findings(
    spark: SparkSession, input_dir: str, run: Run = Run(), period: Period = Period()
) -> DataFrame:
    """Flag ad set issues: underperforming ads, funnel drop-off, underfunded top ads, high frequency and ROAS swings."""
    return adsets.build_adset_findings(
        materialize(_build_creative_rollup(Workspace(spark, input_dir, run), period))
    )


def fatigue_signals(spark: SparkSession, input_dir: str, run: Run = Run()) -> DataFrame:
    """Return the full fatigue mart, including each ad's triggered signals, campaign, ad set and lifetime metrics."""
    return Workspace(spark, input_dir, run).rows(marts.CREATIVE_FATIGUE)


def fatigue_summary(spark: SparkSession, input_dir: str, run: Run = Run()) -> DataFrame:
    """Summarize ad counts and spend per fatigue grade and per score band."""
    return fatigue.fatigue_summary(
        Workspace(spark, input_dir, run).rows(marts.CREATIVE_FATIGUE)
    )


def fatigue_watchlist(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Build watchlists of the most fatigued ads, with a recommended action for each."""
    return fatigue.fatigue_watchlist(
        Workspace(spark, input_dir, run).rows(marts.CREATIVE_FATIGUE)
    )


def fatigue_search(
    spark: SparkSession,
    input_dir: str,
    run: Run = Run(),
    searches: Mapping[str, fatigue.FatigueSearch] = FATIGUE_SEARCHES,
) -> DataFrame:
    """Run named searches on the fatigue mart by grade and ad name, returning all matches in each search's order."""
    fatigue_scores = Workspace(spark, input_dir, run).rows(marts.CREATIVE_FATIGUE)
    ads = materialize(
        fatigue_scores.select(
            "ad_id", "ad_name", "fatigue_grade", *fatigue.SORT_COLUMNS
        )
    )
    results = (
        fatigue.search_creative_fatigue(ads, search).select(
            lit(name).alias("search_name"), "*"
        )
        for name, search in searches.items()
    )
    return reduce(DataFrame.unionByName, results)


def account_overview(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Compare the social account's KPIs for last week with the previous week."""
    ws = Workspace(spark, input_dir, run)
    return overview.account_overview(
        ws.insights, ws.rows(CREATIVE_CATALOG), ws.run_date
    )


def creative_leaderboard(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Return last week's top 24 ads by platform ROAS, plus all active ads."""
    return _build_creative_leaderboard(Workspace(spark, input_dir, run))


def creative_gallery(
    spark: SparkSession, input_dir: str, run: Run = Run(), period: Period = Period()
) -> DataFrame:
    """Return each catalog ad's impression-to-purchase funnel for the latest week, with week-over-week changes."""
    return _build_creative_gallery(Workspace(spark, input_dir, run), period)


def creative_search(
    spark: SparkSession,
    input_dir: str,
    run: Run = Run(),
    search: AdSearch = ACTIVE_STILLS,
    period: Period = Period(),
) -> DataFrame:
    """Return all gallery ads matching a status and search text, sorted by spend descending."""
    return search_ads(
        _build_creative_gallery(Workspace(spark, input_dir, run), period), search
    )


def ad_daily_overlay(
    spark: SparkSession, input_dir: str, run: Run = Run(), period: Period = Period()
) -> DataFrame:
    """Align each ad's daily spend and revenue for the latest week with the previous week, filling missing dates."""
    performance, period = Workspace(spark, input_dir, run).period_of(
        marts.CREATIVE_PERFORMANCE, period
    )
    return periods.period_overlay(
        performance,
        ["ad_id"],
        ["spend_krw", "meta_purchase_value", "ga_revenue"],
        period,
    )


def segment_ranking(spark: SparkSession, input_dir: str, run: Run = Run()) -> DataFrame:
    """Rank age, gender, placement and region segments by last week's platform ROAS."""
    return _build_segment_ranking(Workspace(spark, input_dir, run))


def action_feed(spark: SparkSession, input_dir: str, run: Run = Run()) -> DataFrame:
    """Recommend actions based on placements, audiences, fatigue, appeals and individual ads."""
    ws = Workspace(spark, input_dir, run)
    fatigue_scores = ws.rows(marts.CREATIVE_FATIGUE)
    appeal_performance = ws.rows(marts.APPEAL_PERFORMANCE)
    return overview.action_feed(
        _build_segment_ranking(ws),
        fatigue_scores,
        _build_creative_leaderboard(ws),
        appeal_performance,
        ws.run_date,
    )


def placement_budget_plan(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Propose reallocating last week's budget from low- to high-performing placements, with projected revenue."""
    plan = _build_budget_plan(Workspace(spark, input_dir, run))
    log.info(
        "budget plan totals: %s",
        budget.summarize_placement_budget(plan).first().asDict(),
    )
    return plan


def placement_budget_totals(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Summarize total spend, revenue, ROAS and purchases before and after the placement budget plan."""
    return budget.summarize_placement_budget(
        _build_budget_plan(Workspace(spark, input_dir, run))
    )


def audience_expansion(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Return last week's top ten age and gender segments, with a recommendation for each."""
    return budget.audience_expansion(
        Workspace(spark, input_dir, run).rows(marts.CREATIVE_DEMOGRAPHICS), run.run_date
    )


def purchase_ad_delivery(
    spark: SparkSession,
    input_dir: str,
    run: Run = Run(),
    touch_hours: float = journeys.TOUCH_LOOKBACK_HOURS,
    delivery_days: int = journeys.DELIVERY_LOOKBACK_DAYS,
) -> DataFrame:
    """Join each purchase to its last-touch social ad and that ad's most recent prior delivery metrics."""
    ws = Workspace(spark, input_dir, run)
    purchases = materialize(journeys.find_last_ad_touches(ws.events, touch_hours))
    return journeys.with_earlier_delivery(
        purchases, ws.insights, delivery_days, run.time_zone
    )


def ad_spend_reconciliation(
    spark: SparkSession,
    input_dir: str,
    run: Run = Run(),
    allowed_pct: float = reconciliation.TOLERANCE_PCT,
) -> DataFrame:
    """Reconcile the spend table and the three breakdowns against each ad's daily base spend and report mismatches."""
    ws = Workspace(spark, input_dir, run)
    return reconciliation.reconcile_ad_spend(
        ws.insights, ws.current("ad_spend"), allowed_pct
    )
