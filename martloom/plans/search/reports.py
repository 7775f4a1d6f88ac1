"""Read-only reports on the search-ad statistics and marts."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from martloom.functions.dates import DateRange
from martloom.functions.text import is_blank
from martloom.operators.periods import get_latest_dates
from martloom.operators.search import advice, campaigns, keywords, trends
from martloom.plans.search.marts import (
    KEYWORD_GRADES,
    SEARCH_CAMPAIGN_TYPE,
    SEARCH_DAILY_COMPARISON,
    SEARCH_WEEKLY_INSIGHTS,
)
from martloom.plans.workspace import Mart, Workspace
from martloom.settings import Run
from martloom.sources.scratch import materialize


def _build_campaign_days(ws: Workspace) -> DataFrame:
    return campaigns.campaign_days(ws.current("search_stats"), ws.run_date)


def _build_campaign_rollup(ws: Workspace) -> DataFrame:
    return campaigns.build_campaign_rollup(_build_campaign_days(ws))


class _BriefingInputs:
    """Inputs for the account-level reports: stored marts, falling back to a shared aggregate of recent statistics.

    The aggregate covers the last 14 dates with data as well as the full ``reach`` date range.
    """

    REPORTED_DAYS = 14

    def __init__(self, ws: Workspace, reach: DateRange) -> None:
        self._ws, self._reach = ws, reach

    @cached_property
    def stats(self) -> DataFrame:
        stats = self._ws.current("search_stats")
        start_date = self._reach.first
        if start_date:
            range_hint = DateRange.since(self._ws.run_date, 2 * self.REPORTED_DAYS)
            latest_dates = get_latest_dates(
                stats.filter(is_blank("device")), self.REPORTED_DAYS, range_hint
            )
            start_date = (
                min(start_date, latest_dates[-1])
                if len(latest_dates) == self.REPORTED_DAYS
                else None
            )
        return materialize(
            trends.aggregate_to_campaign_level(
                stats.filter(DateRange(start_date).holds())
            )
        )

    def rows(
        self, mart: Mart, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return self._ws.rows(mart) if self._ws.has(mart) else transform(self.stats)

    def daily_and_keywords(self) -> tuple[DataFrame, DataFrame]:
        return self.rows(
            SEARCH_DAILY_COMPARISON, trends.search_daily_comparison
        ), self._ws.rows(KEYWORD_GRADES)

    def weekly(self) -> DataFrame:
        return self.rows(SEARCH_WEEKLY_INSIGHTS, trends.search_weekly_insights)

    def campaign_days(self) -> DataFrame:
        return campaigns.campaign_days(self.stats, self._ws.run_date)


def campaign_rollup(spark: SparkSession, input_dir: str, run: Run = Run()) -> DataFrame:
    """Compute 90-day totals and efficiency metrics per campaign and overall."""
    return _build_campaign_rollup(Workspace(spark, input_dir, run))


def campaign_leaderboards(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """List the best and worst campaigns by ROAS, CPC, conversion rate and cost."""
    return campaigns.campaign_leaderboards(
        _build_campaign_rollup(Workspace(spark, input_dir, run))
    )


def campaign_diagnosis(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Diagnose each campaign's revenue change between its last seven active dates and the previous seven."""
    ws = Workspace(spark, input_dir, run)
    return campaigns.diagnose_campaigns(
        campaigns.compute_campaign_changes(_build_campaign_days(ws)),
        ws.rows(KEYWORD_GRADES),
    )


def campaign_compare(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Compare each campaign with the top campaign of its type and estimate the impact of reallocating budget."""
    rollup = materialize(_build_campaign_rollup(Workspace(spark, input_dir, run)))
    return campaigns.compare_campaigns(rollup, campaigns.pair_with_type_leaders(rollup))


def campaign_type_scorecard(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Return 90-day totals and the top five campaigns by sales for each campaign type."""
    return campaigns.campaign_type_scorecard(
        Workspace(spark, input_dir, run).current("search_stats"), run.run_date
    )


def weekday_roas(spark: SparkSession, input_dir: str, run: Run = Run()) -> DataFrame:
    """Rank the days of the week by search-ad ROAS."""
    return campaigns.weekday_roas(
        Workspace(spark, input_dir, run).current("search_stats")
    )


def keyword_action_lists(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """List the keywords to scale, keep, bid down, remove or optimize."""
    return keywords.keyword_action_lists(
        Workspace(spark, input_dir, run).shared(KEYWORD_GRADES)
    )


def keyword_budget_shift(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Estimate the revenue from reallocating all wasted keyword spend to the top-performing keywords."""
    return keywords.keyword_budget_shift(
        Workspace(spark, input_dir, run).rows(KEYWORD_GRADES)
    )


def keyword_movers(spark: SparkSession, input_dir: str, run: Run = Run()) -> DataFrame:
    """Return the ten keywords with the largest revenue increases and the ten with the largest decreases."""
    return keywords.find_keyword_movers(
        Workspace(spark, input_dir, run).current("search_stats"), run.run_date
    )


def search_summary(spark: SparkSession, input_dir: str, run: Run = Run()) -> DataFrame:
    """Summarize the latest day, week-over-week changes, keywords and campaigns in a single row."""
    inputs = _BriefingInputs(Workspace(spark, input_dir, run), DateRange(run.run_date))
    return advice.search_summary(*inputs.daily_and_keywords(), inputs.weekly())


def search_action_plan(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Recommend prioritized search-ad actions for next week."""
    # Campaign types are compared over the full history.
    inputs = _BriefingInputs(Workspace(spark, input_dir, run), DateRange())
    campaign_types = inputs.rows(SEARCH_CAMPAIGN_TYPE, trends.search_campaign_type)
    return advice.search_action_plan(
        *inputs.daily_and_keywords(), inputs.weekly(), campaign_types
    )


def search_risks(spark: SparkSession, input_dir: str, run: Run = Run()) -> DataFrame:
    """Run six risk checks on the search account, including revenue drops, wasted spend and spend concentration."""
    inputs = _BriefingInputs(
        Workspace(spark, input_dir, run),
        DateRange.since(run.run_date, campaigns.CAMPAIGN_DAYS),
    )
    return advice.search_risks(
        *inputs.daily_and_keywords(),
        campaigns.build_campaign_rollup(inputs.campaign_days())
    )


def revenue_decline_causes(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Identify the likely causes of a decline in search revenue, including every declining campaign."""
    inputs = _BriefingInputs(
        Workspace(spark, input_dir, run),
        DateRange.since(run.run_date, campaigns.CAMPAIGN_DAYS),
    )
    changes = campaigns.compute_campaign_changes(inputs.campaign_days())
    return advice.revenue_decline_causes(
        *inputs.daily_and_keywords(), inputs.weekly(), changes
    )
