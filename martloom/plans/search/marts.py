"""Search-ad marts. Each job rebuilds a mart, overwrites its table and returns the stored result."""

from pyspark.sql import DataFrame, SparkSession

from martloom.functions.dates import DateRange
from martloom.operators.search import performance, trends
from martloom.plans.web.marts import CHANNEL_DEEP
from martloom.plans.workspace import Mart, Workspace
from martloom.settings import Run
from martloom.sources.warehouse import BY_DAY, Table

SEARCH_PERFORMANCE = Mart(
    Table("search_performance", BY_DAY, cluster_by=("brand", "campaign_id")),
    lambda ws: performance.search_performance(
        ws.current("search_stats"), ws.rows(CHANNEL_DEEP), ws.run_date
    ),
)
SEARCH_BRAND_SUMMARY = Mart(
    Table("search_brand_summary", BY_DAY),
    lambda ws: performance.search_brand_summary(
        ws.current("search_stats"), ws.run_date
    ),
)
KEYWORD_GRADES = Mart(
    Table("keyword_grades"),
    lambda ws: performance.keyword_grades(ws.current("search_stats"), ws.run_date),
)
SEARCH_DAILY_COMPARISON = Mart(
    Table("search_daily_comparison"),
    lambda ws: trends.search_daily_comparison(ws.current("search_stats")),
)
SEARCH_CAMPAIGN_TYPE = Mart(
    Table("search_campaign_type"),
    lambda ws: trends.search_campaign_type(ws.current("search_stats")),
)
KEYWORD_TREND = Mart(
    Table("keyword_trend"),
    lambda ws: trends.keyword_trend(
        trends.build_keyword_series(ws.current("search_stats"), ws.run_date)
    ),
)
SEARCH_WEEKLY_INSIGHTS = Mart(
    Table("search_weekly_insights"),
    lambda ws: trends.search_weekly_insights(
        ws.current("search_stats"), likely=DateRange.since(ws.run_date, 7)
    ),
)


def search_performance(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Build 90 days of graded performance per campaign and keyword, joined with the site's paid-search sales."""
    return Workspace(spark, input_dir, run).store(SEARCH_PERFORMANCE)


def search_brand_summary(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Compute daily totals per brand and campaign type."""
    return Workspace(spark, input_dir, run).store(SEARCH_BRAND_SUMMARY)


def keyword_grades(spark: SparkSession, input_dir: str, run: Run = Run()) -> DataFrame:
    """Grade each keyword on 30-day cost and ROAS, and recommend a bid action."""
    return Workspace(spark, input_dir, run).store(KEYWORD_GRADES)


def search_daily_comparison(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Compute daily totals with daily, weekly and monthly changes, an alert and a recommended action."""
    return Workspace(spark, input_dir, run).store(SEARCH_DAILY_COMPARISON)


def search_campaign_type(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Compute daily efficiency metrics and week-over-week change per campaign type."""
    return Workspace(spark, input_dir, run).store(SEARCH_CAMPAIGN_TYPE)


def keyword_trend(spark: SparkSession, input_dir: str, run: Run = Run()) -> DataFrame:
    """Compute moving averages, week-over-week change and trend direction per campaign and keyword."""
    return Workspace(spark, input_dir, run).store(KEYWORD_TREND)


def search_weekly_insights(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Build a single-row week-over-week summary, including the campaigns with the largest changes."""
    return Workspace(spark, input_dir, run).store(SEARCH_WEEKLY_INSIGHTS)
