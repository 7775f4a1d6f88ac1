"""Market reports and work queues for the collectors. These jobs do not write any tables."""

from pyspark.sql import DataFrame, SparkSession

from martloom.operators.ad_search import AdSearch, search_ads
from martloom.operators.market import contest, history, queues, winners
from martloom.plans.market import marts
from martloom.plans.social.marts import CREATIVE_APPEAL_TAGS
from martloom.plans.workspace import Workspace
from martloom.settings import Run
from martloom.sources.scratch import materialize

WINNING_PILLOW_ADS = AdSearch(
    ("page_name", "body_text"),
    "running_days",
    "Pillow",
    {"winner_grade": "WINNER"},
    limit=200,
)


def appeal_gap(spark: SparkSession, input_dir: str, run: Run = Run()) -> DataFrame:
    """Compare how often the shop and the market use each appeal theme."""
    return Workspace(spark, input_dir, run).rows(marts.APPEAL_GAP)


def market_summary(spark: SparkSession, input_dir: str, run: Run = Run()) -> DataFrame:
    """Summarize market ad counts by grade, the top themes in winning ads, and themes the shop underuses."""
    ws = Workspace(spark, input_dir, run)
    return winners.market_summary(
        ws.shared(marts.MARKET_WINNERS), ws.rows(marts.APPEAL_GAP)
    )


def new_ad_counts(spark: SparkSession, input_dir: str, run: Run = Run()) -> DataFrame:
    """Count third-party ads that are new today, new this week, active and stopped, per advertiser and market-wide."""
    return history.new_ad_counts(
        Workspace(spark, input_dir, run).given("library_hits"),
        run.run_date,
        run.time_zone,
    )


def market_rule_matches(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Count the market ads and advertisers whose copy matches each shop keyword and theme pattern."""
    ws = Workspace(spark, input_dir, run)
    rules_df = materialize(
        contest.build_watch_rules(ws.given("search_entities"), ws.given("lookup_rules"))
    )
    return contest.market_rule_matches(ws.given("market_ads"), rules_df)


def market_ad_search(
    spark: SparkSession,
    input_dir: str,
    run: Run = Run(),
    search: AdSearch = WINNING_PILLOW_ADS,
) -> DataFrame:
    """Search third-party ads by grade and text, ranking the longest-running first."""
    graded_df = winners.grade_market_ads(
        Workspace(spark, input_dir, run).given("market_ads")
    )
    return search_ads(graded_df, search).select(
        "place", "ad_id", "page_name", "running_days", "body_text"
    )


def discovery_keywords(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Return ad library search keywords: the base keywords plus those for the shop's highest-spend themes."""
    ws = Workspace(spark, input_dir, run)
    tags_df = ws.rows(CREATIVE_APPEAL_TAGS)
    insights_df = ws.insights
    return queues.discovery_keywords(
        tags_df,
        insights_df,
        ws.rules["base_keyword"],
        ws.rules["keyword_rule"],
        ws.run_date,
    )


def landing_capture_queue(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Return the longest-running winning market ads whose landing page still needs a screenshot."""
    ws = Workspace(spark, input_dir, run)
    return queues.build_landing_capture_queue(
        winners.grade_market_ads(ws.given("market_ads")), ws.given("stored_files")
    )


def image_download_queue(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Return the shop's ads whose image has not been downloaded yet."""
    return Workspace(spark, input_dir, run).rows(marts.IMAGE_DOWNLOAD_QUEUE)
