"""Jobs that load landed reports, refresh a mart and return a before-and-after comparison in a single run."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martloom.functions.ratios import ratio
from martloom.operators.search import performance
from martloom.operators.social import channels, delivery, fatigue
from martloom.plans.loads.search import sync_search_stats
from martloom.plans.loads.social import sync_ad_insights, sync_ad_spend
from martloom.plans.search.marts import KEYWORD_GRADES
from martloom.plans.social.marts import (
    CHANNEL_WITH_SPEND,
    CREATIVE_FATIGUE,
    CREATIVE_PERFORMANCE,
)
from martloom.plans.web.marts import CHANNEL_DEEP
from martloom.plans.workspace import Workspace
from martloom.settings import Run


def spend_reports_to_channel_returns(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Load spend reports, rebuild the channel marts, and compare each campaign's spend with the input baseline."""
    ws = Workspace(spark, input_dir, run)
    sync_ad_spend(ws)
    ws.store(CHANNEL_DEEP)
    join_keys = ["event_date", "meta_campaign"]
    metrics = (
        "impressions",
        "clicks",
        "spend_krw",
        "platform_revenue",
        "sessions",
        "purchases",
        "ga_revenue",
    )
    baseline_df = channels.aggregate_campaign_spend(
        ws.starting_rows("ad_spend"), ws.run_date
    )
    return (
        ws.store(CHANNEL_WITH_SPEND)
        .dropna(subset="meta_campaign")
        .select(
            *join_keys,
            "utm_campaign",
            *metrics,
            ratio("ga_revenue", "spend_krw").alias("roas")
        )
        .join(
            baseline_df.select(
                *join_keys, col("spend_krw").alias("previous_spend_krw")
            ),
            join_keys,
            "left",
        )
    )


def search_reports_to_keyword_grades(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Load search responses, rebuild the keyword grades, and compare them with grades from the input statistics."""
    ws = Workspace(spark, input_dir, run)
    sync_search_stats(ws)
    baseline_df = performance.keyword_grades(
        ws.starting_rows("search_stats"), ws.run_date
    )
    return performance.compare_keyword_grades(ws.store(KEYWORD_GRADES), baseline_df)


def insight_reports_to_fatigue_grades(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Upsert delivery reports into the history, rebuild fatigue grades, and compare them with the input baseline."""
    ws = Workspace(spark, input_dir, replace(run, use_loaded_insights=True))
    sync_ad_insights(ws)
    ws.store(CREATIVE_PERFORMANCE)
    baseline_df = delivery.creative_performance(
        ws.starting_rows("ad_insights"), ws.events, ws.run_date
    )
    return fatigue.compare_fatigue_grades(
        ws.store(CREATIVE_FATIGUE), fatigue.creative_fatigue(baseline_df, ws.run_date)
    )
