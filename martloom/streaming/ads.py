"""Streaming jobs that update the ad tables as reports and search results arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    flatten,
    size,
    sort_array,
    struct,
)

from martloom.functions.columns import alias_columns
from martloom.operators.ingest.ad_library import filter_keyword_hits
from martloom.plans.loads.social import (
    AD_SPEND,
    apply_spend_reports,
    ensure_spend_table,
)
from martloom.plans.workspace import Workspace
from martloom.settings import Run
from martloom.sources.ledger import SegmentedTable
from martloom.sources.warehouse import Table
from martloom.streaming.runner import run_stream

FIRST_HIT_COLUMNS = (
    "first_hit_id",
    "page_id",
    "page_name",
    "delivery_start",
    "is_currently_active",
)


def stream_ad_spend_upsert(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Upsert spend reports into the daily spend table as they arrive.

    Each stored row tracks its source record, so a late-arriving older fetch never overwrites newer data.
    """
    ws = Workspace(spark, input_dir, run)
    ensure_spend_table(ws)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_spend_reports(ws, batch_df, f"batch-{batch_id}")

    run_stream(ws, "social_reports", AD_SPEND, process_batch)
    return ws.current("ad_spend")


def _aggregate_by_ad(sightings: DataFrame, keywords: Column) -> DataFrame:
    ads_df = sightings.groupBy("ad_id").agg(
        sort_array(keywords).alias("matched_keywords"),
        size(keywords).cast("long").alias("keyword_count"),
        *alias_columns(
            first_seen_at=F.min("first_seen_at"), last_seen_at=F.max("last_seen_at")
        ),
        F.min(struct(*FIRST_HIT_COLUMNS)).alias("first_hit"),
    )
    return ads_df.select("*", "first_hit.*").drop("first_hit")


def ad_sightings(hits: DataFrame) -> DataFrame:
    """Aggregate keyword hits per ad: matched keywords, first and last seen times, and the hit with the lowest id."""
    sightings_df = filter_keyword_hits(hits).withColumns(
        {
            "first_seen_at": col("fetched_at"),
            "last_seen_at": col("fetched_at"),
            "first_hit_id": col("hit_id"),
            "delivery_start": col("ad_delivery_start_time"),
            "is_currently_active": col("ad_delivery_stop_time").isNull(),
        }
    )
    return _aggregate_by_ad(sightings_df, collect_set("search_term"))


def merge_ad_sightings(parts: DataFrame) -> DataFrame:
    """Merge a small number of ``ad_sightings`` results, each with at most one row per ad."""
    return _aggregate_by_ad(
        parts, array_distinct(flatten(collect_list("matched_keywords")))
    )


AD_SIGHTINGS = SegmentedTable(
    Table("ad_sightings", cluster_by=("ad_id",)), merge_ad_sightings
)


def stream_discovered_ads(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Maintain one row per third-party ad as keyword search results arrive."""
    ws = Workspace(spark, input_dir, run)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        AD_SIGHTINGS.add(ws.warehouse, ad_sightings(batch_df), batch_id)

    run_stream(ws, "library_hits", AD_SIGHTINGS.table, process_batch)
    return AD_SIGHTINGS.read(ws.warehouse)
