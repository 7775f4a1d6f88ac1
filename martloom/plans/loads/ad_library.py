"""Load jobs for ad-library search results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from martloom.functions.columns import fill_null
from martloom.functions.dates import local_date
from martloom.operators.ingest import ad_library
from martloom.operators.market import history
from martloom.plans.workspace import Mart, Workspace
from martloom.settings import Run
from martloom.sources.scratch import staged
from martloom.sources.warehouse import Table, Warehouse

LIBRARY_SNAPSHOTS = Table("library_sightings", ("fetched_on",), cluster_by=("ad_id",))
# Versions are partitioned by end date. Current versions go in OPEN_PARTITION, which sorts after every date.
AD_HISTORY = Table("library_ad_history", ("ended_on",), cluster_by=("ad_id", "version"))
OPEN_PARTITION = "open"


def _load_competitor_ads(ws: Workspace) -> DataFrame:
    ads = ad_library.build_competitor_ads(
        ws.given("library_hits"), ws.rules["competitor_page"], ws.run.start_of_day
    )
    return ads.withColumn("loaded_at", current_timestamp())


def _load_discovered_ads(ws: Workspace) -> DataFrame:
    ads = ad_library.build_discovered_ads(ws.given("library_hits"), ws.run.start_of_day)
    return ads.withColumn("loaded_at", current_timestamp())


COMPETITOR_ADS = Mart(Table("competitor_ads_load"), _load_competitor_ads)
DISCOVERED_ADS = Mart(Table("discovered_ads_load"), _load_discovered_ads)


def _utc_day(timestamp_column: str) -> Column:
    return local_date(timestamp_column, "UTC").cast("string")


def _with_fetch_date(sightings: DataFrame) -> DataFrame:
    return sightings.withColumn("fetched_on", _utc_day("fetched_at"))


def _rebuild_versions(
    warehouse: Warehouse, new_snapshots: DataFrame, min_fetch_date: str
) -> None:
    """Rewrite the versions valid on or after ``min_fetch_date``. Versions that ended earlier cannot change."""
    candidate_partitions = {
        day for day in warehouse.partitions(AD_HISTORY) if day >= min_fetch_date
    }
    existing_versions = warehouse.read(AD_HISTORY, candidate_partitions)
    versions = history.flag_affected_versions(existing_versions, new_snapshots)
    date_bounds = F.min(_utc_day("valid_from")), F.max(_utc_day("last_seen_at"))
    start_date, end_date = versions.filter("disturbed").agg(*date_bounds).first()
    fetch_dates = [
        day
        for day in warehouse.partitions(LIBRARY_SNAPSHOTS)
        if start_date and start_date <= day <= end_date
    ]
    with staged(
        history.build_timeline_intervals(
            versions, warehouse.read(LIBRARY_SNAPSHOTS, fetch_dates), new_snapshots
        )
    ) as timeline:
        merged = history.merge_intervals_into_versions(
            timeline, existing_versions
        ).withColumn("ended_on", fill_null(_utc_day("valid_to"), OPEN_PARTITION))
        warehouse.rewrite(AD_HISTORY, merged, may_empty=candidate_partitions)


def merge_into_history(warehouse: Warehouse, hits: DataFrame) -> None:
    """Idempotently merge search results into the snapshot and version tables, regardless of arrival order.

    An in-order fetch reads no older snapshots and rewrites only the current versions. A late-arriving fetch also reads
    the snapshots of the versions it overlaps. Snapshots are written last so that retries are safe: until then, a rerun
    detects the same snapshots as new, and versions that already include them are flagged as affected and recomputed
    from scratch.
    """
    for table, schema in (
        (AD_HISTORY, history.VERSION_SCHEMA),
        (LIBRARY_SNAPSHOTS, history.SNAPSHOT_SCHEMA),
    ):
        if not warehouse.exists(table):
            warehouse.replace(
                table,
                warehouse.spark.createDataFrame(
                    [], f"{schema}, {table.partition_by[0]} string"
                ),
            )
        warehouse.recover(table)
    existing_snapshots = warehouse.read(
        LIBRARY_SNAPSHOTS, LIBRARY_SNAPSHOTS.partitions_of(_with_fetch_date(hits))
    )
    with staged(
        _with_fetch_date(history.find_new_snapshots(hits, existing_snapshots))
    ) as new_snapshots:
        if fetch_dates := LIBRARY_SNAPSHOTS.partitions_of(new_snapshots):
            _rebuild_versions(warehouse, new_snapshots, min(fetch_dates))
            warehouse.upsert(
                LIBRARY_SNAPSHOTS,
                fetch_dates,
                lambda df: history.deduplicate_snapshots(df.unionByName(new_snapshots)),
            )


def competitor_ads_load(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Overwrite the table of ads from tracked competitor pages, including flattened ad copy and run duration."""
    return Workspace(spark, input_dir, run).store(COMPETITOR_ADS).drop("loaded_at")


def discovered_ads_load(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Overwrite the table of third-party ads found by keyword search: one row per ad, with its matching keywords."""
    return Workspace(spark, input_dir, run).store(DISCOVERED_ADS).drop("loaded_at")


def library_ad_history(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Merge ad-library results into the third-party ad history (SCD Type 2) and return all versions."""
    ws = Workspace(spark, input_dir, run)
    merge_into_history(ws.warehouse, ws.given("library_hits"))
    return ws.warehouse.read(AD_HISTORY).drop("ended_on")
