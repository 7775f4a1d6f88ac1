"""Load jobs for the social platform's ad list, spend reports and delivery reports."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, current_timestamp, lit

from martloom.operators.ingest import creatives, social_reports
from martloom.plans.workspace import Mart, Workspace
from martloom.settings import Run
from martloom.sources.scratch import staged
from martloom.sources.warehouse import BY_DAY, Table

log = logging.getLogger(__name__)

AD_SPEND = Table("ad_spend", BY_DAY, cluster_by=("platform", "ad_id"))
AD_INSIGHTS = Table("ad_insights", BY_DAY, cluster_by=("breakdown", "ad_id"))
# The latest fetch's four breakdown tables are partitions of one directory, so they can be read separately or together.
LATEST_INSIGHTS = Table(
    "ad_insights_load", ("breakdown",), cluster_by=("event_date", "ad_id")
)
SPEND_REJECTS = Table("rejected/spend_reports", ("load_id",))
INSIGHT_REJECTS = Table("rejected/insight_reports", ("load_id",))

CREATIVE_CATALOG = Mart(
    Table("creative_catalog_load"),
    lambda ws: creatives.build_creative_catalog(ws.given("social_ads")).withColumn(
        "synced_at", current_timestamp()
    ),
    keep_if_empty=True,
)


def _quarantine_rejects(
    ws: Workspace, parsed_df: DataFrame, table: Table, load_id: str | None = None
) -> DataFrame:
    """Quarantine rejected records and return the accepted ones.

    Rejects are overwritten per ``load_id``, which defaults to the report and its fetch. Rejects from other fetches are
    preserved, and a fetch that now loads without errors has its previous rejects cleared.
    """
    partition_key = lit(load_id) if load_id else social_reports.build_fetch_id()
    rejected_df = social_reports.filter_rejected(parsed_df).withColumn(
        "load_id", partition_key
    )
    valid_loads_df = (
        parsed_df.groupBy(partition_key.alias("load_id"))
        .agg(count("reject_reason").alias("rejects"))
        .filter("rejects = 0")
    )
    ws.warehouse.overwrite_partitions(
        table,
        rejected_df,
        table.partitions_of(valid_loads_df) if ws.warehouse.exists(table) else (),
    )
    return social_reports.filter_accepted(parsed_df, ws.run.load_range)


def ensure_spend_table(ws: Workspace) -> None:
    """Create the spend table if it does not exist, either seeded from the input table or empty."""
    if not ws.warehouse.exists(AD_SPEND):
        ws.warehouse.replace(
            AD_SPEND, social_reports.with_default_version(ws.starting_rows("ad_spend"))
        )


def upsert_spend(ws: Workspace, records: DataFrame) -> None:
    spend_df = social_reports.build_spend_rows(
        records, creatives.build_ad_utm_map(ws.given("social_ads"))
    )
    ws.warehouse.upsert(
        AD_SPEND,
        AD_SPEND.partitions_of(records),
        partial(social_reports.merge_spend, incoming=spend_df),
    )


def apply_spend_reports(
    ws: Workspace, reports_df: DataFrame, load_id: str | None = None
) -> None:
    """Upsert one batch of landed records and quarantine its rejects. This operation is idempotent."""
    with staged(social_reports.parse_spend_reports(reports_df)) as parsed_df:
        upsert_spend(ws, _quarantine_rejects(ws, parsed_df, SPEND_REJECTS, load_id))


def sync_ad_spend(ws: Workspace) -> None:
    ensure_spend_table(ws)
    apply_spend_reports(ws, ws.given("social_reports"))


@contextmanager
def _stage_latest_insights(ws: Workspace) -> Iterator[DataFrame]:
    """Parse the latest delivery fetches once, quarantine their rejects, and yield the accepted insight rows."""
    latest_df = social_reports.get_latest_insight_fetches(ws.given("social_reports"))
    with staged(social_reports.parse_insight_reports(latest_df)) as parsed_df:
        accepted_df = _quarantine_rejects(ws, parsed_df, INSIGHT_REJECTS)
        yield social_reports.build_insight_rows(
            accepted_df, ws.given("social_ads"), ws.run.exchange_rate
        )


def sync_ad_insights(ws: Workspace) -> None:
    """Upsert the latest fetches into a stored copy of the delivery history, rewriting only affected date partitions."""
    if not ws.warehouse.exists(AD_INSIGHTS):
        ws.warehouse.replace(AD_INSIGHTS, ws.starting_rows("ad_insights"))
    with _stage_latest_insights(ws) as insights_df:
        merge_fn = partial(social_reports.merge_insights, loaded=insights_df)
        ws.warehouse.upsert(
            AD_INSIGHTS, AD_INSIGHTS.partitions_of(insights_df), merge_fn
        )


def ad_spend_sync(spark: SparkSession, input_dir: str, run: Run = Run()) -> DataFrame:
    """Upsert landed spend reports, enriched with each ad's UTM tags, into the daily spend table.

    Only affected date partitions are rewritten. Invalid records are quarantined with a reject reason.
    """
    ws = Workspace(spark, input_dir, run)
    sync_ad_spend(ws)
    return ws.current("ad_spend")


def ad_insights_load(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Overwrite the base, demographic, placement and region insight tables with their latest fetch, in KRW.

    A breakdown with no valid records is left unchanged. Invalid records are quarantined with a reject reason.
    A fetch covers only a few days, so no mart reads these tables in place of the delivery history.
    """
    ws = Workspace(spark, input_dir, run)
    with _stage_latest_insights(ws) as insights_df:
        ws.warehouse.overwrite_partitions(LATEST_INSIGHTS, insights_df)
    stored_df = ws.warehouse.read(LATEST_INSIGHTS).drop("fetched_at", "date_end")
    return stored_df.select(
        "report_id", "breakdown", *stored_df.drop("report_id", "breakdown").columns
    )


def rejected_reports(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Dry-run the spend and insight loads and return the landed reports they would reject, with reasons."""
    reports_df = Workspace(spark, input_dir, run).given("social_reports")
    rejected_spend_df = social_reports.filter_rejected(
        social_reports.parse_spend_reports(reports_df)
    )
    insights_df = social_reports.parse_insight_reports(
        social_reports.get_latest_insight_fetches(reports_df)
    )
    return rejected_spend_df.unionByName(social_reports.filter_rejected(insights_df))


def creative_catalog_load(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Overwrite the creative catalog with the flattened ad list, unless the list is empty, and log its coverage."""
    catalog_df = Workspace(spark, input_dir, run).store(CREATIVE_CATALOG)
    log.info(
        "creative coverage: %s",
        creatives.creative_coverage(catalog_df).first().asDict(),
    )
    return catalog_df


def creative_coverage(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Return the total ad count and the counts of ads with a body, a title and a call to action."""
    return creatives.creative_coverage(
        Workspace(spark, input_dir, run).rows(CREATIVE_CATALOG)
    )


def ad_utm_map(spark: SparkSession, input_dir: str, run: Run = Run()) -> DataFrame:
    """Parse each ad's URL tags into UTM source, medium and campaign."""
    return creatives.build_ad_utm_map(
        Workspace(spark, input_dir, run).given("social_ads")
    )
