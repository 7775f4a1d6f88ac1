"""Load jobs for the search platform's statistics responses."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from martloom.functions.dates import DateRange
from martloom.operators.ingest import search_reports
from martloom.operators.joins import broadcast_if_small
from martloom.plans.workspace import Workspace
from martloom.settings import Run
from martloom.sources.scratch import staged
from martloom.sources.warehouse import BY_DAY, Table

log = logging.getLogger(__name__)

RETENTION_DAYS = 180

SEARCH_STATS = Table("search_stats", BY_DAY, cluster_by=("brand", "campaign_id"))
LOAD_SUMMARY = Table("search_load_summary")
UNREADABLE_RESPONSES = Table("rejected/search_reports")


def _parse_report_rows(ws: Workspace) -> DataFrame:
    parsed_df = search_reports.search_report_rows(
        ws.given("search_reports"), ws.given("search_entities")
    )
    return parsed_df.filter(ws.run.load_range.holds())


def _overwrite_date_ranges(ws: Workspace, rows: DataFrame) -> None:
    """Rewrite the date partitions spanned by the fetches and clear expired ones. Other partitions are unchanged."""
    warehouse = ws.warehouse
    within_retention = DateRange.since(ws.run_date, RETENTION_DAYS).holds()
    if not warehouse.exists(SEARCH_STATS):
        warehouse.replace(
            SEARCH_STATS, ws.starting_rows("search_stats").filter(within_retention)
        )
    warehouse.recover(SEARCH_STATS)
    stored_df = warehouse.read(SEARCH_STATS)

    min_date, max_date = rows.agg(F.min("event_date"), F.max("event_date")).first()
    in_fetch_range = DateRange(min_date, max_date).holds() if min_date else lit(False)
    ranges_df = broadcast_if_small(search_reports.get_fetch_ranges(rows))
    merged_df = search_reports.replace_ranges(
        stored_df.filter(in_fetch_range), rows, ranges_df
    ).filter(within_retention)
    warehouse.rewrite(
        SEARCH_STATS,
        merged_df,
        may_empty=SEARCH_STATS.partitions_of(
            stored_df.filter(in_fetch_range | ~within_retention)
        ),
    )


def sync_search_stats(ws: Workspace) -> None:
    invalid_df = search_reports.find_invalid_responses(ws.given("search_reports"))
    if invalid_count := ws.warehouse.replace(UNREADABLE_RESPONSES, invalid_df).count():
        log.warning(
            "skipped %d unreadable responses, kept in %s",
            invalid_count,
            ws.warehouse.path(UNREADABLE_RESPONSES),
        )
    with staged(_parse_report_rows(ws)) as parsed_df:
        ws.warehouse.replace(
            LOAD_SUMMARY, search_reports.summarize_search_load(parsed_df)
        )
        _overwrite_date_ranges(ws, parsed_df)


def search_stats_sync(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Load landed fetches into the statistics table, overwriting each fetch's date range for its brands.

    Rows expire after 180 days. Unreadable responses and per-fetch totals are written to separate tables.
    """
    ws = Workspace(spark, input_dir, run)
    sync_search_stats(ws)
    return ws.current("search_stats")


def search_report_rows(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Parse landed responses into typed campaign-day rows and keyword totals, enriched with account entity names."""
    return _parse_report_rows(Workspace(spark, input_dir, run))


def search_load_summary(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Summarize row counts, delivery metrics, cost, sales and ROAS by landed fetch and brand."""
    return search_reports.summarize_search_load(
        _parse_report_rows(Workspace(spark, input_dir, run))
    )


def shopping_search_terms(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Return landed shopping campaign search terms in the same row format as the search statistics."""
    ws = Workspace(spark, input_dir, run)
    terms_df = search_reports.shopping_search_terms(
        ws.given("search_reports"), ws.given("search_entities")
    )
    return terms_df.filter(run.load_range.holds())
