"""Load social reports from JSON Lines files and detect schema drift in all landed reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from martloom.functions.columns import alias_columns, sum_columns_or_zero
from martloom.operators.ingest import drift, social_reports
from martloom.operators.ingest.drift import FETCH_KEYS
from martloom.operators.joins import join_lookup
from martloom.plans.loads.social import (
    AD_SPEND,
    LATEST_INSIGHTS,
    ensure_spend_table,
    upsert_spend,
)
from martloom.plans.workspace import Workspace
from martloom.settings import Run
from martloom.sources.report_files import list_report_files, read_report_lines
from martloom.sources.schemas import REPORT_FIELDS
from martloom.sources.scratch import materialize, staged
from martloom.sources.warehouse import Table, Warehouse

BROKEN_LINES = Table("rejected/broken_lines", ("load_id",))
REJECTED_LINES = Table("rejected/report_lines", ("load_id",))
# One row per loaded fetch, with a fingerprint of its files and its line counts by outcome.
LOADED_FETCHES = Table("loaded_fetches")

_PROVENANCE_COLUMNS = ("file", "broken_line")
_DELIVERY_METRICS = ("impressions", "clicks", "spend_krw")


def _reject_missing_fetch_time(parsed_df: DataFrame) -> DataFrame:
    """Reject records whose directory has no valid fetch time, since they cannot be ordered against other records."""
    reason = coalesce(
        "reject_reason", when(isnull("fetched_at"), "no valid fetched_at")
    )
    return parsed_df.withColumn("reject_reason", reason)


def _quarantine_and_count_lines(
    warehouse: Warehouse, outcomes_df: DataFrame
) -> DataFrame:
    """Overwrite each fetch's quarantined malformed and rejected lines, and return line counts per fetch."""
    is_malformed = isnotnull("broken_line")
    is_invalid = isnotnull("reject_reason")
    conditions = {
        "broken_lines": is_malformed,
        "rejected_lines": is_invalid & ~is_malformed,
        "accepted_lines": ~is_invalid,
    }
    count_columns = alias_columns(
        {name: count_if(condition) for name, condition in conditions.items()}
    )
    counts_df = materialize(
        outcomes_df.groupBy(*FETCH_KEYS).agg(
            count("*").alias("line_count"), *count_columns
        )
    )
    load_id = social_reports.build_fetch_id().alias("load_id")

    def quarantine_lines(table: Table, outcome: str, *detail_columns: str) -> None:
        empty_partitions = table.partitions_of(
            counts_df.filter(col(outcome) == 0).select(load_id)
        )
        quarantined_df = outcomes_df.filter(conditions[outcome]).select(
            *FETCH_KEYS, "file", *detail_columns, load_id
        )
        warehouse.overwrite_partitions(table, quarantined_df, emptied=empty_partitions)

    quarantine_lines(BROKEN_LINES, "broken_lines", "broken_line")
    quarantine_lines(
        REJECTED_LINES, "rejected_lines", "report_id", "reject_reason", "payload"
    )
    return counts_df


def load_report_lines(
    ws: Workspace, lines: DataFrame, known_fetches_df: DataFrame
) -> DataFrame:
    """Load complete fetches from ``read_report_lines`` output and return each fetch's line counts by outcome.

    Only the latest fetch in ``known_fetches_df`` overwrites an insight table, so correcting an older fetch leaves
    that table unchanged.
    """
    ensure_spend_table(ws)
    load_range = ws.run.load_range
    warehouse = ws.warehouse
    with (
        staged(
            _reject_missing_fetch_time(
                social_reports.parse_spend_reports(lines, _PROVENANCE_COLUMNS)
            )
        ) as spend_df,
        staged(
            _reject_missing_fetch_time(
                social_reports.parse_insight_reports(lines, _PROVENANCE_COLUMNS)
            )
        ) as insights_df,
    ):
        unknown_df = lines.filter(
            ~col("report").isin("spend", *social_reports.BREAKDOWNS) | isnull("report")
        )
        report_dfs = (
            spend_df,
            insights_df,
            unknown_df.withColumn("reject_reason", lit("unknown report")),
        )
        columns = (
            *FETCH_KEYS,
            *_PROVENANCE_COLUMNS,
            "report_id",
            "reject_reason",
            "payload",
        )
        counts_df = _quarantine_and_count_lines(
            warehouse,
            reduce(DataFrame.union, (df.select(*columns) for df in report_dfs)),
        )
        upsert_spend(ws, social_reports.filter_accepted(spend_df, load_range))
        latest_fetches_df = broadcast(
            social_reports.get_latest_insight_fetches(
                known_fetches_df.select(*FETCH_KEYS)
            ).distinct()
        )
        accepted_df = social_reports.filter_accepted(
            insights_df.join(latest_fetches_df, list(FETCH_KEYS), "left_semi"),
            load_range,
        )
        latest_insights_df = social_reports.build_insight_rows(
            accepted_df, ws.given("social_ads"), ws.run.exchange_rate
        )
        warehouse.overwrite_partitions(LATEST_INSIGHTS, latest_insights_df)
    return counts_df


def _compute_fetch_fingerprints(files_df: DataFrame, run: Run) -> DataFrame:
    """Hash each fetch's file metadata and the load settings to detect changes to either."""
    settings = lit(f"{run.load_range.first} {run.load_range.last} {run.exchange_rate}")
    file_hash = xxhash64("file", "size_bytes", "modified_at", settings)
    return files_df.groupBy(*FETCH_KEYS).agg(bit_xor(file_hash).alias("fingerprint"))


def load_changed_fetches(ws: Workspace, landing_dir: str) -> None:
    """Load fetches with new or modified files. Files of unchanged fetches are listed but not read.

    Files are listed before they are read, and ``LOADED_FETCHES`` is written last. If a file lands mid-load or the job
    is interrupted, the next run simply reloads that fetch.
    """
    warehouse = ws.warehouse
    has_checkpoint = ws.warehouse.exists(LOADED_FETCHES)
    landed_df = materialize(
        _compute_fetch_fingerprints(list_report_files(ws.spark, landing_dir), ws.run)
    )
    loaded_df = warehouse.read(LOADED_FETCHES) if has_checkpoint else landed_df.limit(0)
    changed_df = join_lookup(landed_df, loaded_df, landed_df.columns, "left_anti")
    fetch_ids = [
        fetch_id
        for (fetch_id,) in changed_df.select(social_reports.build_fetch_id()).collect()
    ]
    if has_checkpoint and not fetch_ids:
        return
    lines_df = read_report_lines(ws.spark, landing_dir).filter(
        social_reports.build_fetch_id().isin(fetch_ids)
    )
    counts_df = load_report_lines(
        ws, lines_df, landed_df.unionByName(loaded_df, allowMissingColumns=True)
    )
    unchanged_df = join_lookup(loaded_df, changed_df, FETCH_KEYS, "left_anti")
    warehouse.replace(
        LOADED_FETCHES,
        join_lookup(counts_df, changed_df, FETCH_KEYS).unionByName(
            unchanged_df, allowMissingColumns=True
        ),
    )


def summarize_line_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return line counts by outcome for each loaded report and fetch, with totals for its currently stored rows."""
    counts_df = warehouse.read(LOADED_FETCHES).drop("fingerprint")
    spend_df = warehouse.read(AD_SPEND).select(
        lit("spend").alias("report"), "fetched_at", *_DELIVERY_METRICS
    )
    stored_df = spend_df.union(
        warehouse.read(LATEST_INSIGHTS).select(
            "breakdown", "fetched_at", *_DELIVERY_METRICS
        )
    )
    totals_df = stored_df.groupBy(*FETCH_KEYS).agg(
        count("*").alias("stored_rows"), *sum_columns_or_zero(*_DELIVERY_METRICS)
    )
    return counts_df.join(totals_df, list(FETCH_KEYS), "left").fillna(
        0, ["stored_rows", *_DELIVERY_METRICS]
    )


def report_files_load(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Load spend and insights from JSON Lines files, quarantine invalid lines, and return a reconciliation summary.

    Files are read from ``social_reports`` in the landing directory, using the same rules and target tables as
    ``ad_spend_sync`` and ``ad_insights_load``. Each run reads only new or modified fetches. Loaded fetches remain in
    the summary after their files are removed from the landing directory.
    """
    ws = Workspace(spark, input_dir, run)
    load_changed_fetches(ws, run.landing_dir or input_dir)
    return summarize_line_outcomes(ws.warehouse)


def report_schema_drift(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Compare each landed social or search fetch to the declared schema and list added, missing and retyped fields."""
    ws = Workspace(spark, input_dir, run)
    records_df = drift.extract_object_records(ws.given("social_reports")).union(
        drift.extract_list_records(ws.given("search_reports"))
    )
    return drift.detect_schema_drift(records_df, REPORT_FIELDS)
