"""Streaming jobs that update the site analytics tables as event files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, broadcast, col, count_if, lit

from martloom.functions.columns import alias_columns, sum_columns
from martloom.functions.ratios import rounded
from martloom.operators.ingest.events import flatten_events
from martloom.operators.joins import MAX_BROADCAST_ROWS, join_lookup
from martloom.operators.web.funnel import (
    PURCHASE_STEPS,
    first_event_time,
    count_steps_reached,
)
from martloom.operators.web.sessions import (
    SESSION_KEY,
    USER_COLUMN,
    preaggregate_facts,
    is_event,
    aggregate_sessions,
)
from martloom.operators.web.traffic import KPI_KEYS, KPI_MEASURES, build_traffic_facts
from martloom.plans.workspace import Workspace
from martloom.settings import Run
from martloom.sources.ledger import SegmentedTable
from martloom.sources.scratch import staged
from martloom.sources.tables import is_in_final_shards
from martloom.sources.warehouse import BY_DAY, Table, Warehouse
from martloom.streaming.runner import run_stream

STEP_TIMES = dict(
    zip(
        ("viewed_at", "carted_at", "checkout_at", "purchased_at"),
        PURCHASE_STEPS,
        strict=True,
    )
)

LIVE_KPI = SegmentedTable(
    Table("live_daily_kpi", cluster_by=BY_DAY),
    lambda deltas: preaggregate_facts(deltas, ["users", "sessions", *KPI_MEASURES]),
)
COUNTED_SESSIONS = SegmentedTable(
    Table("live_daily_kpi_sessions", cluster_by=(*BY_DAY, USER_COLUMN)),
    lambda keys: keys.distinct(),
)


def compute_kpi_deltas(incoming_df: DataFrame, counted_df: DataFrame) -> DataFrame:
    """Compute a batch's KPI deltas. Users and sessions already in ``counted_df`` contribute only to sales measures."""
    existing_df = counted_df.withColumn("new", lit(False))
    combined_df = incoming_df.withColumn("new", lit(True)).unionByName(
        existing_df, allowMissingColumns=True
    )
    agg_exprs = bool_and("new").alias("new"), *sum_columns(*KPI_MEASURES)
    should_count = col("new") & col(USER_COLUMN).isNotNull()
    return (
        combined_df.groupBy(*KPI_KEYS, *SESSION_KEY)
        .agg(*agg_exprs)
        .groupBy(*KPI_KEYS, USER_COLUMN)
        .agg(
            count_if(should_count & col("session_id").isNotNull()).alias("sessions"),
            *agg_exprs
        )
        .groupBy(*KPI_KEYS)
        .agg(
            count_if(should_count).alias("users"),
            *sum_columns("sessions", *KPI_MEASURES)
        )
    )


def _read_counted_sessions(warehouse: Warehouse, incoming_df: DataFrame) -> DataFrame:
    """Read stored session keys for the batch's users and dates only. Small batches are broadcast to avoid a shuffle."""
    if COUNTED_SESSIONS.manifest(warehouse) is None:
        return incoming_df.drop(*KPI_MEASURES).limit(0)
    counts_by_date = dict(incoming_df.groupBy("event_date").count().collect())
    users_df = incoming_df.select(*KPI_KEYS, USER_COLUMN)
    users_df = (
        broadcast(users_df)
        if sum(counts_by_date.values()) <= MAX_BROADCAST_ROWS
        else users_df
    )
    counted_df = COUNTED_SESSIONS.entries(warehouse).filter(
        col("event_date").isin(list(counts_by_date))
    )
    return join_lookup(counted_df, users_df, users_df.columns, "left_semi")


def stream_daily_kpi(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Incrementally update the daily KPIs as event files arrive, accepting arbitrarily late events.

    Distinct user counts are not additive across batches, so the keys of already counted sessions are stored too.
    They are written after the deltas, so a batch replayed after a failure cannot treat its own sessions as counted.
    """
    ws = Workspace(spark, input_dir, run)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        facts_df = build_traffic_facts(
            flatten_events(batch_df.filter(is_in_final_shards()), run.time_zone),
            run.time_zone,
        )
        with staged(
            preaggregate_facts(
                facts_df.select(*KPI_KEYS, *SESSION_KEY, *KPI_MEASURES), KPI_MEASURES
            )
        ) as incoming_df:
            LIVE_KPI.add(
                ws.warehouse,
                compute_kpi_deltas(
                    incoming_df, _read_counted_sessions(ws.warehouse, incoming_df)
                ),
                batch_id,
            )
            COUNTED_SESSIONS.add(
                ws.warehouse, incoming_df.drop(*KPI_MEASURES), batch_id
            )

    run_stream(ws, "web_events", LIVE_KPI.table, process_batch)
    return LIVE_KPI.read(ws.warehouse).withColumn("revenue", rounded("revenue", 2))


def _with_funnel_progress(step_times: DataFrame) -> DataFrame:
    is_abandoned = col("carted_at").isNotNull() & col("purchased_at").isNull()
    return step_times.withColumns(
        {
            "step_reached": count_steps_reached(list(STEP_TIMES)),
            "abandoned_cart": is_abandoned,
        }
    )


def funnel_sessions(events: DataFrame) -> DataFrame:
    """Return each funnel step's first timestamp and the steps reached in order, per local date and non-null session."""
    steps_df = events.filter(is_event(*PURCHASE_STEPS)).dropna(subset=list(SESSION_KEY))
    first_times = {
        column: first_event_time(event) for column, event in STEP_TIMES.items()
    }
    return _with_funnel_progress(
        aggregate_sessions(
            steps_df.withColumn("event_date", col("local_date")),
            ["event_date"],
            first_times,
        )
    )


def merge_funnel_sessions(parts: DataFrame) -> DataFrame:
    """Keep each step's earliest timestamp. A late-arriving earlier event can reorder steps and reduce the progress."""
    first_times = alias_columns({column: F.min(column) for column in STEP_TIMES})
    return _with_funnel_progress(
        parts.groupBy("event_date", *SESSION_KEY).agg(*first_times)
    )


FUNNEL_SESSIONS = SegmentedTable(
    Table("funnel_sessions", cluster_by=BY_DAY), merge_funnel_sessions
)


def stream_funnel_sessions(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Track each session through the purchase funnel as events arrive, and flag abandoned carts.

    Provisional shards are included, since duplicate events in the final shard do not change the result.
    """
    ws = Workspace(spark, input_dir, run)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        FUNNEL_SESSIONS.add(
            ws.warehouse,
            funnel_sessions(flatten_events(batch_df, run.time_zone)),
            batch_id,
        )

    run_stream(ws, "web_events", FUNNEL_SESSIONS.table, process_batch)
    return FUNNEL_SESSIONS.read(ws.warehouse)
