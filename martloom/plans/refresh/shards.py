"""Incrementally refresh the daily event marts by shard, handling late-arriving shards and events.

Each shard is read only until it is recorded as processed, and is pre-aggregated to one row per session and hour. Each
affected date partition is then rebuilt from the aggregates of only the shards with events on that date. Run cost
therefore scales with the affected dates rather than the full history, and the input directory may contain all shards or
only the latest ones. Visits and purchases are also stored per shard for the marts that need each buyer's full history.
"""

import logging
from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit

from martloom.functions.columns import alias_columns, sum_columns
from martloom.operators.ingest.events import flatten_events
from martloom.operators.web import funnel, traffic
from martloom.operators.web.sessions import SESSION_KEY, select_visits_and_purchases
from martloom.plans.web import marts
from martloom.plans.workspace import Workspace
from martloom.settings import Run
from martloom.sources.tables import is_in_final_shards
from martloom.sources.warehouse import BY_DAY, Table, Warehouse

log = logging.getLogger(__name__)

SHARD_SESSIONS = Table("shard_sessions", ("shard",), cluster_by=BY_DAY)
# Clustered so that queries for purchases can skip the far more numerous visit rows.
SHARD_VISITS = Table(
    "shard_visits", ("shard",), cluster_by=("event_name", "local_date")
)
# One row per processed shard and affected date, so its size depends on the date range rather than event volume.
PROCESSED_SHARDS = Table("processed_shards", ("delivery",))

_PROCESSED_SHARDS_SCHEMA = (
    "shard string, event_date date, events long, time_zone string, delivery int"
)
_FUNNEL_EVENTS = (*funnel.PURCHASE_STEPS, *funnel.LOGIN_STEPS, funnel.WALLET_EVENT)


def shard_sessions(events: DataFrame, time_zone: str) -> DataFrame:
    """Aggregate flattened events into KPI totals and each funnel step's first timestamp per shard, session and hour."""
    facts = traffic.build_traffic_facts(
        events, time_zone, carried=["shard", "event_name", "event_time"]
    )
    first_times = alias_columns(
        {f"first_{name}": funnel.first_event_time(name) for name in _FUNNEL_EVENTS}
    )
    sessions = facts.groupBy(
        "shard", *traffic.KPI_KEYS, *SESSION_KEY, "user_type", "hour_of_day"
    )
    return sessions.agg(
        count("*").alias("events"), *sum_columns(*traffic.KPI_MEASURES), *first_times
    )


def _build_funnel_dropoff(sessions: DataFrame) -> DataFrame:
    first_times = alias_columns({name: f"first_{name}" for name in _FUNNEL_EVENTS})
    steps = sessions.select(
        *alias_columns(local_date="event_date"), *SESSION_KEY, *first_times
    )
    first_events = steps.unpivot(
        ["local_date", *SESSION_KEY], list(_FUNNEL_EVENTS), "event_name", "event_time"
    )
    return funnel.funnel_dropoff(first_events.dropna(subset="event_time"))


MARTS: dict[Table, Callable[[DataFrame], DataFrame]] = {
    marts.DAILY_KPI.table: traffic.daily_kpi,
    marts.NEW_VS_RETURNING.table: traffic.build_new_vs_returning,
    marts.FUNNEL_DROPOFF.table: _build_funnel_dropoff,
}


def collect_event_dates(rows: DataFrame) -> list[date]:
    """Collect the distinct ``event_date`` values to the driver. The result is small: one value per day."""
    return [day for (day,) in rows.select("event_date").distinct().collect()]


def ingest_shards(
    ws: Workspace, events: DataFrame, delivery: int | None = None
) -> None:
    """Ingest the unprocessed final shards from nested events and rebuild the affected date partitions.

    A shard must be complete when first ingested; redelivered shards are ignored. ``delivery`` is the run's sequence
    number in ``PROCESSED_SHARDS`` and defaults to the next one. That table is written last, so retrying an interrupted
    run rebuilds the same dates.
    """
    warehouse = ws.warehouse
    time_zone = ws.run.time_zone
    if not warehouse.exists(PROCESSED_SHARDS):
        warehouse.replace(
            PROCESSED_SHARDS, ws.spark.createDataFrame([], _PROCESSED_SHARDS_SCHEMA)
        )
    shard_log = warehouse.read(PROCESSED_SHARDS)
    processed_shards, stored_zones, last_delivery = shard_log.agg(
        collect_set("shard"), collect_set("time_zone"), F.max("delivery")
    ).first()
    if set(stored_zones) - {time_zone}:
        raise ValueError(
            f"the stored days are those of {stored_zones[0]}; choose another output folder for {time_zone}"
        )

    new_events = flatten_events(
        events.filter(is_in_final_shards() & ~col("shard").isin(processed_shards)),
        time_zone,
    )
    shard_outputs = {
        SHARD_SESSIONS: shard_sessions(new_events, time_zone),
        SHARD_VISITS: select_visits_and_purchases(new_events, ["shard"]),
    }
    ws.side_by_side(
        lambda table: warehouse.overwrite_partitions(table, shard_outputs[table]),
        shard_outputs,
    )
    new_shards = warehouse.partitions(SHARD_SESSIONS).difference(processed_shards)
    delivery = (last_delivery or 0) + 1 if delivery is None else delivery
    if new_shards and delivery <= (last_delivery or 0):
        raise ValueError(f"delivery {delivery} does not come after the recorded ones")
    log_entries = (
        warehouse.read(SHARD_SESSIONS, new_shards)
        .groupBy("shard", "event_date")
        .agg(*sum_columns("events"))
    )
    affected_dates = collect_event_dates(log_entries)
    log.info("%d new shards touch %d days", len(new_shards), len(affected_dates))

    is_affected = col("event_date").isin(affected_dates)
    sessions = warehouse.read(
        SHARD_SESSIONS,
        new_shards | SHARD_SESSIONS.partitions_of(shard_log.filter(is_affected)),
    ).filter(is_affected)
    stale_tables = [
        table for table in MARTS if new_shards or not warehouse.exists(table)
    ]
    ws.side_by_side(
        lambda table: warehouse.overwrite_partitions(table, MARTS[table](sessions)),
        stale_tables,
    )
    if new_shards:
        entries_with_metadata = log_entries.withColumns(
            {"time_zone": lit(time_zone), "delivery": lit(delivery)}
        )
        warehouse.overwrite_partitions(PROCESSED_SHARDS, entries_with_metadata)


def summarize_stored_days(warehouse: Warehouse) -> DataFrame:
    """Return row, session, user and purchase counts per mart and date, with the last delivery to affect that date."""
    mart_dfs = (
        warehouse.read(table).withColumn("table_name", lit(table.name))
        for table in MARTS
    )
    rows = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), mart_dfs
    )
    aggregations = count("*").alias("row_count"), *sum_columns(
        "sessions", "users", "purchases"
    )
    daily_totals = rows.groupBy("table_name", "event_date").agg(*aggregations)
    last_deliveries = (
        warehouse.read(PROCESSED_SHARDS)
        .groupBy("event_date")
        .agg(F.max("delivery").alias("last_delivery"))
    )
    return daily_totals.join(last_deliveries, "event_date", "left").select(
        *daily_totals.columns, "last_delivery"
    )


def late_shard_refresh(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Ingest newly delivered event shards and rebuild only the affected dates of the KPI, visitor and funnel marts."""
    ws = Workspace(spark, input_dir, run)
    ingest_shards(ws, ws.given("web_events"))
    return summarize_stored_days(ws.warehouse)
