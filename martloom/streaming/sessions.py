"""Streaming sessionization of visitor events by inactivity gap, for daily shards arriving in ascending order.

Open sessions are kept in Spark's state store and emitted once the watermark shows that no event within the allowed
lateness can extend them. The watermark is derived from shard dates rather than event times, so a browser whose clock
runs ahead cannot make other visitors' events late. Each task merges its events into sessions before the shuffle to
limit skew: even a browser id with a third of all events shuffles only a few rows per task.
"""

import json
import logging
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    isnotnull,
    lit,
    session_window,
    to_utc_timestamp,
)
from pyspark.sql.types import StructField, StructType

from martloom.functions.columns import alias_columns, sum_columns
from martloom.functions.dates import utc_midnight
from martloom.operators.ingest.events import parse_compact_date, flatten_events
from martloom.operators.web.sessions import (
    USER_COLUMN,
    purchase_amount_or_zero,
    is_event,
)
from martloom.plans.workspace import Workspace
from martloom.settings import SHOP_TIME_ZONE, Run
from martloom.sources.files import HadoopFileSystem
from martloom.sources.tables import is_in_final_shards
from martloom.sources.warehouse import Table
from martloom.streaming.runner import read_source_stream, checkpoint_path, start_stream

log = logging.getLogger(__name__)

GAP_MINUTES = 30
LATE_DAYS = 2

# Closed sessions are partitioned by the batch that emitted them. Between runs, open ones are stored in ``OPEN_BATCH``.
SESSIONS = Table("inactivity_sessions", ("batch",), cluster_by=("session_start",))
OPEN_BATCH = "open"
LATE_EVENTS = Table("late_events", ("batch",), cluster_by=("shard",))
LATE_EVENT_COUNTS = Table("late_event_counts")

_SESSION_METRICS = (
    "session_start",
    "session_end",
    "event_count",
    "page_views",
    "purchases",
    "revenue",
)
_LOCAL_MERGE_CONFIG_KEY = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


@dataclass(frozen=True)
class SessionRules:
    """Inactivity over ``gap_minutes`` ends a session. Events may arrive up to ``late_days`` after their local date."""

    gap_minutes: int = GAP_MINUTES
    late_days: int = LATE_DAYS
    time_zone: str = SHOP_TIME_ZONE

    def __post_init__(self) -> None:
        if self.gap_minutes < 1 or self.late_days < 0:
            raise ValueError(
                "the gap must be at least a minute, and the allowed lateness must not be negative"
            )

    def first_welcome_day(self) -> Column:
        return date_sub(parse_compact_date("shard"), self.late_days)

    def too_late(self) -> Column:
        return col("local_date") < self.first_welcome_day()


def inactivity_sessions(
    events: DataFrame, rules: SessionRules = SessionRules()
) -> DataFrame:
    """Sessionize flattened events within the allowed lateness. On a stream, each session is emitted once it closes."""
    flags = {
        "event_count": lit(True),
        "page_views": is_event("page_view"),
        "purchases": is_event("purchase"),
    }
    measures = {name: flag.cast("long") for name, flag in flags.items()} | {
        "revenue": purchase_amount_or_zero("revenue_krw")
    }
    on_time_df = events.filter(~rules.too_late()).select(
        USER_COLUMN, "event_time", *alias_columns(measures)
    )
    # Derive the watermark from the earliest event time accepted from each shard, which also bounds later shards.
    # These rows are all filtered out, but as the left side of the union they propagate their watermark to the events.
    cutoff_time = to_utc_timestamp(
        utc_midnight(rules.first_welcome_day()), rules.time_zone
    )
    watermark_df = (
        events.select(cutoff_time.alias("event_time"))
        .withWatermark("event_time", "1 hour")
        .filter("event_time IS NULL")
    )
    combined_df = watermark_df.unionByName(on_time_df, allowMissingColumns=True)
    sessions = combined_df.groupBy(
        USER_COLUMN, session_window("event_time", f"{rules.gap_minutes:d} minutes")
    )
    session_bounds = alias_columns(
        session_start=F.min("event_time"), session_end=F.max("event_time")
    )
    return sessions.agg(*session_bounds, *sum_columns(*measures)).select(
        USER_COLUMN, *_SESSION_METRICS
    )


def read_open_sessions(ws: Workspace) -> DataFrame:
    """Read the open sessions from the state store as of the latest batch."""
    state_df = ws.spark.read.format("statestore").load(checkpoint_path(ws, SESSIONS))
    # The state keeps the aggregates in order but gives all sums the same name. Only a cast renames fields by position.
    fields = zip(
        (USER_COLUMN, "window", *_SESSION_METRICS),
        state_df.schema["value"].dataType,
        strict=True,
    )
    session_struct = col("value").cast(
        StructType([StructField(name, field.dataType) for name, field in fields])
    )
    return (
        state_df.select(session_struct.alias("session"))
        .select("session.*")
        .drop("window")
    )


@contextmanager
def _enable_local_session_merge(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable pre-shuffle session merging. Queries copy the config on start, so it can be restored then."""
    previous_value = spark.conf.get(_LOCAL_MERGE_CONFIG_KEY)
    spark.conf.set(_LOCAL_MERGE_CONFIG_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_LOCAL_MERGE_CONFIG_KEY, previous_value)


def _persist_or_validate_rules(ws: Workspace, rules: SessionRules) -> None:
    fs = HadoopFileSystem(ws.spark)
    path = f"{checkpoint_path(ws, SESSIONS)}.json"
    if not fs.exists(path):
        fs.create_text(path, json.dumps(asdict(rules)))
    if (stored_rules := json.loads(fs.read_text(path))) != asdict(rules):
        raise ValueError(
            f"the stored sessions were cut by {stored_rules}; choose another output folder for other rules"
        )


def _count_late_events(late_events: DataFrame) -> DataFrame:
    return late_events.groupBy("shard").agg(count("*").alias("late_events"))


def run_sessionization(ws: Workspace, rules: SessionRules = SessionRules()) -> None:
    """Process new event files, writing closed sessions and any events that exceed the allowed lateness."""
    _persist_or_validate_rules(ws, rules)
    warehouse = ws.warehouse
    events = flatten_events(
        read_source_stream(ws, "web_events").filter(
            is_in_final_shards() & isnotnull(USER_COLUMN)
        ),
        rules.time_zone,
    )
    streams = {
        SESSIONS: inactivity_sessions(events, rules),
        LATE_EVENTS: events.filter(rules.too_late()),
    }

    def write_batch(
        table: Table, df: DataFrame, batch_id: object, emptied: tuple[str, ...] = ()
    ) -> None:
        warehouse.overwrite_partitions(
            table, df.withColumn("batch", lit(str(batch_id))), emptied
        )

    def quarantine_late_events(df: DataFrame, batch_id: int) -> None:
        write_batch(LATE_EVENTS, df, batch_id)
        if counts := _count_late_events(
            warehouse.read(LATE_EVENTS, [str(batch_id)])
        ).collect():
            log.warning(
                "events that are too late for any session, by shard: %s",
                dict(sorted(counts)),
            )

    # Clear the previous run's open sessions first, so that a session is never stored as both open and closed.
    for table, stream_df in streams.items():
        if not warehouse.exists(table) or OPEN_BATCH in warehouse.partitions(table):
            write_batch(
                table,
                ws.spark.createDataFrame([], stream_df.schema),
                OPEN_BATCH,
                emptied=(OPEN_BATCH,),
            )
    sinks = {
        SESSIONS: lambda df, batch_id: write_batch(SESSIONS, df, batch_id),
        LATE_EVENTS: quarantine_late_events,
    }
    with ExitStack() as stack:
        queries = {}
        with _enable_local_session_merge(ws.spark):
            for table, stream_df in streams.items():
                queries[table] = start_stream(ws, stream_df, table, sinks[table])
                stack.callback(queries[table].stop)
        while not all([query.awaitTermination(1) for query in queries.values()]):
            pass

    state_operators = (
        operator
        for progress in queries[SESSIONS].recentProgress
        for operator in progress.stateOperators
    )
    if any(operator.numRowsDroppedByWatermark for operator in state_operators):
        log.error(
            "a shard arrived after later ones had closed its days, so its events joined no session"
        )


def stream_inactivity_sessions(
    spark: SparkSession,
    input_dir: str,
    run: Run = Run(),
    gap_minutes: int = GAP_MINUTES,
    late_days: int = LATE_DAYS,
) -> DataFrame:
    """Sessionize visitor events by inactivity gap as shards arrive, and quarantine events that arrive too late.

    Files must arrive in shard order, at least across batches. Provisional shards and events without a visitor id are
    skipped. Once the stream has caught up, the remaining open sessions and the late event counts per shard are
    also written.
    """
    ws = Workspace(spark, input_dir, run)
    run_sessionization(ws, SessionRules(gap_minutes, late_days, run.time_zone))
    if HadoopFileSystem(spark).names(
        f"{checkpoint_path(ws, SESSIONS)}/commits", "[0-9]"
    ):
        ws.warehouse.overwrite_partitions(
            SESSIONS, read_open_sessions(ws).withColumn("batch", lit(OPEN_BATCH))
        )
    ws.warehouse.replace(
        LATE_EVENT_COUNTS, _count_late_events(ws.warehouse.read(LATE_EVENTS))
    )
    return ws.warehouse.read(SESSIONS).drop("batch")
