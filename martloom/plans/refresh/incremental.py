"""Incremental refresh of the nightly marts, avoiding a full scan of the events.

Seven nightly marts cover the shop's full history. Each shard's events are pre-aggregated on ingestion (see
``shards``). The three daily marts and the attribution mart (see ``reattribution``) rewrite only their changed date
partitions, and the other three are rebuilt from the pre-aggregated rows. Raw events are otherwise read only by marts
covering the last 60 days, so older shards can be removed from the input directory.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array

from martloom.plans.refresh import marts as refreshes
from martloom.plans.refresh import shards
from martloom.plans.refresh.reattribution import ATTRIBUTION, refresh_attribution
from martloom.plans.web import marts as web
from martloom.plans.workspace import Workspace
from martloom.settings import Run

log = logging.getLogger(__name__)

INCREMENTAL_MARTS = (
    web.DAILY_KPI,
    web.NEW_VS_RETURNING,
    web.FUNNEL_DROPOFF,
    web.MULTI_TOUCH_ATTRIBUTION,
)
FULL_REBUILD_MARTS = (web.COHORT_RETENTION, web.USER_RFM, web.TIME_HEATMAP)
# Maps each full event scan to the pre-aggregated table that replaces it.
PREAGGREGATED_TABLES = {
    web.TRAFFIC_FACTS: shards.SHARD_SESSIONS,
    web.VISITS_AND_PURCHASES: shards.SHARD_VISITS,
}


def refresh_history(ws: Workspace) -> list[Column]:
    """Refresh the seven full-history marts and return a status struct for each.

    If shard ingestion fails, all seven are reported as failed and a rerun catches up. None falls back to the input
    directory, which may no longer contain the old shards.
    """
    try:
        shards.ingest_shards(ws, ws.given("web_events"))
        for scan, table in PREAGGREGATED_TABLES.items():
            ws.provide(scan, ws.warehouse.read(table))
    except Exception:
        log.exception("the new shards could not be taken in")
        return [
            refreshes.build_status_struct(mart.table.name, "FAILED")
            for mart in (*INCREMENTAL_MARTS, *FULL_REBUILD_MARTS)
        ]
    refresh_fns = {table: partial(ws.warehouse.read, table) for table in shards.MARTS}
    refresh_fns[ATTRIBUTION] = partial(refresh_attribution, ws.warehouse)
    refresh_fns |= {mart.table: partial(ws.store, mart) for mart in FULL_REBUILD_MARTS}
    return ws.side_by_side(
        lambda table: refreshes.try_write_table(table.name, refresh_fns[table]),
        refresh_fns,
    )


def incremental_mart_refresh(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Refresh the nightly marts by reading only new and recent shards. Intended for nightly runs on a long history."""
    ws = Workspace(spark, input_dir, run)
    history_marts = {*INCREMENTAL_MARTS, *FULL_REBUILD_MARTS, *PREAGGREGATED_TABLES}
    remaining_steps = [
        [mart for mart in step if mart not in history_marts]
        for step in refreshes.NIGHTLY_STEPS
    ]
    return spark.tvf.inline(
        array(*refresh_history(ws), *refreshes.rebuild_marts(ws, remaining_steps))
    ).drop("total_cost")
