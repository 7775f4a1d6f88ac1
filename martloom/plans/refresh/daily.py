"""End-to-end daily pipeline, from landed reports to published dashboards."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, when

from martloom.plans.loads.search import sync_search_stats
from martloom.plans.loads.social import sync_ad_insights, sync_ad_spend
from martloom.plans.refresh.dashboards import AD_EXTRACTS, SITE_EXTRACTS, export
from martloom.plans.refresh.marts import (
    CREATIVE_STEPS,
    MARKET_STEPS,
    NIGHTLY_STEPS,
    try_write_table,
    get_cost_column,
    rebuild_marts,
)
from martloom.plans.workspace import Mart, Workspace
from martloom.settings import Run

LOADS: dict[str, Callable[[Workspace], None]] = {
    "ad_spend": sync_ad_spend,
    "search_stats": sync_search_stats,
    "ad_insights": sync_ad_insights,
}


def _get_loaded_cost_column(rows: DataFrame) -> Column:
    """Return the cost column. Delivery breakdowns repeat the same spend, so only the base breakdown is counted."""
    return (
        when(col("breakdown") == "base", get_cost_column(rows))
        if "breakdown" in rows.columns
        else get_cost_column(rows)
    )


def _merge_refresh_steps() -> list[list[Mart]]:
    """Merge the nightly, creative and market steps by position, keeping each mart only in its earliest step."""
    steps, seen = [], set()
    for mart_groups in zip(NIGHTLY_STEPS, CREATIVE_STEPS, MARKET_STEPS, strict=True):
        steps.append(
            list(
                dict.fromkeys(
                    mart for marts in mart_groups for mart in marts if mart not in seen
                )
            )
        )
        seen.update(steps[-1])
    return steps


def landed_reports_to_dashboards(
    spark: SparkSession, input_dir: str, run: Run = Run()
) -> DataFrame:
    """Run the daily pipeline: load ad reports, rebuild the site, ad and market marts, and publish all extracts.

    Returns each table's name, status (OK or FAILED), row count and advertising cost. A failed table or extract is
    logged and keeps its previous version without blocking the others.
    """
    ws = Workspace(spark, input_dir, replace(run, use_loaded_insights=True))

    def load_table(name: str) -> Column:
        def sync_and_read() -> DataFrame:
            LOADS[name](ws)
            return ws.current(name)

        return try_write_table(name, sync_and_read, _get_loaded_cost_column)

    statuses = ws.side_by_side(load_table, LOADS) + rebuild_marts(
        ws, _merge_refresh_steps()
    )
    export(ws, SITE_EXTRACTS + AD_EXTRACTS)
    return spark.tvf.inline(array(*statuses))
