"""Incremental refresh of the attribution mart, at a cost that does not grow with the shop's history.

A late-arriving visit affects more than its own date: it gets partial credit for every purchase its user makes within
the lookback window. The dates to recompute are therefore derived from the buyers with new visits or purchases, and
each date is rebuilt from the stored visits in its lookback window. Stored visits are append-only, so no date partition
of the mart can become empty.
"""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martloom.functions.columns import fill_null
from martloom.operators.web.attribution import (
    find_days_to_reattribute,
    compute_multi_touch_attribution,
    max_lookback_dates,
)
from martloom.operators.web.sessions import is_event
from martloom.plans.refresh.shards import (
    PROCESSED_SHARDS,
    SHARD_VISITS,
    collect_event_dates,
)
from martloom.plans.web.marts import MULTI_TOUCH_ATTRIBUTION
from martloom.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

ATTRIBUTION = MULTI_TOUCH_ATTRIBUTION.table
# Single-row checkpoint of the last shard delivery applied to the mart. It can lag, as other jobs also ingest shards.
ATTRIBUTION_CHECKPOINT = Table("attributed_delivery")


def refresh_attribution(warehouse: Warehouse) -> DataFrame:
    """Update the attribution mart with all shards ingested so far and return the stored rows.

    The first run does a full build. The checkpoint is written last, so a rerun after an interruption or failure
    reprocesses the same dates.
    """
    processed_shards_df = warehouse.read(PROCESSED_SHARDS)
    if warehouse.exists(ATTRIBUTION) and warehouse.exists(ATTRIBUTION_CHECKPOINT):
        (checkpoint,) = warehouse.read(ATTRIBUTION_CHECKPOINT).first()
        if not (
            new_shards := SHARD_VISITS.partitions_of(
                processed_shards_df.filter(col("delivery") > checkpoint)
            )
        ):
            return warehouse.read(ATTRIBUTION)
        _reattribute(warehouse, processed_shards_df, new_shards)
    else:
        warehouse.replace(
            ATTRIBUTION, compute_multi_touch_attribution(warehouse.read(SHARD_VISITS))
        )
    warehouse.replace(
        ATTRIBUTION_CHECKPOINT,
        processed_shards_df.agg(fill_null(F.max("delivery"), 0).alias("delivery")),
    )
    return warehouse.read(ATTRIBUTION)


def _reattribute(
    warehouse: Warehouse, processed_shards_df: DataFrame, new_shards: set[str]
) -> None:
    ingested_dates = collect_event_dates(processed_shards_df)
    lookback_days = max_lookback_dates()

    def expand_dates(dates: Collection[date], offsets: range) -> list[date]:
        """Return the ingested dates that equal any of ``dates`` plus any of the day ``offsets``."""
        ordinals = {day.toordinal() + offset for day in dates for offset in offsets}
        return [day for day in ingested_dates if day.toordinal() in ordinals]

    def read_events(dates: list[date]) -> DataFrame:
        """Read visits and purchases for the given dates, pruning unrelated shards to avoid listing their files."""
        partitions = SHARD_VISITS.partitions_of(
            processed_shards_df.filter(col("event_date").isin(dates))
        )
        return warehouse.read(SHARD_VISITS, partitions).filter(
            col("local_date").isin(dates)
        )

    new_shard_dates = collect_event_dates(
        processed_shards_df.filter(col("shard").isin(new_shards))
    )
    candidate_events_df = read_events(
        expand_dates(new_shard_dates, range(lookback_days + 1))
    )
    stale_dates = collect_event_dates(
        find_days_to_reattribute(
            candidate_events_df, warehouse.read(SHARD_VISITS, new_shards)
        )
    )
    log.info(
        "%d new shards change the attribution of %d days",
        len(new_shards),
        len(stale_dates),
    )
    if stale_dates:
        lookback_events_df = read_events(
            expand_dates(stale_dates, range(-lookback_days, 1))
        )
        attribution_events_df = lookback_events_df.filter(
            is_event("session_start") | col("local_date").isin(stale_dates)
        )
        warehouse.overwrite_partitions(
            ATTRIBUTION, compute_multi_touch_attribution(attribution_events_df)
        )
