"""Version history (SCD Type 2) of other advertisers' ads, and counts of new ads.

A *snapshot* is an ad's state in one fetch of the ad library. A *version* is a run of consecutive identical snapshots.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    count_if,
    grouping,
    isnull,
    least,
    lit,
    min_by,
    sha2,
    struct,
    to_json,
    unix_micros,
    when,
)

from martloom.functions.columns import alias_columns, fill_null, sum_columns
from martloom.functions.dates import DateRange, local_date
from martloom.functions.parsing import parse_timestamp
from martloom.operators.joins import join_lookup
from martloom.operators.ranking import get_top_n
from martloom.operators.timelines import with_run_number
from martloom.settings import SHOP_TIME_ZONE

SNAPSHOT_KEY = ("ad_id", "fetched_at")
# The tracked fields of a version, mapped to their source columns in the search results.
STATE_FIELDS = {
    "page_name": "page_name",
    "delivery_start": "ad_delivery_start_time",
    "delivery_stop": "ad_delivery_stop_time",
    "bodies": "ad_creative_bodies",
    "titles": "ad_creative_link_titles",
}
_STATE_SCHEMA = """page_name string, delivery_start string, delivery_stop string,
                  bodies array<string>, titles array<string>"""
SNAPSHOT_SCHEMA = f"ad_id string, fetched_at timestamp, hit_id long, {_STATE_SCHEMA}"
VERSION_SCHEMA = f"""ad_id string, version int, valid_from timestamp, valid_to timestamp, last_seen_at timestamp,
               sightings long, {_STATE_SCHEMA}, is_active boolean"""


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``hit_id`` for each ad and fetch time."""
    return get_top_n(snapshots, ["hit_id"], 1, within=SNAPSHOT_KEY).drop("place")


def find_new_snapshots(hits: DataFrame, existing_snapshots: DataFrame) -> DataFrame:
    """Return the snapshots in ``hits`` that are new, or were received before their match in ``existing_snapshots``."""
    incoming = hits.select(
        *alias_columns(ad_id="id"), "fetched_at", "hit_id", *alias_columns(STATE_FIELDS)
    ).dropna(subset=list(SNAPSHOT_KEY))
    joined = deduplicate_snapshots(incoming).join(
        existing_snapshots.select(*SNAPSHOT_KEY, *alias_columns(known_hit="hit_id")),
        list(SNAPSHOT_KEY),
        "left",
    )
    return joined.filter(fill_null(col("hit_id") < col("known_hit"), True)).drop(
        "known_hit"
    )


def flag_affected_versions(versions: DataFrame, new_snapshots: DataFrame) -> DataFrame:
    """Add a ``disturbed`` flag, true if a new snapshot may fall between the version's first and last snapshots."""
    fetch_ranges = new_snapshots.groupBy("ad_id").agg(
        *alias_columns(earliest=F.min("fetched_at"), latest=F.max("fetched_at"))
    )
    overlaps = (col("earliest") <= col("last_seen_at")) & (
        col("latest") >= col("valid_from")
    )
    return (
        join_lookup(versions, fetch_ranges, ["ad_id"])
        .withColumn("disturbed", fill_null(overlaps, False))
        .drop(*fetch_ranges.columns[1:])
    )


def build_timeline_intervals(
    versions: DataFrame, existing_snapshots: DataFrame, new_snapshots: DataFrame
) -> DataFrame:
    """Build non-overlapping intervals for each ad: one per unaffected version and one per remaining snapshot.

    ``versions`` comes from ``flag_affected_versions``, and ``existing_snapshots`` must cover all affected versions.
    """
    affected_ranges = versions.filter("disturbed").groupBy("ad_id")
    affected_ranges = affected_ranges.agg(
        *alias_columns(since=F.min("valid_from"), until=F.max("last_seen_at"))
    )
    affected_snapshots = join_lookup(
        existing_snapshots, affected_ranges, ["ad_id"], "inner"
    ).filter("fetched_at BETWEEN since AND until")
    snapshot_intervals = deduplicate_snapshots(
        new_snapshots.unionByName(affected_snapshots.select(*new_snapshots.columns))
    ).select(
        "ad_id",
        *alias_columns(
            valid_from="fetched_at",
            last_seen_at="fetched_at",
            sightings=lit(1).cast("long"),
        ),
        *STATE_FIELDS,
    )
    return snapshot_intervals.unionByName(
        versions.filter(~col("disturbed")).select(*snapshot_intervals.columns)
    )


def merge_intervals_into_versions(
    intervals: DataFrame, replaced_versions: DataFrame
) -> DataFrame:
    """Merge adjacent intervals with the same state into versions, numbered from each ad's first replaced version."""
    hashed = intervals.withColumn(
        "fingerprint", sha2(to_json(struct(*STATE_FIELDS)), 256)
    )
    runs = with_run_number(hashed, "ad_id", "valid_from", "fingerprint")
    # Each interval's start is a candidate valid_to for the previous run; the earliest candidate closes that run.
    end_candidates = runs.select(
        "ad_id", (col("run") - 1).alias("run"), col("valid_from").alias("valid_to")
    )
    time_aggs = alias_columns(
        valid_from=F.min("valid_from"),
        valid_to=F.min("valid_to"),
        last_seen_at=F.max("last_seen_at"),
    )
    state_aggs = alias_columns({name: any_value(name, True) for name in STATE_FIELDS})
    runs_with_ends = runs.unionByName(
        end_candidates.filter(col("run") > 0), allowMissingColumns=True
    )
    versions = runs_with_ends.groupBy("ad_id", "run").agg(
        *time_aggs, *sum_columns("sightings"), *state_aggs
    )

    first_versions = replaced_versions.groupBy("ad_id").agg(
        F.min("version").alias("first")
    )
    version_number = (
        (fill_null("first", 1) + col("run") - 1).cast("int").alias("version")
    )
    is_active = isnull("delivery_stop").alias("is_active")
    return join_lookup(versions, first_versions, ["ad_id"]).select(
        "ad_id", version_number, *versions.columns[2:], is_active
    )


def new_ad_counts(
    hits: DataFrame, run_date: date, time_zone: str = SHOP_TIME_ZONE
) -> DataFrame:
    """Count total, active, stopped and new ads (on the run date and in the trailing week), per page and market-wide.

    An ad's start date is the earliest of its fetch times and reported start times, so an old ad first fetched today
    is not counted as new. Its page and active status come from its latest fetch.
    """
    recency = struct(-unix_micros("fetched_at"), "hit_id")
    latest = min_by(
        struct("page_id", isnull("ad_delivery_stop_time").alias("active")), recency
    )
    start_date = local_date(
        F.min(least("fetched_at", parse_timestamp("ad_delivery_start_time"))), time_zone
    )
    ads = (
        hits.groupBy("id")
        .agg(*alias_columns(latest=latest, debut=start_date))
        .select("latest.*", "debut")
    )
    counts = {
        "ads": count("*"),
        "active_ads": count_if("active"),
        "stopped_ads": count_if(~col("active")),
        "new_today": count_if(col("debut") == run_date),
        "new_this_week": count_if(DateRange.through_today(run_date, 6).holds("debut")),
    }
    level = when(grouping("page_id") == 1, "market").otherwise("page")
    return (
        ads.rollup("page_id")
        .agg(*alias_columns(counts, level=level))
        .select("level", "page_id", *counts)
    )
