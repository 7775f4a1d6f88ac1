"""Build tables of other advertisers' ads from ad-library search results."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    get,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    unix_micros,
    when,
)

from martloom.functions.columns import ColumnOrName, alias_columns, fill_null
from martloom.functions.dates import SECONDS_PER_DAY
from martloom.functions.parsing import parse_timestamp, parse_number
from martloom.functions.rules import first_match
from martloom.functions.text import is_blank, join_array
from martloom.sources.lookups import Rule

# Maps each ad copy column to its source array and its maximum length in characters.
COPY_COLUMNS = {
    "body_text": ("ad_creative_bodies", 2000),
    "title_text": ("ad_creative_link_titles", 500),
    "description_text": ("ad_creative_link_descriptions", 1000),
}


def _delivery_and_copy_columns(now: datetime) -> dict[str, ColumnOrName]:
    """Build delivery and copy columns. ``running_days`` counts whole 24-hour periods, up to ``now`` for active ads."""
    stop_time = col("ad_delivery_stop_time")
    end_time = when(is_blank(stop_time), lit(now)).otherwise(parse_timestamp(stop_time))
    duration_micros = unix_micros(end_time) - unix_micros(
        parse_timestamp("ad_delivery_start_time")
    )
    return {
        "delivery_start": "ad_delivery_start_time",
        "delivery_stop": stop_time,
        "running_days": floor(duration_micros / (SECONDS_PER_DAY * 1_000_000)),
        "is_currently_active": stop_time.isNull(),
        "snapshot_url": "ad_snapshot_url",
        **{
            name: substring(join_array(source, " | "), 1, max_len)
            for name, (source, max_len) in COPY_COLUMNS.items()
        },
    }


def _parse_range_bounds(suffix: str) -> dict[str, Column]:
    """Parse the numeric bounds of impressions and spend, which the ad library reports only as ranges."""
    return {
        f"{metric}_{bound}{suffix}": parse_number(f"{metric}.{bound}_bound", data_type)
        for metric, data_type in (("impressions", "bigint"), ("spend", "double"))
        for bound in ("lower", "upper")
    }


def build_competitor_ads(
    hits: DataFrame, watched_pages: Sequence[Rule], now: datetime
) -> DataFrame:
    """Return one row per search hit for a watched page, labeled with the competitor's name."""
    competitor = first_match(
        (col("search_term") == rule.pattern, rule.label) for rule in watched_pages
    )
    is_watched = (col("search_kind") == "page") & col("search_term").isin(
        [rule.pattern for rule in watched_pages]
    )
    return hits.filter(is_watched).select(
        "hit_id",
        *alias_columns(competitor_name=competitor.cast("string"), ad_id="id"),
        *("page_id", "page_name", "ad_creation_time"),
        *alias_columns(
            _delivery_and_copy_columns(now),
            platforms=join_array("publisher_platforms", ","),
            **_parse_range_bounds("_bound"),
        ),
        "currency",
        fill_null(to_json("target_ages"), "[]").alias("target_ages"),
        "target_gender",
    )


def filter_keyword_hits(hits: DataFrame) -> DataFrame:
    return hits.filter(col("search_kind") == "keyword").withColumnRenamed("id", "ad_id")


def build_discovered_ads(hits: DataFrame, now: datetime) -> DataFrame:
    """Deduplicate keyword hits by ad, keeping the earliest hit and listing the matched keywords in hit order.

    Hits are first deduplicated by ad and keyword, so each collected list is bounded by the number of search terms.
    """
    detail_columns = _delivery_and_copy_columns(now) | {
        "landing_url": get("ad_creative_link_captions", 0),
        "platforms": join_array("publisher_platforms", ","),
        "languages": join_array("languages", ","),
        **_parse_range_bounds(""),
        "currency": "currency",
    }
    keyword_hits = filter_keyword_hits(hits).select(
        "ad_id",
        "search_term",
        "hit_id",
        struct("page_id", "page_name", *alias_columns(detail_columns)).alias("ad"),
    )
    earliest_ad = min_by("ad", "hit_id").alias("ad")
    per_keyword = keyword_hits.groupBy("ad_id", "search_term").agg(
        earliest_ad, F.min("hit_id").alias("hit_id")
    )
    keywords = sort_array(collect_list(struct("hit_id", "search_term")))["search_term"]
    ads = per_keyword.groupBy("ad_id").agg(earliest_ad, keywords.alias("keywords"))
    return ads.select(
        *("ad_id", "ad.page_id", "ad.page_name"),
        *alias_columns(
            matched_keywords=join_array("keywords", ","),
            keyword_count=size("keywords").cast("long"),
        ),
        *(f"ad.{name}" for name in detail_columns),
    ).withColumn(
        "running_days", when(col("running_days") < 0, 0).otherwise(col("running_days"))
    )
