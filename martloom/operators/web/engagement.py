"""Engagement tiers and referral channels for the previous day's sessions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count_if, lit, lower

from martloom.functions.columns import alias_columns, fill_null
from martloom.functions.dates import DateRange
from martloom.functions.ratios import percent, rounded
from martloom.functions.rules import first_match
from martloom.operators.web.sessions import (
    any_event,
    aggregate_audience,
    count_distinct_session_ids,
    event_counts,
    is_event,
    aggregate_sessions,
)
from martloom.sources.lookups import Rule
from martloom.sources.tables import is_in_final_shards

ENGAGEMENT_EVENTS = (
    "page_view",
    "scroll",
    "click",
    "file_download",
    "video_start",
    "video_progress",
    "video_complete",
)


def _filter_yesterday(events: DataFrame, run_date: date) -> DataFrame:
    return events.filter(is_in_final_shards(DateRange.through_yesterday(run_date, 1)))


def engagement_tiers(
    events: DataFrame, run_date: date, high_seconds: int = 60, medium_seconds: int = 15
) -> DataFrame:
    """Classify sessions as high, medium or low engagement and aggregate metrics per tier.

    A session qualifies for a tier by engagement time or by number of engagement signals: two for high, one for medium.
    """
    signals = {
        "scroll_90pct_sessions": is_event("scroll") & (col("percent_scrolled") >= 90),
        "download_sessions": is_event("file_download"),
        "video_start_sessions": is_event("video_start"),
        "video_complete_sessions": is_event("video_complete"),
        "outbound_click_sessions": is_event("click") & (col("outbound") == "true"),
    }
    measures = {
        name: any_event(condition) for name, condition in signals.items()
    } | event_counts("page_views")
    sessions = aggregate_sessions(
        _filter_yesterday(events, run_date).filter(is_event(*ENGAGEMENT_EVENTS)),
        ["event_date"],
        measures | {"seconds": F.sum("engagement_time_msec") / 1000},
    )
    signal_count = sum(col(name).cast("int") for name in signals)
    seconds = col("seconds")
    tier_rules = [
        ((signal_count >= 2) | (seconds >= high_seconds), "high"),
        ((signal_count >= 1) | (seconds >= medium_seconds), "medium"),
    ]
    return aggregate_audience(
        sessions.withColumn("engagement_tier", first_match(tier_rules, "low")),
        ["event_date", "engagement_tier"],
        count_distinct_session_ids(),
        rounded(avg("page_views"), 2).alias("avg_pageviews_per_session"),
        rounded(avg("seconds"), 1).alias("avg_engagement_seconds"),
        *alias_columns({name: count_if(name) for name in signals}),
    )


def build_referral_channels(
    events: DataFrame,
    run_date: date,
    ai_referrer_rules: Sequence[Rule],
    messenger_rules: Sequence[Rule],
) -> DataFrame:
    """Aggregate traffic and conversion by channel, breaking out AI assistants, messengers and visits with no referrer.

    Rule patterns match as literal substrings of the lower-cased referrer. Each event is classified independently, so
    a session can count in several channels.
    """

    def build_referrer_cases(rules: Sequence[Rule]) -> list[tuple[Column, str]]:
        return [(col("referrer").contains(rule.pattern), rule.label) for rule in rules]

    source_medium = concat("utm_source", lit(" / "), fill_null("utm_medium", "(none)"))
    channel_rules = [
        *build_referrer_cases(ai_referrer_rules),
        (
            (col("utm_medium") == "(none)") & col("referrer").isNull(),
            "direct_or_dark_social",
        ),
        *build_referrer_cases(messenger_rules),
        (col("utm_source").isNotNull(), source_medium),
    ]
    labelled = (
        _filter_yesterday(events, run_date)
        .withColumn("referrer", lower("page_referrer"))
        .withColumn("traffic_channel", first_match(channel_rules, "unclassified"))
    )
    keys = ["event_date", "traffic_channel"]
    steps = {"add_to_cart_sessions": "add_to_cart", "purchase_sessions": "purchase"}
    sessions = aggregate_sessions(
        labelled,
        keys,
        {name: any_event(is_event(event)) for name, event in steps.items()},
    )
    totals = aggregate_audience(
        sessions,
        keys,
        count_distinct_session_ids(),
        *alias_columns({name: count_if(name) for name in steps}),
    )
    return totals.withColumn(
        "session_conversion_rate_pct",
        rounded(percent("purchase_sessions", "sessions"), 2),
    )
