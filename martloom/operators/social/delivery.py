"""Daily delivery and ROAS metrics per ad, overall and by demographic, placement and region."""

from dataclasses import dataclass
from datetime import date
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, count_if, lower

from martloom.functions.columns import alias_columns, sum_columns
from martloom.functions.dates import DateRange
from martloom.functions.efficiency import EfficiencyMetrics
from martloom.functions.ratios import percent, ratio, rounded, round_for_comparison
from martloom.functions.text import UNKNOWN
from martloom.operators.web.sessions import (
    any_event,
    aggregate_audience,
    count_distinct_session_ids,
    is_event,
    aggregate_sessions,
    sum_over_purchases,
)
from martloom.sources.tables import is_in_final_shards

AD_DAY_KEY = ("event_date", "ad_id", "ad_name", "campaign_name", "adset_name")
SOCIAL_EFFICIENCY = EfficiencyMetrics(cost="spend_krw")

# utm_source values that identify a visit from a social ad.
SOCIAL_SOURCES = ("meta_asc", "meta", "facebook", "fb", "ig", "instagram")
# Each site metric column counts the sessions that contain the mapped event.
SESSION_METRIC_EVENTS = {
    "ga_pdp_views": "view_item",
    "ga_add_to_cart": "add_to_cart",
    "ga_logins": "login",
    "ga_signups": "sign_up",
    "ga_checkouts": "begin_checkout",
    "ga_purchases": "purchase",
}
_SALES_COLUMNS = {"purchases": "meta_purchases", "revenue": "meta_purchase_value"}


@dataclass(frozen=True)
class PerformanceCriteria:
    """Thresholds on ``spend_krw``, ``roas`` and ``purchases``. All bounds are inclusive except ``roas_below``."""

    min_spend: float
    min_roas: float = -inf
    roas_below: float = inf
    min_purchases: float = -inf
    max_purchases: float = inf

    def met(self) -> Column:
        roas_in_range = (round_for_comparison("roas") >= self.min_roas) & (
            round_for_comparison("roas") < self.roas_below
        )
        purchases_in_range = col("purchases").between(
            self.min_purchases, self.max_purchases
        )
        return (
            (round_for_comparison("spend_krw") >= self.min_spend)
            & roas_in_range
            & purchases_in_range
        )


def filter_breakdown(insights: DataFrame, name: str) -> DataFrame:
    """Filter to one of the four breakdowns. They cover the same delivery, so summing across them would double count."""
    return insights.filter(col("breakdown") == name)


def get_base_delivery(insights: DataFrame, date_range: DateRange) -> DataFrame:
    """Return ad-level delivery in the date range, with platform-reported sales as ``purchases`` and ``revenue``."""
    base_insights = filter_breakdown(insights, "base").filter(date_range.holds())
    return base_insights.select(
        "event_date",
        "ad_id",
        "spend_krw",
        "impressions",
        "clicks",
        *alias_columns(_SALES_COLUMNS),
    )


def aggregate_ad_totals(insights: DataFrame, date_range: DateRange) -> DataFrame:
    totals = sum_columns("spend_krw", "impressions", "clicks", *_SALES_COLUMNS)
    return get_base_delivery(insights, date_range).groupBy("ad_id").agg(*totals)


def is_from_social_ad() -> Column:
    """Check whether an event has a social ``utm_source`` and a non-empty ``utm_content``, which holds the ad ID."""
    return (col("utm_content") != "") & lower("utm_source").isin(*SOCIAL_SOURCES)


def aggregate_site_metrics(events: DataFrame, date_range: DateRange) -> DataFrame:
    """Aggregate site metrics by day and ad, from events with a social source and the ad ID in ``utm_content``."""
    event_filter = is_in_final_shards(date_range) & is_from_social_ad()
    session_metrics = {
        name: any_event(is_event(event))
        for name, event in SESSION_METRIC_EVENTS.items()
    } | {
        "seconds": F.sum("engagement_time_msec") / 1000,
        "depth": F.max("percent_scrolled"),
        "revenue": sum_over_purchases("revenue_krw"),
    }
    keys = ["event_date", "ad_id"]
    return aggregate_audience(
        aggregate_sessions(
            events.filter(event_filter).withColumnRenamed("utm_content", "ad_id"),
            keys,
            session_metrics,
        ),
        keys,
        count_distinct_session_ids(),
        rounded(avg("seconds"), 1).alias("ga_avg_engagement_sec"),
        rounded(avg("depth"), 1).alias("ga_avg_scroll_depth_pct"),
        *alias_columns({name: count_if(name) for name in SESSION_METRIC_EVENTS}),
        *sum_columns(ga_revenue="revenue"),
    ).withColumnsRenamed({"users": "ga_users", "sessions": "ga_sessions"})


def creative_performance(
    insights: DataFrame, events: DataFrame, run_date: date, days: int = 60
) -> DataFrame:
    """Left join each ad's daily platform metrics to its site metrics, which are null on days with no visits from it."""
    delivery = (
        filter_breakdown(insights, "base")
        .filter(DateRange.through_today(run_date, days).holds())
        .groupBy(*AD_DAY_KEY)
        .agg(
            *sum_columns(
                "impressions",
                "reach",
                "clicks",
                "spend_krw",
                "meta_purchases",
                "meta_purchase_value",
            ),
            avg("frequency").alias("frequency"),
        )
        .withColumns(
            {
                "cpc": ratio("spend_krw", "clicks"),
                "cpm": ratio("spend_krw", "impressions", 1000),
                "ctr_pct": percent("clicks", "impressions"),
                "meta_roas": ratio("meta_purchase_value", "spend_krw"),
            }
        )
    )
    site_metrics = aggregate_site_metrics(
        events, DateRange.through_yesterday(run_date, days)
    )
    return delivery.join(site_metrics, ["event_date", "ad_id"], "left").withColumns(
        {
            "ga_session_cvr_pct": percent("ga_purchases", "ga_sessions"),
            "ga_cac_krw": rounded(ratio("spend_krw", "ga_purchases")),
            "ga_roas": rounded(ratio("ga_revenue", "spend_krw"), 3),
        }
    )


def creative_demographics(insights: DataFrame) -> DataFrame:
    """Aggregate daily ad metrics by age and gender. Rows where both are null have no audience data and are dropped."""
    segment_keys = ["age_bracket", "gender"]
    return (
        filter_breakdown(insights, "demo")
        .dropna("all", subset=segment_keys)
        .fillna(UNKNOWN, segment_keys)
        .groupBy(*AD_DAY_KEY, *segment_keys)
        .agg(
            *sum_columns(
                "impressions", "reach", "clicks", "spend_krw", **_SALES_COLUMNS
            )
        )
        .withColumns(
            SOCIAL_EFFICIENCY.exact(
                "ctr_pct", "click_cvr_pct", "roas", "cpc_krw", "cpm_krw", "cpa_krw"
            )
        )
    )


def creative_placement(insights: DataFrame) -> DataFrame:
    """Aggregate daily ad metrics by publisher and position, which are concatenated into ``placement``."""
    placement_keys = ["publisher_platform", "platform_position"]
    return (
        filter_breakdown(insights, "placement")
        .fillna(UNKNOWN, placement_keys)
        .groupBy(*AD_DAY_KEY, *placement_keys)
        .agg(
            concat_ws(" - ", *placement_keys).alias("placement"),
            *sum_columns(
                "impressions", "reach", "clicks", link_clicks="inline_link_clicks"
            ),
            *sum_columns(
                "spend_krw",
                **_SALES_COLUMNS,
                add_to_cart="meta_add_to_cart",
                initiate_checkout="meta_initiate_checkout",
            ),
        )
        .withColumns(SOCIAL_EFFICIENCY.exact("ctr_pct", "click_cvr_pct", "roas"))
        .withColumn("link_ctr_pct", percent("link_clicks", "impressions"))
        .withColumns(SOCIAL_EFFICIENCY.exact("cpc_krw", "cpm_krw", "cpa_krw"))
    )


def creative_region(insights: DataFrame) -> DataFrame:
    """Aggregate daily ad metrics by region."""
    return (
        filter_breakdown(insights, "region")
        .fillna(UNKNOWN, "region")
        .groupBy(*AD_DAY_KEY, "region")
        .agg(*sum_columns("impressions", "clicks", "spend_krw", **_SALES_COLUMNS))
        .withColumns(SOCIAL_EFFICIENCY.exact("ctr_pct", "click_cvr_pct", "roas"))
    )
