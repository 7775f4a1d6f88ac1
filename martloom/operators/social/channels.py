"""Join social campaign spend to site traffic and conversion metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, when

from martloom.functions.columns import alias_columns, sum_columns
from martloom.functions.dates import DateRange
from martloom.functions.ratios import percent, ratio, rounded
from martloom.functions.rules import first_match
from martloom.operators.ingest.social_reports import PLATFORM
from martloom.sources.lookups import Rule

# Traffic sources map to the social platform by exact match, and to other platforms by substring match.
PLATFORM_SOURCES = ("meta_asc", "meta", "facebook", "facebook.com", "m.facebook.com")
OTHER_PLATFORMS = ("google", "naver", "kakao", "tiktok")


def source_to_platform(source: Column) -> Column:
    other_platform_rules = (
        (source.contains(platform), platform) for platform in OTHER_PLATFORMS
    )
    return first_match(
        [(source.isin(*PLATFORM_SOURCES), PLATFORM), *other_platform_rules], source
    )


def aggregate_campaign_spend(
    ad_spend: DataFrame, run_date: date, days: int = 90
) -> DataFrame:
    """Aggregate the social platform's reported metrics by day and UTM campaign, aliased as ``meta_campaign``."""
    return (
        ad_spend.filter(
            (col("platform") == PLATFORM)
            & DateRange.through_today(run_date, days).holds()
        )
        .groupBy("event_date", col("utm_campaign").alias("meta_campaign"))
        .agg(
            *sum_columns(
                "impressions",
                "clicks",
                "spend_krw",
                "platform_conversions",
                "platform_revenue",
            )
        )
        .withColumns(
            {
                name: col(name).cast("double")
                for name in ("spend_krw", "platform_revenue")
            }
        )
    )


def channel_with_spend(
    channels: DataFrame,
    ad_spend: DataFrame,
    campaign_map: Sequence[Rule],
    run_date: date,
    days: int = 90,
) -> DataFrame:
    """Join ``channel_deep`` output to ad spend for acquisition cost and ROAS by day, platform and campaign.

    ``campaign_map`` maps ad campaign tags to site campaign names where they differ. Both sides are aggregated before
    the full outer join, which keeps unmatched spend and traffic. When several ad campaigns map to one site campaign,
    the site metrics are duplicated on each row and are not additive.
    """
    site_metrics = channels.groupBy(
        "event_date",
        *alias_columns(
            utm_source=source_to_platform(col("source")), utm_campaign="campaign"
        )
    ).agg(
        *sum_columns(
            "users",
            "sessions",
            "add_to_carts",
            "checkouts",
            "purchases",
            ga_revenue="revenue",
        )
    )
    meta_campaign = col("meta_campaign")
    site_campaign = lower(
        first_match(
            ((meta_campaign == rule.pattern, rule.label) for rule in campaign_map),
            meta_campaign,
        )
    )
    spend = aggregate_campaign_spend(ad_spend, run_date, days).withColumns(
        {"utm_source": lit(PLATFORM), "utm_campaign": site_campaign}
    )
    return spend.join(
        site_metrics, ["event_date", "utm_source", "utm_campaign"], "full"
    ).withColumns(
        {
            "cpc": rounded(ratio("spend_krw", "clicks")),
            "cpm": rounded(ratio("spend_krw", "impressions", 1000)),
            "ctr_pct": rounded(percent("clicks", "impressions"), 3),
            "cac_krw": rounded(ratio("spend_krw", "users")),
            "cpa_krw": rounded(ratio("spend_krw", "purchases")),
            "roas": rounded(ratio("ga_revenue", "spend_krw"), 2),
            "platform_roas": rounded(ratio("platform_revenue", "spend_krw"), 2),
            "click_to_purchase_pct": rounded(percent("purchases", "clicks"), 3),
            "ltv_estimate_krw": rounded(ratio("ga_revenue", "users")),
            "ltv_cac_ratio": when(
                col("users") > 0, rounded(ratio("ga_revenue", "spend_krw"), 2)
            ),
        }
    )
