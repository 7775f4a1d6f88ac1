"""Grading of third-party ads. Performance is not public, so running time is the proxy: advertisers stop failing ads."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lower,
    row_number,
    size,
    transform,
    when,
)

from martloom.functions.columns import alias_columns, fill_null, sum_columns
from martloom.functions.dates import DateRange
from martloom.functions.ratios import percent, rounded, round_for_comparison
from martloom.functions.rules import bucketize, first_match, make_struct
from martloom.functions.text import build_search_text
from martloom.operators.social.delivery import aggregate_ad_totals
from martloom.operators.theme_tags import with_themes
from martloom.sources.lookups import Dictionary

# Minimum running days for each grade of active ad. Ads stopped within a week are graded QUICK_KILL.
ACTIVE_GRADE_MIN_DAYS = {"SUPER_WINNER": 60, "WINNER": 30, "GROWING": 14}
TRIAL_DAYS = 7
WINNING_GRADES = ("SUPER_WINNER", "WINNER")
# Columns used only by the dashboards' ad cards. For market ads, each maps to its scraped source column.
COMPETITOR_DETAILS = ("delivery_start", "delivery_stop", "snapshot_url")
MARKET_DETAILS = {"image_url": "image_url", "delivery_start": "delivery_start_raw"}


def competitor_winners(
    ads: DataFrame, dictionary: Dictionary, ignore_case: bool = False
) -> DataFrame:
    """Grade each row from ``build_competitor_ads`` by running time and tag the themes in its body and title."""
    is_active = col("is_currently_active")
    running_days = col("running_days")
    grade = fill_null(
        first_match(
            [
                (is_active, bucketize(running_days, ACTIVE_GRADE_MIN_DAYS)),
                (running_days < TRIAL_DAYS, "QUICK_KILL"),
            ]
        ),
        "MONITORING",
    )
    return (
        with_themes(
            ads, build_search_text("body_text", "title_text"), dictionary, ignore_case
        )
        .select(
            *(
                "hit_id",
                "competitor_name",
                "ad_id",
                "page_name",
                "running_days",
                "is_currently_active",
            ),
            *("body_text", "title_text", "platforms", *COMPETITOR_DETAILS),
            *(grade.alias("winner_grade"), "appeal_tags"),
        )
        .withColumn("appeal_count", size("appeal_tags"))
    )


def grade_market_ads(market_ads: DataFrame) -> DataFrame:
    """Grade each scraped row by running time and classify its platform strategy."""
    is_active = col("is_active")
    running_days = col("running_days")
    grade_rules = [
        (
            is_active,
            bucketize(
                running_days, ACTIVE_GRADE_MIN_DAYS | {"TESTING": TRIAL_DAYS}, "UNKNOWN"
            ),
        ),
        (~is_active & (running_days < TRIAL_DAYS), "QUICK_KILL"),
        (~is_active & (running_days >= ACTIVE_GRADE_MIN_DAYS["GROWING"]), "CONCLUDED"),
    ]
    on_instagram, on_facebook = (
        col("platforms").contains(platform) for platform in ("instagram", "facebook")
    )
    strategy_rules = [
        (on_instagram & on_facebook, "multi_platform"),
        (on_instagram, "instagram_only"),
        (on_facebook, "facebook_only"),
    ]
    return market_ads.select(
        *("ad_id", "page_name"),
        *alias_columns(
            matched_keywords="search_keyword",
            running_days=running_days,
            is_currently_active=is_active,
        ),
        *("snapshot_url", "landing_url", "body_text", "platforms"),
        *alias_columns(MARKET_DETAILS),
        *alias_columns(
            winner_grade=first_match(grade_rules, "UNKNOWN"),
            platform_strategy=first_match(strategy_rules, "other"),
        ),
    )


def build_market_winners(
    market_ads: DataFrame, dictionary: Dictionary, ignore_case: bool = False
) -> DataFrame:
    """Apply ``grade_market_ads`` and tag each row with the themes found in any row of the same ad."""
    graded = grade_market_ads(market_ads)
    tagged = with_themes(
        graded, lower("body_text"), dictionary, ignore_case, per="ad_id"
    )
    *passthrough_columns, grade_column, strategy_column = graded.columns
    return tagged.select(
        *passthrough_columns,
        "appeal_tags",
        size("appeal_tags").alias("appeal_count"),
        grade_column,
        strategy_column,
    )


def _theme_share_pct(count_column: str) -> Column:
    """Return each theme's percentage of the total count. The global window holds only one row per dictionary theme."""
    return percent(count_column, F.sum(count_column).over(Window.partitionBy()))


def appeal_gap(
    own_tags: DataFrame,
    insights: DataFrame,
    winners: DataFrame,
    run_date: date,
    lookback_days: int = 60,
    gap_threshold: float = 10,
) -> DataFrame:
    """Compute each theme's market share minus its shop share in percentage points, classified by ``gap_threshold``."""
    own_themes = (
        own_tags.join(
            aggregate_ad_totals(
                insights, DateRange.through_today(run_date, lookback_days)
            ),
            "ad_id",
            "left",
        )
        .withColumn("appeal_tag", explode("appeal_tags"))
        .groupBy("appeal_tag")
        .agg(
            count("*").alias("own_ad_count"),
            *sum_columns(own_spend="spend_krw", own_revenue="revenue"),
        )
    )
    market_themes = (
        winners.withColumn("appeal_tag", explode("appeal_tags"))
        .groupBy("appeal_tag")
        .agg(
            *alias_columns(
                market_ad_count=count_distinct("ad_id"),
                market_advertiser_count=count_distinct("page_name"),
            )
        )
    )
    own_share = _theme_share_pct("own_ad_count")
    market_share = _theme_share_pct("market_ad_count")
    gap = round_for_comparison(market_share - own_share)
    status_rules = [
        (col("own_ad_count") == 0, "UNTOUCHED"),
        (gap > gap_threshold, "UNDERUSED"),
        (gap < -gap_threshold, "OVERUSED"),
    ]
    themes = own_themes.join(market_themes, "appeal_tag", "full").fillna(0)
    return themes.select(
        *(
            "appeal_tag",
            "own_ad_count",
            "market_ad_count",
            "market_advertiser_count",
            "own_spend",
            "own_revenue",
        ),
        *alias_columns(
            own_share_pct=rounded(own_share, 1),
            market_share_pct=rounded(market_share, 1),
        ),
        *alias_columns(
            gap_pct=rounded(gap, 1), gap_status=first_match(status_rules, "BALANCED")
        ),
    )


def market_summary(
    winners: DataFrame,
    gaps: DataFrame,
    top_themes: int = 3,
    top_gaps: int = 5,
    min_market_share: float = 10,
) -> DataFrame:
    """Summarize row counts per grade, the top themes among winners, and common themes the shop rarely or never uses."""
    grade = col("winner_grade")
    status = col("gap_status")
    winning_themes = when(grade.isin(*WINNING_GRADES), col("appeal_tags")).otherwise(
        array()
    )
    theme_items = transform(
        winning_themes, lambda theme: make_struct(section="winner_tag", item=theme)
    )
    items = array_append(theme_items, make_struct(section="grade", item=grade))
    item_counts = (
        winners.select(inline(items))
        .groupBy("section", "item")
        .agg(count("*").alias("ads"))
    )
    is_common = (
        round_for_comparison(_theme_share_pct("market_ad_count")) > min_market_share
    )
    gap_section = first_match(
        [
            ((status == "UNTOUCHED") & is_common, "untouched"),
            (status == "UNDERUSED", "underused"),
        ]
    )
    gap_items = gaps.select(
        *alias_columns(section=gap_section, item="appeal_tag", ads="market_ad_count")
    ).dropna(subset="section")

    # Items are grades and dictionary themes, so each window partition is small.
    section, rank = col("section"), col("place")
    ranked = item_counts.unionByName(gap_items).withColumn(
        "place",
        row_number().over(Window.partitionBy(section).orderBy(desc("ads"), "item")),
    )
    max_rank = when(section == "winner_tag", top_themes).otherwise(top_gaps)
    return ranked.filter((section == "grade") | (rank <= max_rank))
