"""Tag ads with appeal themes and measure the performance of each theme."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    row_number,
    size,
    when,
)

from martloom.functions.columns import (
    alias_columns,
    fill_null,
    or_zero,
    sum_if,
    sum_columns,
    sum_columns_or_zero,
)
from martloom.functions.dates import DateRange
from martloom.functions.ratios import percent, ratio, rounded, round_for_comparison
from martloom.functions.rules import first_match
from martloom.functions.text import build_search_text
from martloom.operators.periods import Period
from martloom.operators.ranking import desc_rounded, top_entry, get_top_n
from martloom.operators.social.adsets import AdRules
from martloom.operators.social.delivery import SOCIAL_EFFICIENCY
from martloom.operators.theme_tags import with_themes
from martloom.sources.lookups import Dictionary

# Korean for "unclassified". The dashboards expect this tag on ads with no theme.
UNTAGGED = "미분류"


def tag_creative_appeals(
    catalog: DataFrame, dictionary: Dictionary, ignore_case: bool = False
) -> DataFrame:
    """Tag each ad with every theme matched in its body and title, and with its format: video, image or other."""
    format_rules = [
        (col("video_id").isNotNull(), "video"),
        (col("image_url").isNotNull(), "image"),
    ]
    return (
        with_themes(
            catalog,
            build_search_text("body_text", "title_text"),
            dictionary,
            ignore_case,
        )
        .withColumns(
            {
                "appeal_count": size("appeal_tags"),
                "creative_type": first_match(format_rules, "other"),
            }
        )
        .select("ad_id", "appeal_tags", "appeal_count", "creative_type")
    )


def appeal_performance(performance: DataFrame, tags: DataFrame) -> DataFrame:
    """Aggregate ``creative_performance`` output by day, theme and format for ads in the catalog.

    An ad's metrics are attributed in full to each of its themes, so theme totals do not sum to the account total.
    """
    themes = when(col("appeal_count") > 0, col("appeal_tags")).otherwise(
        lit([UNTAGGED])
    )
    conversion_metrics = {
        "meta_roas": ratio("meta_purchase_value", "spend_krw"),
        "ga_roas": ratio("ga_revenue", "spend_krw"),
        "ga_cvr_pct": percent("ga_purchases", "ga_sessions"),
        "ga_cac_krw": ratio("spend_krw", "ga_purchases"),
    }
    return (
        performance.join(tags, "ad_id")
        .withColumn("appeal_tag", explode(themes))
        .groupBy("event_date", "appeal_tag", "creative_type")
        .agg(
            count_distinct("ad_id").alias("creative_count"),
            *sum_columns(
                "impressions",
                "spend_krw",
                "clicks",
                "meta_purchases",
                "meta_purchase_value",
            ),
            *sum_columns("ga_sessions", "ga_add_to_cart", "ga_purchases", "ga_revenue"),
        )
        .withColumns(
            SOCIAL_EFFICIENCY.exact("ctr_pct", "cpc_krw", "cpm_krw")
            | conversion_metrics
        )
    )


def appeal_scorecard(
    appeals: DataFrame,
    period: Period = Period(days=30),
    creative_type: str | None = None,
    rules: AdRules = AdRules(),
) -> DataFrame:
    """Rank the themes in ``appeal_performance`` output that exceed the spend threshold, if at least two do.

    ``clicks_without_sales`` flags ranked themes with low ROAS and a CTR above that of the median-ranked theme.
    ``retire`` flags the theme ranked last by ROAS if it also meets ``AdRules.is_losing``.
    """
    recent = period.current(appeals)
    if creative_type:
        recent = recent.filter(col("creative_type") == creative_type)
    metrics = (
        "spend_krw",
        "impressions",
        "clicks",
        "ga_sessions",
        "ga_purchases",
        "ga_revenue",
    )
    rates = {
        "ga_roas": or_zero(ratio("ga_revenue", "spend_krw")),
        "ctr_pct": or_zero(percent("clicks", "impressions")),
        "ga_cvr_pct": or_zero(percent("ga_purchases", "ga_sessions")),
    }
    theme_metrics = (
        recent.groupBy("appeal_tag", "event_date")
        .agg(*sum_columns_or_zero("creative_count", *metrics))
        .groupBy("appeal_tag")
        .agg(
            F.max("creative_count").alias("creative_count"),
            *sum_columns_or_zero(*metrics),
        )
        .withColumns(rates)
    )

    # Unpartitioned windows are safe here because only one row per dictionary theme remains.
    global_window = Window.partitionBy()
    is_eligible = round_for_comparison("spend_krw") > rules.judged_spend
    has_low_roas = round_for_comparison("ga_roas") < rules.weak_roas
    eligible_count = count_if(is_eligible).over(global_window)
    ranks = {
        rank: when(
            is_eligible & (eligible_count >= 2),
            row_number().over(
                Window.orderBy(is_eligible.desc(), desc_rounded(rate), "appeal_tag")
            ),
        )
        for rank, rate in zip(("roas_rank", "ctr_rank", "cvr_rank"), rates, strict=True)
    }
    median_ctr = F.max(
        when(col("ctr_rank") == floor(eligible_count / 2) + 1, col("ctr_pct"))
    ).over(global_window)
    flags = {
        "clicks_without_sales": col("ctr_rank").isNotNull()
        & has_low_roas
        & (col("ctr_pct") > median_ctr),
        "retire": (col("roas_rank") == eligible_count) & rules.is_losing(),
    }
    return theme_metrics.withColumns(ranks).withColumns(
        {name: fill_null(flag, False) for name, flag in flags.items()}
    )


def appeal_by_format(
    appeals: DataFrame, run_date: date, days: int = 7, top_n: int = 10
) -> DataFrame:
    """Compare image and video ROAS for the top themes, ranked by the recent revenue of their best-selling format."""

    def compute_format_roas(creative_type: str) -> Column:
        matches_format = col("creative_type") == creative_type
        return rounded(
            or_zero(
                ratio(
                    sum_if(matches_format, "revenue"),
                    sum_if(matches_format, "spend_krw"),
                )
            ),
            2,
        )

    theme_metrics = (
        appeals.filter(DateRange.since(run_date, days).holds())
        .groupBy("appeal_tag", "creative_type")
        .agg(*sum_columns("spend_krw", revenue="meta_purchase_value"))
        .groupBy("appeal_tag")
        .agg(
            *alias_columns(
                best=top_entry("creative_type", "revenue"),
                image_roas=compute_format_roas("image"),
                video_roas=compute_format_roas("video"),
            )
        )
    )
    return get_top_n(
        theme_metrics, [desc_rounded("best.value"), "appeal_tag"], top_n
    ).select(
        "appeal_tag",
        "place",
        *alias_columns(best_format="best.name", best_revenue="best.value"),
        "image_roas",
        "video_roas",
    )
