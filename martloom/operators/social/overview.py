"""Weekly social account overview: headline metrics, top ads and segments, and recommended actions."""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    inline,
    lit,
    row_number,
    when,
)

from martloom.functions.columns import alias_columns, sum_columns
from martloom.functions.dates import DateRange
from martloom.functions.ratios import change_pct, round_for_comparison
from martloom.functions.rules import make_struct, struct_if, explode_non_null
from martloom.functions.text import UNKNOWN
from martloom.operators.metrics import Mean, Ratio, get_standard_metrics
from martloom.operators.periods import Period
from martloom.operators.ranking import desc_rounded, get_top_n
from martloom.operators.social.appeals import UNTAGGED
from martloom.operators.social.delivery import (
    SOCIAL_EFFICIENCY,
    PerformanceCriteria,
    aggregate_ad_totals,
    get_base_delivery,
)

MEASURES = ("spend_krw", "impressions", "clicks", "purchases", "revenue")
# 0 is the most urgent.
SEVERITY = {
    "EXCLUDE_PLACEMENT": 0,
    "REPLACE_AD": 0,
    "CHECK_LANDING": 1,
    "EXTEND_APPEAL": 2,
    "RAISE_PLACEMENT": 3,
    "WIDEN_AGE": 3,
}


@dataclass(frozen=True)
class FeedRules:
    """Performance thresholds that trigger each action in the feed."""

    exclude_placement: PerformanceCriteria = PerformanceCriteria(
        5000, roas_below=0.2, max_purchases=0
    )
    raise_placement: PerformanceCriteria = PerformanceCriteria(
        100_000, min_roas=0.5, min_purchases=3
    )
    widen_age: PerformanceCriteria = PerformanceCriteria(10_000, min_roas=0.8)
    extend_appeal: PerformanceCriteria = PerformanceCriteria(50_000, min_purchases=2)
    check_landing: PerformanceCriteria = PerformanceCriteria(100_000, roas_below=1)
    check_landing_ctr_pct: float = 3
    replace_ad_signals: int = 3


def _is_active() -> Column:
    return col("effective_status") == "ACTIVE"


def account_overview(
    insights: DataFrame, catalog: DataFrame, run_date: date, days: int = 7
) -> DataFrame:
    """Return ad counts, plus spend, delivery and platform sales for the last ``days`` full days vs. the prior period."""
    period = Period(days, end=run_date - timedelta(1))
    delivery = period.mark(
        get_base_delivery(insights, DateRange.through_yesterday(run_date, 2 * days))
    )

    def metric_struct(metric: str, current: Column, previous: Column) -> Column:
        return make_struct(
            metric=metric,
            current_value=current.cast("double"),
            previous_value=previous.cast("double"),
        )

    comparison_structs = [
        metric_struct(
            name, metric.over(col("is_current")), metric.over(col("is_previous"))
        )
        for name, metric in get_standard_metrics(
            "spend_krw", "impressions", "purchases", "ctr_pct", "roas"
        ).items()
    ]
    ad_counts = {"total_ads": F.count("*"), "active_ads": count_if(_is_active())}
    count_structs = [
        metric_struct(name, count, lit(None)) for name, count in ad_counts.items()
    ]
    overview = delivery.agg(inline(array(*comparison_structs))).unionByName(
        catalog.agg(inline(array(*count_structs)))
    )
    return overview.withColumn(
        "change_pct", change_pct("current_value", "previous_value")
    )


def creative_leaderboard(
    insights: DataFrame,
    catalog: DataFrame,
    run_date: date,
    days: int = 7,
    top_n: int = 24,
) -> DataFrame:
    """Return all active ads plus the ``top_n`` ads with spend by platform ROAS, even if missing from the catalog."""
    date_range = DateRange.through_yesterday(run_date, days)
    ad_totals = aggregate_ad_totals(insights, date_range).withColumns(
        SOCIAL_EFFICIENCY.or_zero("roas", "ctr_pct")
    )
    top_ads = get_top_n(
        ad_totals.filter(col("spend_krw") > 0), [desc_rounded("roas"), "ad_id"], top_n
    )
    catalog_ads = catalog.select(
        "ad_id", "ad_name", "image_url", _is_active().alias("is_active")
    )
    return (
        catalog_ads.join(ad_totals, "ad_id", "full")
        .join(
            broadcast(top_ads.select("ad_id", col("place").alias("roas_rank"))),
            "ad_id",
            "left",
        )
        .filter(col("is_active") | col("roas_rank").isNotNull())
        .fillna({"is_active": False} | dict.fromkeys(ad_totals.columns[1:], 0))
        .select(*catalog_ads.columns, "roas_rank", *ad_totals.columns[1:])
    )


def creative_gallery(
    performance: DataFrame, catalog: DataFrame, period: Period = Period()
) -> DataFrame:
    """Return each catalog ad's site funnel metrics (0 without delivery) and key period-over-period changes.

    ``reach`` is the daily maximum because audiences overlap across days. ``frequency`` is weighted by impressions.
    """
    site_column_mapping = {
        "ga_sessions": "sessions",
        "ga_add_to_cart": "add_to_carts",
        "ga_checkouts": "checkouts",
        "ga_purchases": "purchases",
        "ga_revenue": "revenue",
    }
    metrics = get_standard_metrics(
        "spend_krw",
        "impressions",
        "clicks",
        *site_column_mapping.values(),
        "ctr_pct",
        "cpc",
        "cpm",
        "roas",
    )
    metrics["avg_engagement_sec"] = Mean("ga_avg_engagement_sec")
    current_metrics = {
        name: metric.over(col("is_current")) for name, metric in metrics.items()
    }
    frequency = Ratio("exposures", "impressions").over(col("is_current"))
    current_metrics |= {
        "reach": F.max(when(col("is_current"), col("reach"))),
        "frequency": frequency,
    }
    changes = {
        f"{name.split('_')[0]}_change_pct": change_pct(
            current_metrics[name], metrics[name].over(col("is_previous"))
        )
        for name in ("spend_krw", "impressions", "ctr_pct", "cpc", "purchases", "roas")
    }
    daily = (
        period.mark(performance)
        .withColumnsRenamed(site_column_mapping)
        .fillna(0, "ga_avg_engagement_sec")
    )
    daily = daily.withColumn("exposures", col("frequency") * col("impressions"))
    catalog_ads = catalog.select(
        "ad_id",
        "ad_name",
        "campaign_name",
        "adset_name",
        "effective_status",
        "image_url",
    )
    return catalog_ads.join(
        daily.groupBy("ad_id").agg(*alias_columns(current_metrics | changes)),
        "ad_id",
        "left",
    ).fillna(0, list(current_metrics))


def segment_ranking(
    demographics: DataFrame,
    placements: DataFrame,
    regions: DataFrame,
    run_date: date,
    days: int = 7,
    min_demographic_spend: float = 5000,
    min_placement_or_region_spend: float = 3000,
) -> DataFrame:
    """Rank the age, gender, placement and region segments from the three breakdown marts by platform ROAS."""
    in_date_range = DateRange.through_yesterday(run_date, days).holds()
    marts = [
        (demographics.withColumnRenamed("age_bracket", "age"), ["age", "gender"]),
        (placements, ["placement"]),
        (regions, ["region"]),
    ]
    unpivoted = (
        mart.filter(in_date_range).unpivot(
            list(MEASURES), dimensions, "dimension", "segment"
        )
        for mart, dimensions in marts
    )
    min_spend = when(
        col("dimension").isin("age", "gender"), min_demographic_spend
    ).otherwise(min_placement_or_region_spend)
    # Segments come from the platform's fixed lists, so each window partition stays small.
    rank = row_number().over(
        Window.partitionBy("dimension").orderBy(desc_rounded("roas"), "segment")
    )
    return (
        reduce(DataFrame.unionByName, unpivoted)
        .filter(~col("segment").isin("", f"{UNKNOWN} - {UNKNOWN}"))
        .groupBy("dimension", "segment")
        .agg(*sum_columns(*MEASURES))
        .filter(round_for_comparison("spend_krw") >= min_spend)
        .withColumns(SOCIAL_EFFICIENCY.or_zero("roas", "ctr_pct"))
        .withColumn("roas_rank", rank)
    )


def action_feed(
    segments: DataFrame,
    fatigue: DataFrame,
    leaderboard: DataFrame,
    appeals: DataFrame,
    run_date: date,
    days: int = 7,
    rules: FeedRules = FeedRules(),
) -> DataFrame:
    """Return recommended actions, most urgent first.

    The inputs come from ``segment_ranking``, ``creative_fatigue``, ``creative_leaderboard`` and
    ``appeal_performance``.
    """

    def build_actions(
        df: DataFrame, subject_column: str, **conditions: Column
    ) -> DataFrame:
        action_structs = (
            struct_if(
                conditions[name],
                action=name,
                subject=col(subject_column),
                severity=SEVERITY[name],
            )
            for name in conditions
        )
        return df.select(explode_non_null(*action_structs), "spend_krw", "roas")

    is_placement, is_age = (col("dimension") == name for name in ("placement", "age"))
    segment_actions = build_actions(
        segments,
        "segment",
        EXCLUDE_PLACEMENT=is_placement & rules.exclude_placement.met(),
        RAISE_PLACEMENT=is_placement & rules.raise_placement.met(),
        WIDEN_AGE=is_age & rules.widen_age.met(),
    )
    fatigue_with_null_metrics = fatigue.withColumns(
        dict.fromkeys(("spend_krw", "roas"), lit(None).cast("double"))
    )
    fatigue_actions = build_actions(
        fatigue_with_null_metrics,
        "ad_id",
        REPLACE_AD=col("signal_count") >= rules.replace_ad_signals,
    )
    has_high_ctr_low_roas = rules.check_landing.met() & (
        round_for_comparison("ctr_pct") >= rules.check_landing_ctr_pct
    )
    landing_actions = build_actions(
        leaderboard, "ad_id", CHECK_LANDING=col("is_active") & has_high_ctr_low_roas
    )
    top_theme = (
        appeals.filter(
            DateRange.through_today(run_date, days).holds()
            & (col("appeal_tag") != UNTAGGED)
        )
        .groupBy("appeal_tag")
        .agg(
            *sum_columns(
                "spend_krw", purchases="meta_purchases", revenue="meta_purchase_value"
            )
        )
        .withColumns(SOCIAL_EFFICIENCY.exact("roas"))
        .filter(rules.extend_appeal.met())
        .orderBy(desc_rounded("roas"), "appeal_tag")
        .limit(1)
    )
    theme_actions = build_actions(top_theme, "appeal_tag", EXTEND_APPEAL=lit(True))
    feed = reduce(
        DataFrame.unionByName,
        (segment_actions, fatigue_actions, landing_actions, theme_actions),
    )
    return feed.orderBy("severity", "action", "subject")
