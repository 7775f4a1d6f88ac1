"""Search ad spend and performance by keyword, campaign and brand."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count_distinct,
    expr,
    lower,
    struct,
    when,
)

from martloom.functions.columns import alias_columns, sum_columns
from martloom.functions.dates import DateRange
from martloom.functions.efficiency import EfficiencyMetrics
from martloom.functions.ratios import percent, ratio, round_for_comparison
from martloom.functions.rules import bucketize, first_match
from martloom.functions.text import first_non_empty
from martloom.operators.grouping import repartition_by_keys
from martloom.operators.joins import join_lookup, broadcast_if_small

SEARCH_EFFICIENCY = EfficiencyMetrics(cost="cost_krw", orders="conversions")
KEYWORD_KEY = ("brand", "campaign_type", "campaign_name", "adgroup_name", "keyword")

# Source and medium values that identify site traffic from the search platform's ads.
PAID_SEARCH_SOURCE = "naver"
PAID_SEARCH_MEDIUMS = ("cpc", "paid", "search")


@dataclass(frozen=True)
class RoasBands:
    """Minimum ROAS (revenue per KRW spent) for the star, healthy and break-even bands."""

    star: float = 5
    healthy: float = 2
    breakeven: float = 1

    def floors(self, *labels: str) -> dict[str, float]:
        return dict(zip(labels, (self.star, self.healthy, self.breakeven), strict=True))


def search_sum_aggregates() -> list[Column]:
    return sum_columns(
        "impressions", "clicks", "cost_krw", "conversions", revenue="conversion_value"
    )


def filter_recent_stats(
    stats: DataFrame, run_date: date, lookback_days: int
) -> DataFrame:
    return stats.filter(DateRange.through_today(run_date, lookback_days).holds())


def search_performance(
    stats: DataFrame,
    channels: DataFrame,
    run_date: date,
    lookback_days: int = 90,
    bands: RoasBands = RoasBands(),
) -> DataFrame:
    """Grade daily performance per campaign and keyword, joined to paid-search traffic from ``channel_deep``.

    Site analytics identifies campaigns only by name, so its metrics repeat on every row with the same name and date.
    """
    detail_columns = [
        "adgroup_id",
        "adgroup_name",
        "keyword_id",
        "keyword",
        "keyword_status",
    ]
    group_keys = [
        "event_date",
        "brand",
        "customer_id",
        "campaign_id",
        "campaign_name",
        "campaign_type",
        *detail_columns,
    ]
    ad_metrics = (
        repartition_by_keys(
            filter_recent_stats(stats, run_date, lookback_days).fillna(
                "", detail_columns
            ),
            group_keys,
        )
        .groupBy(*group_keys, "bid_amt")
        .agg(*search_sum_aggregates(), avg("avg_rank").alias("avg_rank"))
        .withColumn("campaign", lower("campaign_name"))
    )
    site_metrics = (
        channels.filter(
            (col("source") == PAID_SEARCH_SOURCE)
            & col("medium").isin(*PAID_SEARCH_MEDIUMS)
        )
        .groupBy("event_date", "campaign")
        .agg(
            *sum_columns(
                ga_sessions="sessions", ga_purchases="purchases", ga_revenue="revenue"
            )
        )
    )
    default_grade = when(col("cost_krw") > 0, "LOSS").otherwise("NO_SPEND")
    return (
        join_lookup(
            ad_metrics, broadcast_if_small(site_metrics), ["event_date", "campaign"]
        )
        .drop("campaign")
        .withColumns(SEARCH_EFFICIENCY.exact("ctr_pct", "cpc_krw", "cpa_krw", "roas"))
        .withColumns(
            {
                "ga_roas": ratio("ga_revenue", "cost_krw"),
                "ga_session_cvr_pct": percent("ga_purchases", "ga_sessions"),
                "performance_grade": bucketize(
                    "roas",
                    bands.floors("WINNER", "HEALTHY", "BREAKEVEN"),
                    default_grade,
                ),
            }
        )
    )


def search_brand_summary(
    stats: DataFrame, run_date: date, lookback_days: int = 90
) -> DataFrame:
    """Aggregate daily totals per brand and campaign type, with distinct campaign, ad group and keyword counts."""
    distinct_counts = {
        f"{entity}s": count_distinct(f"{entity}_id")
        for entity in ("campaign", "adgroup", "keyword")
    }
    return (
        repartition_by_keys(
            filter_recent_stats(stats, run_date, lookback_days),
            ["event_date", "campaign_id", "adgroup_id", "keyword_id"],
        )
        .groupBy("event_date", "brand", "campaign_type")
        .agg(*alias_columns(distinct_counts), *search_sum_aggregates())
        .withColumns(SEARCH_EFFICIENCY.exact("ctr_pct", "cpc_krw", "cpa_krw", "roas"))
    )


def keyword_grades(
    stats: DataFrame,
    run_date: date,
    bands: RoasBands = RoasBands(),
    dead_min_cost: float = 50_000,
    lower_bid_min_cost: float = 20_000,
) -> DataFrame:
    """Grade each keyword on its last 30 days and recommend a bid action.

    A keyword is graded DEAD once its cost reaches ``dead_min_cost`` with no conversions.
    """
    cost = round_for_comparison("cost_krw")
    roas = round_for_comparison("roas")
    is_star = roas >= bands.star
    is_healthy = roas >= bands.healthy
    is_losing = roas < bands.breakeven
    is_dead = (cost >= dead_min_cost) & (col("conversions") == 0)
    is_inactive = col("cost_krw") == 0
    is_overbid = is_losing & (cost >= lower_bid_min_cost)
    grades = [
        (is_inactive, "INACTIVE"),
        (is_star, "STAR"),
        (is_healthy, "HEALTHY"),
        (is_dead, "DEAD"),
        (is_losing, "LOSING"),
    ]
    actions = [
        (is_star, "RAISE_BID"),
        (is_dead, "EXCLUDE"),
        (is_overbid, "LOWER_BID"),
        (is_healthy, "KEEP"),
    ]
    # Use a bitmask with one bit per day to count distinct days without a second shuffle.
    day_bit = expr("shiftleft(1L, unix_date(event_date) % 64)")
    period_metrics = (
        "impressions",
        "clicks",
        "cost_krw",
        "conversions",
        "revenue",
        "avg_rank",
        "active_days",
    )
    return (
        filter_recent_stats(stats, run_date, 30)
        .filter(col("keyword") != "")
        .groupBy(*KEYWORD_KEY)
        .agg(
            F.min(first_non_empty("keyword_id")).alias("keyword_id"),
            *search_sum_aggregates(),
            *alias_columns(
                avg_rank=avg("avg_rank"),
                active_days=bit_count(bit_or(day_bit)).cast("long"),
            ),
        )
        .withColumns(SEARCH_EFFICIENCY.exact("ctr_pct", "cpc_krw", "cpa_krw", "roas"))
        .withColumn("keyword_grade", first_match(grades, "MONITORING"))
        .withColumn("recommended_action", first_match(actions, "WAIT"))
        .withColumnsRenamed(
            {name: f"{name.removesuffix('_krw')}_30d" for name in period_metrics}
        )
    )


def compare_keyword_grades(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Compare two ``keyword_grades`` snapshots with a full outer join, including keywords present in only one."""
    join_key = struct(*KEYWORD_KEY).alias("key")
    value_columns = ("cost_30d", "revenue_30d", "keyword_grade", "recommended_action")
    grade_changed = ~col("keyword_grade").eqNullSafe(col("previous_grade"))
    return (
        current.select(join_key, *value_columns)
        .join(
            previous.select(join_key, col("keyword_grade").alias("previous_grade")),
            "key",
            "full",
        )
        .select(
            "key.*",
            *value_columns,
            "previous_grade",
            grade_changed.alias("grade_changed"),
        )
    )
