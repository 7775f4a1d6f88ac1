"""Detect creative fatigue: falling CTR and rising CPC when an audience has seen an ad too often."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from martloom.functions.columns import (
    alias_columns,
    fill_null,
    or_zero,
    sum_if,
    sum_columns,
    sum_if_or_zero,
)
from martloom.functions.dates import DateRange
from martloom.functions.ratios import (
    change_pct,
    percent,
    ratio,
    rounded,
    round_for_comparison,
)
from martloom.functions.rules import bucketize, first_match, make_struct
from martloom.operators.ad_search import AdSearch, search_ads
from martloom.operators.ranking import TopList, build_top_lists

# Points each signal adds to the fatigue score, and the minimum signal count for each grade.
SIGNAL_POINTS = {
    "sig_high_freq": 25,
    "sig_ctr_decline": 30,
    "sig_cpc_rise": 15,
    "sig_cpm_rise": 10,
    "sig_long_running": 20,
}
GRADE_SIGNALS = {"CRITICAL": 4, "HIGH": 3, "MEDIUM": 2, "LOW": 1, "HEALTHY": 0}

HEADLINE_COLUMNS = (
    *("ad_id", "ad_name", "first_active_date", "last_active_date", "running_days"),
    *("life_spend", "life_ctr", "life_freq", "life_ga_roas"),
    *(
        "r7_spend",
        "r7_ctr",
        "r7_cpc",
        "r7_cpm",
        "r7_freq",
        "f7_ctr",
        "f7_cpc",
        "f7_cpm",
        "f7_freq",
    ),
    *("ctr_change_pct", "cpc_change_pct", "cpm_change_pct"),
    *("signal_count", "fatigue_score", "fatigue_grade", "estimated_days_remaining"),
)
SORT_COLUMNS = (
    "fatigue_score",
    "r7_spend",
    "running_days",
    "r7_freq",
    "ctr_change_pct",
)


@dataclass(frozen=True)
class FatigueRules:
    """Thresholds for the five fatigue signals. Changes are in percent, from an ad's first week to the latest week."""

    high_frequency: float = 3
    ctr_change: float = -25
    cpc_change: float = 30
    cpm_change: float = 25
    long_run_days: int = 30
    long_run_frequency: float = 2.5
    min_spend: float = 10_000
    falling_ctr_share: float = 0.95
    worn_out_ctr_share: float = 0.3


def _aggregate_ad_lifetimes(performance: DataFrame, run_date: date) -> DataFrame:
    """Aggregate active dates and lifetime, first-week (f7) and recent-week (r7) metrics for each ad with any spend."""
    has_spend = col("spend_krw") > 0
    daily_metrics = (
        performance.groupBy("ad_id", "event_date")
        .agg(
            *sum_columns(
                "impressions", "clicks", "spend_krw", "ga_purchases", "ga_revenue"
            ),
            F.sum(col("frequency") * col("impressions")).alias("exposures"),
            F.max(
                when(
                    has_spend,
                    struct("event_date", "ad_name", "campaign_name", "adset_name"),
                )
            ).alias("active"),
        )
        .withColumn(
            "start", F.min("active.event_date").over(Window.partitionBy("ad_id"))
        )
        .dropna(subset="start")
    )

    def build_period_metrics(prefix: str, in_period: Column) -> list[Column]:
        impressions, clicks, spend = (
            sum_if(in_period, name) for name in ("impressions", "clicks", "spend_krw")
        )
        metrics = {
            "imps": impressions,
            "spend": spend,
            "ctr": percent(clicks, impressions),
            "cpc": ratio(spend, clicks),
            "cpm": ratio(spend, impressions, 1000),
            "freq": ratio(sum_if(in_period, "exposures"), impressions),
        }
        return alias_columns(
            {f"{prefix}_{name}": value for name, value in metrics.items()}
        )

    last_active = F.max("active")
    return daily_metrics.groupBy("ad_id").agg(
        *alias_columns(
            {
                name: last_active[name]
                for name in ("ad_name", "campaign_name", "adset_name")
            }
        ),
        *alias_columns(
            first_active_date=F.min("start"), last_active_date=last_active["event_date"]
        ),
        *alias_columns(
            running_days=datediff(last_active["event_date"], F.min("start")) + 1,
            active_days=count("active"),
        ),
        *build_period_metrics("life", lit(True)),
        *sum_columns(life_purchases="ga_purchases", life_revenue="ga_revenue"),
        ratio(F.sum("ga_revenue"), F.sum("spend_krw")).alias("life_ga_roas"),
        *build_period_metrics("r7", DateRange.through_yesterday(run_date, 7).holds()),
        *build_period_metrics("f7", datediff("event_date", "start").between(0, 6)),
    )


def creative_fatigue(
    performance: DataFrame, run_date: date, rules: FatigueRules = FatigueRules()
) -> DataFrame:
    """Compute fatigue signals, score and grade per ad in ``creative_performance`` output, using its latest names.

    Once CTR has dropped to ``falling_ctr_share`` of the first-week CTR, ``estimated_days_remaining`` linearly
    extrapolates the decline to the day it reaches ``worn_out_ctr_share``.
    """
    frequency = round_for_comparison("r7_freq")
    signals = {
        "sig_high_freq": frequency >= rules.high_frequency,
        "sig_ctr_decline": round_for_comparison("ctr_change_pct") <= rules.ctr_change,
        "sig_cpc_rise": round_for_comparison("cpc_change_pct") >= rules.cpc_change,
        "sig_cpm_rise": round_for_comparison("cpm_change_pct") >= rules.cpm_change,
        "sig_long_running": (col("running_days") >= rules.long_run_days)
        & (frequency >= rules.long_run_frequency),
    }
    score_columns = {
        "signal_count": sum(col(signal).cast("int") for signal in signals),
        "fatigue_score": sum(
            col(signal).cast("int") * points for signal, points in SIGNAL_POINTS.items()
        ),
    }
    insufficient_spend_rules = [
        (or_zero("r7_spend") == 0, "NO_SPEND"),
        (round_for_comparison("life_spend") < rules.min_spend, "LOW_SPEND"),
    ]
    ctr_ratio = ratio("r7_ctr", "f7_ctr")
    days_remaining = ratio(
        col("running_days") * (ctr_ratio - rules.worn_out_ctr_share), 1 - ctr_ratio
    )
    result_columns = {
        "fatigue_grade": first_match(
            insufficient_spend_rules, bucketize("signal_count", GRADE_SIGNALS)
        ),
        "estimated_days_remaining": when(
            round_for_comparison(ctr_ratio) <= rules.falling_ctr_share,
            greatest(rounded(days_remaining), lit(0)).cast("long"),
        ),
        "snapshot_date": lit(run_date),
    }
    return (
        _aggregate_ad_lifetimes(performance, run_date)
        .withColumns(
            {
                f"{rate}_change_pct": change_pct(f"r7_{rate}", f"f7_{rate}")
                for rate in ("ctr", "cpc", "cpm")
            }
        )
        .withColumns(
            {name: fill_null(condition, False) for name, condition in signals.items()}
        )
        .withColumns(score_columns)
        .withColumns(result_columns)
    )


def compare_fatigue_grades(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Full outer join two ``creative_fatigue`` snapshots and flag ads whose grade changed."""
    current_columns = (
        "ad_name",
        "life_spend",
        "r7_spend",
        "ctr_change_pct",
        "life_ga_roas",
        "fatigue_score",
        "fatigue_grade",
    )
    previous_columns = alias_columns(
        previous_r7_spend="r7_spend",
        previous_score="fatigue_score",
        previous_grade="fatigue_grade",
    )
    joined = current.select("ad_id", *current_columns).join(
        previous.select("ad_id", *previous_columns), "ad_id", "full"
    )
    return joined.withColumn(
        "grade_changed", ~col("fatigue_grade").eqNullSafe(col("previous_grade"))
    )


def fatigue_summary(fatigue: DataFrame) -> DataFrame:
    """Aggregate ad count and spend by grade and by 20-point score band, including empty buckets."""
    grade = col("fatigue_grade")
    score = col("fatigue_score")
    bands = [(0, 19), (20, 39), (40, 59), (60, 79), (80, 100)]
    buckets = [
        *(("grade", name, grade == name) for name in GRADE_SIGNALS),
        ("grade", "NO_SPEND", grade.isin("NO_SPEND", "LOW_SPEND")),
        *(("score", f"{low}-{high}", score.between(low, high)) for low, high in bands),
    ]

    def aggregate_bucket(kind: str, bucket: str, in_bucket: Column) -> Column:
        spend_totals = {
            name: sum_if_or_zero(in_bucket, name) for name in ("life_spend", "r7_spend")
        }
        return make_struct(
            kind=kind, bucket=bucket, ads=count_if(in_bucket), **spend_totals
        )

    return fatigue.agg(
        inline(array(*(aggregate_bucket(*bucket) for bucket in buckets)))
    )


def fatigue_watchlist(
    fatigue: DataFrame,
    min_recent_spend: float = 50_000,
    min_lifetime_spend: float = 10_000,
    ctr_change_threshold: float = -40,
    cpc_change_threshold: float = 50,
) -> DataFrame:
    """Build five top-N lists of the most fatigued ads, with a recommended action for each ad."""
    grade = col("fatigue_grade")
    signal_count = col("signal_count")
    is_high_spend = round_for_comparison("r7_spend") > min_recent_spend
    ctr_down = round_for_comparison("ctr_change_pct") <= ctr_change_threshold
    cpc_up = round_for_comparison("cpc_change_pct") >= cpc_change_threshold
    top_lists = {
        "critical": TopList("fatigue_score", 3, grade == "CRITICAL"),
        "ctr_fall": TopList("ctr_change_pct", 3, is_high_spend & ctr_down, lowest=True),
        "cpc_rise": TopList("cpc_change_pct", 3, is_high_spend & cpc_up),
        "worst_ctr": TopList(
            "ctr_change_pct",
            15,
            round_for_comparison("life_spend") > min_lifetime_spend,
            lowest=True,
        ),
        "top_score": TopList("fatigue_score", 15),
    }
    actions = [
        ((grade == "HIGH") | (signal_count >= 4), "REPLACE"),
        (signal_count >= 3, "ROTATE"),
        (grade.isin("MEDIUM", "LOW"), "WATCH"),
    ]
    return build_top_lists(fatigue, top_lists, ["ad_id"]).select(
        "list_name",
        "place",
        "ad_id",
        "measure",
        "fatigue_grade",
        first_match(actions, "KEEP").alias("action"),
    )


@dataclass(frozen=True)
class FatigueSearch:
    """Search parameters: optional grade and ad name substring filters, and a sort column from ``SORT_COLUMNS``."""

    grade: str | None = None
    text: str | None = None
    sort_by: str = "fatigue_score"

    def __post_init__(self) -> None:
        if self.sort_by not in SORT_COLUMNS:
            raise ValueError(f"sort_by must be one of {', '.join(SORT_COLUMNS)}")


def search_creative_fatigue(fatigue: DataFrame, search: FatigueSearch) -> DataFrame:
    """Return all matching ads, worst first: ascending when sorted by ``ctr_change_pct``, otherwise descending."""
    filters = {} if search.grade is None else {"fatigue_grade": search.grade}
    descending = search.sort_by != "ctr_change_pct"
    query = AdSearch(
        ["ad_name"],
        search.sort_by,
        search.text or "",
        filters,
        descending,
        null_sorts_as=0,
    )
    return search_ads(fatigue, query)
