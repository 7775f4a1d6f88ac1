"""Search campaign rollups, rankings and comparisons. Campaigns are keyed by name across brands."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    dayofweek,
    dense_rank,
    desc,
    grouping,
    row_number,
    sort_array,
    struct,
    when,
)

from martloom.functions.columns import (
    alias_columns,
    or_zero,
    sum_columns,
    sum_if_or_zero,
)
from martloom.functions.ratios import change_pct, percent, ratio, round_for_comparison
from martloom.functions.rules import first_match, matching_labels
from martloom.functions.text import is_blank
from martloom.operators.joins import (
    join_lookup,
    broadcast_if_small,
    with_group_aggregates,
)
from martloom.operators.metrics import aggregate_levels
from martloom.operators.ranking import (
    TopList,
    desc_rounded,
    top_entry,
    get_top_n,
    build_top_lists,
)
from martloom.operators.search.keywords import KeywordRules
from martloom.operators.search.performance import (
    SEARCH_EFFICIENCY,
    filter_recent_stats,
    search_sum_aggregates,
)
from martloom.sources.scratch import materialize

CAMPAIGN_DAYS = 90
MEASURES = ("impressions", "clicks", "cost_krw", "conversions", "revenue")
COMPARISON_METRICS = (
    "cost_krw",
    "revenue",
    "roas",
    "impressions",
    "clicks",
    "ctr_pct",
    "cpc_krw",
    "conversions",
    "cvr_pct",
)


@dataclass(frozen=True)
class LeaderboardThresholds:
    """Thresholds a campaign must exceed to appear on a leaderboard, which exclude low-volume campaigns."""

    roas_cost: float = 5000
    cpc_cost: float = 3000
    cpc: float = 2000
    cvr_clicks: int = 50


@dataclass(frozen=True)
class DiagnosisThresholds:
    """Percent-change thresholds for a revenue ``trend``, a required ``action``, and flagging a metric as a ``cause``."""

    trend: float = 5
    action: float = 10
    cause: float = 15
    cheaper_clicks: float = 10


def campaign_days(
    stats: DataFrame, run_date: date, lookback_days: int = CAMPAIGN_DAYS
) -> DataFrame:
    """Aggregate daily totals per named campaign, producing the small base table for the campaign reports."""
    named_campaigns = filter_recent_stats(stats, run_date, lookback_days).filter(
        col("campaign_name") != ""
    )
    return named_campaigns.groupBy("campaign_name", "campaign_type", "event_date").agg(
        *search_sum_aggregates()
    )


def build_campaign_rollup(daily: DataFrame) -> DataFrame:
    """Roll up ``campaign_days`` to totals and efficiency metrics, per campaign and overall."""
    aggregates = [
        when(grouping("campaign_name") == 0, F.min("campaign_type")).alias(
            "campaign_type"
        ),
        *sum_columns(*MEASURES),
        count_distinct("event_date").alias("days"),
    ]
    rollup = aggregate_levels(
        daily, {"campaign": ["campaign_name"], "overall": []}, aggregates
    )
    return rollup.withColumns(
        SEARCH_EFFICIENCY.or_zero("ctr_pct", "cpc_krw", "cvr_pct", "cpa_krw", "roas")
    )


def _filter_campaign_level(rollup: DataFrame) -> DataFrame:
    return rollup.filter(col("level") == "campaign")


def campaign_leaderboards(
    rollup: DataFrame, thresholds: LeaderboardThresholds = LeaderboardThresholds()
) -> DataFrame:
    """Rank the best and worst campaigns by ROAS, CPC, conversion rate and cost."""
    cost = round_for_comparison("cost_krw")
    has_enough_clicks = col("clicks") > thresholds.cvr_clicks
    list_specs = {
        "top_roas": TopList("roas", 10, cost > thresholds.roas_cost),
        "top_cpc": TopList(
            "cpc_krw",
            10,
            (cost > thresholds.cpc_cost)
            & (round_for_comparison("cpc_krw") > thresholds.cpc),
        ),
        "low_cvr": TopList("cvr_pct", 10, has_enough_clicks, lowest=True),
        "top_cvr": TopList("cvr_pct", 5, has_enough_clicks),
        "top_cost": TopList("cost_krw", 8),
    }
    leaderboards = build_top_lists(
        _filter_campaign_level(rollup), list_specs, ["campaign_name"]
    )
    return leaderboards.select(
        "list_name", "place", "campaign_name", "measure", "cost_krw", "roas"
    )


def compute_campaign_changes(daily: DataFrame, period_days: int = 7) -> DataFrame:
    """Compare each campaign's last ``period_days`` active dates in ``campaign_days`` with the preceding period.

    A change from a zero baseline is reported as 0.
    """
    date_rank = col("age")

    def aggregate_period(in_period: Column) -> dict[str, Column]:
        impressions, clicks, cost, conversions, revenue = (
            sum_if_or_zero(in_period, name) for name in MEASURES
        )
        return {
            "revenue": revenue,
            "cost": cost,
            "impressions": impressions,
            "cpc": or_zero(ratio(cost, clicks)),
            "ctr": or_zero(percent(clicks, impressions)),
            "cvr": or_zero(percent(conversions, clicks)),
        }

    recent = aggregate_period(date_rank <= period_days)
    previous = aggregate_period(date_rank.between(period_days + 1, 2 * period_days))
    changes = {
        f"{name}_change_pct": or_zero(change_pct(recent[name], previous[name]))
        for name in recent
    }
    return (
        daily.withColumn(
            "age",
            dense_rank().over(
                Window.partitionBy("campaign_name").orderBy(desc("event_date"))
            ),
        )
        .groupBy("campaign_name")
        .agg(
            *alias_columns(
                days=F.max(date_rank),
                recent_revenue=recent["revenue"],
                previous_revenue=previous["revenue"],
                **changes,
            )
        )
    )


def diagnose_campaigns(
    changes: DataFrame,
    keywords: DataFrame,
    rules: KeywordRules = KeywordRules(),
    thresholds: DiagnosisThresholds = DiagnosisThresholds(),
) -> DataFrame:
    """Label each ``compute_campaign_changes`` row with its trend, likely causes and action (defend, scale or tune)."""
    keyword_flags = keywords.groupBy("campaign_name").agg(
        *alias_columns(
            has_dead=bool_or(rules.is_dead()),
            has_star=bool_or(rules.returns_like_a_star()),
        )
    )
    revenue, impressions, cpc, ctr, cvr = (
        round_for_comparison(f"{name}_change_pct")
        for name in ("revenue", "impressions", "cpc", "ctr", "cvr")
    )
    is_declining = revenue < -thresholds.trend
    is_growing = revenue > thresholds.trend
    metric_changes = {"IMPRESSIONS": impressions, "CPC": cpc, "CTR": ctr, "CVR": cvr}
    decline_causes = {
        cause: F.abs(change) > thresholds.cause
        for cause, change in metric_changes.items()
    }
    decline_causes["DEAD_KEYWORDS"] = col("has_dead")
    growth_causes = {
        "IMPRESSIONS": impressions > thresholds.cause,
        "CVR": cvr > thresholds.cause,
        "CPC": cpc < -thresholds.cheaper_clicks,
        "STAR_KEYWORDS": col("has_star"),
    }
    return changes.join(keyword_flags, "campaign_name", "left").select(
        *changes.drop("days").columns,
        *alias_columns(
            trend=first_match([(is_declining, "DOWN"), (is_growing, "UP")], "FLAT"),
            causes=first_match(
                [
                    (is_declining, matching_labels(decline_causes)),
                    (is_growing, matching_labels(growth_causes)),
                ],
                array(),
            ),
            action=first_match(
                [
                    (revenue < -thresholds.action, "DEFEND"),
                    (revenue > thresholds.action, "SCALE"),
                ],
                "TUNE",
            ),
        ),
    )


def pair_with_type_leaders(rollup: DataFrame) -> DataFrame:
    """Pair each campaign with the highest-revenue campaign of the same type, excluding self-pairs."""
    leader_agg = alias_columns(
        leader_name=top_entry("campaign_name", "revenue")["name"]
    )
    pairs = with_group_aggregates(
        _filter_campaign_level(rollup), ["campaign_type"], leader_agg
    ).select("campaign_name", "leader_name")
    return pairs.filter(col("campaign_name") != col("leader_name"))


def compare_campaigns(
    rollup: DataFrame, pairs: DataFrame, reallocation_share: float = 0.3
) -> DataFrame:
    """Compare arbitrary (``campaign_name``, ``leader_name``) pairs, listing the metrics on which each side leads.

    ``projected_gain`` is the extra revenue from moving ``reallocation_share`` of the lower-ROAS campaign's spend to
    the other campaign.
    """

    def select_metrics(side: str) -> DataFrame:
        return _filter_campaign_level(rollup).select(
            *alias_columns(
                {f"{side}_name": "campaign_name", side: struct(*COMPARISON_METRICS)}
            )
        )

    # Broadcast to avoid skew: all campaigns of a type share one leader, so a shuffle would send them to a single task.
    leaders = broadcast_if_small(
        select_metrics("leader").join(
            pairs.select("leader_name").distinct(), "leader_name"
        )
    )
    paired_metrics = join_lookup(
        pairs.join(select_metrics("campaign"), "campaign_name"),
        leaders,
        ["leader_name"],
        "inner",
    )

    def get_winning_metrics(side: str, other: str) -> Column:
        deltas = {
            metric: round_for_comparison(f"{side}.{metric}")
            - round_for_comparison(f"{other}.{metric}")
            for metric in COMPARISON_METRICS
        }
        return matching_labels(
            {
                metric: delta < 0 if metric == "cpc_krw" else delta > 0
                for metric, delta in deltas.items()
            }
        )

    def pick_by_lower_roas(campaign_col: str, leader_col: str) -> Column:
        return when(
            round_for_comparison("campaign.roas")
            <= round_for_comparison("leader.roas"),
            col(campaign_col),
        ).otherwise(col(leader_col))

    roas_gap = F.abs(col("campaign.roas") - col("leader.roas"))
    return paired_metrics.select(
        "campaign_name",
        "leader_name",
        *alias_columns(
            campaign_wins=get_winning_metrics("campaign", "leader"),
            leader_wins=get_winning_metrics("leader", "campaign"),
            move_from=pick_by_lower_roas("campaign_name", "leader_name"),
            projected_gain=pick_by_lower_roas("campaign.cost_krw", "leader.cost_krw")
            * reallocation_share
            * roas_gap,
        ),
    )


def campaign_type_scorecard(
    stats: DataFrame, run_date: date, lookback_days: int = CAMPAIGN_DAYS, top_n: int = 5
) -> DataFrame:
    """Aggregate totals per campaign type, with the names of its top campaigns by revenue."""
    recent_stats = filter_recent_stats(stats, run_date, lookback_days)
    campaigns = materialize(
        recent_stats.groupBy("campaign_type", "campaign_name").agg(
            *search_sum_aggregates()
        )
    )
    named_campaigns = campaigns.filter(col("campaign_name") != "")
    top_campaigns = get_top_n(
        named_campaigns,
        [desc_rounded("revenue"), "campaign_name"],
        top_n,
        within=["campaign_type"],
    )
    ranked_names = sort_array(collect_list(struct("place", "campaign_name")))[
        "campaign_name"
    ]
    return (
        campaigns.groupBy("campaign_type")
        .agg(count("*").alias("campaigns"), *sum_columns(*MEASURES))
        .withColumns(SEARCH_EFFICIENCY.or_zero("ctr_pct", "cpc_krw", "roas"))
        .join(
            top_campaigns.groupBy("campaign_type").agg(
                ranked_names.alias("top_campaigns")
            ),
            "campaign_type",
            "left",
        )
        .withColumn("top_campaigns", coalesce("top_campaigns", array()))
    )


def weekday_roas(stats: DataFrame) -> DataFrame:
    """Rank the days of the week (1 is Sunday) by ROAS."""
    return (
        stats.filter(is_blank("device"))
        .groupBy(dayofweek("event_date").alias("day_of_week_num"))
        .agg(
            count_distinct("event_date").alias("days"),
            *sum_columns("cost_krw", revenue="conversion_value"),
        )
        .withColumns(SEARCH_EFFICIENCY.or_zero("roas"))
        .withColumn(
            "roas_rank",
            row_number().over(Window.orderBy(desc_rounded("roas"), "day_of_week_num")),
        )
    )
