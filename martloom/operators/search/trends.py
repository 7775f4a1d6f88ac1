"""Day-over-day and week-over-week trends in search ad performance.

Comparisons use a *row* offset by default, so a missing date shifts them. Pass ``by_calendar`` to use a calendar-day
offset instead, which returns null when the comparison date is missing.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, lag, lit, unix_date, when

from martloom.functions.columns import (
    ColumnOrName,
    alias_columns,
    or_zero,
    sum_if,
    sum_columns,
)
from martloom.functions.dates import DateRange
from martloom.functions.efficiency import EfficiencyMetrics
from martloom.functions.ratios import change_pct, ratio, rounded, round_for_comparison
from martloom.functions.rules import bucketize, first_match
from martloom.functions.text import is_blank
from martloom.operators.grouping import repartition_by_keys
from martloom.operators.periods import Period, get_latest_dates
from martloom.operators.ranking import top_entry
from martloom.operators.search.performance import RoasBands

DAILY_EFFICIENCY = EfficiencyMetrics(cost="cost_krw")
SERIES_KEY = ("keyword", "campaign_name")
# Daily sum columns, keyed by the prefix of their derived columns.
SUM_COLUMNS = {
    "imp": "impressions",
    "clk": "clicks",
    "cost": "cost_krw",
    "pur": "purchases",
    "rev": "revenue",
}
LOOKBACKS = {"dod": 1, "wow": 7, "mom": 30}


@dataclass(frozen=True)
class AlertThresholds:
    """Minimum week-over-week changes, in percent, that trigger a daily alert."""

    revenue: float = 20
    cost: float = 30
    roas: float = 15


def _aggregate_all_device_totals(
    stats: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    metrics = sum_columns(
        "impressions",
        "clicks",
        "cost_krw",
        purchases="conversions",
        revenue="conversion_value",
    )
    return (
        stats.filter(is_blank("device"))
        .groupBy("event_date", *keys)
        .agg(*metrics, *extra_aggs)
    )


def aggregate_to_campaign_level(stats: DataFrame) -> DataFrame:
    """Sum the stats by campaign, day and device. All account and campaign metrics can be derived from these rows."""
    keys = "event_date", "campaign_id", "campaign_name", "campaign_type", "device"
    return stats.groupBy(*keys).agg(
        *sum_columns(
            "impressions", "clicks", "cost_krw", "conversions", "conversion_value"
        )
    )


def _lag_value(
    value: ColumnOrName, offset: int, partition_keys: Sequence[str], by_calendar: bool
) -> Column:
    """Lag a value by ``offset`` rows or days. Each series has one row per day, which bounds the partition size."""
    window = Window.partitionBy(*partition_keys).orderBy(unix_date("event_date"))
    return (
        F.max(value).over(window.rangeBetween(-offset, -offset))
        if by_calendar
        else lag(value, offset).over(window)
    )


def daily_changes(by_calendar: bool = False) -> dict[str, Column]:
    """Return unrounded DoD, WoW and MoM change expressions for the sums and ROAS. Expects one row per day."""
    metrics = SUM_COLUMNS | {"roas": ratio("revenue", "cost_krw")}
    return {
        f"{prefix}_{lookback}_pct": change_pct(
            value, _lag_value(value, offset, (), by_calendar)
        )
        for lookback, offset in LOOKBACKS.items()
        for prefix, value in metrics.items()
    }


def search_daily_comparison(
    stats: DataFrame,
    by_calendar: bool = False,
    limits: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Build daily account totals and percent changes, with an alert and action based on the week-over-week changes."""
    revenue_change, cost_change, roas_change = (
        round_for_comparison(f"{prefix}_wow_pct") for prefix in ("rev", "cost", "roas")
    )
    revenue_down = revenue_change <= -limits.revenue
    cost_up = cost_change >= limits.cost
    roas_down = roas_change <= -limits.roas
    alerts = [
        (revenue_down, "REVENUE_DOWN"),
        (revenue_change >= limits.revenue, "REVENUE_UP"),
        (cost_up, "COST_UP"),
        (cost_change <= -limits.cost, "COST_DOWN"),
        (roas_down, "ROAS_DOWN"),
    ]
    actions = [
        (revenue_down & (cost_change >= 0), "CHECK_KEYWORDS"),
        (revenue_down & (cost_change < 0), "RESTORE_BUDGET"),
        (roas_down, "LOWER_BIDS"),
        (cost_up & (revenue_change >= 0), "KEEP_BUDGET"),
    ]
    changes = daily_changes(by_calendar)
    return (
        _aggregate_all_device_totals(
            stats, (), count_distinct("campaign_id").alias("active_campaigns")
        )
        .withColumns(
            DAILY_EFFICIENCY.rounded(
                "ctr_pct", "cpc_krw", "cpa_krw", "roas", "click_cvr_pct"
            )
            | changes
        )
        .withColumn("alert_status", first_match(alerts, "NORMAL"))
        .withColumn("recommended_action", first_match(actions, "MONITOR"))
        .withColumns({name: rounded(name, 1) for name in changes})
    )


def _weekly_changes(lag_one_week: Callable[[str], Column]) -> dict[str, Column]:
    metrics = {
        prefix: name for prefix, name in SUM_COLUMNS.items() if name != "purchases"
    }
    return {
        f"{prefix}_wow_pct": change_pct(name, lag_one_week(name))
        for prefix, name in metrics.items()
    }


def search_campaign_type(
    stats: DataFrame, bands: RoasBands = RoasBands(), by_calendar: bool = False
) -> DataFrame:
    """Build daily efficiency metrics, week-over-week changes and a ROAS grade for each campaign type."""
    changes = _weekly_changes(
        lambda name: _lag_value(name, 7, ["campaign_type"], by_calendar)
    )
    grade = bucketize(
        ratio("revenue", "cost_krw"),
        bands.floors("HIGH_ROAS", "STABLE", "BREAKEVEN"),
        "LOSS",
    )
    return _aggregate_all_device_totals(
        stats, ["campaign_type"], count_distinct("campaign_id").alias("campaigns")
    ).select(
        *("event_date", "campaign_type", "campaigns", *SUM_COLUMNS.values()),
        *alias_columns(
            DAILY_EFFICIENCY.rounded(
                "ctr_pct", "cpc_krw", "cpm_krw", "cpa_krw", "roas", "click_cvr_pct"
            )
        ),
        *alias_columns(
            {name: rounded(change, 1) for name, change in changes.items()},
            efficiency_grade=grade,
        ),
    )


def build_keyword_series(
    stats: DataFrame, run_date: date, days: int = 30, by_calendar: bool = False
) -> DataFrame:
    """Build recent daily totals per keyword and campaign, with unrounded seven-row moving averages and changes.

    Windows are computed over the full history before filtering to recent days. Each window partition has one row per
    day and campaign type.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy("event_date", "campaign_type")
    moving_averages = {
        f"{prefix}_7d_avg": avg(name).over(window.rowsBetween(-6, 0))
        for prefix, name in SUM_COLUMNS.items()
    }
    keys = [*SERIES_KEY, "campaign_type"]

    def lag_one_week(name: str) -> Column:
        return (
            _lag_value(name, 7, keys, by_calendar)
            if by_calendar
            else lag(name, 7).over(window)
        )

    history = stats.filter((col("keyword") != "") & DateRange(last=run_date).holds())
    return (
        _aggregate_all_device_totals(
            repartition_by_keys(history, ["event_date", *keys]), keys
        )
        .withColumns(moving_averages | _weekly_changes(lag_one_week))
        .withColumn(
            "average_change_pct", change_pct("rev_7d_avg", lag_one_week("rev_7d_avg"))
        )
        .filter(DateRange.since(run_date, days).holds())
    )


def keyword_trend(series: DataFrame, trend_pct: float = 15) -> DataFrame:
    """Round ``build_keyword_series`` output for display and label the week-over-week trend in average revenue."""
    decimal_places = {
        f"{prefix}_7d_avg": 1 if prefix in ("clk", "pur") else 0
        for prefix in SUM_COLUMNS
    }
    decimal_places |= {name: 1 for name in series.columns if name.endswith("_wow_pct")}
    revenue_change = round_for_comparison("average_change_pct")
    direction = first_match(
        [
            (revenue_change >= trend_pct, "RISING"),
            (revenue_change <= -trend_pct, "FALLING"),
        ],
        "FLAT",
    )
    return series.select(
        *("event_date", *SERIES_KEY, "campaign_type", *SUM_COLUMNS.values()),
        *alias_columns(
            DAILY_EFFICIENCY.rounded("ctr_pct", "cpc_krw", "roas", "click_cvr_pct")
        ),
        *alias_columns(
            {name: rounded(name, places) for name, places in decimal_places.items()}
        ),
        direction.alias("trend_direction"),
    )


def search_weekly_insights(
    stats: DataFrame, status_pct: float = 15, likely: DateRange = DateRange()
) -> DataFrame:
    """Compare the latest seven days with the prior seven in one row, including the campaigns that changed most.

    The period ends on the latest date in the data. The ``likely`` date range is scanned first to find that date.
    """
    source_columns = {
        "cost": "cost_krw",
        "revenue": "conversion_value",
        "purchases": "conversions",
        "impressions": "impressions",
        "clicks": "clicks",
    }
    week_flags = {"recent": "is_current", "prev": "is_previous"}
    weekly_sums = {
        f"{week}_7d_{metric}": sum_if(col(flag), source)
        for metric, source in source_columns.items()
        for week, flag in week_flags.items()
    }
    report_date = max(get_latest_dates(stats, 1, likely), default=None)
    two_week_stats = Period(end=report_date).mark(stats).filter(is_blank("device"))
    campaign_totals = two_week_stats.groupBy("campaign_name", "campaign_type").agg(
        *alias_columns(weekly_sums)
    )

    cost = or_zero("recent_7d_cost")
    previous_cost = or_zero("prev_7d_cost")
    revenue_delta = or_zero("recent_7d_revenue") - or_zero("prev_7d_revenue")
    cost_change = rounded(change_pct(cost, previous_cost), 1)
    ranking_specs = {
        "top_revenue": ("delta", revenue_delta, False),
        "worst_revenue": ("delta", revenue_delta, True),
        "top_cost_increase": ("pct", cost_change, False),
        "top_cost_decrease": ("pct", cost_change, True),
        "best_roas": ("value", ratio("recent_7d_revenue", cost), False),
    }
    top_campaign_aggs = {}
    for prefix, (suffix, value, ascending) in ranking_specs.items():
        top_campaign = top_entry(
            "campaign_name", when((cost > 0) | (previous_cost > 0), value), ascending
        )
        top_campaign_aggs |= {
            f"{prefix}_campaign": top_campaign["name"],
            f"{prefix}_{suffix}": top_campaign["value"],
        }

    weekly_roas = {
        f"{week}_7d_roas": ratio(f"{week}_7d_revenue", f"{week}_7d_cost")
        for week in week_flags
    }
    changes = {
        name: change_pct(f"recent_7d_{name}", f"prev_7d_{name}")
        for name in ("revenue", "cost", "roas")
    }
    is_at_risk = round_for_comparison(changes["revenue"]) <= -status_pct
    is_growing = round_for_comparison(changes["revenue"]) >= status_pct
    actions = [
        (is_at_risk & (round_for_comparison(changes["cost"]) >= 0), "PRUNE_KEYWORDS"),
        (is_at_risk & (round_for_comparison(changes["cost"]) < 0), "RESTORE_BUDGET"),
        (is_growing, "KEEP_STRATEGY"),
    ]
    account_totals = campaign_totals.agg(
        *sum_columns(*weekly_sums), *alias_columns(top_campaign_aggs)
    ).withColumns(weekly_roas)
    return account_totals.select(
        lit(report_date).cast("date").alias("report_date"),
        *weekly_sums,
        *weekly_roas,
        *alias_columns(
            {
                f"{name}_change_pct": rounded(change, 1)
                for name, change in changes.items()
            }
        ),
        *top_campaign_aggs,
        first_match([(is_at_risk, "AT_RISK"), (is_growing, "GROWING")], "STABLE").alias(
            "overall_status"
        ),
        first_match(actions, "MONITOR").alias("action_recommendation"),
    )
