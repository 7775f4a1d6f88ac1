"""Evaluate ads against the other ads in their ad set and against their own previous week.

The data can be skewed, with one ad set containing a large share of all ads. Ad set metrics are therefore aggregated
and joined back to the ads, because a window partitioned by ad set would process them all in one task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping,
    lead,
    lit,
    when,
)

from martloom.functions.columns import (
    alias_columns,
    fill_null,
    or_zero,
    sum_if,
    sum_columns_or_zero,
)
from martloom.functions.ratios import change_pct, percent, ratio, round_for_comparison
from martloom.functions.rules import (
    first_match,
    matching_labels,
    struct_if,
    explode_non_null,
)
from martloom.operators.joins import with_group_aggregates
from martloom.operators.metrics import aggregate_levels
from martloom.operators.periods import Period
from martloom.operators.ranking import top_entry

LEVELS = {
    "ad": ["period", "adset_id", "ad_id"],
    "adset": ["period", "adset_id"],
    "account": ["period"],
}


@dataclass(frozen=True)
class AdRules:
    """Thresholds for evaluating an ad on its spend in KRW and site-measured ROAS over a period."""

    judged_spend: float = 10_000
    swing_spend: float = 20_000
    warning_spend: float = 30_000
    losing_spend: float = 50_000
    winning_roas: float = 0.5
    weak_roas: float = 0.3
    losing_roas: float = 0.2
    high_ctr_pct: float = 3
    high_frequency: float = 3
    fair_share_pct: float = 40
    ad_swing_pct: float = 30
    set_swing_pct: float = 15

    def is_losing(self) -> Column:
        return (round_for_comparison("spend_krw") > self.losing_spend) & (
            round_for_comparison("ga_roas") < self.losing_roas
        )


def _previous_period_value(column: str) -> Column:
    """Return the previous-period value of ``column`` on each entity's current-period row."""
    return lead(column).over(Window.partitionBy("level", "entity_id").orderBy("period"))


def _is_current() -> Column:
    return col("period") == "current"


def build_creative_rollup(
    performance: DataFrame, catalog: DataFrame, period: Period = Period()
) -> DataFrame:
    """Roll up ``creative_performance`` output by ad, ad set and account for the current and previous periods.

    Only ads in the catalog are included.
    """
    period_labels = matching_labels(
        {"current": col("is_current"), "previous": col("is_previous")}
    )
    catalog_performance = period.mark(performance).join(
        catalog.select("ad_id", "adset_id"), "ad_id"
    )
    metrics = [
        *sum_columns_or_zero(
            "impressions", "clicks", "spend_krw", "meta_purchase_value"
        ),
        *sum_columns_or_zero("ga_sessions", "ga_purchases", "ga_revenue"),
        when(grouping("ad_id") == 0, F.max("reach")).alias("reach"),
        or_zero(
            ratio(F.sum(col("frequency") * col("impressions")), F.sum("impressions"))
        ).alias("frequency"),
    ]
    rollup = aggregate_levels(
        catalog_performance.withColumn("period", explode(period_labels)),
        LEVELS,
        metrics,
    )
    entity_id = coalesce("ad_id", "adset_id", lit("all")).alias("entity_id")
    has_new_spend = (_previous_period_value("spend_krw") == 0) & (col("spend_krw") != 0)
    return rollup.select(
        "level", entity_id, *rollup.drop("level", "ad_id").columns
    ).withColumns(
        {
            "ctr_pct": or_zero(percent("clicks", "impressions")),
            "cpc": or_zero(ratio("spend_krw", "clicks")),
            "ga_roas": or_zero(ratio("ga_revenue", "spend_krw")),
            "meta_roas": or_zero(ratio("meta_purchase_value", "spend_krw")),
            "ga_cvr_pct": or_zero(percent("ga_purchases", "ga_sessions")),
            "ga_cac_krw": ratio("spend_krw", "ga_purchases"),
            "spend_change_pct": change_pct(
                "spend_krw", _previous_period_value("spend_krw")
            ),
            "spend_is_new": when(_is_current(), fill_null(has_new_spend, False)),
        }
    )


def build_creative_verdicts(rollup: DataFrame, rules: AdRules = AdRules()) -> DataFrame:
    """Assign a verdict to each current-period ad in ``build_creative_rollup`` output.

    The verdict is null if the ad spent less than ``judged_spend`` or is the only ad in its ad set. An ad is a period's
    winner if it has the highest ROAS in its ad set, including ties, and that ROAS is at least ``winning_roas``.
    """
    ads = rollup.filter(col("level") == "ad")
    spend = round_for_comparison("spend_krw")
    roas = round_for_comparison("ga_roas")
    is_eligible = (spend >= rules.judged_spend) & (col("peers") >= 2)
    is_winner = col("wins")
    was_winner = col("won")
    verdicts = [
        (is_winner & ~was_winner, "REBOUND"),
        (was_winner & (roas < rules.weak_roas), "DECLINING"),
        (is_winner, "WINNER"),
        (rules.is_losing(), "LOSER"),
    ]
    return (
        with_group_aggregates(
            ads,
            ["adset_id", "period"],
            alias_columns(peers=count("*"), best_roas=F.max(roas)),
        )
        .withColumn(
            "wins",
            is_eligible & (roas >= rules.winning_roas) & (roas == col("best_roas")),
        )
        .withColumns(
            {
                "won": _previous_period_value("wins"),
                "previous_ga_roas": _previous_period_value("ga_roas"),
            }
        )
        .filter(_is_current())
        .withColumn("verdict", when(is_eligible, first_match(verdicts, "MONITOR")))
        .select(
            *alias_columns(ad_id="entity_id"),
            "adset_id",
            "spend_krw",
            "ga_roas",
            "previous_ga_roas",
            "verdict",
        )
    )


def build_adset_findings(rollup: DataFrame, rules: AdRules = AdRules()) -> DataFrame:
    """Build findings for ad sets with at least two current ads: one row per finding and ad, with its metric value."""
    current_rollup = (
        rollup.withColumns(
            {
                "previous_roas": _previous_period_value("ga_roas"),
                "previous_spend": _previous_period_value("spend_krw"),
            }
        )
        .filter(_is_current() & (col("level") != "account"))
        .withColumn(
            "roas_change",
            when(col("previous_roas") > 0, change_pct("ga_roas", "previous_roas")),
        )
    )
    is_ad = col("level") == "ad"
    ad_roas = when(is_ad, col("ga_roas"))
    adset_metrics = alias_columns(
        ads=count_if(is_ad),
        best_ad=top_entry("entity_id", ad_roas)["name"],
        lowest_roas=F.min(ad_roas),
        set_spend=sum_if(is_ad, "spend_krw"),
    )

    def build_finding(name: str, condition: Column, measure: Column) -> Column:
        return struct_if(
            condition,
            finding=name,
            ad_id=when(is_ad, col("entity_id")),
            measure=measure,
        )

    roas = col("ga_roas")
    roas_change = col("roas_change")
    frequency = col("frequency")
    is_best = is_ad & (col("entity_id") == col("best_ad"))
    spend = round_for_comparison("spend_krw")
    spend_share = percent("spend_krw", "set_spend")
    is_high_spend = is_ad & (spend > rules.warning_spend)
    has_funnel_leak = (round_for_comparison("ctr_pct") > rules.high_ctr_pct) & (
        round_for_comparison(roas) < rules.weak_roas
    )
    is_underfunded = (round_for_comparison(roas) > rules.winning_roas) & (
        round_for_comparison(spend_share) < rules.fair_share_pct
    )
    roas_up = (round_for_comparison(roas_change) > rules.ad_swing_pct) & (
        spend > rules.swing_spend
    )
    roas_down = (
        (round_for_comparison(roas_change) < -rules.ad_swing_pct)
        & (roas > 0)
        & (round_for_comparison("previous_spend") > rules.swing_spend)
    )
    findings = explode_non_null(
        build_finding(
            "ROAS_GAP",
            is_best & (roas > 0),
            when(col("lowest_roas") > 0, ratio(roas, "lowest_roas")),
        ),
        build_finding("UNDERFUNDED", is_best & is_underfunded, spend_share),
        build_finding("STOP", is_ad & rules.is_losing(), roas),
        build_finding("FUNNEL_LEAK", is_high_spend & has_funnel_leak, roas),
        build_finding(
            "HIGH_FREQUENCY",
            is_high_spend & (round_for_comparison(frequency) > rules.high_frequency),
            frequency,
        ),
        build_finding("AD_UP", is_ad & roas_up, roas_change),
        build_finding("AD_DOWN", is_ad & roas_down, roas_change),
        build_finding(
            "SET_UP",
            ~is_ad & (round_for_comparison(roas_change) > rules.set_swing_pct),
            roas_change,
        ),
        build_finding(
            "SET_DOWN",
            ~is_ad & (round_for_comparison(roas_change) < -rules.set_swing_pct),
            roas_change,
        ),
    )
    return (
        with_group_aggregates(current_rollup, ["adset_id"], adset_metrics)
        .filter(col("ads") >= 2)
        .select("adset_id", findings)
    )
