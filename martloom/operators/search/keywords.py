"""Keyword recommendations (scale, keep, bid down or drop) and top revenue movers."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, desc, greatest, lit, when

from martloom.functions.columns import (
    alias_columns,
    or_zero,
    sum_columns,
    sum_if_or_zero,
)
from martloom.functions.dates import DateRange
from martloom.functions.ratios import change_pct, percent, round_for_comparison
from martloom.operators.joins import as_scalar_subquery
from martloom.operators.ranking import TopList, get_top_n, build_top_lists
from martloom.operators.search.performance import (
    KEYWORD_KEY,
    RoasBands,
    filter_recent_stats,
)
from martloom.operators.search.trends import SERIES_KEY, build_keyword_series
from martloom.sources.scratch import materialize


@dataclass(frozen=True)
class KeywordRules:
    """Rules that classify ``keyword_grades`` rows for recommendations.

    The cost threshold is much lower than the one used for the mart's own grades.
    """

    bands: RoasBands = RoasBands()
    min_cost: float = 3000
    star_conversions: int = 2
    high_cpc: float = 3000
    roas_worth_high_cpc: float = 3
    min_clicks: int = 50
    low_cvr_pct: float = 2

    def returns_like_a_star(self) -> Column:
        return round_for_comparison("roas") >= self.bands.star

    def is_star(self) -> Column:
        return self.returns_like_a_star() & (
            col("conversions_30d") >= self.star_conversions
        )

    def is_healthy(self) -> Column:
        return (
            round_for_comparison("roas") >= self.bands.healthy
        ) & ~self.returns_like_a_star()

    def is_losing(self) -> Column:
        roas = round_for_comparison("roas")
        return (
            (round_for_comparison("cost_30d") > self.min_cost)
            & (roas >= self.bands.breakeven)
            & (roas < self.bands.healthy)
        )

    def is_dead(self) -> Column:
        return (round_for_comparison("cost_30d") > self.min_cost) & (
            round_for_comparison("roas") < self.bands.breakeven
        )

    def is_pricey(self) -> Column:
        return (round_for_comparison("cpc_krw") > self.high_cpc) & (
            round_for_comparison("roas") < self.roas_worth_high_cpc
        )

    def seldom_converts(self) -> Column:
        return (col("clicks_30d") > self.min_clicks) & (
            percent("conversions_30d", "clicks_30d") < self.low_cvr_pct
        )


def keyword_action_lists(
    keywords: DataFrame, rules: KeywordRules = KeywordRules(), top_n: int = 15
) -> DataFrame:
    """Build top-N action lists from ``keyword_grades``, plus a list of all low-CVR keywords, with per-list totals."""
    keywords = keywords.fillna(0, ["roas", "cpc_krw"])
    list_specs = {
        "STAR": TopList("revenue_30d", top_n, rules.is_star()),
        "HEALTHY": TopList("revenue_30d", top_n, rules.is_healthy()),
        "DEAD": TopList("cost_30d", top_n, rules.is_dead()),
        "LOSING": TopList("cost_30d", top_n, rules.is_losing()),
        "HIGH_CPC": TopList("cpc_krw", 5, rules.is_pricey()),
    }
    list_totals = {"list_cost": "cost_30d", "list_revenue": "revenue_30d"}
    tiebreakers = ["keyword", "campaign_name", "adgroup_name", "brand", "campaign_type"]
    top_lists = build_top_lists(keywords, list_specs, tiebreakers).withColumns(
        {
            name: F.sum(value).over(Window.partitionBy("list_name"))
            for name, value in list_totals.items()
        }
    )
    # This list is unbounded, so compute its totals with an aggregate instead of a window.
    low_cvr_keywords = keywords.filter(rules.seldom_converts())
    low_cvr_list = (
        low_cvr_keywords.withColumn(
            "totals",
            as_scalar_subquery(low_cvr_keywords.agg(*sum_columns(**list_totals))),
        )
        .withColumns({"list_name": lit("LOW_CVR"), "place": lit(None).cast("int")})
        .select("*", "totals.*")
    )
    columns = (
        "list_name",
        "place",
        *KEYWORD_KEY,
        "cost_30d",
        "revenue_30d",
        "roas",
        *list_totals,
    )
    return top_lists.select(*columns).unionByName(low_cvr_list.select(*columns))


def keyword_budget_shift(
    keywords: DataFrame, rules: KeywordRules = KeywordRules()
) -> DataFrame:
    """Estimate the revenue from reallocating all DEAD keyword spend at the mean ROAS of the STAR keywords."""
    is_dead = rules.is_dead()
    is_star = rules.is_star()
    aggregates = alias_columns(
        dead_keywords=count_if(is_dead),
        star_keywords=count_if(is_star),
        wasted_cost=sum_if_or_zero(is_dead, "cost_30d"),
        star_revenue=sum_if_or_zero(is_star, "revenue_30d"),
        star_mean_roas=or_zero(avg(when(is_star, col("roas")))),
    )
    return (
        keywords.agg(*aggregates)
        .withColumn("projected_revenue", col("wasted_cost") * col("star_mean_roas"))
        .withColumn("uplift_pct", or_zero(percent("projected_revenue", "star_revenue")))
    )


def _compute_weekly_revenue_changes(
    stats: DataFrame, latest_dates: list[date], min_revenue: float
) -> DataFrame:
    """Compare each keyword's revenue on the latest seven dates with the previous seven. Growth from 0 is 100%."""
    is_current_week = col("event_date") >= latest_dates[6]
    revenue = col("revenue")
    previous_revenue = col("before")
    return (
        stats.filter(
            (col("keyword") != "")
            & DateRange(latest_dates[13], latest_dates[0]).holds()
        )
        .groupBy(*SERIES_KEY)
        .agg(
            *alias_columns(
                revenue=sum_if_or_zero(is_current_week, "conversion_value"),
                before=sum_if_or_zero(~is_current_week, "conversion_value"),
            )
        )
        .filter(
            round_for_comparison(greatest(revenue, previous_revenue)) >= min_revenue
        )
        .withColumn(
            "change_pct",
            when(previous_revenue == 0, 100.0).otherwise(
                change_pct(revenue, previous_revenue)
            ),
        )
    )


def find_keyword_movers(
    stats: DataFrame,
    run_date: date,
    top_n: int = 10,
    min_change_pct: float = 5,
    min_movers: int = 5,
    min_revenue: float = 1000,
) -> DataFrame:
    """Return the keywords with the largest percent increases and decreases in revenue.

    The default ``basis`` is the week-over-week change in each keyword's latest trend row. Keyword data is sparse, so
    if fewer than ``min_movers`` have a nonzero change, fall back to sums over the account's last 14 reported dates.
    """
    latest_rows = get_top_n(
        build_keyword_series(stats, run_date),
        [desc("event_date"), desc("campaign_type")],
        1,
        SERIES_KEY,
    )
    basis = "trend"
    changes = materialize(
        latest_rows.select(
            *SERIES_KEY, "revenue", col("rev_wow_pct").alias("change_pct")
        )
    )
    if changes.filter(round_for_comparison("change_pct") != 0).count() < min_movers:
        dates = filter_recent_stats(stats, run_date, 90).select("event_date").distinct()
        latest_dates = [day for (day,) in dates.orderBy(desc("event_date")).take(14)]
        if len(latest_dates) == 14:
            basis = "sums"
            changes = _compute_weekly_revenue_changes(stats, latest_dates, min_revenue)

    list_specs = {
        "RISING": TopList(
            "change_pct", top_n, round_for_comparison("change_pct") > min_change_pct
        ),
        "FALLING": TopList(
            "change_pct",
            top_n,
            round_for_comparison("change_pct") < -min_change_pct,
            lowest=True,
        ),
    }
    return build_top_lists(changes, list_specs, SERIES_KEY).select(
        col("list_name").alias("direction"),
        "place",
        *SERIES_KEY,
        lit(basis).alias("basis"),
        "revenue",
        "change_pct"
    )
