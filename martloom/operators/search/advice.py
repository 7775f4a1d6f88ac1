"""Account-level search ad reports: summary, risks, causes of revenue decline and recommended actions.

Each mart is first aggregated to a single row. These are combined via scalar subqueries, and the rules are evaluated
on the resulting row. Inputs come from ``search_daily_comparison`` (daily), ``keyword_grades`` (keywords),
``search_weekly_insights`` (weekly) and ``search_campaign_type`` (campaign_types).
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    when,
)

from martloom.functions.columns import (
    alias_columns,
    or_zero,
    sum_columns,
    sum_if_or_zero,
)
from martloom.functions.ratios import change_pct, percent, ratio, round_for_comparison
from martloom.functions.rules import (
    bucketize,
    first_match,
    make_struct,
    struct_if,
    explode_non_null,
)
from martloom.operators.joins import as_scalar_subquery
from martloom.operators.ranking import desc_rounded, get_top_n
from martloom.operators.search.keywords import KeywordRules
from martloom.operators.search.trends import daily_changes


@dataclass(frozen=True)
class AdviceRules:
    """Report thresholds. ``risk_`` thresholds trigger alerts; the milder ``cause_`` thresholds diagnose a decline."""

    keywords: KeywordRules = KeywordRules()
    strong_roas: float = 3
    fair_roas: float = 2
    weekly_revenue_pct: float = 10
    risk_daily_drop_pct: float = 20
    risk_cost_rise_pct: float = 30
    risk_wasted_pct: float = 15
    risk_concentration_pct: float = 50
    risk_cpc: float = 5000
    cause_cost_move_pct: float = 10
    cause_wasted_cost: float = 5000
    cause_campaign_drop_pct: float = 20
    cause_campaign_revenue: float = 50_000
    type_lead_factor: float = 1.3


def _latest_day_metrics(daily: DataFrame) -> Column:
    """Return the latest day's unrounded ROAS and percent changes as a struct, with nulls replaced by 0."""
    changes = daily_changes()
    metrics = {
        name: changes[name] for name in ("rev_dod_pct", "rev_wow_pct", "cost_dod_pct")
    }
    metrics["roas"] = ratio("revenue", "cost_krw")
    latest = {name: or_zero(max_by(name, "event_date")) for name in metrics}
    return as_scalar_subquery(daily.withColumns(metrics).agg(*alias_columns(latest)))


def _has_weak_roas(rules: AdviceRules) -> Column:
    return (col("day.roas") > 0) & (round_for_comparison("day.roas") < rules.fair_roas)


def _cost_growth_exceeds_revenue_growth(min_growth_pct: float) -> Column:
    return round_for_comparison("day.cost_dod_pct") > greatest(
        round_for_comparison("day.rev_dod_pct"), lit(min_growth_pct)
    )


def search_summary(
    daily: DataFrame,
    keywords: DataFrame,
    weekly: DataFrame,
    rules: AdviceRules = AdviceRules(),
) -> DataFrame:
    """Summarize the latest day, the last seven reported days vs. the prior seven, keywords and campaigns in one row."""
    is_current_week = col("place") <= 7
    cost = sum_if_or_zero(is_current_week, "cost_krw")
    revenue = sum_if_or_zero(is_current_week, "revenue")
    previous_cost = sum_if_or_zero(~is_current_week, "cost_krw")
    previous_revenue = sum_if_or_zero(~is_current_week, "revenue")
    metrics = alias_columns(
        latest_date=F.max("event_date"),
        latest_cost=max_by("cost_krw", "event_date"),
        latest_revenue=max_by("revenue", "event_date"),
        alert_status=max_by("alert_status", "event_date"),
        week_cost=cost,
        week_revenue=revenue,
        week_purchases=sum_if_or_zero(is_current_week, "purchases"),
        week_roas=or_zero(ratio(revenue, cost)),
        previous_roas=or_zero(ratio(previous_revenue, previous_cost)),
        revenue_change_pct=or_zero(change_pct(revenue, previous_revenue)),
        cost_change_pct=or_zero(change_pct(cost, previous_cost)),
    )
    keyword_counts = alias_columns(
        dead_keywords=count_if(rules.keywords.is_dead()),
        star_keywords=count_if(rules.keywords.returns_like_a_star()),
    )
    change = round_for_comparison("revenue_change_pct")
    threshold = rules.weekly_revenue_pct
    summary_columns = {
        "revenue_status": first_match(
            [(change > threshold, "GROWTH"), (change < -threshold, "WARNING")], "STABLE"
        ),
        "roas_band": bucketize(
            "week_roas", {"STRONG": rules.strong_roas, "FAIR": rules.fair_roas}, "WEAK"
        ),
        "keywords": as_scalar_subquery(keywords.agg(*keyword_counts)),
        "campaigns": as_scalar_subquery(
            weekly.select("top_revenue_campaign", "best_roas_campaign")
        ),
    }
    summary = get_top_n(daily, [desc("event_date")], 14).agg(*metrics)
    return (
        summary.withColumns(summary_columns)
        .select("*", "keywords.*", "campaigns.*")
        .drop("keywords", "campaigns")
    )


def search_risks(
    daily: DataFrame,
    keywords: DataFrame,
    rollup: DataFrame,
    rules: AdviceRules = AdviceRules(),
) -> DataFrame:
    """Evaluate six account-level risk checks, returning the severity level, measure and ``fired`` flag of each."""
    is_campaign = col("level") == "campaign"
    is_expensive = (
        is_campaign
        & (round_for_comparison("cpc_krw") > rules.risk_cpc)
        & (round_for_comparison("roas") < rules.fair_roas)
    )
    top_share = or_zero(
        percent(
            F.max(when(is_campaign, col("revenue"))),
            sum_if_or_zero(~is_campaign, "revenue"),
        )
    )
    campaigns = rollup.agg(
        *alias_columns(top_share=top_share, expensive=count_if(is_expensive))
    )
    wasted_share = or_zero(
        percent(sum_if_or_zero(rules.keywords.is_dead(), "cost_30d"), F.sum("cost_30d"))
    )
    account = keywords.agg(wasted_share.alias("wasted_share")).withColumns(
        {"day": _latest_day_metrics(daily), "campaigns": as_scalar_subquery(campaigns)}
    )

    def build_risk(name: str, level: str, measure: str, condition: Column) -> Column:
        return make_struct(
            risk=name, level=level, measure=col(measure).cast("double"), fired=condition
        )

    is_concentrated = (
        round_for_comparison("campaigns.top_share") > rules.risk_concentration_pct
    )
    risks = array(
        build_risk(
            "REVENUE_DROP",
            "CRITICAL",
            "day.rev_dod_pct",
            round_for_comparison("day.rev_dod_pct") < -rules.risk_daily_drop_pct,
        ),
        build_risk(
            "WASTED_SPEND",
            "HIGH",
            "wasted_share",
            round_for_comparison("wasted_share") > rules.risk_wasted_pct,
        ),
        build_risk("CONCENTRATION", "HIGH", "campaigns.top_share", is_concentrated),
        build_risk("LOW_ROAS", "HIGH", "day.roas", _has_weak_roas(rules)),
        build_risk(
            "COST_OUTRUNS_REVENUE",
            "MEDIUM",
            "day.cost_dod_pct",
            _cost_growth_exceeds_revenue_growth(rules.risk_cost_rise_pct),
        ),
        build_risk(
            "EXPENSIVE_CLICKS",
            "MEDIUM",
            "campaigns.expensive",
            col("campaigns.expensive") > 0,
        ),
    )
    return account.select(inline(risks))


def revenue_decline_causes(
    daily: DataFrame,
    keywords: DataFrame,
    weekly: DataFrame,
    changes: DataFrame,
    rules: AdviceRules = AdviceRules(),
) -> DataFrame:
    """List likely causes of a revenue decline, including every established campaign whose revenue is falling.

    ``changes`` is the output of ``compute_campaign_changes``.
    """
    is_wasted_spend = replace(
        rules.keywords, min_cost=rules.cause_wasted_cost
    ).is_dead()
    account = keywords.agg(
        *sum_columns(wasted_cost=when(is_wasted_spend, col("cost_30d")))
    ).withColumns(
        {
            "day": _latest_day_metrics(daily),
            "week": as_scalar_subquery(
                weekly.select("worst_revenue_campaign", "worst_revenue_delta")
            ),
        }
    )

    def build_cause(
        name: str, measure: str, condition: Column, subject: Column | None = None
    ) -> Column:
        return struct_if(
            condition,
            cause=name,
            subject=lit(subject).cast("string"),
            measure=col(measure),
        )

    worst_campaign = col("week.worst_revenue_campaign")
    account_causes = explode_non_null(
        build_cause(
            "DAILY_DROP", "day.rev_dod_pct", round_for_comparison("day.rev_dod_pct") < 0
        ),
        build_cause(
            "WEEKLY_DROP",
            "day.rev_wow_pct",
            round_for_comparison("day.rev_wow_pct") < -rules.weekly_revenue_pct,
        ),
        build_cause(
            "COST_CUT",
            "day.cost_dod_pct",
            round_for_comparison("day.cost_dod_pct") < -rules.cause_cost_move_pct,
        ),
        build_cause(
            "COST_OUTRUNS_REVENUE",
            "day.cost_dod_pct",
            _cost_growth_exceeds_revenue_growth(rules.cause_cost_move_pct),
        ),
        build_cause("WASTED_SPEND", "wasted_cost", col("wasted_cost").isNotNull()),
        build_cause(
            "WORST_CAMPAIGN",
            "week.worst_revenue_delta",
            worst_campaign != "",
            worst_campaign,
        ),
    )
    is_established = (col("days") >= 14) & (
        round_for_comparison("previous_revenue") > rules.cause_campaign_revenue
    )
    declining_campaigns = changes.filter(
        is_established
        & (round_for_comparison("revenue_change_pct") < -rules.cause_campaign_drop_pct)
    ).select(
        *alias_columns(
            cause=lit("DECLINING_CAMPAIGN"),
            subject="campaign_name",
            measure="revenue_change_pct",
        )
    )
    return account.select(account_causes).unionByName(declining_campaigns)


def search_action_plan(
    daily: DataFrame,
    keywords: DataFrame,
    weekly: DataFrame,
    campaign_types: DataFrame,
    rules: AdviceRules = AdviceRules(),
) -> DataFrame:
    """Return next week's recommended actions, one row per triggered rule."""
    roas_by_type = (
        campaign_types.filter(col("campaign_type") != "")
        .groupBy("campaign_type")
        .agg(or_zero(ratio(F.sum("revenue"), F.sum("cost_krw"))).alias("roas"))
    )
    top_two_types = get_top_n(
        roas_by_type, [desc_rounded("roas"), "campaign_type"], 2
    ).agg(
        *alias_columns(
            best=min_by("campaign_type", "place"), best_roas=min_by("roas", "place")
        ),
        F.max(when(col("place") == 2, col("roas"))).alias("second_roas"),
    )

    def summarize_keywords(condition: Column, measure: str) -> Column:
        return make_struct(
            size=count_if(condition), total=sum_if_or_zero(condition, measure)
        )

    keyword_groups = alias_columns(
        dead=summarize_keywords(rules.keywords.is_dead(), "cost_30d"),
        stars=summarize_keywords(rules.keywords.is_star(), "revenue_30d"),
        losing=summarize_keywords(rules.keywords.is_losing(), "cost_30d"),
    )
    cost_spike = weekly.select(
        *alias_columns(
            campaign="top_cost_increase_campaign", pct="top_cost_increase_pct"
        )
    )
    account = keywords.agg(*keyword_groups).withColumns(
        {
            "day": _latest_day_metrics(daily),
            "spike": as_scalar_subquery(cost_spike),
            "types": as_scalar_subquery(top_two_types),
        }
    )

    def build_action(
        name: str, priority: str, condition: Column, measure: str, **details: Column
    ) -> Column:
        defaults = {
            "subject": lit(None).cast("string"),
            "keywords": lit(None).cast("long"),
        }
        return struct_if(
            condition,
            action=name,
            priority=priority,
            **(defaults | details),
            measure=col(measure),
        )

    def build_keyword_action(name: str, priority: str, group: str) -> Column:
        return build_action(
            name,
            priority,
            col(f"{group}.size") > 0,
            f"{group}.total",
            keywords=col(f"{group}.size"),
        )

    has_clear_leader = round_for_comparison("types.best_roas") > round_for_comparison(
        col("types.second_roas") * rules.type_lead_factor
    )
    has_cost_spike = col("spike.pct") > rules.risk_cost_rise_pct
    actions = explode_non_null(
        build_keyword_action("DROP_DEAD", "HIGH", "dead"),
        build_keyword_action("SCALE_STARS", "HIGH", "stars"),
        build_action("DEFEND_ROAS", "HIGH", _has_weak_roas(rules), "day.roas"),
        build_keyword_action("LOWER_LOSING", "MEDIUM", "losing"),
        build_action(
            "CHECK_COST_SPIKE",
            "MEDIUM",
            has_cost_spike,
            "spike.pct",
            subject=col("spike.campaign"),
        ),
        build_action(
            "SHIFT_TYPE_BUDGET",
            "MEDIUM",
            has_clear_leader,
            "types.best_roas",
            subject=col("types.best"),
        ),
    )
    return account.select(actions)
