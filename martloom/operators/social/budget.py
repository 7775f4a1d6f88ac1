"""Budget allocation recommendations for next week's social ads."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from martloom.functions.columns import (
    alias_columns,
    or_zero,
    sum_columns,
    sum_columns_or_zero,
)
from martloom.functions.dates import DateRange
from martloom.functions.ratios import ratio, rounded, round_for_comparison
from martloom.functions.rules import bucketize, first_match
from martloom.functions.text import UNKNOWN
from martloom.operators.joins import as_scalar_subquery
from martloom.operators.ranking import desc_rounded, get_top_n
from martloom.operators.social.delivery import SOCIAL_EFFICIENCY, PerformanceCriteria
from martloom.sources.scratch import materialize


@dataclass(frozen=True)
class BudgetRules:
    """Criteria and budget multipliers for excluding, cutting or boosting a placement.

    Budget reallocated to a placement earns ``marginal_return`` times its ROAS, to model diminishing returns from the
    same audience.
    """

    exclude: PerformanceCriteria = PerformanceCriteria(
        5000, roas_below=0.1, max_purchases=0
    )
    cut: PerformanceCriteria = PerformanceCriteria(
        5000, roas_below=0.3, max_purchases=1
    )
    boost: PerformanceCriteria = PerformanceCriteria(
        100_000, min_roas=0.6, min_purchases=3
    )
    cut_factor: float = 0.5
    boost_factor: float = 1.2
    marginal_return: float = 0.9


def _aggregate_recent_roas(
    mart: DataFrame, keys: list[str], run_date: date, days: int
) -> DataFrame:
    recent = mart.filter(DateRange.through_yesterday(run_date, days).holds())
    return (
        recent.groupBy(*keys)
        .agg(*sum_columns("spend_krw", "purchases", "revenue"))
        .withColumns(SOCIAL_EFFICIENCY.or_zero("roas"))
    )


def build_placement_budget_plan(
    placements: DataFrame,
    run_date: date,
    days: int = 7,
    rules: BudgetRules = BudgetRules(),
) -> DataFrame:
    """Scale each known placement's budget by its performance and project spend and revenue.

    Expects ``creative_placement`` output. Net savings, which can be negative, are split evenly across the
    boosted placements.
    """
    has_platform_and_position = (col("publisher_platform") != "") & (
        col("platform_position") != ""
    )
    is_known = has_platform_and_position & ~col("placement").contains(UNKNOWN)
    actions = [
        (rules.exclude.met(), "EXCLUDE"),
        (rules.cut.met(), "CUT"),
        (rules.boost.met(), "BOOST"),
    ]
    factors = {
        "EXCLUDE": 0.0,
        "CUT": rules.cut_factor,
        "BOOST": rules.boost_factor,
        "HOLD": 1.0,
    }
    plan = materialize(
        _aggregate_recent_roas(
            placements.filter(is_known), ["placement"], run_date, days
        )
        .withColumn("action", first_match(actions, "HOLD"))
        .withColumn(
            "factor",
            first_match(
                (col("action") == name, factor) for name, factor in factors.items()
            ),
        )
    )
    is_boosted = col("action") == "BOOST"
    factor = col("factor")
    savings = plan.agg(
        ratio(F.sum(col("spend_krw") * (1 - factor)), count_if(is_boosted)).alias(
            "per_boost"
        )
    )
    reallocated_spend = when(
        is_boosted, as_scalar_subquery(savings)["per_boost"]
    ).otherwise(0.0)
    return plan.withColumns(
        {
            "new_spend": col("spend_krw") * factor + reallocated_spend,
            "new_revenue": col("revenue") * factor
            + reallocated_spend * col("roas") * rules.marginal_return,
        }
    )


def summarize_placement_budget(plan: DataFrame) -> DataFrame:
    """Summarize current and projected account totals from ``build_placement_budget_plan`` output.

    Purchases are assumed to scale with revenue.
    """
    projections = alias_columns(
        roas=or_zero(ratio("revenue", "spend_krw")),
        new_roas=or_zero(ratio("new_revenue", "new_spend")),
        new_purchases=rounded(
            or_zero(ratio("new_revenue", "revenue")) * col("purchases")
        ).cast("long"),
    )
    return plan.agg(
        *sum_columns_or_zero(
            "spend_krw", "new_spend", "revenue", "new_revenue", "purchases"
        )
    ).select("*", *projections)


def audience_expansion(
    demographics: DataFrame,
    run_date: date,
    days: int = 7,
    top_n: int = 10,
    min_spend: float = 5000,
    expand_roas: float = 1,
    test_roas: float = 0.8,
    keep_roas: float = 0.6,
) -> DataFrame:
    """Recommend an action for the top known age and gender segments by ROAS in ``creative_demographics`` output."""
    segment_keys = ["age_bracket", "gender"]
    is_known = ~col("age_bracket").isin("", UNKNOWN) & ~col("gender").isin("", UNKNOWN)
    segments = _aggregate_recent_roas(
        demographics.filter(is_known), segment_keys, run_date, days
    ).filter(round_for_comparison("spend_krw") >= min_spend)
    return get_top_n(segments, [desc_rounded("roas"), *segment_keys], top_n).select(
        *(*segment_keys, "place", "spend_krw", "purchases", "revenue", "roas"),
        bucketize("roas", {"EXPAND": expand_roas, "KEEP": keep_roas}, "ISOLATE").alias(
            "proposal"
        ),
        (round_for_comparison("roas") >= test_roas).alias("test_candidate"),
    )
