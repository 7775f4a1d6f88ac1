"""Reconciliation of ad spend across the platform's reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from martloom.functions.columns import alias_columns, sum_if
from martloom.functions.ratios import round_for_comparison
from martloom.functions.rules import first_match, struct_if, explode_non_null
from martloom.operators.ingest.social_reports import PLATFORM
from martloom.operators.joins import as_scalar_subquery

BASE = "base"
VIEWS = ("demo", "placement", "region", "spend")
TOLERANCE_PCT = 1.0


def _date_bounds(breakdown: str) -> Column:
    event_date = when(col("breakdown") == breakdown, col("event_date"))
    return struct(*alias_columns(first=F.min(event_date), last=F.max(event_date)))


def _totals(breakdown: str) -> Column:
    in_breakdown = col("breakdown") == breakdown
    return struct(
        *alias_columns(
            {name: sum_if(in_breakdown, name) for name in ("spend_krw", "impressions")},
            rows=count_if(in_breakdown),
        )
    )


def _build_comparison_row(view: str) -> Column:
    """Build a struct comparing ``view`` with the base for one ad and date, or null if they are not comparable."""
    event_date = col("event_date")
    is_comparable = col(f"{BASE}.rows") + col(f"{view}.rows") > 0
    for breakdown in (BASE, view):
        is_comparable &= event_date.between(
            col(f"covered.{breakdown}.first"), col(f"covered.{breakdown}.last")
        )
    metrics = {
        f"{prefix}_{name}": col(f"{breakdown}.{name}")
        for name in ("rows", "spend_krw", "impressions")
        for prefix, breakdown in (("base", BASE), ("view", view))
    }
    return struct_if(
        is_comparable,
        view_name=view,
        event_date=event_date,
        ad_id=col("ad_id"),
        **metrics,
    )


def reconcile_ad_spend(
    insights: DataFrame, ad_spend: DataFrame, tolerance_pct: float = TOLERANCE_PCT
) -> DataFrame:
    """Reconcile each ad's daily base delivery against each breakdown and the spend table.

    Retention periods differ, so each view is compared only over the date range it shares with the base. Spend matches
    if it is within ``tolerance_pct`` of the base spend. All sources are aggregated together to avoid a join.
    """
    columns = "event_date", "ad_id", "impressions", col("spend_krw").cast("double")
    platform_spend = ad_spend.filter(col("platform") == PLATFORM).select(
        lit("spend").alias("breakdown"), *columns
    )
    combined = insights.select("breakdown", *columns).union(platform_spend)
    date_bounds = combined.agg(
        *(_date_bounds(breakdown).alias(breakdown) for breakdown in (BASE, *VIEWS))
    )
    daily_totals = combined.groupBy("event_date", "ad_id").agg(
        *(_totals(breakdown).alias(breakdown) for breakdown in (BASE, *VIEWS))
    )
    comparisons = daily_totals.withColumn(
        "covered", as_scalar_subquery(date_bounds)
    ).select(explode_non_null(*map(_build_comparison_row, VIEWS)))

    base_spend = col("base_spend_krw")
    view_spend = col("view_spend_krw")
    tolerance = F.abs(base_spend) * tolerance_pct / 100
    status_rules = [
        (col("base_rows") == 0, "MISSING_IN_BASE"),
        (col("view_rows") == 0, "MISSING_IN_VIEW"),
        (
            ~round_for_comparison(view_spend).between(
                round_for_comparison(base_spend - tolerance),
                round_for_comparison(base_spend + tolerance),
            ),
            "DIFFERENT",
        ),
    ]
    return comparisons.withColumn("status", first_match(status_rules, "MATCH"))
