"""Metric definitions with their aggregation logic, and helpers that use them to roll up any mart."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, grouping_id, lit, when

from martloom.functions.columns import alias_columns, or_zero, sum_if_or_zero
from martloom.functions.ratios import ratio
from martloom.functions.rules import first_match


@dataclass(frozen=True, kw_only=True)
class Metric:
    """An aggregate over mart rows. Changes are reported in percentage points for rates, and in percent otherwise."""

    is_rate: bool = False
    lower_is_better: bool = False

    def over(self, condition: Column) -> Column:
        """Return the aggregate expression over the rows of a group that satisfy ``condition``."""
        raise NotImplementedError


@dataclass(frozen=True)
class Sum(Metric):
    column: str

    def over(self, condition: Column) -> Column:
        return sum_if_or_zero(condition, self.column)


@dataclass(frozen=True)
class Mean(Metric):
    """An unweighted mean, for rates whose numerator and denominator are not stored in the mart."""

    column: str

    def over(self, condition: Column) -> Column:
        return or_zero(avg(when(condition, col(self.column))))


@dataclass(frozen=True)
class Ratio(Metric):
    """A ratio of sums, ``(numerator - less) * scale / denominator``, or 0 if the denominator is not positive."""

    numerator: str
    denominator: str
    scale: int = 1
    less: str | None = None

    def over(self, condition: Column) -> Column:
        numerator = sum_if_or_zero(condition, self.numerator)
        denominator = sum_if_or_zero(condition, self.denominator)
        if self.less:
            numerator -= sum_if_or_zero(condition, self.less)
        return when(
            denominator > 0, ratio(numerator, denominator, self.scale)
        ).otherwise(0.0)


def get_standard_metrics(*names: str, revenue: str = "revenue") -> dict[str, Metric]:
    """Look up standard marketing ratios by name. Any other name defaults to the sum of that column.

    ``revenue`` is the name of the mart's site revenue column.
    """
    ratios = {
        "cpc": Ratio("spend_krw", "clicks", lower_is_better=True),
        "cpm": Ratio("spend_krw", "impressions", 1000, lower_is_better=True),
        "cac_krw": Ratio("spend_krw", "users", lower_is_better=True),
        "cpa_krw": Ratio("spend_krw", "purchases", lower_is_better=True),
        "ctr_pct": Ratio("clicks", "impressions", 100, is_rate=True),
        "click_to_purchase_pct": Ratio("purchases", "clicks", 100, is_rate=True),
        "session_cvr_pct": Ratio("purchases", "sessions", 100, is_rate=True),
        "cvr_user_pct": Ratio("purchases", "users", 100, is_rate=True),
        "atc_rate_pct": Ratio("add_to_carts", "sessions", 100, is_rate=True),
        "cart_abandonment_pct": Ratio(
            "add_to_carts",
            "add_to_carts",
            100,
            less="purchases",
            is_rate=True,
            lower_is_better=True,
        ),
        "roas": Ratio(revenue, "spend_krw"),
        "platform_roas": Ratio("platform_revenue", "spend_krw"),
        "aov": Ratio(revenue, "purchases"),
        "revenue_per_user": Ratio(revenue, "users"),
        "ltv_estimate_krw": Ratio(revenue, "users"),
        "ltv_cac_ratio": Ratio(revenue, "spend_krw"),
    }
    return {name: ratios.get(name) or Sum(name) for name in names}


def aggregate_levels(
    df: DataFrame,
    levels: Mapping[str, Sequence[str]],
    aggregates: Sequence[Column],
    level_column: str = "level",
) -> DataFrame:
    """Aggregate over several named grouping sets in one pass. Keys outside a row's grouping set are null."""
    keys = list(dict.fromkeys(key for grouping in levels.values() for key in grouping))

    def compute_grouping_id(grouping: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grouping
        )

    level = first_match(
        (grouping_id() == compute_grouping_id(grouping), name)
        for name, grouping in levels.items()
    )
    grouped = df.groupingSets([list(grouping) for grouping in levels.values()], *keys)
    result = grouped.agg(level.alias(level_column), *aggregates)
    return result.select(
        level_column, *(name for name in result.columns if name != level_column)
    )


def roll_up_metrics(
    mart: DataFrame,
    levels: Mapping[str, Sequence[str]],
    metrics: Mapping[str, Metric],
    level_column: str = "level",
) -> DataFrame:
    """Roll up a mart to coarser grains. Ratios are recomputed from summed components, never from the mart's ratios."""
    aggregates = alias_columns(
        {name: metric.over(lit(True)) for name, metric in metrics.items()}
    )
    return aggregate_levels(mart, levels, aggregates, level_column)
