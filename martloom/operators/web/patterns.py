"""Visitor mix and peak traffic analysis on the visitor-type and weekday-by-hour marts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, dense_rank, inline, row_number, when

from martloom.functions.columns import or_zero, sum_if_or_zero
from martloom.functions.ratios import percent, ratio, round_for_comparison
from martloom.functions.rules import first_match, make_struct
from martloom.operators.periods import Period
from martloom.operators.ranking import desc_rounded
from martloom.operators.web.sessions import SHOPPING_STEPS

MIX_METRICS = ("users", "sessions", *SHOPPING_STEPS, "revenue")
HEATMAP_METRICS = ("users", "sessions", "add_to_carts", "purchases", "revenue")
WEEKDAY, HOUR = "day_of_week_num", "hour_of_day"


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return when(denominator > 0, ratio(numerator, denominator)).otherwise(0.0)


def visitor_mix(
    visitors: DataFrame,
    period: Period = Period(),
    min_lead_ratio: float = 2,
    balanced_range: tuple[float, float] = (20, 60),
) -> DataFrame:
    """Compare new and returning visitors on each metric from ``build_new_vs_returning``.

    Reports the leading visitor type and classifies the returning-user share as LOW, BALANCED or HIGH.
    """

    def sum_metric(metric: str, user_type: str) -> Column:
        return sum_if_or_zero(col("user_type") == user_type, metric).cast("double")

    metrics = [
        make_struct(
            metric=metric,
            new_value=sum_metric(metric, "new"),
            returning_value=sum_metric(metric, "returning"),
        )
        for metric in MIX_METRICS
    ]
    new = col("new_value")
    returning = col("returning_value")
    mix_ratio = round_for_comparison("ratio")
    share = round_for_comparison("returning_share_pct")
    leader_rules = [
        (mix_ratio >= min_lead_ratio, "NEW"),
        ((col("ratio") > 0) & (mix_ratio <= 1 / min_lead_ratio), "RETURNING"),
    ]
    band_rules = [
        (share < balanced_range[0], "LOW"),
        (share > balanced_range[1], "HIGH"),
        (share.isNotNull(), "BALANCED"),
    ]
    return (
        period.current(visitors)
        .agg(inline(array(*metrics)))
        .withColumn("ratio", _ratio_or_zero(new, returning))
        .withColumn("leader", first_match(leader_rules, "NEITHER"))
        .withColumn("returning_share_pct", percent(returning, new + returning))
        .withColumn(
            "share_band", when(col("metric") == "users", first_match(band_rules))
        )
    )


def find_heatmap_peaks(heatmap: DataFrame, outlier_factor: float = 5) -> DataFrame:
    """Expand ``build_time_heatmap`` output to all 168 weekday-hour cells per metric, filling gaps with zero.

    Within each metric, values are normalized and the cells, weekdays and hours are ranked.
    """
    grid = heatmap.sparkSession.range(7 * 24, numPartitions=1).select(
        (col("id") / 24 + 1).cast("int").alias(WEEKDAY),
        (col("id") % 24).cast("int").alias(HOUR),
    )
    cell_keys = [WEEKDAY, HOUR]
    cells = grid.join(heatmap, cell_keys, "left").unpivot(
        cell_keys, list(HEATMAP_METRICS), "metric", "seen"
    )
    metric_window = Window.partitionBy("metric")
    value = or_zero("seen")

    def rank_by_total(dimension: str) -> Column:
        dimension_total = F.sum(value).over(Window.partitionBy("metric", dimension))
        return dense_rank().over(
            metric_window.orderBy(desc_rounded(dimension_total), dimension)
        )

    multiple_of_mean = _ratio_or_zero(value, avg("seen").over(metric_window))
    # Repartition by metric so that all window functions share a single shuffle.
    return cells.repartition("metric").select(
        *("metric", WEEKDAY, HOUR),
        value.alias("metric_value"),
        _ratio_or_zero(value, F.max(value).over(metric_window)).alias("intensity"),
        multiple_of_mean.alias("multiple_of_mean"),
        (round_for_comparison(multiple_of_mean) >= outlier_factor).alias("is_extreme"),
        row_number()
        .over(metric_window.orderBy(desc_rounded(value), WEEKDAY, HOUR))
        .alias("cell_rank"),
        rank_by_total(WEEKDAY).alias("day_rank"),
        rank_by_total(HOUR).alias("hour_rank"),
    )
