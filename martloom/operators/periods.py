"""Period-over-period comparisons for any daily mart."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    collect_set,
    desc,
    get,
    inline,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    when,
)

from martloom.functions.columns import alias_columns, or_zero, sum_columns
from martloom.functions.dates import DateRange
from martloom.functions.ratios import percent, round_for_comparison
from martloom.functions.rules import first_match, make_struct
from martloom.operators.joins import as_scalar_subquery
from martloom.operators.metrics import Metric


def get_latest_dates(
    df: DataFrame, count: int, likely: DateRange = DateRange()
) -> list[date]:
    """Return up to ``count`` of the latest distinct ``event_date`` values, newest first.

    ``likely`` is a partition pruning hint: if all are on or after ``likely.first``, earlier partitions are not scanned.
    """
    dates = (
        df.select("event_date")
        .dropna()
        .filter(DateRange(likely.first).holds())
        .distinct()
    )
    latest_dates = [day for (day,) in dates.orderBy(desc("event_date")).take(count)]
    return (
        get_latest_dates(df, count)
        if len(latest_dates) < count and likely.first
        else latest_dates
    )


@dataclass(frozen=True)
class Period:
    """A reporting period and an earlier comparison period of the same length.

    Attributes:
        days: Length of both periods.
        end: Last day of the current period. Defaults to the mart's latest ``event_date``.
        shift: Offset of the previous period in days. By default it ends just before the current period starts;
            7 gives the same weekdays a week earlier, even if the periods then overlap.
    """

    days: int = 7
    end: date | None = None
    shift: int | None = None

    def anchored(self, mart: DataFrame, likely: DateRange = DateRange()) -> Self:
        """Return the period with its end date resolved, falling back to an arbitrary date if the mart is empty."""
        return (
            self
            if self.end
            else replace(
                self,
                end=max(get_latest_dates(mart, 1, likely), default=date(1970, 1, 1)),
            )
        )

    @property
    def current_days(self) -> DateRange:
        return DateRange.through_today(self.end, self.days - 1)

    @property
    def previous_days(self) -> DateRange:
        return DateRange.through_today(
            self.end - timedelta(self.shift or self.days), self.days - 1
        )

    def mark(self, mart: DataFrame) -> DataFrame:
        """Filter to the rows in either period and add the ``is_current`` and ``is_previous`` flags.

        The date bounds are literals, so predicate pushdown skips all other dates.
        """
        period = self.anchored(mart)
        current = period.current_days
        previous = period.previous_days
        rows_in_range = mart.filter(DateRange(previous.first, current.last).holds())
        flagged = rows_in_range.withColumns(
            {"is_current": current.holds(), "is_previous": previous.holds()}
        )
        return flagged.filter(col("is_current") | col("is_previous"))

    def current(self, mart: DataFrame) -> DataFrame:
        """Filter to the rows in the current period."""
        return mart.filter(self.anchored(mart).current_days.holds())


def period_compare(
    mart: DataFrame,
    group_by: Sequence[str],
    metrics: Mapping[str, Metric],
    period: Period = Period(),
    flat_tolerance: float = 0.5,
    verdict_threshold: float = 5,
) -> DataFrame:
    """Return both periods' values and their delta per group and metric, with a GOOD/BAD verdict for large changes."""
    metric_structs = [
        make_struct(
            metric=name,
            current_value=metric.over(col("is_current")).cast("double"),
            previous_value=metric.over(col("is_previous")).cast("double"),
            is_rate=metric.is_rate,
            lower_is_better=metric.lower_is_better,
        )
        for name, metric in metrics.items()
    ]
    period_values = (
        period.mark(mart)
        .groupBy(*group_by)
        .agg(array(*metric_structs).alias("values"))
        .select(*group_by, inline("values"))
    )

    difference = col("current_value") - col("previous_value")
    change = when(col("is_rate"), difference).otherwise(
        percent(difference, F.abs("previous_value"))
    )
    delta = round_for_comparison("delta")
    direction = first_match(
        [
            (delta > flat_tolerance, "UP"),
            (delta < -flat_tolerance, "DOWN"),
            (delta.isNotNull(), "FLAT"),
        ]
    )
    verdict = when((delta < 0) == col("lower_is_better"), "GOOD").otherwise("BAD")
    return (
        period_values.withColumn("delta", when(col("previous_value") != 0, change))
        .withColumns(
            {
                "direction": direction,
                "verdict": when(F.abs(delta) >= verdict_threshold, verdict),
            }
        )
        .drop("is_rate", "lower_is_better")
    )


def period_overlay(
    mart: DataFrame,
    group_by: Sequence[str],
    measures: Sequence[str],
    period: Period = Period(),
) -> DataFrame:
    """Align each group's daily totals from the current and previous periods for an overlay chart.

    Days are paired by their position among the mart's dates in each period, and missing values are filled with 0.
    """
    period = period.anchored(mart)
    daily_totals = (
        period.mark(mart).groupBy(*group_by, "event_date").agg(*sum_columns(*measures))
    )
    # Each group's map has at most one entry per day of the two periods.
    measures_by_date = map_from_entries(
        collect_list(struct("event_date", struct(*measures)))
    )
    series = daily_totals.groupBy(*group_by).agg(measures_by_date.alias("by_day"))

    def collect_dates(flag_column: str) -> Column:
        return array_sort(collect_set(when(col(flag_column), col("event_date"))))

    calendar = period.mark(mart).agg(
        *alias_columns(
            current=collect_dates("is_current"), previous=collect_dates("is_previous")
        )
    )
    aligned_days = (
        series.withColumn("calendar", as_scalar_subquery(calendar))
        .select("*", posexplode("calendar.current").alias("position", "event_date"))
        .withColumn("previous_date", get("calendar.previous", "position"))
    )

    def look_up_measures(date_column: str, prefix: str) -> list[Column]:
        return alias_columns(
            {
                prefix + name: or_zero(try_element_at("by_day", date_column)[name])
                for name in measures
            }
        )

    return aligned_days.select(
        *group_by,
        (col("position") + 1).alias("day_index"),
        "event_date",
        "previous_date",
        *look_up_measures("event_date", ""),
        *look_up_measures("previous_date", "previous_"),
    )
