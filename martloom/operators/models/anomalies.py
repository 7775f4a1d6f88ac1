"""Daily revenue anomaly detection that accounts for trend, weekday seasonality, holidays and autocorrelation.

Spark aggregates purchases to one row per series and day, so the date range bounds each series' size. Series are
fitted in parallel, and scoring uses native column expressions on the stored coefficients.
"""

import math
from collections.abc import Sequence
from statistics import NormalDist

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    exp,
    explode,
    get,
    greatest,
    lead,
    least,
    lit,
    sequence,
    weekday,
    when,
)

from martloom.functions.columns import alias_columns, or_zero, sum_columns_or_zero
from martloom.functions.ratios import ratio
from martloom.operators.models import series_fit
from martloom.operators.web.sessions import is_event

# Serialize the fitting module with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(series_fit)

# Coefficients of the error function approximation 7.1.26 in Abramowitz and Stegun, accurate to 1.5e-7.
_ERF_SCALE = 0.3275911
_ERF_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def _z_score(confidence: float) -> float:
    return NormalDist().inv_cdf((1 + confidence) / 2)


def _normal_mass_within(z_score: Column) -> Column:
    x = F.abs(z_score) / math.sqrt(2)
    polynomial = sum(
        coefficient * (1 + _ERF_SCALE * x) ** -power
        for power, coefficient in enumerate(_ERF_COEFFICIENTS, 1)
    )
    return 1 - polynomial * exp(-x * x)


def aggregate_daily_revenue(
    events: DataFrame, series: Column, holidays: Sequence[str]
) -> DataFrame:
    """Sum daily KRW revenue per series, zero-filling between its first and last purchase. Holidays are yyyy-MM-dd."""
    sale_date = col("sold_on")
    event_date = col("event_date")
    next_sale_date = lead(sale_date).over(
        Window.partitionBy("series").orderBy(sale_date)
    )
    return (
        events.where(is_event("purchase"))
        .groupBy(*alias_columns(series=series, sold_on=event_date))
        .agg(*sum_columns_or_zero("revenue_krw"))
        .withColumn("until", coalesce(date_sub(next_sale_date, 1), sale_date))
        .withColumn("event_date", explode(sequence(sale_date, "until")))
        .select(
            "series",
            event_date,
            when(event_date == sale_date, col("revenue_krw"))
            .otherwise(0.0)
            .alias("actual_revenue"),
            *alias_columns(
                weekday=weekday(event_date),
                is_holiday=event_date.cast("string").isin(list(holidays)),
            ),
        )
    )


def fit_revenue_models(history: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Fit one row of coefficients per series from ``aggregate_daily_revenue``.

    The share of flagged days is capped at three times the nominal rate.
    """
    z_score = _z_score(confidence)
    max_flagged_share = min(3 * (1 - confidence), 0.5)
    fit_series = series_fit.fit_series

    def fit_group(series_pdf: pd.DataFrame) -> pd.DataFrame:
        return fit_series(series_pdf, z_score, max_flagged_share)

    return history.groupBy("series").applyInPandas(fit_group, series_fit.MODEL_SCHEMA)


def detect_revenue_anomalies(
    history: DataFrame, models: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Compute each day's prediction interval and anomaly probability, and flag revenue outside the interval."""
    actual, expected, sigma, outlier_limit = map(
        col, ("actual_revenue", "expected", "sigma", "outlier_limit")
    )
    baseline = (
        col("level")
        + col("slope") * datediff("event_date", "first_date")
        + col("holiday_effect") * col("is_holiday").cast("int")
        + get("weekday_effects", "weekday")
    )
    # Clip residuals so that a spike does not propagate into the following days' predictions.
    clipped_residual = greatest(-outlier_limit, least(outlier_limit, actual - baseline))
    series_window = Window.partitionBy("series").orderBy("event_date")
    autoregressive_term = sum(
        or_zero(
            get("lag_weights", lag - 1)
            * F.lag(clipped_residual, lag).over(series_window)
        )
        for lag in range(1, series_fit.MAX_LAGS + 1)
    )
    margin = _z_score(confidence) * sigma
    is_anomaly = ~actual.between(col("lower_bound"), col("upper_bound"))
    # Clamp the approximate probability so that it agrees with the bounds at the edge of the interval.
    raw_probability = _normal_mass_within(or_zero(ratio(actual - expected, sigma)))
    probability = when(
        is_anomaly, greatest(raw_probability, lit(math.nextafter(confidence, 1)))
    ).otherwise(least(raw_probability, lit(confidence)))
    return (
        history.join(models, "series")
        .withColumn("expected", baseline + autoregressive_term)
        .withColumns(
            {"lower_bound": expected - margin, "upper_bound": expected + margin}
        )
        .select(
            *("series", "event_date", actual, "lower_bound", "upper_bound"),
            *alias_columns(anomaly_probability=probability, is_anomaly=is_anomaly),
        )
    )
