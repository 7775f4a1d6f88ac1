"""Fitting one daily series inside a task: a robust seasonal regression with autoregressive errors."""

import numpy as np
import pandas as pd

MAX_LAGS = 3
# Ridge penalties to choose from, in days of evidence that a term is zero.
PENALTIES = (1e6, 100, 10, 1, 0.1, 1e-3, 1e-9)
# The share of flagged days is limited over this many days at least, since a few days say little about a rate.
FLAG_RATE_DAYS = 60

MODEL_SCHEMA = (
    "series string, first_date date, level double, slope double, holiday_effect double, "
    "weekday_effects array<double>, lag_weights array<double>, outlier_limit double, sigma double"
)


def _outlier_threshold(residuals: np.ndarray) -> float:
    """Three standard deviations, estimated from two measures that a spike hardly moves."""
    sizes = np.abs(residuals)
    return 3 * max(
        np.quantile(sizes, 0.9) / 1.645,
        sizes.mean() * np.sqrt(np.pi / 2),
        np.finfo(float).tiny,
    )


def _fit_ridge(
    terms: np.ndarray, values: np.ndarray, penalty: float
) -> tuple[float, np.ndarray, float]:
    """Leave-one-out error, coefficients and effective number of terms. The first term, the level, is not penalized."""
    penalties = np.diag([0.0, *[penalty] * (terms.shape[1] - 1)])
    solver = np.linalg.solve(terms.T @ terms + penalties, terms.T)
    coefficients = solver @ values
    leverage = np.einsum("ij,ji->i", terms, solver)
    left_out = (values - terms @ coefficients) / np.maximum(1 - leverage, 1e-12)
    return np.sum(left_out**2), coefficients, leverage.sum()


def _fit_huber_regression(
    terms: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, float]:
    """Huber regression by reweighted least squares, so that the days to be flagged do not bend the baseline.

    The penalty is the one that predicts left-out days best. It shrinks the terms away if the days cannot support them.
    """
    weights = np.ones(len(values))
    for _ in range(10):
        fits = (
            _fit_ridge(terms * weights[:, None], values * weights, penalty)
            for penalty in PENALTIES
        )
        _, coefficients, used_terms = min(fits, key=lambda fit: fit[0])
        residuals = values - terms @ coefficients
        limit = _outlier_threshold(residuals)
        weights = np.sqrt(limit / np.maximum(np.abs(residuals), limit))
    return coefficients, used_terms


def _fit_autoregression(residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the previous days' residuals, their number chosen by AICc, and what they predict for each day."""
    days = len(residuals)
    lagged = np.column_stack(
        [np.r_[np.zeros(lag), residuals][:days] for lag in range(1, MAX_LAGS + 1)]
    )
    fits = []
    for order in range(MAX_LAGS + 1):
        weights = np.linalg.lstsq(lagged[:, :order], residuals)[0]
        predicted = lagged[:, :order] @ weights
        criterion = np.sum((residuals - predicted) ** 2) * np.exp(
            2 * (order + 1) / max(days - order - 2, 0.1)
        )
        fits.append((criterion, weights, predicted))
    return min(fits, key=lambda fit: fit[0])[1:]


def fit_series(
    days: pd.DataFrame, z_score: float, max_flagged_share: float
) -> pd.DataFrame:
    """The model row of one series. Series of every length get the same terms.

    Sparse revenue is far from normal, so ``sigma`` is widened where a range of ``z_score`` sigmas would otherwise
    leave out more than ``max_flagged_share`` of the days.
    """
    days = days.sort_values("event_date")
    typical = days["actual_revenue"].median()
    count = len(days)
    revenue = days["actual_revenue"].to_numpy() - typical
    terms = np.column_stack(
        [
            np.ones(count),
            np.arange(count),
            days["is_holiday"],
            np.eye(7)[days["weekday"]],
        ]
    )

    coefficients, used_terms = _fit_huber_regression(terms, revenue)
    residuals = revenue - terms @ coefficients
    limit = _outlier_threshold(residuals)
    lag_weights, carried_over = _fit_autoregression(np.clip(residuals, -limit, limit))

    errors = np.sort(np.abs(residuals - carried_over))
    spread = np.sqrt(
        np.sum(np.minimum(errors, limit) ** 2)
        / max(count - used_terms - len(lag_weights), 1)
    )
    may_flag = int(max(count, FLAG_RATE_DAYS) * max_flagged_share)
    widened = errors[: max(count - may_flag, 0)].max(initial=0) / z_score
    # A perfectly explained series must not be flagged for rounding errors. A constant one has none.
    rounding_margin = 1e-7 * np.ptp(revenue)
    level, slope, holiday_effect, *weekday_effects = coefficients
    model = {
        "series": days["series"].iloc[0],
        "first_date": days["event_date"].iloc[0],
        "level": typical + level,
        "slope": slope,
        "holiday_effect": holiday_effect,
        "weekday_effects": weekday_effects,
        "lag_weights": lag_weights,
        "outlier_limit": limit,
        "sigma": max(spread, widened) + rounding_margin,
    }
    return pd.DataFrame([model])
