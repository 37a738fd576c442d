"""Forecast daily sign-ups per country.

Volume is modelled as level * trend * weekday effect. The trend and weekday effects are first fitted
on all countries pooled, where the signal-to-noise ratio is highest. Each country's fit is then
regularized towards that baseline. Outages and spikes are excluded from both fits as outliers.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    lit,
    map_from_entries,
    posexplode_outer,
    sequence,
    struct,
    transform,
)

from rollcall.functions.times import DAY, date_range
from rollcall.operators.daily import count_by_day_and_country
from rollcall.operators.periods import created_during
from rollcall.sources.scratch import materialize

WEEK = 7

# Prior standard deviations of (daily trend, weekday effect) as fractions of the volume, for the
# overall fit and for a country's deviation from it.
_OVERALL_PRIOR_STD = (0.02, 0.3)
_COUNTRY_PRIOR_STD = (0.002, 0.02)

# Days more than this many deviations from a median-based fit are excluded from training.
_OUTLIER_DEVIATIONS = 3.5

# Extrapolated trends are damped, and steeper ones more strongly: steady growth of 2% a day
# continues almost unchanged for a week, while a launch surge levels off.
_DAMPING = 3


def forecast_signups(
    users: DataFrame, first: date, last: date, horizon: int = WEEK
) -> DataFrame:
    """Train on the days `first` to `last` and forecast the next `horizon` days.

    Each forecast row includes the actual counts for that day and for one week earlier.
    """
    days = date_range(first, last)
    if len(days) < 2 * WEEK:
        raise ValueError("Telling a trend from the weekdays takes at least two weeks")
    signups = created_during(users, first, last + DAY * horizon)
    daily_counts = materialize(count_by_day_and_country(signups), "daily-counts")

    daily_totals = dict(daily_counts.groupBy("run_date").sum("user_count").collect())
    overall_counts = np.array([daily_totals.get(day, 0) for day in days], float)
    flat_baseline = np.ones(len(days) + horizon)
    is_inlier = _find_inlier_days(overall_counts, flat_baseline)
    baseline = _fit_poisson_regression(
        overall_counts, flat_baseline, is_inlier, _OVERALL_PRIOR_STD
    )

    def forecast_batch(histories: pa.Array) -> pa.Array:
        fits = (
            _fit_poisson_regression(
                history,
                baseline,
                is_inlier & _find_inlier_days(history, baseline),
                _COUNTRY_PRIOR_STD,
            )
            for history in map(np.array, histories.to_pylist())
        )
        return pa.array([fit[len(days) :] for fit in fits], pa.list_(pa.float64()))

    def get_count(day):
        return coalesce(col("by_day")[day], lit(0))

    counts_by_day = map_from_entries(collect_list(struct("run_date", "user_count")))
    forecasts = arrow_udf(forecast_batch, "array<double>")("history")
    run_date = date_add(lit(last), col("step") + 1)
    return (
        daily_counts.groupBy("country")
        .agg(counts_by_day.alias("by_day"), F.min("run_date").alias("first_seen"))
        .filter(col("first_seen") <= last)
        .withColumn("history", transform(sequence(lit(first), lit(last)), get_count))
        .select(
            "country",
            "by_day",
            posexplode_outer(forecasts).alias("step", "forecast_count"),
        )
        .select(
            "country",
            run_date.alias("run_date"),
            "forecast_count",
            get_count(run_date).alias("actual_count"),
            get_count(date_sub(run_date, WEEK)).alias("last_week_count"),
        )
    )


def _find_inlier_days(counts: np.ndarray, baseline: np.ndarray) -> np.ndarray:
    """Return a mask of the days close to a median-based fit, which is robust to a few outliers."""
    day = np.arange(len(counts))
    log_ratios = np.log((counts + 0.5) / baseline[day])
    lags = range(WEEK, len(counts), WEEK)
    trend = (
        np.median(
            np.concatenate(
                [(log_ratios[lag:] - log_ratios[:-lag]) / lag for lag in lags]
            )
        )
        * day
    )
    levels = np.array(
        [np.median((log_ratios - trend)[weekday::WEEK]) for weekday in range(WEEK)]
    )
    expected = baseline[day] * np.exp(trend + levels[day % WEEK])
    residuals = np.abs(counts + 0.5 - expected) / np.sqrt(expected)
    return residuals <= _OUTLIER_DEVIATIONS * max(1, np.quantile(residuals, 0.7))


def _fit_poisson_regression(
    counts: np.ndarray,
    baseline: np.ndarray,
    is_inlier: np.ndarray,
    prior_std: tuple[float, float],
) -> np.ndarray:
    """Fit a ridge-penalized Poisson regression and predict counts for every day in `baseline`."""
    train_idx = np.flatnonzero(is_inlier)
    if not counts[train_idx].any():
        return np.zeros(len(baseline))
    day = np.arange(len(baseline))
    design_matrix = np.column_stack(
        [np.ones(len(day)), day - train_idx.mean(), np.eye(WEEK)[day % WEEK]]
    )
    prior_precision = np.diag([0, prior_std[0] ** -2, *[prior_std[1] ** -2] * WEEK])

    x, y = design_matrix[train_idx], counts[train_idx]

    def fit_predict(penalty: np.ndarray) -> np.ndarray:
        expected = y + 0.5
        for _ in range(12):
            target = np.log(expected / baseline[train_idx]) + y / expected - 1
            coefficients = np.linalg.solve(
                x.T * expected @ x + penalty, x.T * expected @ target
            )
            expected = baseline[train_idx] * np.exp(x @ coefficients)
        future_trend = coefficients[1] * np.maximum(day - len(counts) + 1, 0)
        damped_trend = (
            np.sign(future_trend) * np.log1p(_DAMPING * np.abs(future_trend)) / _DAMPING
        )
        return baseline * np.exp(
            design_matrix @ coefficients - future_trend + damped_trend
        )

    # Regularize more strongly when counts are overdispersed around a nearly unpenalized fit.
    initial_fit = fit_predict(prior_precision / 1000)[train_idx]
    dispersion = ((y - initial_fit) ** 2 / initial_fit).sum() / max(
        1, len(y) - WEEK - 1
    )
    return fit_predict(prior_precision * max(1, dispersion))
