"""Forecast each provider's breach rate one month ahead.

Monthly rates are noisy around a provider's baseline, so the model is mean-reverting: it adjusts the
last known rate towards the recent mean and towards the past year's median, which is robust to a
single bad submission. The adjustment weights are fitted by regression across all providers.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    size,
    sort_array,
    zeroifnull,
)

from waitmart.functions.periods import next_month
from waitmart.functions.rates import breach_rate
from waitmart.plans.mart import WarehouseLike, open_mart
from waitmart.sources.scratch import checkpointed
from waitmart.sources.store import open_output_store

log = logging.getLogger(__name__)

RECENT_MONTHS = 3
LEVEL_MONTHS = 12
# Ridge penalty on the sum of squared errors, weighted like four samples five points off baseline.
# It shrinks forecasts towards the last known rates on a small panel and is negligible on a large one.
RIDGE_PENALTY = 100.0


def breach_rate_forecast(
    spark: SparkSession, warehouse: WarehouseLike, output: str | None = None
) -> DataFrame:
    """Backtest on the latest month, training on earlier months, and return forecasts with actuals.

    Writes the result to ``rate_forecasts`` and its error metrics to ``rate_forecast_errors``.
    """
    forecasts = _forecast_last_month(_monthly_provider_rates(spark, warehouse))
    store = open_output_store(spark, output, "forecast")
    store.replace(
        rate_forecasts=forecasts, rate_forecast_errors=_compute_error_metrics(forecasts)
    )
    store.publish()
    return store.read("rate_forecasts")


def breach_rate_forecast_errors(
    spark: SparkSession, warehouse: WarehouseLike
) -> DataFrame:
    """Return the latest month's error metrics for the forecast and a naive last-value baseline."""
    return _compute_error_metrics(
        _forecast_last_month(_monthly_provider_rates(spark, warehouse))
    )


def next_month_rate_forecast(
    spark: SparkSession, warehouse: WarehouseLike
) -> DataFrame:
    """Forecast next month's breach rate for each provider with a rate in the latest month."""
    rates = checkpointed(_monthly_provider_rates(spark, warehouse))
    latest_rates = rates.filter(
        col("period_date") == rates.agg(F.max("period_date")).scalar()
    )
    future_rows = latest_rates.select(
        "provider_code", next_month("period_date").alias("period_date")
    )
    forecasts = _forecast_last_month(
        rates.unionByName(future_rows, allowMissingColumns=True)
    )
    return forecasts.drop("actual_pct").withColumnRenamed(
        "period_date", "forecast_month"
    )


def _monthly_provider_rates(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    mart = open_mart(spark, warehouse)
    return (
        mart.sizeable(mart.monthly_totals("provider_code"))
        .join(mart.providers, "provider_code", "left_semi")
        .select("provider_code", "period_date", breach_rate().alias("actual_pct"))
    )


def _forecast_last_month(rates: DataFrame) -> DataFrame:
    """Forecast the last month in ``rates``, holding out its actuals to avoid leakage."""
    samples = checkpointed(_build_features(rates))
    valid_samples = samples.filter(col("last_known_pct").isNotNull())
    last_month = lit(samples.agg(F.max("period_date")).first()[0])
    correction = _fit_ridge_correction(
        valid_samples.filter(col("period_date") < last_month)
    )
    forecast = col("last_known_pct") + correction
    clipped_forecast = least(greatest(forecast, lit(0.0)), lit(100.0))
    return valid_samples.filter(col("period_date") == last_month).select(
        *rates.columns, "last_known_pct", clipped_forecast.alias("forecast_pct")
    )


def _build_features(rates: DataFrame) -> DataFrame:
    """Add the lagged rate and the ``pulls`` features: rolling mean and median minus that rate."""
    provider_window = Window.partitionBy("provider_code").orderBy("period_date")
    recent_window = provider_window.rowsBetween(-RECENT_MONTHS, -1)
    past_year_window = provider_window.rowsBetween(-LEVEL_MONTHS, -1)
    with_history = rates.withColumns(
        {
            "last_known_pct": lag("actual_pct").over(provider_window),
            "recent_mean": avg("actual_pct").over(recent_window),
            "past_rates": sort_array(collect_list("actual_pct").over(past_year_window)),
        }
    )
    last_rate = col("last_known_pct")
    features = array(
        col("recent_mean") - last_rate, _median_of_sorted(col("past_rates")) - last_rate
    )
    return with_history.select(*rates.columns, last_rate, features.alias("pulls"))


def _median_of_sorted(sorted_values: Column) -> Column:
    midpoint = (size(sorted_values) - 1) / 2
    lower_index = floor(midpoint).cast("int")
    upper_index = ceil(midpoint).cast("int")
    return (get(sorted_values, lower_index) + get(sorted_values, upper_index)) / 2


def _fit_ridge_correction(training_data: DataFrame) -> Column:
    """Fit a ridge regression for the rate change, building the normal equations in one aggregation."""
    features = [col("pulls")[0], col("pulls")[1]]
    rate_change = col("actual_pct") - col("last_known_pct")
    products = (
        zeroifnull(F.sum(x * y)) for x in features for y in (*features, rate_change)
    )
    sums = np.reshape(training_data.agg(*products).first(), (len(features), -1))
    solution = np.linalg.solve(
        sums[:, :-1] + RIDGE_PENALTY * np.eye(len(features)), sums[:, -1]
    )
    # Round so that floating-point noise from task completion order does not affect the forecasts.
    weights = solution.round(6).tolist()
    log.info("forecast weights of the recent mean and of the median: %s", weights)
    return sum(feature * weight for feature, weight in zip(features, weights))


def _compute_error_metrics(forecasts: DataFrame) -> DataFrame:
    methods = [
        col(f"{method}_pct").alias(method) for method in ("forecast", "last_known")
    ]
    error = col("predicted_pct") - col("actual_pct")
    predictions = forecasts.unpivot("actual_pct", methods, "method", "predicted_pct")
    return predictions.groupBy("method").agg(
        count("*").alias("provider_count"),
        avg(error * error).alias("mean_squared_error"),
        avg(F.abs(error)).alias("mean_absolute_error"),
        avg(error).alias("mean_error"),
    )
