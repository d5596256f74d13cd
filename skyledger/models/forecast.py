"""One-day-ahead temperature forecast for each city.

The forecast is the median of the city's recent readings plus a weighted sum of their deviations
from that median. Weights are shared across cities, so a new city needs no training history.
"""

from __future__ import annotations

from datetime import date, timedelta
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.star import StarSchema, city_date_window, previous_day_value

# Number of lagged readings used as features, and their maximum age in days.
_LAGS, _MAX_AGE_DAYS = 5, 14

# Readings further than this from the recent median, in °C, are treated as faults and ignored.
_FAULT_THRESHOLD = 15

_FEATURES = [f"deviation_{lag}" for lag in range(1, _LAGS + 1)]


def forecast_next_day(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 10, 1)
) -> DataFrame:
    """Train on the readings before `test_from` and forecast the remaining ones one day ahead.

    A reading is forecast only if its city has a reading on the previous day. That value is returned
    as `previous_temp` and serves as the naive baseline.
    """
    star = StarSchema.open(spark, data_dir)
    return star.by_city_name(_compute_forecasts(star, test_from))


def forecast_accuracy(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 10, 1)
) -> DataFrame:
    """Compute the mean absolute error of the forecast and the previous-day baseline per country."""
    star = StarSchema.open(spark, data_dir)
    by_country = star.with_city(_compute_forecasts(star, test_from)).groupBy(
        "country_name"
    )
    return by_country.agg(
        F.count("*").alias("forecast_count"),
        F.avg(F.abs(F.col("predicted_temp") - F.col("temp"))).alias("forecast_error"),
        F.avg(F.abs(F.col("previous_temp") - F.col("temp"))).alias("naive_error"),
    )


def _compute_forecasts(star: StarSchema, test_from: date) -> DataFrame:
    is_test_row = F.col("full_date") >= test_from
    weights = _fit_least_squares(
        _with_features(star.measured_facts().filter(~is_test_row))
    )
    prediction = F.col("recent_median") + sum(
        F.col(f) * w for f, w in zip(_FEATURES, weights)
    )
    return (
        _with_features(
            star.since(test_from - timedelta(days=_MAX_AGE_DAYS)).measured_facts()
        )
        .filter(is_test_row)
        .select(
            "city_id",
            "full_date",
            "temp",
            "previous_temp",
            prediction.alias("predicted_temp"),
        )
    )


def _with_features(facts: DataFrame) -> DataFrame:
    """Add lag features from earlier readings only, dropping rows with no previous-day reading."""

    def get_lagged_temp(lag: int) -> Column:
        age_days = F.datediff("full_date", F.lag("full_date", lag).over(window))
        return F.when(
            age_days <= _MAX_AGE_DAYS, F.lag("temp", lag).over(window)
        ).otherwise(previous_temp)

    def compute_deviation(index: int) -> Column:
        deviation_sql = f"(recent[{index}] - recent_median)"
        return F.expr(
            f"if(abs({deviation_sql}) <= {_FAULT_THRESHOLD}, {deviation_sql}, 0)"
        )

    window = city_date_window()
    previous_temp = previous_day_value("temp")
    recent_temps = F.array(
        previous_temp, *(get_lagged_temp(lag) for lag in range(2, _LAGS + 1))
    )
    return (
        facts.withColumns({"previous_temp": previous_temp, "recent": recent_temps})
        .dropna(subset="previous_temp")
        .withColumn("recent_median", F.sort_array("recent")[_LAGS // 2])
        .withColumns(
            {name: compute_deviation(index) for index, name in enumerate(_FEATURES)}
        )
    )


def _fit_least_squares(train_df: DataFrame) -> list[float]:
    """Fit least-squares weights by aggregating the normal equations in a single pass.

    A small ridge penalty keeps the system solvable with few training rows. Rounding the weights
    keeps floating-point summation order from affecting the forecasts.
    """
    inliers = train_df.withColumn(
        "target", F.col("temp") - F.col("recent_median")
    ).filter(F.abs("target") <= _FAULT_THRESHOLD)
    sum_exprs = (
        f"zeroifnull(sum({a} * {b}))"
        for a, b in product(_FEATURES, [*_FEATURES, "target"])
    )
    equations = np.reshape(inliers.selectExpr(*sum_exprs).first(), (_LAGS, _LAGS + 1))
    weights = np.linalg.solve(equations[:, :-1] + np.eye(_LAGS), equations[:, -1])
    return weights.round(6).tolist()
