"""Per-city harmonic regression that separates annual seasonality from the long-term trend."""

from __future__ import annotations

import math
from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.star import StarSchema

DAYS_PER_YEAR = 365.25

# Maps each feature column to the name of its coefficient.
_COEFFICIENTS = {
    "years": "trend_per_year",
    "sine": "sin_weight",
    "cosine": "cos_weight",
}


def seasonal_trend_model(
    spark: SparkSession,
    data_dir: str,
    origin: date = date(2024, 1, 1),
    min_readings: int = 365,
) -> DataFrame:
    """Fit temp = base + trend * t + a * sin(2πt) + b * cos(2πt) to each city by least squares.

    t is in years since `origin`. A single aggregation computes each city's means and covariances,
    from which the coefficients and root mean square error are derived in closed form.
    """
    years = F.datediff("full_date", F.lit(origin)) / DAYS_PER_YEAR
    star = StarSchema.open(spark, data_dir).with_date_columns(
        years=years, sine=F.sin(years * math.tau), cosine=F.cos(years * math.tau)
    )
    variables = [*_COEFFICIENTS, "temp"]
    pairs = combinations_with_replacement(variables, 2)
    moments = (
        star.measured_facts()
        .groupBy("city_id")
        .agg(
            F.count("*").alias("reading_count"),
            *(F.expr(f"avg({name}) AS mean_{name}") for name in variables),
            *(
                F.expr(f"covar_pop({a}, {b}) AS {_covariance_column_name(a, b)}")
                for a, b in pairs
            ),
        )
        .filter(F.col("reading_count") >= min_readings)
    )
    fitted = moments.withColumns(
        {c: F.expr(_coefficient_sql(x)) for x, c in _COEFFICIENTS.items()}
    )
    mean_effect = " + ".join(f"{c} * mean_{x}" for x, c in _COEFFICIENTS.items())
    explained_variance = " + ".join(
        f"{c} * {_covariance_column_name(x, 'temp')}" for x, c in _COEFFICIENTS.items()
    )
    return star.with_city(fitted).selectExpr(
        "city_name",
        "reading_count",
        f"mean_temp - ({mean_effect}) AS base_temp",
        *_COEFFICIENTS.values(),
        f"sqrt(greatest({_covariance_column_name('temp', 'temp')} - ({explained_variance}), 0D)) AS rmse",
    )


def _covariance_column_name(*variables: str) -> str:
    """Return the name of the column that holds the covariance of two variables."""
    return "_".join(sorted(variables))


def _coefficient_sql(variable: str) -> str:
    """Build the SQL for a variable's coefficient using Cramer's rule on the normal equations."""

    def determinant(columns: list[str]) -> str:
        a, b, c = (
            [_covariance_column_name(row, column) for column in columns]
            for row in _COEFFICIENTS
        )
        cycles = ((0, 1, 2), (1, 2, 0), (2, 0, 1))
        return " + ".join(
            f"{a[i]} * ({b[j]} * {c[k]} - {b[k]} * {c[j]})" for i, j, k in cycles
        )

    numerator_columns = [
        "temp" if column == variable else column for column in _COEFFICIENTS
    ]
    return f"try_divide({determinant(numerator_columns)}, {determinant(list(_COEFFICIENTS))})"
