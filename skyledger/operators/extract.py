"""Parse weather service responses into typed observations and failures."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import json_values
from skyledger.schemas import DEFAULT_COUNTRY

HTTP_OK = 200

# Sentinel `day_index` for a row that represents an entire response.
WHOLE_RESPONSE = -1

# Sort order for reports of the same city and date, from oldest to most recent.
REPORT_ORDER = ("fetched_at", "response_id", "day_index")

_DAY_SCHEMA = (
    "struct<datetime: string, temp: variant, conditions: variant, description: variant>"
)


def is_successful() -> Column:
    """Return a predicate for HTTP 200 responses. Data with any other status is not trusted."""
    return F.expr(f"status_code = {HTTP_OK}")


def deduplicate_responses(responses_df: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per `response_id`."""
    return responses_df.dropDuplicates(["response_id"])


def with_days(responses_df: DataFrame, day_schema: str) -> DataFrame:
    """Parse each body once, adding `days` and, if the whole response is invalid, a `reason`.

    `days` holds the body's `days` array, with null for elements that do not match `day_schema`.
    It is null for invalid responses and for bodies without that key; the latter are not failures.
    """
    extract_path = partial(json_values.document_part, "marked", "mark")
    reason = (
        F.when(F.isnotnull("days"), None)
        .when(~is_successful(), "http_error")
        .when(F.isnotnull(extract_path(".days", "variant")), "bad_days")
        .when(F.isnull(extract_path("", "map<string, variant>")), "bad_body")
    )
    trusted_body = f"if(status_code = {HTTP_OK}, body, NULL)"
    return (
        responses_df.withColumn("mark", json_values.end_sentinel(trusted_body))
        .withColumn("marked", json_values.parse_with_sentinel(trusted_body, "mark"))
        .withColumn("days", extract_path(".days", f"array<{day_schema}>"))
        .withColumn("reason", reason)
        .drop("marked", "mark")
    )


def flatten_responses(responses_df: DataFrame) -> DataFrame:
    """Explode each response into one row per day, or one `WHOLE_RESPONSE` row if it has no days.

    Response columns are preserved, but `body` is nulled unless the whole response is invalid. Rows
    with a `date` are observations; rows with a `reason` are failures.
    """
    days_df = (
        with_days(responses_df, _DAY_SCHEMA)
        .withColumn("body", F.expr("if(reason IS NULL, NULL, body)"))
        .selectExpr(
            *responses_df.columns, "reason", "posexplode_outer(days) AS (position, day)"
        )
        .withColumn("date", json_values.as_iso_date("day.datetime"))
    )
    derived_columns = {
        "day_index": F.coalesce("position", F.lit(WHOLE_RESPONSE)),
        "country": F.lit(DEFAULT_COUNTRY),
        "temp": json_values.as_number("day.temp"),
        "conditions": json_values.as_string("day.conditions"),
        # A JSON null is a non-null variant, so only a missing description falls back to conditions.
        "description": json_values.as_string(
            "coalesce(day.description, day.conditions)"
        ),
        "reason": F.expr(
            "if(position IS NOT NULL AND date IS NULL, 'bad_date', reason)"
        ),
    }
    return days_df.withColumns(derived_columns).drop("position", "day")


def select_observations(flattened_df: DataFrame) -> DataFrame:
    """Return the flattened rows that have a valid date."""
    return flattened_df.filter(F.col("date").isNotNull()).drop(
        "status_code", "body", "reason"
    )


def get_distinct_observations(responses_df: DataFrame) -> DataFrame:
    """Deduplicate successful responses and extract their observations."""
    return select_observations(
        flatten_responses(deduplicate_responses(responses_df.filter(is_successful())))
    )


def select_failures(flattened_df: DataFrame) -> DataFrame:
    """Return the responses and individual days that cannot be loaded."""
    return flattened_df.filter(F.col("reason").isNotNull())
