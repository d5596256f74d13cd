"""Standardize staged city names that differ only in case, accents or whitespace."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.names import normalize_name


def get_spelling_stats(staged: DataFrame) -> DataFrame:
    """Return each staged `city` with its `row_count`, normalized name and spelling statistics.

    `spelling_count` is the number of spellings with the same normalized name (`folded_name`).
    `main_spelling` is the most frequent of them, with ties going to the first in sort order.
    """
    counts_df = staged.groupBy("city").agg(F.count("*").alias("row_count"))
    normalized_df = counts_df.withColumn("folded_name", normalize_name("city"))
    main_spelling = F.min_by("city", F.struct(-F.col("row_count"), "city"))
    stats_df = normalized_df.groupBy("folded_name").agg(
        F.count("*").alias("spelling_count"), main_spelling.alias("main_spelling")
    )
    return normalized_df.join(stats_df, "folded_name")


def get_spelling_corrections(staged: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Map each staged `city` that is a variant of another name to its canonical `spelling`.

    Names already in `dim_city` are never corrected. Others are matched to it by normalized name:
    one match supplies the spelling, multiple matches leave the name unchanged, and no match falls
    back to the most frequent staged spelling.
    """
    existing_df = dim_city.groupBy(
        normalize_name("city_name").alias("folded_name")
    ).agg(
        F.min("city_name").alias("first_stored"),
        F.max("city_name").alias("last_stored"),
    )
    return (
        get_spelling_stats(staged)
        .join(existing_df, "folded_name", "left")
        .filter(F.equal_null("first_stored", "last_stored"))
        .select("city", F.coalesce("first_stored", "main_spelling").alias("spelling"))
        .filter(F.col("city") != F.col("spelling"))
    )
