"""Compare cities by annual profile: a vector of mean temperatures for January to December.

Cities with no readings for one or more calendar months have no profile and are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.clustering import k_means
from skyledger.operators.neighbours import nearest_neighbours
from skyledger.operators.star import StarSchema
from skyledger.sources.scratch import Scratch


def climate_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 6
) -> DataFrame:
    """Cluster city profiles with k-means and report each city's distance from its centroid."""
    profiles = Scratch(spark).materialize(
        _build_city_profiles(StarSchema.open(spark, data_dir))
    )
    return k_means(profiles, clusters).select(
        "city_name", F.col("vector").alias("profile"), "cluster_id", "distance"
    )


def similar_cities(
    spark: SparkSession, data_dir: str, per_city: int = 5, trees: int = 16
) -> DataFrame:
    """Find each city's nearest neighbours by profile among all cities, ranked by distance.

    The search is approximate, and its cost per city is independent of the dataset size. Increasing
    `trees` improves recall.
    """
    scratch = Scratch(spark)
    profiles = scratch.materialize(
        _build_city_profiles(StarSchema.open(spark, data_dir))
    )
    return (
        nearest_neighbours(profiles.select("id", "vector"), per_city, scratch, trees)
        .join(profiles.select("id", "city_name"), "id")
        .join(profiles.selectExpr("id AS other", "city_name AS similar_city"), "other")
        .select(
            "city_name",
            F.col("rank").alias("neighbour_rank"),
            "similar_city",
            "distance",
        )
    )


def _build_city_profiles(star: StarSchema) -> DataFrame:
    monthly_means = (
        f"avg(temp) FILTER (WHERE month = {month})" for month in range(1, 13)
    )
    profiles = (
        star.with_date_columns(month=F.month("full_date"))
        .measured_facts()
        .groupBy("city_id")
        .agg(F.expr(f"array({', '.join(monthly_means)})").alias("vector"))
        .filter(F.forall("vector", F.isnotnull))
    )
    return star.with_city(profiles).selectExpr("city_id AS id", "city_name", "vector")
