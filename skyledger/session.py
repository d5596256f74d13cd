"""Spark session configuration and a helper for running steps concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution broadcasts a join side that is small at runtime. Otherwise it
    # shuffles both sides and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark sends explain output to its listeners for every plan, and a load creates hundreds.
    "spark.sql.ui.explainMode": "simple",
    # No job adds classes to its session, and looking them up slows codegen for every stage.
    "spark.sql.artifact.isolation.enabled": "false",
    # A load compiles more than the default 100 cached classes, and streams run one per micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "skyledger") -> SparkSession.Builder:
    """Return a configured builder; master and resources are left to the caller or spark-submit."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs so small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
