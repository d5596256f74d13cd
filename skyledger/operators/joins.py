"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

import re
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.groups import (
    ROWS_PER_TASK,
    NUM_SALTS,
    detect_skewed_keys,
    compute_salt,
)
from skyledger.sources import files


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame read directly from files is within the broadcast threshold."""
    spark = df.sparkSession
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting.strip().lower()).groups()
    threshold_bytes = int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)
    file_sizes = (files.size(spark, unquote(uri)) for uri in df.inputFiles())
    return all(total <= threshold_bytes for total in accumulate(file_sizes))


def skew_aware_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    typical_rows: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left-join to a file-backed lookup table without sending a skewed key to a single task.

    A small lookup table is broadcast. Otherwise rows with skewed keys are salted by `spread_by`,
    and only the lookup rows for those keys are replicated for every salt.

    Args:
        typical_rows: representative batch data for skew detection when `df` is a stream.
    """
    probe_df = df if typical_rows is None else typical_rows
    is_skewed = (
        None
        if fits_broadcast(lookup_df)
        else detect_skewed_keys(probe_df, [join_key], rows_per_task)
    )
    if is_skewed is None:
        return df.join(lookup_df, join_key, "left")
    salted_df = df.withColumn(
        "salt", F.when(is_skewed, compute_salt(spread_by)).otherwise(0)
    )
    salts = F.sequence(F.lit(0), F.when(is_skewed, NUM_SALTS - 1).otherwise(0))
    replicated_df = lookup_df.withColumn("salt", F.explode(salts))
    return salted_df.join(replicated_df, [join_key, "salt"], "left").drop("salt")
