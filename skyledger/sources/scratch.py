"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import re
import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources import files


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_temp_folder().name


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback directory for local mode, which is deleted when Python exits."""
    return tempfile.TemporaryDirectory(prefix="skyledger-", ignore_cleanup_errors=True)


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory to use as a default output location."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


class Scratch:
    """Temporary storage for a job's intermediate tables.

    When used as a context manager, it deletes the tables on exit. Otherwise they persist until
    the application ends, so lazily evaluated results can still read them.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = files.OwnedFolder(spark, get_shared_folder(spark), "scratch")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.close()

    def close(self) -> None:
        """Delete the intermediate tables."""
        self._folder.remove()

    def materialize(self, df: DataFrame) -> DataFrame:
        """Compute `df` once, write it to shared storage and read it back.

        The result survives executor loss, is identical on every read, and has accurate size
        statistics that Spark uses to decide whether to broadcast it.
        """
        self._folder.remove_at_exit()
        path = f"{self._folder.path}/{uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)
