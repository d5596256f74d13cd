"""Store a tokenized corpus as random-access token id files with a Parquet document index.

A store is a directory containing `codes/*.dac` (see `direct_codes` for the format) and `index/`.
Each task attempt writes to unique file names and Spark commits only the index, so partial files
from a lost executor are never read. The directory must be accessible to both Spark and PyArrow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import array_literal
from skyledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    iter_runs,
    split_text_batches,
)
from skyledger.llm.direct_codes import CodeReader, encode_ids
from skyledger.llm.tokens import ENCODE_BYTES, Encoder, broadcast_encoder
from skyledger.sources import files
from skyledger.sources.scratch import Scratch

_INDEX_SCHEMA = "doc_id long, start long, n_tokens long, file string, file_start long"
_BATCHES_PER_FILE = 4
_IDS_PER_READ = 2**21


def write_token_store(
    docs: DataFrame, store_dir: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each `text`, append `end_id`, and write the token ids in ascending `doc_id` order.

    Null or empty text is encoded as just `end_id`, and a document is never split across files. Every
    row is written: null ids sort first, and ties are broken by a hash of the text. Other columns are
    ignored, and empty input produces an empty store. An existing store is never overwritten.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{store_dir}/index"):
        raise FileExistsError(store_dir)
    write_partition = partial(
        _write_files,
        folder=files.qualify_path(spark, f"{store_dir}/codes"),
        encoder=broadcast_encoder(spark, tokenizer_path, end_id),
    )
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .orderBy("doc_id", F.xxhash64("text"))
        .withColumn("part", F.spark_partition_id())
    )
    with Scratch(spark) as scratch:
        entries = scratch.materialize(
            sorted_docs.mapInArrow(write_partition, f"{_INDEX_SCHEMA}, part int")
        )
        totals = dict(entries.groupBy("part").sum("n_tokens").collect())
        partition_offsets = lengths_to_offsets(
            [totals.get(part, 0) for part in range(max(totals, default=0))]
        )
        global_start = (
            F.col("start")
            + array_literal(partition_offsets.tolist(), "bigint")[F.col("part")]
        )
        entries.withColumn("start", global_start).drop("part").write.parquet(
            f"{store_dir}/index"
        )


def read_token_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read all documents as `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    The ids are little-endian unsigned 32-bit integers.
    """
    return _with_token_ids(_read_index(spark, store_dir), store_dir)


def read_token_spans(spans: DataFrame, store_dir: str) -> DataFrame:
    """For each row, read `length` token ids at `position` in document `doc_id` by random access.

    Returns the `read_token_store` columns for each span, plus `position`. Spans are truncated at the
    end of the document. Spans that match no stored tokens or have a null field are dropped.
    """
    requested_spans = spans.select(
        *(F.col(c).cast("long") for c in ("doc_id", "position", "length"))
    )
    position = F.col("position")
    span_entries = (
        requested_spans.join(_read_index(spans.sparkSession, store_dir), "doc_id")
        .filter(
            (position >= 0) & (position < F.col("n_tokens")) & (F.col("length") > 0)
        )
        .withColumns(
            {
                "start": F.col("start") + position,
                "file_start": F.col("file_start") + position,
                "n_tokens": F.least("length", F.col("n_tokens") - position),
            }
        )
    )
    return _with_token_ids(span_entries.drop("length"), store_dir)


def _read_index(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{store_dir}/index")


def _with_token_ids(entries: DataFrame, store_dir: str) -> DataFrame:
    # Index entries are far smaller than their token data, so base parallelism on the file count.
    n_files = (
        _read_index(entries.sparkSession, store_dir).select("file").distinct().count()
    )
    folder = files.qualify_path(entries.sparkSession, f"{store_dir}/codes")
    schema = (
        entries.drop("file", "file_start")
        .withColumn("ids", F.lit(None).cast("binary"))
        .schema
    )
    return (
        entries.repartitionByRange(max(n_files, 1), "start")
        .sortWithinPartitions("start")
        .mapInArrow(partial(_read_files, folder=folder), schema)
    )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path, which is not URL-encoded, to a PyArrow filesystem and path."""
    if folder.startswith("file:"):
        return FileSystem.from_uri(folder.removeprefix("file:"))
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, encoder: Callable[[], Encoder]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's token files and yield index entries with a partition-relative `start`."""
    fs, path = _resolve_filesystem(folder)
    text_batches = split_text_batches(batches, ENCODE_BYTES)
    tokens_written = 0
    while file_batches := list(islice(text_batches, _BATCHES_PER_FILE)):
        encoded = [encoder().encode(batch["text"]) for batch in file_batches]
        keys = pa.concat_batches([batch.drop_columns("text") for batch in file_batches])
        offsets = lengths_to_offsets(
            np.concatenate([np.diff(bounds) for _, bounds in encoded])
        )
        file_name = (
            f"{keys['part'][0].as_py():06d}-{tokens_written:012d}-{uuid4().hex}.dac"
        )
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{file_name}") as file:
            file.write(encode_ids(np.concatenate([ids for ids, _ in encoded])))
        yield pa.record_batch(
            {
                "doc_id": keys["doc_id"],
                "start": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "file": pa.repeat(file_name, len(keys)),
                "file_start": offsets[:-1],
                "part": keys["part"],
            }
        )
        tokens_written += offsets[-1]


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Yield index entries with their token ids, coalescing reads that are contiguous in a file."""
    fs, path = _resolve_filesystem(folder)
    for batch in batches:
        file_names = batch["file"].to_numpy(False)
        file_starts = batch["file_start"].to_numpy()
        offsets = lengths_to_offsets(batch["n_tokens"].to_numpy())
        for rows in iter_runs(
            file_names, file_starts - offsets[:-1], offsets[:-1] // _IDS_PER_READ
        ):
            bounds = offsets[rows.start : rows.stop + 1] - offsets[rows.start]
            with fs.open_input_file(f"{path}/{file_names[rows.start]}") as file:
                ids = CodeReader(file).read(
                    int(file_starts[rows.start]), int(bounds[-1])
                )
            entries = batch[rows].drop_columns(["file", "file_start"])
            yield entries.append_column("ids", to_binary_array(ids, bounds))
