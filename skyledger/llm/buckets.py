"""Hash bucketing and pairwise comparison within buckets of any size.

A posting assigns an `item` to a `bucket`. The near-duplicate operators first compare each item only
with the head (smallest item) of each of its buckets, which links n duplicates in n comparisons.
They then compare the pairs within each bucket that are still in different components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.arrays import (
    to_binary_array,
    coalesce_batches,
    run_starts,
    iter_runs,
    mix64,
    get_utf8_buffers,
    rebatch_by_group,
)
from skyledger.llm.components import with_components
from skyledger.llm.corpus import Workspace
from skyledger.llm.shingles import ShingleSets
from skyledger.operators.groups import with_group_values

Batches = Iterator[pa.RecordBatch]
# For each tile, the batch row indices of its probes and of the members to compare them with.
Tiles = Iterator[tuple[np.ndarray, np.ndarray]]

LINKS_SCHEMA = "item long, other long"

_POSTINGS_PER_SHARD = 2**20
_POSTING_BATCH_BYTES = 2**24
_COMPARE_BATCH_BYTES = 2**18
_PAIRS_PER_BATCH = 2**12
_BYTES_PER_MEMBER = 2**11

# A bucket is hot if its total posting count, extrapolated from one task, reaches this threshold.
_HOT_POSTINGS = _POSTINGS_PER_SHARD // 8
_PLAIN, _HOT, _WARNING = range(3)


def find_shared_buckets(
    df: DataFrame,
    build_postings: Callable[[Batches], Batches],
    expected_postings: int,
    workspace: Workspace,
    **payload: pa.DataType,
) -> DataFrame:
    """Return the postings in multi-item buckets, with the bucket `size` and `head` (smallest item).

    `build_postings` maps row batches to postings: a uniformly hashed 64-bit `bucket`, a 64-bit
    `item` and the numeric `payload`. Postings are numerous, small and mostly singletons, so they
    are shuffled as packed arrays and only those in shared buckets are unpacked into rows.

    Hot buckets are distributed by item and counted with a salted aggregation; a single marker
    posting tells the bucket's original shard that it is hot. Each partition is first sorted by its
    ID columns so that a retried task routes its postings deterministically.
    """
    schema = pa.schema({"bucket": pa.int64(), "item": pa.int64(), **payload})
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(4 * n_partitions, ceil(expected_postings / _POSTINGS_PER_SHARD))
    hot_fraction = _HOT_POSTINGS / max(expected_postings, 1)
    packed_schema = ", ".join(
        ["shard long", *(f"{name} binary" for name in (*schema.names, "kind"))]
    )
    counted_schema = (
        f"{from_arrow_schema(schema).toDDL()}, size long, head long, hot boolean"
    )
    id_columns = [name for name, sql_type in df.dtypes if sql_type in ("bigint", "int")]
    postings_df = workspace.materialize(
        df.sortWithinPartitions(*id_columns)
        .mapInArrow(
            lambda batches: _pack_postings(
                build_postings(batches), n_shards, hot_fraction
            ),
            packed_schema,
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _filter_shared_postings(shard, schema), counted_schema
        )
    )
    hot_df = workspace.materialize(
        with_bucket_totals(postings_df.where("hot").select(schema.names))
    )
    return postings_df.where(~F.col("hot")).drop("hot").unionByName(hot_df)


def with_bucket_totals(postings_df: DataFrame) -> DataFrame:
    """Add the bucket `size` and `head` to each posting using a salted aggregation."""
    aggregations = {"size": (F.sum, F.lit(1)), "head": (F.min, "item")}
    return with_group_values(postings_df, ["bucket"], "item", **aggregations)


def pair_with_bucket_heads(members_df: DataFrame) -> DataFrame:
    """Pair each `item` with the heads of its buckets as `other`, excluding self-pairs."""
    return (
        members_df.where("item != head")
        .select("item", F.col("head").alias("other"))
        .distinct()
    )


def with_pair_values(pairs_df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Join (item, value) rows to each pair, adding `this` for `item` and `that` for `other`.

    Values come from a materialized table, so Spark can split a partition skewed by a frequent head.
    """
    joined_df = pairs_df.join(values_df.toDF("other", "that"), "other")
    return joined_df.join(values_df.toDF("item", "this"), "item")


def stack_pair_values(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Return the values from `with_pair_values` as one array, plus each pair's indices into it."""
    values = pa.concat_arrays([batch["this"], batch["that"]])
    return values, np.arange(len(values)).reshape(2, -1).T


def filter_similar_pairs(
    pairs_df: DataFrame,
    texts_df: DataFrame,
    build_shingle_sets: Callable[[pa.Array], ShingleSets],
) -> DataFrame:
    """Keep pairs with similar shingle sets. `texts_df` holds materialized (item, text) rows."""

    def verify_pairs(batches: Batches) -> Batches:
        for batch in _split_batches(batches):
            texts, pair_indices = stack_pair_values(batch)
            shingle_sets = build_shingle_sets(texts)
            matched_rows = [
                pair[0]
                for pair in shingle_sets.plausible(pair_indices).tolist()
                if shingle_sets.similar(*pair)
            ]
            yield batch.select(["item", "other"]).take(
                pa.array(matched_rows, pa.int64())
            )

    return with_pair_values(pairs_df, texts_df).mapInArrow(verify_pairs, LINKS_SCHEMA)


def find_unresolved_members(
    members_df: DataFrame, components_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return each bucket's non-head members for tiling if they still span multiple components.

    Probes are the members outside their bucket's `largest` component. Every cross-component pair
    includes a probe, so duplicates that are already connected are never compared.
    """
    non_head_df = members_df.where("item != head AND size > 2").select("bucket", "item")
    labeled_df = workspace.materialize(with_components(non_head_df, components_df))
    unresolved_buckets_df = workspace.materialize(
        labeled_df.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(F.struct("count", "component")).alias("largest"),
        )
        .withColumn("n_probes", F.col("size") - F.col("largest.count"))
        .where("n_probes > 0")
    )
    unresolved_df = labeled_df.join(
        unresolved_buckets_df.withColumn("largest", F.col("largest.component")),
        "bucket",
    )
    return unresolved_df.withColumn("probe", F.col("component") != F.col("largest"))


def with_texts(
    members_df: DataFrame, texts_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Join each member's `text` from materialized (item, text) rows in preparation for tiling.

    `size` and `n_probes` are weighted by text length to bound the size of each tile in bytes.
    """
    weight = 1 + F.octet_length("text") / _BYTES_PER_MEMBER
    totals_df = (
        members_df.join(texts_df.select("item", weight.alias("weight")), "item")
        .groupBy("bucket")
        .agg(
            F.expr("sum(weight) AS size"),
            F.expr("sum(weight) FILTER (WHERE probe) AS n_probes"),
        )
    )
    weighted_df = members_df.drop("size", "n_probes").join(
        workspace.materialize(totals_df), "bucket"
    )
    return weighted_df.join(texts_df, "item")


def iter_cross_component_pairs(
    batch: pa.RecordBatch, tiles: Tiles
) -> Iterator[np.ndarray]:
    """Yield the row indices of cross-component pairs in the tiles, a few thousand at a time."""
    item = batch["item"].to_numpy()
    component = batch["component"].to_numpy()
    is_probe = batch["probe"].to_numpy(False)

    def iter_pair_chunks() -> Iterator[np.ndarray]:
        for all_probes, members in tiles:
            step = 1 + _PAIRS_PER_BATCH // (1 + len(members))
            for start in range(0, len(all_probes), step):
                probes = all_probes[start : start + step]
                dedup_mask = ~is_probe[members] | (item[probes, None] > item[members])
                probe_indices, member_indices = np.nonzero(
                    dedup_mask & (component[probes, None] != component[members])
                )
                yield np.array([probes[probe_indices], members[member_indices]]).T

    return coalesce_batches(iter_pair_chunks(), 16 * _PAIRS_PER_BATCH, np.concatenate)


def find_spanning_links(
    batch: pa.RecordBatch, pair_chunks: Iterable[np.ndarray], shingle_sets: ShingleSets
) -> pa.RecordBatch:
    """Return links between the components of similar rows, skipping already connected pairs."""
    component = batch["component"].to_pylist()
    parent = {}

    def find_root(row: int) -> int:
        while component[row] in parent:
            component[row] = parent[component[row]]
        return component[row]

    for chunk in pair_chunks:
        for left, right in shingle_sets.plausible(chunk).tolist():
            roots = find_root(left), find_root(right)
            if roots[0] != roots[1] and shingle_sets.similar(left, right):
                parent[max(roots)] = min(roots)
    endpoints = {"item": parent.keys(), "other": parent.values()}
    return pa.record_batch(
        {name: np.fromiter(nodes, np.int64) for name, nodes in endpoints.items()}
    )


def compare_in_tiles(
    members_df: DataFrame,
    compare: Callable[[pa.RecordBatch, Tiles], Batches],
    schema: str,
    tile_size: int,
) -> DataFrame:
    """Compare each probe with each member of its bucket once, distributing tiles across tasks.

    Each tile has about `tile_size` probes and `tile_size` members. In addition to the columns that
    `compare` needs, `members_df` must have `bucket`, `item`, the `probe` flag, and the bucket's
    `size` and `n_probes`.
    """
    n_rows, n_columns = (
        F.ceil(F.col(count) / tile_size) for count in ("n_probes", "size")
    )
    row, column = (F.pmod(F.xxhash64("item"), count) for count in (n_rows, n_columns))
    column_tiles = F.sequence(column, (n_rows - 1) * n_columns + column, n_columns)
    row_tiles = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    tiles = F.when(F.col("probe"), F.array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    tile = F.col("tile")
    return (
        members_df.withColumn("tile", F.explode(tiles))
        .withColumn(
            "asks", F.col("probe") & (tile - tile % n_columns == row * n_columns)
        )
        .withColumn("answers", tile % n_columns == column)
        .drop("size", "n_probes")
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "item")
        .mapInArrow(partial(_compare_batches, compare=compare), schema)
    )


def _compare_batches(
    batches: Batches, compare: Callable[[pa.RecordBatch, Tiles], Batches]
) -> Batches:
    for batch in rebatch_by_group(_split_batches(batches), "bucket", "tile"):
        yield from coalesce_batches(
            compare(batch, _iter_tiles(batch)), 16 * _PAIRS_PER_BATCH
        )


def _split_batches(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        step = ceil(len(batch) * _COMPARE_BATCH_BYTES / batch.nbytes)
        yield from (batch[start : start + step] for start in range(0, len(batch), step))


def _iter_tiles(batch: pa.RecordBatch) -> Tiles:
    probe_mask = batch["asks"].to_numpy(False)
    member_mask = batch["answers"].to_numpy(False)
    for rows in iter_runs(batch["bucket"].to_numpy(), batch["tile"].to_numpy()):
        yield rows.start + np.flatnonzero(
            probe_mask[rows]
        ), rows.start + np.flatnonzero(member_mask[rows])


def _group_by_bucket(buckets: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the indices that sort by bucket, and each bucket's start, size, min and max item."""
    order = np.argsort(buckets)
    starts, items = run_starts(buckets[order]), items[order]
    item_bounds = (ufunc.reduceat(items, starts) for ufunc in (np.minimum, np.maximum))
    return order, starts, np.diff(starts, append=len(order)), *item_bounds


def _pack_postings(postings: Batches, n_shards: int, hot_fraction: float) -> Batches:
    """Pack each batch of postings into one row per shard, with a binary array per field."""
    for batch in coalesce_batches(postings, _POSTING_BATCH_BYTES):
        buckets = batch["bucket"].to_numpy()
        items = batch["item"].to_numpy()
        order, starts, sizes, min_items, max_items = _group_by_bucket(buckets, items)
        is_hot = (sizes >= hot_fraction * len(batch)) & (min_items < max_items)
        hot_rows = order[np.repeat(is_hot, sizes)]
        marker_rows = order[starts[is_hot]]

        output_rows = np.append(np.arange(len(batch)), marker_rows)
        kind = np.full(len(output_rows), _PLAIN, np.uint8)
        kind[hot_rows], kind[len(batch) :] = _HOT, _WARNING
        shard_keys = buckets.view(np.uint64)[output_rows]
        shard_keys[hot_rows] ^= mix64(items[hot_rows])
        shard_ids = (shard_keys % n_shards).astype(np.min_scalar_type(n_shards))

        shard_order = np.argsort(shard_ids, kind="stable")
        output_rows, shard_ids = output_rows[shard_order], shard_ids[shard_order]
        offsets = np.append(run_starts(shard_ids), len(output_rows))
        fields = zip(batch.column_names, batch.columns)
        arrays = {
            name: to_binary_array(values.to_numpy()[output_rows], offsets)
            for name, values in fields
        }
        unique_shards = shard_ids[offsets[:-1]].astype(np.int64)
        yield pa.record_batch(
            {
                "shard": unique_shards,
                **arrays,
                "kind": to_binary_array(kind[shard_order], offsets),
            }
        )


def _filter_shared_postings(shard: pa.Table, schema: pa.Schema) -> pa.Table:
    """Unpack a shard and keep the postings in hot or multi-item buckets."""

    def unpack_column(name: str, dtype: type) -> np.ndarray:
        return get_utf8_buffers(shard[name].combine_chunks())[0].view(dtype)

    postings = {
        field.name: unpack_column(field.name, field.type.to_pandas_dtype())
        for field in schema
    }
    order, starts, sizes, min_items, max_items = _group_by_bucket(
        postings["bucket"], postings["item"]
    )
    kind = unpack_column("kind", np.uint8)[order]
    is_hot = np.maximum.reduceat(kind, starts) != _PLAIN
    keep_mask = np.repeat(is_hot | (min_items < max_items), sizes) & (kind != _WARNING)
    order, bucket = (
        order[keep_mask],
        np.repeat(np.arange(len(starts)), sizes)[keep_mask],
    )
    totals = {"size": sizes[bucket], "head": min_items[bucket], "hot": is_hot[bucket]}
    return pa.table({name: values[order] for name, values in postings.items()} | totals)
