"""Corpus-wide deduplication of exact and near-duplicate lines."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    lengths_to_offsets,
    run_starts,
    mix64,
    split_text_batches,
    get_utf8_buffers,
)
from skyledger.llm.buckets import (
    LINKS_SCHEMA,
    Batches,
    Tiles,
    compare_in_tiles,
    pair_with_bucket_heads,
    iter_cross_component_pairs,
    find_shared_buckets,
    filter_similar_pairs,
    find_spanning_links,
    find_unresolved_members,
    with_texts,
)
from skyledger.llm.components import connected_components, with_components
from skyledger.llm.corpus import (
    Workspace,
    prevent_inlining,
    deduplicate_by_id,
    unique_column_name,
)
from skyledger.llm.shingles import ShingleSets, compute_shingle_keys

_SPACES = " \t\r\n"
_SLICE_BYTES = 2**18
_EMPTY_BIN = np.iinfo(np.uint32).max


def dedup_lines(
    docs: DataFrame,
    shingle_chars: int = 5,
    min_percent: int = 80,
    bands: int = 32,
    band_rows: int = 7,
    tile_size: int = 512,
    output: str = "line_counts",
) -> DataFrame:
    """Remove duplicate and near-duplicate lines from `text`, keeping the first in the corpus.

    Lines are trimmed, then linked if their character shingle sets have a Jaccard similarity of at
    least `min_percent`. A line shorter than a shingle counts as one shingle. Exact duplicates are
    identified by a 64-bit hash and collapsed before any shuffle. Distinct lines become candidates
    if their MinHash signatures match in an LSH band (99.9% recall at the threshold with the
    defaults) and are then compared exactly. Each connected component retains the line with the
    smallest `doc_id` and position.

    Returns the documents with updated `text` and an `output` struct of `n_lines` and `n_removed`,
    which replaces any column of that name. Other columns pass through. Blank lines are always
    retained, null and empty texts are unchanged, and long lines are not truncated for comparison.
    For duplicate ids, the row with the greatest text is returned. Rows with a null id are excluded
    from deduplication. Empty input produces an empty result.
    """
    spark = docs.sparkSession
    docs = deduplicate_by_id(docs, "doc_id", "text")
    split_lines = F.split(F.col("text").cast("string"), "\n")
    doc_lines = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", split_lines.alias("lines")
    )
    lines = (
        doc_lines.select("doc_id", F.posexplode("lines").alias("line_no", "line"))
        .withColumn("line", _trim_whitespace(F.col("line")))
        .filter(F.col("line") != "")
        .withColumn("item", F.xxhash64("line"))
    )
    build_postings = partial(
        _build_postings, shingle_chars=shingle_chars, bands=bands, band_rows=band_rows
    )
    build_sets = partial(
        _build_shingle_sets, shingle_chars=shingle_chars, min_percent=min_percent
    )
    with Workspace(spark) as workspace:
        first_position = F.min(F.struct("doc_id", "line_no")).alias("place")
        first_occurrences = workspace.materialize(
            lines.groupBy("item").agg(first_position)
        )
        members = find_shared_buckets(
            lines.select("item", "line"),
            build_postings,
            first_occurrences.count() * bands,
            workspace,
        )
        candidates = first_occurrences.join(
            members.select("item").distinct(), "item", "left_semi"
        )
        candidates = workspace.materialize(
            _with_texts_by_position(candidates, doc_lines)
        )
        texts = candidates.select("item", "text")
        components = _find_line_components(
            members, texts, build_sets, tile_size, workspace
        )
        retained_lines = Workspace(spark).materialize(
            _find_retained_lines(first_occurrences, candidates, components)
        )
    return _rebuild_documents(docs, split_lines, retained_lines, output)


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """Apply `dedup_lines` and drop documents whose non-blank lines were all removed."""
    counts_col = unique_column_name(docs, "line_counts")
    all_removed = (F.col(counts_col).n_removed > 0) & (
        _trim_whitespace(F.col("text")) == ""
    )
    return (
        dedup_lines(docs, output=counts_col, **options)
        .filter(~all_removed)
        .drop(counts_col)
    )


def _trim_whitespace(text: Column) -> Column:
    # btrim scans the whole string, so only apply it to the few values that need trimming.
    whitespace_checks = (
        text.startswith(space) | text.endswith(space) for space in _SPACES
    )
    return F.when(
        reduce(or_, whitespace_checks), F.btrim(text, F.lit(_SPACES))
    ).otherwise(text)


def _with_texts_by_position(
    first_occurrences: DataFrame, doc_lines: DataFrame
) -> DataFrame:
    """Add each item's `text`, looked up by `place` to avoid join key skew from frequent lines."""
    line_refs = F.collect_list(F.struct("item", "place.line_no")).alias("wanted")

    def add_text(line_ref: Column) -> Column:
        return line_ref.withField(
            "text", _trim_whitespace(F.col("lines")[line_ref.line_no])
        )

    return (
        doc_lines.join(
            first_occurrences.groupBy("place.doc_id").agg(line_refs), "doc_id"
        )
        .select("doc_id", F.inline(F.transform("wanted", add_text)))
        .select("item", F.struct("doc_id", "line_no").alias("place"), "text")
    )


def _find_retained_lines(
    first_occurrences: DataFrame, candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the line numbers to retain per document: the first line of each duplicate group.

    Only candidates can be removed as near duplicates, so all other lines are shuffled just once.
    """
    representatives = (
        with_components(candidates, components).groupBy("component").agg(F.min("place"))
    )
    lines_by_category = {
        "distinct": first_occurrences,
        "contested": candidates,
        "won": representatives.toDF("component", "place"),
    }
    position_dfs = (
        df.select("place.doc_id", F.col("place.line_no").alias(category))
        for category, df in lines_by_category.items()
    )
    distinct_lines, candidate_lines, representative_lines = map(
        F.collect_list, lines_by_category
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), position_dfs)
        .groupBy("doc_id")
        .agg(
            F.concat(
                F.array_except(distinct_lines, candidate_lines), representative_lines
            ).alias("survivors")
        )
    )


def _find_line_components(
    members: DataFrame,
    texts: DataFrame,
    build_sets: Callable[[pa.Array], ShingleSets],
    tile_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the connected components formed by similar lines that share a bucket."""

    def find_links(batch: pa.RecordBatch, tiles: Tiles) -> Batches:
        yield find_spanning_links(
            batch, iter_cross_component_pairs(batch, tiles), build_sets(batch["text"])
        )

    links = workspace.materialize(
        filter_similar_pairs(pair_with_bucket_heads(members), texts, build_sets)
    )
    components = connected_components(links, workspace)
    unresolved = with_texts(
        find_unresolved_members(members, components, workspace), texts, workspace
    )
    links = workspace.materialize(
        compare_in_tiles(unresolved, find_links, LINKS_SCHEMA, tile_size)
    )
    return (
        components
        if links.isEmpty()
        else connected_components(links.union(components), workspace)
    )


def _rebuild_documents(
    docs: DataFrame, split_lines: Column, retained_lines: DataFrame, output: str
) -> DataFrame:
    """Rebuild each document's text from its retained and blank lines, and add the line counts."""
    lines_col, retained_col = (
        unique_column_name(docs, f"{output}_{name}") for name in ("lines", "kept")
    )
    exempt_line_nos = F.transform(
        lines_col,
        lambda line, line_no: F.when(
            docs["doc_id"].isNull() | (_trim_whitespace(line) == ""), line_no
        ),
    )
    line_nos = F.concat(
        F.coalesce(retained_col, F.array()), F.array_compact(exempt_line_nos)
    )
    n_lines, n_retained = (
        F.coalesce(F.array_size(c), F.lit(0)).cast("long")
        for c in (lines_col, retained_col)
    )
    counts = F.struct(
        n_lines.alias("n_lines"), (n_lines - n_retained).alias("n_removed")
    )
    retained_lines = retained_lines.withColumnRenamed("survivors", retained_col)
    return (
        docs.join(retained_lines, docs["doc_id"] == retained_lines["doc_id"], "left")
        .drop(retained_lines["doc_id"])
        .withColumn(lines_col, prevent_inlining(split_lines))
        .withColumn(retained_col, prevent_inlining(F.sort_array(line_nos)))
        .withColumn(
            "text",
            F.array_join(
                F.transform(retained_col, lambda n: F.col(lines_col)[n]), "\n"
            ),
        )
        .withColumn(output, counts)
        .drop(lines_col, retained_col)
    )


def _build_postings(
    batches: Batches, shingle_chars: int, bands: int, band_rows: int
) -> Batches:
    """Yield a (bucket, item) posting for each LSH band of each line's MinHash signature."""
    n_bins = bands * band_rows
    multipliers = mix64(np.arange(1, n_bins + 1)).reshape(band_rows, bands) | 1
    probe_order = np.argsort(
        mix64(np.arange(1, n_bins**2 + 1)).reshape(n_bins, n_bins), axis=0
    )
    probe_offsets = probe_order - np.arange(n_bins)
    for batch in split_text_batches(
        _deduplicate_sorted_lines(batches), _SLICE_BYTES, "line"
    ):
        signatures = _compute_minhash_signatures(
            batch["line"], shingle_chars, probe_offsets
        )
        buckets = mix64(
            (signatures.reshape(-1, band_rows, bands) * multipliers).sum(axis=1)
        )
        items = np.repeat(batch["item"].to_numpy(), bands)
        yield pa.record_batch({"bucket": buckets.view(np.int64).ravel(), "item": items})


def _deduplicate_sorted_lines(batches: Batches) -> Batches:
    """Deduplicate lines across batches. The input must be sorted by `item`."""
    last_item = None
    for batch in filter(len, batches):
        items = batch["item"].to_numpy()
        yield batch.take(run_starts(items)[int(items[0] == last_item) :])
        last_item = items[-1]


def _encode_characters(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's code point plus one, and the line offsets into that array."""
    code_points = np.frombuffer(
        get_utf8_buffers(lines)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    return code_points + 1, lengths_to_offsets(pc.utf8_length(lines).to_numpy())


def _extend_hashes(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    hashes += characters
    hashes *= 0x9E3779B1
    hashes ^= hashes >> 15
    return hashes


def _compute_minhash_signatures(
    lines: pa.Array, shingle_chars: int, probe_offsets: np.ndarray
) -> np.ndarray:
    """Compute one-permutation MinHash signatures with optimal densification (Shrivastava, 2017).

    Each shingle is hashed once into one of the line's bins, and each bin keeps its minimum hash.
    An empty bin copies the first non-empty bin in its own probe sequence. `probe_offsets[n]` holds
    the offset from each bin to its n-th probe.
    """
    n_bins = len(probe_offsets)
    hashes, offsets = compute_shingle_keys(
        *_encode_characters(lines), shingle_chars, _extend_hashes
    )
    flat_indices = np.repeat(np.arange(len(lines)) * n_bins, np.diff(offsets))
    flat_indices += (hashes & 0xFFFF) * n_bins >> 16
    bins = np.full(len(lines) * n_bins, _EMPTY_BIN, np.uint32)
    np.minimum.at(bins, flat_indices, hashes >> 1)

    signatures = bins.copy()
    empty_indices = np.flatnonzero(bins == _EMPTY_BIN)
    bin_ids = empty_indices % n_bins
    for probe in probe_offsets:
        if not len(empty_indices):
            break
        signatures[empty_indices] = probed_values = bins.take(
            empty_indices + probe.take(bin_ids)
        )
        still_empty = np.flatnonzero(probed_values == _EMPTY_BIN)
        empty_indices = empty_indices.take(still_empty)
        bin_ids = bin_ids.take(still_empty)
    return signatures


def _build_shingle_sets(
    lines: pa.Array, shingle_chars: int, min_percent: int
) -> ShingleSets:
    characters, offsets = _encode_characters(lines)
    return ShingleSets(characters, offsets, shingle_chars, min_percent)
