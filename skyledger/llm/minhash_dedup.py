"""Near-duplicate document detection using an inverted index on MinHash signature coordinates."""

from __future__ import annotations

from functools import partial
from itertools import accumulate
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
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
    stack_pair_values,
    find_unresolved_members,
    with_pair_values,
    with_bucket_totals,
    with_texts,
)
from skyledger.llm.components import connected_components
from skyledger.llm.corpus import Workspace, deduplicate_by_id
from skyledger.llm.shingles import ShingleSets, as_set, compute_shingle_keys
from skyledger.operators.joins import skew_aware_left_join

_SLICE_BYTES = 2**19
_SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, signature binary, sketch binary"
)


class _SimilarityRule(NamedTuple):
    shingle_words: int
    min_percent: int
    min_matches: int

    def sets_of(self, texts: pa.Array) -> ShingleSets:
        words, offsets = _words(texts)
        word_ids = words.indices.to_numpy() + 1
        return ShingleSets(word_ids, offsets, self.shingle_words, self.min_percent)


def find_near_duplicate_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    coordinates: int = 128,
    miss_probability: float = 1e-6,
    tile_size: int = 1024,
) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of at least `min_percent`.

    Texts are split on ASCII whitespace with A-Z lowercased. A text with fewer words than a shingle
    counts as one shingle. Each distinct set is indexed under every (coordinate, value) pair of its
    MinHash signature. Two sets are candidates if they share enough posting lists, with the cutoff
    chosen so that a pair at the threshold is missed with probability at most `miss_probability`.
    Prefix filtering skips each set's longest posting lists, since a candidate pair must also share
    a shorter one. For pairs found in the prefix, the remaining collisions are counted on a sketch.
    Candidates are then verified against their full shingle sets. Posting lists are never truncated.

    Returns one row per document with `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    connected component) and `kept` (whether that is the document's own id). Null, empty and blank
    texts have no shingles or links, and long texts are not truncated. For duplicate ids, the
    greatest text is used. Rows with a null id have no links and are kept. Other columns are
    ignored. Empty input produces an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = deduplicate_by_id(texts, "doc_id", "text")
    compute_signatures = partial(
        _compute_signatures, shingle_words=shingle_words, coordinates=coordinates
    )
    with Workspace(spark) as workspace:
        signatures = workspace.materialize(
            texts.mapInArrow(compute_signatures, _SIGNATURE_SCHEMA)
        )
        eligible_docs = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
        representatives = workspace.materialize(
            eligible_docs.groupBy("digest").agg(F.min("doc_id").alias("item"))
        )
        doc_digests = signatures.select("doc_id", "n_shingles", "digest")
        doc_to_item = workspace.materialize(
            skew_aware_left_join(doc_digests, representatives, "digest", "doc_id").drop(
                "digest"
            )
        )
        duplicate_ids = workspace.materialize(
            doc_to_item.filter("doc_id != item").select("doc_id")
        )
        distinct_sets = eligible_docs.join(
            duplicate_ids, "doc_id", "left_anti"
        ).withColumnRenamed("doc_id", "item")

        min_matches = match_threshold(coordinates, min_percent / 100, miss_probability)
        postings = find_shared_buckets(
            distinct_sets.select("item", "signature"),
            _build_postings,
            representatives.count() * coordinates,
            workspace,
        )
        prefixes = workspace.materialize(
            _apply_prefix_filter(postings, min_matches, workspace)
        )
        sketches = signatures.select(
            F.col("doc_id").alias("item"), "n_shingles", "sketch"
        )
        rule = _SimilarityRule(shingle_words, min_percent, min_matches)
        links = _find_links_to_heads(
            pair_with_bucket_heads(prefixes), sketches, texts, rule, workspace
        )
        components = connected_components(links, workspace)
        unresolved = find_unresolved_members(prefixes, components, workspace)
        links = _find_cross_component_links(
            unresolved, sketches, texts, rule, tile_size, workspace
        )
        if not links.isEmpty():
            components = connected_components(links.union(components), workspace)

        doc_components = skew_aware_left_join(doc_to_item, components, "item", "doc_id")
        component_id = F.when(
            F.col("doc_id").isNotNull(), F.coalesce("component", "item", "doc_id")
        )
        return Workspace(spark).materialize(
            doc_components.select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one document per `find_near_duplicate_documents` group, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicate_ids = (
        find_near_duplicate_documents(docs, **options)
        .filter("NOT kept")
        .select("doc_id")
    )
    # Materialize the ids so Spark knows their size and can broadcast them instead of shuffling docs.
    duplicate_ids = Workspace(docs.sparkSession).materialize(duplicate_ids)
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def match_threshold(
    coordinates: int, similarity: float, miss_probability: float
) -> int:
    """Return the number of signature collisions required of a candidate pair, at least 1.

    This is the highest cutoff with a false negative rate of at most `miss_probability` for sets
    with the given `similarity`.
    """
    binomial_pmf = (
        comb(coordinates, n) * similarity**n * (1 - similarity) ** (coordinates - n)
        for n in range(coordinates)
    )
    return max(1, sum(cdf <= miss_probability for cdf in accumulate(binomial_pmf)))


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize the texts and return the dictionary-encoded words and the text offsets into them."""
    tokens_by_text = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = tokens_by_text.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[tokens_by_text.offsets.to_numpy()]
    return tokens.filter(is_word).dictionary_encode(), offsets


def _compute_signatures(
    batches: Batches, shingle_words: int, coordinates: int
) -> Batches:
    """Yield each text's shingle set size, set digest, MinHash signature and sketch.

    The sketch holds the low byte of each signature coordinate.
    """
    multipliers = mix64(np.arange(1, coordinates + 1)) | 1
    for batch in split_text_batches(batches, _SLICE_BYTES):
        words, offsets = _words(batch["text"])
        vocabulary = words.dictionary.to_numpy(False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.indices
        ]
        shingles, offsets = compute_shingle_keys(
            hashes, offsets, shingle_words, lambda a, b: mix64(a + b)
        )
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        signatures = np.zeros((len(batch), coordinates), np.uint64)
        for coordinate, multiplier in enumerate(multipliers):
            permuted = shingles * multiplier
            signatures[nonempty_rows, coordinate] = np.minimum.reduceat(
                permuted, offsets[nonempty_rows]
            )
        values = mix64((signatures + multipliers).ravel())
        shingle_sets = list(map(as_set, np.split(shingles, offsets[1:-1])))
        signature_offsets = np.arange(len(batch) + 1) * coordinates
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": list(map(len, shingle_sets)),
                "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                "signature": to_binary_array(values, signature_offsets),
                "sketch": to_binary_array(values.astype(np.uint8), signature_offsets),
            }
        )


def _build_postings(batches: Batches) -> Batches:
    """Yield a (bucket, item) posting for each signature value.

    Values are already hashed with their coordinate, so they serve directly as bucket keys.
    """
    for batch in split_text_batches(batches, _SLICE_BYTES, "signature"):
        values = get_utf8_buffers(batch["signature"])[0].view(np.int64)
        items = np.repeat(batch["item"].to_numpy(), len(values) // len(batch))
        yield pa.record_batch({"bucket": values, "item": items})


def _apply_prefix_filter(
    postings: DataFrame, min_matches: int, workspace: Workspace
) -> DataFrame:
    """Remove each item from its `min_matches - 1` longest posting lists.

    All items rank the lists in the same order, so two items that share `min_matches` lists both
    remain in the shortest of them.
    """
    longest_first = Window.partitionBy("item").orderBy(F.desc("size"), "bucket")
    ranked = postings.withColumn("rank", F.row_number().over(longest_first))
    prefixes = workspace.materialize(
        ranked.filter(F.col("rank") >= min_matches).select("bucket", "item")
    )
    return with_bucket_totals(prefixes).filter("size > 1")


def _find_links_to_heads(
    pairs: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    rule: _SimilarityRule,
    workspace: Workspace,
) -> DataFrame:
    """Return the pairs that pass both the sketch filter and the exact similarity check."""

    def filter_by_sketch(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            stacked_sketches, pair_indices = stack_pair_values(batch)
            candidate_pairs = _filter_candidate_pairs(
                pa.RecordBatch.from_struct_array(stacked_sketches), rule, pair_indices
            )
            yield batch.select(["item", "other"]).take(candidate_pairs[:, 0])

    pairs_with_sketches = with_pair_values(
        pairs, sketches.select("item", F.struct("n_shingles", "sketch"))
    )
    candidates = workspace.materialize(
        pairs_with_sketches.mapInArrow(filter_by_sketch, LINKS_SCHEMA)
    )
    candidate_items = candidates.select(
        F.explode(F.array("item", "other")).alias("item")
    )
    return workspace.materialize(
        filter_similar_pairs(
            candidates,
            _materialize_item_texts(candidate_items, texts, workspace),
            rule.sets_of,
        )
    )


def _find_cross_component_links(
    unresolved: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    rule: _SimilarityRule,
    tile_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Find links between the components of unresolved members without materializing their pairs.

    The first pass over the posting lists only identifies members that have a candidate. Those
    members are then regrouped from the many lists associated with a component into a single bucket,
    where their texts are compared.
    """

    def find_candidate_members(batch: pa.RecordBatch, tiles: Tiles) -> Batches:
        has_candidate = np.zeros(len(batch), bool)
        for pairs in iter_cross_component_pairs(batch, tiles):
            has_candidate[_filter_candidate_pairs(batch, rule, pairs)] = True
        yield batch.select(["largest", "item", "component"]).filter(has_candidate)

    def verify_candidates(batch: pa.RecordBatch, tiles: Tiles) -> Batches:
        candidates = (
            _filter_candidate_pairs(batch, rule, pairs)
            for pairs in iter_cross_component_pairs(batch, tiles)
        )
        yield find_spanning_links(batch, candidates, rule.sets_of(batch["text"]))

    schema = "largest long, item long, component long"
    candidate_members = compare_in_tiles(
        unresolved.join(sketches, "item"), find_candidate_members, schema, tile_size
    )
    members = workspace.materialize(
        candidate_members.distinct()
        .withColumnRenamed("largest", "bucket")
        .withColumn("probe", F.col("component") != F.col("bucket"))
        .join(sketches, "item")
    )
    members_with_texts = with_texts(
        members, _materialize_item_texts(members, texts, workspace), workspace
    )
    return workspace.materialize(
        compare_in_tiles(members_with_texts, verify_candidates, LINKS_SCHEMA, tile_size)
    )


def _materialize_item_texts(
    items: DataFrame, texts: DataFrame, workspace: Workspace
) -> DataFrame:
    # The set of ids grows with the corpus. A shuffle hash join avoids sorting the texts.
    item_ids = items.select("item").distinct().hint("shuffle_hash")
    return workspace.materialize(
        texts.toDF("item", "text").join(item_ids, "item", "left_semi")
    )


def _filter_candidate_pairs(
    batch: pa.RecordBatch, rule: _SimilarityRule, pairs: np.ndarray
) -> np.ndarray:
    """Return the row pairs with enough sketch collisions and set sizes that can meet the threshold.

    Sketches match wherever the signatures do, so they never undercount collisions.
    """
    left_sketches, right_sketches = get_utf8_buffers(batch["sketch"])[0].reshape(
        len(batch), -1
    )[pairs.T]
    sizes = batch["n_shingles"].to_numpy()[pairs]
    has_min_matches = (
        np.count_nonzero(left_sketches == right_sketches, axis=1) >= rule.min_matches
    )
    return pairs[
        has_min_matches
        & (100 * sizes.min(axis=1) >= rule.min_percent * sizes.max(axis=1))
    ]
