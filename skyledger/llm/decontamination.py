"""Detect benchmark contamination in documents using an Aho-Corasick automaton."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import cycle, repeat, takewhile
from math import ceil
from operator import eq

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from skyledger.llm.arrays import merge_spans
from skyledger.llm.corpus import Workspace, unique_column_name
from skyledger.operators.groups import union_all

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SEPARATORS = bytes(code for code in range(128) if not _WORD.match(chr(code)))
_NORMALISE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)

# Each benchmark word is encoded as one of these letters, and any other word as a space. The
# alphabet is kept small because the automaton searches a state's transitions linearly.
_LETTERS, _OTHER_WORD = string.ascii_letters, " "

_FINDINGS_SCHEMA = (
    "struct<n_words: long, n_hit: long, items: array<string>,"
    " spans: array<struct<first_word: long, end_word: long, start: long, end: long>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    item_fields: Sequence[str] = ("text",),
    window: int = 13,
    min_percent: int = 5,
    max_automaton_bytes: int = 2**22,
    output: str = "contamination",
) -> DataFrame:
    """Annotate documents where `text` shares `window` consecutive words with a benchmark item.

    Matching lowercases A-Z and ignores punctuation. Each of an item's `item_fields`, such as a
    question and its answer, is matched separately. A field shorter than the window must match in
    full. A benchmark with up to `max_automaton_bytes` of text (about 25 times that in memory per
    worker) needs one automaton and one scan, and does not shuffle the documents. A larger one is
    hash-partitioned into shards of that size with one scan each, giving the same result. Only the
    hits are materialized, then joined to the documents once on `doc_id` and a digest of the text.

    The `output` struct replaces any column of that name. It contains `n_words`, `n_hit` (words
    inside a matching window), `items` (distinct matched `item_id`s, sorted as strings), `spans`
    (half-open ranges of matched words, as word and character offsets into the original text) and
    `contaminated` (there are matches and they cover at least `min_percent` of the words).
    Null and empty texts have no words in either input, and long texts are never truncated. An item
    with a null id can match but is not listed. Rows are evaluated independently, regardless of
    their other columns, and an empty benchmark matches nothing.
    """
    spark = docs.sparkSession
    fields = F.array(*(F.col(field).cast("string") for field in item_fields))
    items = benchmark.select(
        F.col("item_id").cast("string"), F.explode(fields).alias("text")
    )
    items = items.where(F.col("text") != "").distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_shards = ceil(total_bytes / max_automaton_bytes)

    def scan_shard(
        shard: int, prior_hits: Column = F.lit(None).cast(_FINDINGS_SCHEMA)
    ) -> Column:
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        )
        broadcast = spark.sparkContext.broadcast(
            {"items": list(map(tuple, shard_items.collect()))}
        )
        return _make_scan_udf(broadcast, window)(_text_bytes(), prior_hits)

    if n_shards == 1:
        docs = docs.withColumn(output, scan_shard(0))
    else:
        docs = _with_hits(docs, map(scan_shard, range(1, n_shards)), output)
        docs = docs.withColumn(output, scan_shard(0, F.col(output)))
    findings = F.col(output)
    contaminated = (findings.n_hit > 0) & (
        100 * findings.n_hit >= min_percent * findings.n_words
    )
    return docs.withColumn(output, findings.withField("contaminated", contaminated))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all input columns."""
    findings_col = unique_column_name(docs, "contamination")
    annotated = find_contamination(docs, benchmark, output=findings_col, **options)
    return annotated.where(~F.col(findings_col).contaminated).drop(findings_col)


class WindowAutomaton:
    """Finds every occurrence of `window` consecutive words of an item in one pass over a text.

    Items are split into blocks of half a window, rounded up, so every window contains a full block.
    Only these blocks are indexed, encoded as one letter per word, so the automaton has at most one
    state per benchmark word. Each candidate block is verified by comparing the actual words of the
    text and the item, then extended in both directions.
    """

    def __init__(self, items: Sequence[tuple[str | None, str]], window: int):
        vocabulary, self._contexts = {}, {}
        for item_id, text in items:
            if words := text.encode().translate(_NORMALISE_TABLE).split():
                self._add(
                    item_id, tuple(map(vocabulary.setdefault, words, words)), window
                )
        self._letters = dict(zip(vocabulary, cycle(_LETTERS)))
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for block in self._contexts:
            self._automaton.add_word(self._spelt(block))
        self._automaton.make_automaton()

    def matches(
        self, words: list[bytes]
    ) -> Iterator[tuple[int, int, list[str | None]]]:
        """Yield the half-open word ranges covered by matching windows, with their item ids."""
        if not self._contexts:
            return
        for last_index, block_size in self._automaton.iter(self._spelt(words)):
            start = last_index + 1 - block_size
            end = last_index + 1
            contexts = self._contexts.get(tuple(words[start:end]), {})
            for (before, after, context_size), item_ids in contexts.items():
                left = _common_prefix_length(
                    before[::-1], words[max(start - context_size, 0) : start][::-1]
                )
                right = _common_prefix_length(after, words[end : end + context_size])
                if left + right >= context_size:
                    yield start - left, end + right, item_ids

    def _spelt(self, words: Sequence[bytes]) -> str:
        return "".join(map(self._letters.get, words, repeat(_OTHER_WORD)))

    def _add(self, item_id: str | None, words: tuple[bytes, ...], window: int) -> None:
        min_match_size = min(window, len(words))
        block_size = min_match_size if len(words) <= window else (window + 1) // 2
        context_size = min_match_size - block_size
        for start in range(0, len(words) - block_size + 1, block_size):
            end = start + block_size
            context = (
                words[max(start - context_size, 0) : start],
                words[end : end + context_size],
                context_size,
            )
            contexts = self._contexts.setdefault(words[start:end], {})
            if (item_ids := contexts.setdefault(context, [item_id]))[-1] != item_id:
                item_ids.append(item_id)


def _common_prefix_length(left: Sequence[bytes], right: Sequence[bytes]) -> int:
    return sum(takewhile(bool, map(eq, left, right)))


def _text_bytes() -> Column:
    return F.col("text").cast("string").cast("binary")


def _with_hits(docs: DataFrame, scans: Iterable[Column], output: str) -> DataFrame:
    """Add the combined `items` and `spans` of all scans to each document, or null if it has none.

    The join key includes the id to avoid skew when many documents have the same text.
    """
    workspace = Workspace(docs.sparkSession)
    key_col = unique_column_name(docs, f"{output}_key")
    join_key = F.struct(
        F.xxhash64("doc_id").alias("id"), F.sha2(_text_bytes(), 256).alias("digest")
    )
    scanned = (
        docs.select(join_key.alias(key_col), scan.alias("found")) for scan in scans
    )
    shard_hits = (
        workspace.materialize(df.where("found.n_hit > 0").distinct()) for df in scanned
    )
    agg_exprs = (
        F.flatten(F.collect_list(f"found.{f}")).alias(f) for f in ("items", "spans")
    )
    hits_by_doc = (
        union_all(shard_hits).groupBy(key_col).agg(F.struct(*agg_exprs).alias(output))
    )
    keyed_docs = docs.withColumn(key_col, join_key).drop(output)
    return keyed_docs.join(workspace.materialize(hits_by_doc), key_col, "left").drop(
        key_col
    )


def _make_scan_udf(
    broadcast: Broadcast, window: int
) -> Callable[[Column, Column], Column]:
    """Build a UDF that scans texts and merges the matches with the hits from earlier scans."""
    result_type = DataType.fromDDL(_FINDINGS_SCHEMA)

    @F.arrow_udf(result_type)
    def scan(texts: pa.Array, prior_hits: pa.Array) -> pa.Array:
        if "automaton" not in broadcast.value:
            broadcast.value["automaton"] = WindowAutomaton(
                broadcast.value["items"], window
            )
        findings = [
            _scan_text(
                broadcast.value["automaton"], text.as_py() or b"", prior.as_py() or {}
            )
            for text, prior in zip(texts, prior_hits)
        ]
        return pa.array(findings, to_arrow_type(result_type))

    return scan


def _scan_text(automaton: WindowAutomaton, text: bytes, prior_hits: dict) -> dict:
    words = text.translate(_NORMALISE_TABLE).split()
    hits = {
        (span["first_word"], span["end_word"]) for span in prior_hits.get("spans", ())
    }
    matched_ids = set(prior_hits.get("items", ()))
    for start, end, item_ids in automaton.matches(words):
        hits.add((start, end))
        matched_ids.update(item_ids)
    offsets = (
        [word.span() for word in _WORD.finditer(text.decode(errors="replace"))]
        if hits
        else []
    )
    spans = merge_spans(hits)
    return {
        "n_words": len(words),
        "n_hit": sum(end - start for start, end in spans),
        "items": sorted(matched_ids - {None}),
        "spans": [
            (start, end, offsets[start][0], offsets[end - 1][1]) for start, end in spans
        ],
    }
