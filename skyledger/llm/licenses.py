"""Detect license names and notices in Spark SQL using a positional index of their rare words."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from math import ceil, log
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import array_literal
from skyledger.llm.corpus import prevent_inlining
from skyledger.llm.license_templates import NAMES, NOTICES, Template

# A word is a run of ASCII letters, digits and non-ASCII characters.
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_NORMALISE_TABLE = ascii_uppercase + _SEPARATORS, ascii_lowercase + " " * len(
    _SEPARATORS
)

# A vote is a packed integer: template id in the high bits, candidate start in the low bits.
_TEMPLATE_BITS = 40
_START_BIAS = 2**32

_ENTRY_SCHEMA = """struct<
    label: string, is_name: boolean, length: int, drift: int, votes: int, total_weight: double,
    key_phrases: array<string>, weights: array<struct<word: string, weight: double>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = NAMES + NOTICES,
    min_score: float = 0.6,
    drift: int = 4,
) -> DataFrame:
    """Match license templates against each `text`, lowercasing A-Z and ignoring punctuation.

    The first scan computes the document frequency of each template word. An inverted index stores
    the positions of each template's rarest words. In the second scan, every indexed word in a
    document votes for the position where its template would start. A position is a candidate when
    half of a template's postings agree to within `drift` words. It matches if the text there has
    all key phrases and covers at least `min_score` of the template's total inverse document
    frequency (IDF) weight. Texts are never shuffled.

    Returns `doc_id`, `n_words` and `matches` for each row. Matches are sorted by template and
    start, and contain `label`, `is_name`, `start` (zero-based word offset) and `score` (0 to 1).
    Null and empty texts have no words or matches, and long texts are never truncated. Rows with
    null or duplicate ids are scanned as usual. Other columns are ignored, and empty input gives
    empty output.
    """
    normalized = F.translate(
        F.coalesce(F.col("text").cast("string"), F.lit("")), *_NORMALISE_TABLE
    )
    words = F.array_remove(F.split(normalized, " "), "")
    tokenized = docs.select("doc_id", prevent_inlining(words).alias("words"))
    vocabulary = sorted(
        {word for template in templates for word in _words(template.text)}
    )
    postings, entries = _build_inverted_index(
        templates, _compute_idf(tokenized, vocabulary), drift
    )
    entries = array_literal(entries, _ENTRY_SCHEMA)
    candidate_votes = _find_candidate_matches(F.col("votes"), entries)
    return (
        tokenized.withColumn(
            "votes", prevent_inlining(_compute_votes(F.col("words"), postings))
        )
        .withColumn(
            "found",
            prevent_inlining(
                _verify_matches(F.col("words"), candidate_votes, entries, min_score)
            ),
        )
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            _deduplicate_matches(F.col("found")).alias("matches"),
        )
    )


def _words(text: str) -> list[str]:
    return [
        word
        for word in text.translate(str.maketrans(*_NORMALISE_TABLE)).split(" ")
        if word
    ]


def _compute_idf(docs: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Compute each word's smoothed IDF. The vocabulary size bounds the number of rows collected."""
    doc_terms = F.array_distinct(F.filter("words", lambda word: word.isin(vocabulary)))
    # Words are never empty, so use the empty string as a sentinel to count documents.
    exploded = docs.select(F.explode(F.array_append(doc_terms, "")).alias("word"))
    doc_freqs = dict(exploded.groupBy("word").count().collect())
    return {
        w: 1 + log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(w, 0)))
        for w in vocabulary
    }


def _build_inverted_index(
    templates: Sequence[Template], idf: dict[str, float], drift: int
) -> tuple[dict[str, list[int]], list[dict]]:
    """Build each rare word's postings (its votes at position 0) and each template's metadata."""
    postings, entries = defaultdict(list), []
    for template_id, template in enumerate(templates):
        words = _words(template.text)
        words_by_idf = sorted(set(words), key=lambda word: (-idf[word], word))
        rare_words = words_by_idf[: max(2, ceil(len(words_by_idf) / 2))]
        offsets = [offset for offset, word in enumerate(words) if word in rare_words]
        for offset in offsets:
            postings[words[offset]].append(
                (template_id << _TEMPLATE_BITS) + _START_BIAS - offset
            )
        phrases = template.key_phrases or [template.text]
        entries.append(
            {
                "label": template.label,
                "is_name": not template.key_phrases,
                "length": len(words),
                "drift": drift if template.key_phrases else 0,
                "votes": min(len(offsets), max(2, ceil(len(offsets) / 2))),
                "key_phrases": [f" {' '.join(_words(phrase))} " for phrase in phrases],
                "weights": [
                    {"word": word, "weight": idf[word]} for word in words_by_idf
                ],
                "total_weight": sum(idf[word] for word in words_by_idf),
            }
        )
    return postings, entries


def _compute_votes(words: Column, postings: dict[str, list[int]]) -> Column:
    """Return the votes of all indexed words in a document, sorted by template and start."""
    index = F.from_json(F.lit(json.dumps(postings)), "map<string, array<bigint>>")

    def get_word_votes(word: Column, position: Column) -> Column:
        shifted_votes = F.transform(index[word], lambda vote: vote + position)
        return F.when(word.isin(list(postings)), shifted_votes)

    return F.sort_array(F.flatten(F.array_compact(F.transform(words, get_word_votes))))


def _get_template_entry(vote: Column, entries: Column) -> Column:
    return entries[F.shiftright(vote, _TEMPLATE_BITS).cast("int")]


def _find_candidate_matches(votes: Column, entries: Column) -> Column:
    """Return the median of each run of votes that meets its template's threshold within `drift`."""

    def get_median_vote(vote: Column, position: Column) -> Column:
        entry = _get_template_entry(vote, entries)
        has_enough_votes = (
            F.get(votes, position + entry.votes - 1) <= vote + entry.drift
        )
        return F.when(
            has_enough_votes, F.get(votes, position + F.shiftright(entry.votes, 1))
        )

    return F.array_distinct(F.array_compact(F.transform(votes, get_median_vote)))


def _verify_matches(
    words: Column, candidate_votes: Column, entries: Column, min_score: float
) -> Column:
    """Keep the candidates that contain all key phrases and score at least `min_score`."""

    def build_candidate(vote: Column) -> Column:
        entry = _get_template_entry(vote, entries)
        start = (vote % 2**_TEMPLATE_BITS - _START_BIAS).cast("int")
        span_start = F.greatest(start - entry.drift, F.lit(0))
        span_words = F.slice(
            words, span_start + 1, start + entry.length + entry.drift - span_start
        )
        text = F.concat(F.lit(" "), F.array_join(span_words, " "), F.lit(" "))
        return F.struct(
            vote.alias("vote"),
            entry.alias("entry"),
            start.alias("start"),
            text.alias("text"),
        )

    def has_key_phrases(candidate: Column) -> Column:
        return F.forall(
            candidate.entry.key_phrases, lambda phrase: candidate.text.contains(phrase)
        )

    def add_score(candidate: Column) -> Column:
        missing_terms = F.filter(
            candidate.entry.weights,
            lambda term: ~candidate.text.contains(
                F.concat(F.lit(" "), term.word, F.lit(" "))
            ),
        )
        missing_weight = F.aggregate(
            missing_terms, F.lit(0.0), lambda acc, term: acc + term.weight
        )
        return candidate.withField(
            "score", 1 - missing_weight / candidate.entry.total_weight
        )

    candidates = F.filter(
        F.transform(candidate_votes, build_candidate), has_key_phrases
    )
    return F.filter(
        F.transform(candidates, add_score), lambda match: match.score >= min_score
    )


def _deduplicate_matches(matches: Column) -> Column:
    """Deduplicate nearby matches, since a reworded notice can match at several start positions."""

    def is_first(match: Column, position: Column) -> Column:
        return (position == 0) | (
            match.vote - F.get(matches, position - 1).vote > match.entry.drift
        )

    return F.transform(
        F.filter(matches, is_first),
        lambda match: F.struct(
            match.entry.label.alias("label"),
            match.entry.is_name.alias("is_name"),
            F.greatest(match.start, F.lit(0)).cast("long").alias("start"),
            match.score.alias("score"),
        ),
    )
