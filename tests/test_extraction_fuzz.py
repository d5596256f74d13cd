"""Fuzz test comparing extraction with Python's JSON parser on randomly corrupted bodies."""

import json
import re
from datetime import date
from random import Random

from skyledger.plans.extraction import extract_failures, extract_observations
from tests.support import day, make_response, collect_sorted_rows, write_tables

FUZZ_VALUES = [
    None,
    True,
    0,
    -7,
    21.5,
    1e-7,
    1e22,
    "",
    "12",
    'é"\\\n',
    [],
    ["2025-03-01"],
    {"temp": 1},
]
FUZZ_FRAGMENTS = [*"{}[]\",:'\\ \t\n\x00.-+e10", "", "null", "NaN", "/**/", "\ufeff"]


def make_fuzzed_body(rng):
    days = [day(f"2025-02-{rng.randint(26, 29)}") for _ in range(rng.randint(0, 2))]
    for element in days:
        element[rng.choice([*element, "description"])] = rng.choice(FUZZ_VALUES)
    document = rng.choice(
        [{"days": days}] * 8 + [{"days": rng.choice(FUZZ_VALUES)}, days]
    )
    text = json.dumps(document, ensure_ascii=rng.random() < 0.5)
    for _ in range(rng.randint(0, 2)):
        offset = rng.choice([0, len(text), *rng.choices(range(len(text) + 1), k=6)])
        text = (
            text[:offset]
            + rng.choice(FUZZ_FRAGMENTS)
            + text[offset + rng.randint(0, 1) :]
        )
    return text


def parse_date(element):
    text = element.get("datetime") if isinstance(element, dict) else None
    try:
        return date.fromisoformat(re.fullmatch(r"\d{4}-\d\d-\d\d", text)[0])
    except (TypeError, ValueError):
        return None


def reference_parse(body):
    """Return (day index, parsed values or failure reason) pairs for a response body."""
    try:
        # NaN is not valid JSON; using `int` as parse_constant rejects it.
        document = json.loads(body, parse_constant=int)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return [(-1, "bad_body")]
    if not isinstance(days := document.get("days", []), list):
        return [(-1, "bad_days")]
    return enumerate(
        parse_day_values(element) if parse_date(element) else "bad_date"
        for element in days
    )


def parse_day_values(element):
    def cast_or_none(value, *allowed_types):
        return allowed_types[0](value) if type(value) in allowed_types else None

    texts = element.get("conditions"), element.get("description")
    conditions, description = (cast_or_none(text, str) for text in texts)
    description = description if "description" in element else conditions
    return (
        parse_date(element),
        cast_or_none(element.get("temp"), float, int),
        conditions,
        description,
    )


def test_extraction_matches_strict_parser_on_fuzzed_bodies(spark, tmp_path):
    rng = Random(5)
    bodies = dict(enumerate(make_fuzzed_body(rng) for _ in range(5000)))
    data_dir = write_tables(
        tmp_path, api_responses=[make_response(*item) for item in bodies.items()]
    )
    expected = [
        (response_id, *pair)
        for response_id, body in bodies.items()
        for pair in reference_parse(body)
    ]

    failures = collect_sorted_rows(
        extract_failures(spark, data_dir), "response_id", "day_index", "reason"
    )
    assert failures == [row for row in expected if isinstance(row[2], str)]
    observations = collect_sorted_rows(
        extract_observations(spark, data_dir).drop("city", "country")
    )
    assert observations == [
        (*row[:2], *row[2]) for row in expected if isinstance(row[2], tuple)
    ]
