"""Strict JSON parsing with the variant type. Functions take column names or SQL expressions.

Unlike a fixed schema, a variant distinguishes a missing key from a null value, and the number `12`
from the string `"12"`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Matches a JSON string (including the colon after a key) or the text up to the next string.
_TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+"\s*+:?|[^"]++|"'
_NUMBER_WIDTH = 10


def end_sentinel(text: str) -> Column:
    """Return the SHA-256 digest of `text` as a sentinel that cannot occur in the text itself."""
    return F.expr(f"sha2({text}, 256)")


def parse_with_sentinel(text: str, mark: str) -> Column:
    """Parse `[text, mark]` into a variant for use with `document_part`.

    Spark's parser stops after the first value and ignores trailing content. The sentinel `mark` is
    parsed as the second element only if the text is exactly one JSON value.

    Whether the parser accepts duplicate keys depends on the session, so rejected text is parsed
    again with a unique numeric prefix on each key. The prefixes are then stripped from the document
    and the objects in its arrays, keeping the last value per key. Deeper keys are never read.
    """

    def build_parse_sql(document: str) -> str:
        return f"""try_parse_json('[' || {document} || ', "' || {mark} || '"]')"""

    prefixed_sql = f"""array_join(transform(
        regexp_extract_all({text}, r'{_TOKEN}', 0),
        (token, n) -> if(
            token LIKE '"%:', '"' || lpad(n, {_NUMBER_WIDTH}, '0') || substr(token, 2), token
        )
    ), '')"""
    nested_array_sql = _transform_array_sql(
        "value", "element", _transform_object_sql("element", "value")
    )
    fallback_sql = _transform_array_sql(
        build_parse_sql(prefixed_sql),
        "document",
        _transform_object_sql("document", nested_array_sql),
    )
    may_be_object = f"endswith(btrim({text}, ' \\t\\r\\n'), '}}')"
    return F.expr(
        f"coalesce({build_parse_sql(text)}, if({may_be_object}, {fallback_sql}, NULL))"
    )


def document_part(marked: str, mark: str, path: str, sql_type: str) -> Column:
    """Extract `path` (e.g. `.days`) as `sql_type`, or null on invalid JSON or a type mismatch."""
    is_valid = f"try_variant_get({marked}, '$[1]', 'string') = {mark}"
    return F.expr(
        f"if({is_valid}, try_variant_get({marked}, '$[0]{path}', '{sql_type}'), NULL)"
    )


def json_type(value: str) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    return F.expr(f"""CASE substring_index(schema_of_variant({value}), '<', 1)
            WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END""")


def as_string(value: str) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.expr(f"if(schema_of_variant({value}) = 'STRING', string({value}), NULL)")


def as_number(value: str) -> Column:
    """Return a JSON number as a double, or null for any other type, including numeric strings."""
    is_string_or_boolean = f"schema_of_variant({value}) IN ('STRING', 'BOOLEAN')"
    return F.expr(f"if({is_string_or_boolean}, NULL, try_cast({value} AS double))")


def as_iso_date(text: str) -> Column:
    """Parse `text` as a strict yyyy-MM-dd date, returning null if it is invalid."""
    return F.expr(f"if({text} RLIKE r'{_ISO_DATE}', try_cast({text} AS date), NULL)")


def _transform_array_sql(variant: str, element: str, transform_sql: str) -> str:
    """Build SQL that applies `transform_sql` to each `element`. Non-arrays become JSON null."""
    elements_sql = f"transform(try_cast({variant} AS array<variant>), {element} -> {transform_sql})"
    return f"coalesce(to_variant_object({elements_sql}), parse_json('null'))"


def _transform_object_sql(variant: str, transform_sql: str) -> str:
    """Build SQL that strips numeric key prefixes and applies `transform_sql` to each `value`.

    Duplicate keys keep their last value. Non-objects are left unchanged.
    """
    key_sql = f"substr(entry.key, {_NUMBER_WIDTH + 1})"
    deduplicated_sql = f"""aggregate(
        map_entries(try_cast({variant} AS map<string, variant>)),
        CAST(map() AS map<string, variant>),
        (seen, entry) -> map_concat(
            map_filter(seen, (key, _) -> key != {key_sql}), map({key_sql}, entry.value)
        )
    )"""
    values_sql = f"transform_values({deduplicated_sql}, (_, value) -> {transform_sql})"
    return f"coalesce(to_variant_object({values_sql}), {variant})"
