"""Validation of declared table constraints that Parquet cannot enforce."""

from __future__ import annotations

from collections.abc import Sequence
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.groups import union_all
from skyledger.operators.joins import fits_broadcast, skew_aware_left_join
from skyledger.schemas import Table
from skyledger.sources.scratch import Scratch

if TYPE_CHECKING:
    from skyledger.sources.warehouse import Snapshot


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint declared by their table."""


def key_report(source: Snapshot, table: Table) -> DataFrame:
    """Report the number of rows, duplicated values and surplus rows for each unique key.

    A cheap check finds the violated keys first; only those need a full count per value.
    """
    df = source.read(table)
    violations = _collect_violations(
        [_check_unique_key(df, table, key) for key in table.unique_keys]
    )
    reports = []
    for key in table.unique_keys:
        if _duplicate_key_message(key) in violations:
            is_duplicate = " AND ".join(
                ["count > 1", *(f"{column} IS NOT NULL" for column in key)]
            )
            input_df = df.groupBy(*key).count()
            count_exprs = (
                "sum(count)",
                f"count_if({is_duplicate})",
                f"sum(if({is_duplicate}, count - 1, 0))",
            )
        else:
            input_df = df
            count_exprs = ("count(*)", "0L", "0L")
        report_df = input_df.selectExpr(
            f"'{table.name}'", f"'{','.join(key)}'", *count_exprs
        )
        reports.append(
            report_df.toDF(
                "table_name",
                "key_columns",
                "row_count",
                "repeated_keys",
                "surplus_rows",
            )
        )
    return union_all(reports)


def build_null_report(source: Snapshot, table: Table) -> DataFrame:
    """Report each column's row, null and NaN counts and whether it is required, in one scan."""
    column_stats = ", ".join(
        f"""struct(
            '{table.name}' AS table_name,
            '{column}' AS column_name,
            {column in table.not_null} AS is_required,
            count(*) AS row_count,
            count(*) - count({column}) AS null_count,
            {f"count_if(isnan({column}))" if sql_type == "double" else "0L"} AS nan_count)"""
        for column, sql_type in table.columns.items()
    )
    return (
        source.read(table)
        .selectExpr(f"array({column_stats}) AS report")
        .select(F.inline("report"))
    )


def find_orphan_keys(source: Snapshot, table: Table) -> DataFrame:
    """Return one row per non-null foreign key reference with no match in its parent table.

    If a parent is too large to broadcast, the distinct foreign keys are anti-joined to it first.
    The child table is then joined to only the missing keys, which usually avoids shuffling it.
    """
    df = source.read(table)
    orphan_exprs = []
    for parent in table.parents:
        column = parent.identity
        match_flag = f"matched_{parent.identity}"
        ids_df = source.read(parent).select(column)
        is_missing = f"{match_flag} IS NULL"
        if not fits_broadcast(ids_df):
            missing_df = (
                source.read(table)
                .select(column)
                .distinct()
                .join(ids_df, column, "left_anti")
            )
            ids_df = Scratch(source.spark).materialize(missing_df)
            is_missing = match_flag
        df = skew_aware_left_join(
            df, ids_df.withColumn(match_flag, F.lit(True)), column, table.identity
        )
        orphan_exprs.append(f"if({is_missing}, {column}, NULL) AS {column}")
    foreign_keys = [parent.identity for parent in table.parents]
    return (
        df.selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.identity} AS row_id",
            *orphan_exprs,
        )
        .dropna(how="all", subset=foreign_keys)
        .unpivot(["table_name", "row_id"], foreign_keys, "column_name", "missing_id")
        .filter("missing_id IS NOT NULL")
        .select("table_name", "column_name", "row_id", "missing_id")
    )


def enforce(source: Snapshot, table: Table, just_written: bool = False) -> None:
    """Raise `ConstraintViolation` if a not-null, unique or foreign key constraint is violated.

    The not-null check is skipped if `just_written` is set, since the write already performed it.
    """
    df = source.read(table)
    checks = [_check_unique_key(df, table, key) for key in table.unique_keys]
    if not just_written:
        checks.append(_check_required_values(df, table))
    if table.parents:
        checks.append(
            find_orphan_keys(source, table).selectExpr(
                "'unknown ' || column_name AS problem"
            )
        )
    if violations := _collect_violations(checks):
        raise ConstraintViolation(f"{table.name} has rows with {', '.join(violations)}")


def _check_unique_key(df: DataFrame, table: Table, key: Sequence[str]) -> DataFrame:
    """Return at least one `problem` row if the key has duplicates, and none otherwise.

    Each range of 64 consecutive ids or dates is packed into one bitmap, shrinking the shuffle by up
    to 64 times. A bucket with more rows than set bits contains a duplicate.
    """
    bitmap_column = next(
        (column for column in key if table.columns[column] != "string"), "0"
    )
    ordinal = (
        f"unix_date({bitmap_column})"
        if table.columns.get(bitmap_column) == "date"
        else bitmap_column
    )
    bucket_key = [
        F.expr(f"shiftright({ordinal}, 6)"),
        *(column for column in key if column != bitmap_column),
    ]
    has_duplicates = F.expr(
        f"count(*) > bit_count(bit_or(shiftleft(1L, int({ordinal} & 63))))"
    )
    return (
        df.dropna(subset=list(key))
        .groupBy(*bucket_key)
        .agg(has_duplicates.alias("repeats"))
        .filter("repeats")
        .selectExpr(f"'{_duplicate_key_message(key)}' AS problem")
    )


def _duplicate_key_message(key: Sequence[str]) -> str:
    return f"repeated {' and '.join(key)}"


def _check_required_values(df: DataFrame, table: Table) -> DataFrame:
    cases = " ".join(
        f"WHEN {column} IS NULL THEN 'null {column}'" for column in table.not_null
    )
    has_null = " OR ".join(f"{column} IS NULL" for column in table.not_null)
    return df.filter(has_null).selectExpr(f"CASE {cases} END AS problem")


def _collect_violations(checks: Sequence[DataFrame]) -> list[str]:
    """Collect the distinct violation messages. There is at most one per constraint."""
    return sorted(message for (message,) in union_all(checks).distinct().collect())
