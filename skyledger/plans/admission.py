"""Load unvalidated tables into a warehouse that enforces integrity constraints."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.groups import union_all
from skyledger.operators.joins import skew_aware_left_join
from skyledger.schemas import DIM_CITY, STAR_TABLES, FACTS_WITH_LINEAGE, Table
from skyledger.session import run_concurrently
from skyledger.sources.warehouse import (
    LoadTransaction,
    Snapshot,
    Warehouse,
    open_tables,
)

ADMITTED, DUPLICATE = "admitted", "duplicate"


def get_quarantine_table(table: Table) -> Table:
    """Return the table that stores `table`'s rejected rows in full, with their `outcome`.

    It shares the table's identity column, so a quarantined id is never reused.
    """
    return Table(
        f"rejected_{table.name}", table.columns | {"outcome": "string"}, table.identity
    )


def enforce_constraints(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the star schema's valid rows, enable constraints and return every row's outcome.

    Parent tables are validated first. A row whose non-null foreign key matches no admitted row is
    marked 'missing_date', 'missing_country', 'missing_city' or 'missing_condition', so rejections
    cascade to child rows. Among the remaining rows that share a natural key, all but the smallest
    id are marked 'duplicate'. Rejected rows are quarantined. Subsequent loads that violate a
    constraint cannot be published.
    """
    source = open_tables(spark, data_dir)
    with Warehouse(spark, warehouse_dir).begin() as load:
        root_tables = [table for table in STAR_TABLES if not table.parents]
        run_concurrently(
            spark,
            *(
                partial(_validate_and_load, load, source, table)
                for table in root_tables
            ),
        )
        for table in (DIM_CITY, FACTS_WITH_LINEAGE):
            _validate_and_load(load, source, table)
        load.manifest.is_guarded = True
        snapshot = load.publish()
    return union_all(_get_row_outcomes(snapshot, table) for table in STAR_TABLES)


def _validate_and_load(load: LoadTransaction, source: Snapshot, table: Table) -> None:
    flagged = load.scratch.materialize(
        _flag_missing_parents(source.read(table), table, load)
    )
    duplicate_keys = load.scratch.materialize(
        flagged.filter("outcome IS NULL")
        .groupBy(F.struct(*table.key).alias("key"))
        .agg(F.min(table.identity).alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    keyed = flagged.withColumn("key", F.struct(*table.key))
    duplicate_outcome = F.when(F.col(table.identity) > F.col("first_id"), DUPLICATE)
    validated = skew_aware_left_join(keyed, duplicate_keys, "key", table.identity)
    validated = validated.withColumn(
        "outcome", F.coalesce("outcome", duplicate_outcome)
    )
    load.replace(table, validated.filter("outcome IS NULL"))
    load.replace(
        get_quarantine_table(table),
        validated.filter("outcome IS NOT NULL").hint("rebalance"),
    )


def _flag_missing_parents(df: DataFrame, table: Table, snapshot: Snapshot) -> DataFrame:
    """Add an `outcome` column naming each row's first foreign key violation, or null if none."""
    outcome = F.lit(None).cast("string")
    for parent in table.parents:
        foreign_key = parent.identity
        match_column = f"has_{parent.name}"
        parent_ids = snapshot.read(parent).select(
            foreign_key, F.lit(True).alias(match_column)
        )
        df = skew_aware_left_join(df, parent_ids, foreign_key, table.identity)
        is_missing = F.isnotnull(foreign_key) & F.isnull(match_column)
        outcome = F.coalesce(
            outcome, F.when(is_missing, f"missing_{foreign_key.removesuffix('_id')}")
        )
    return df.select(*table.columns, outcome.alias("outcome"))


def _get_row_outcomes(snapshot: Snapshot, table: Table) -> DataFrame:
    valid_rows = snapshot.read(table).withColumn("outcome", F.lit(ADMITTED))
    return valid_rows.union(snapshot.read(get_quarantine_table(table))).select(
        F.lit(table.name).alias("table_name"),
        F.col(table.identity).alias("row_id"),
        "outcome",
    )
