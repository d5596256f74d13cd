"""Reusable load steps. Each modifies a `LoadTransaction` and leaves publishing to the caller."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from skyledger.functions.dates import timestamp_literal
from skyledger.operators import dimensions
from skyledger.operators.merge import (
    INSERTED,
    KEPT,
    find_conflicting_keys,
    update_matched_rows,
    get_latest_facts,
)
from skyledger.operators.numbering import number_rows
from skyledger.schemas import (
    DIM_CITY,
    DIM_CONDITIONS,
    DIM_COUNTRY,
    DIM_DATE,
    DIMENSIONS,
    FACTS,
    FACTS_WITH_LINEAGE,
    Table,
)
from skyledger.session import run_concurrently
from skyledger.sources.warehouse import LoadTransaction, Snapshot

# A merge that changes more blocks than this rewrites the whole table into fewer, larger files.
MAX_REWRITTEN_BLOCKS = 366

# A change log is compacted into its table when it reaches this fraction of the table's row count.
LOG_COMPACTION_RATIO = 0.5


class DuplicateKeyError(ValueError):
    """Raised when a strict load finds duplicate (date, city) keys in its batch."""

    def __init__(self, conflict_count: int, city: str, day: date):
        super().__init__(
            f"{conflict_count} cities and dates repeat, such as {city} on {day}"
        )
        self.conflict_count = conflict_count


def grow_calendar(load: LoadTransaction) -> None:
    """Insert missing dates into the date dimension, with IDs increasing in date order."""
    date_id = F.col("day_no") + load.last_id(DIM_DATE)
    missing = dimensions.find_missing_dates(load.read(DIM_DATE))
    load.append(DIM_DATE, missing.withColumn("date_id", date_id))


def grow_countries(load: LoadTransaction, staged: DataFrame) -> None:
    """Insert new staged countries into the country dimension."""
    _add_members(
        load,
        DIM_COUNTRY,
        dimensions.find_missing_countries(staged, load.read(DIM_COUNTRY)),
    )


def grow_cities(load: LoadTransaction, staged: DataFrame) -> None:
    """Insert new staged cities with a known country into the city dimension."""
    _add_cities(load, dimensions.count_city_country_pairs(staged))


def grow_conditions(load: LoadTransaction, staged: DataFrame) -> None:
    """Insert new staged conditions into the conditions dimension."""
    missing = dimensions.find_missing_conditions(staged, load.read(DIM_CONDITIONS))
    _add_members(load, DIM_CONDITIONS, missing)


def extend_dimensions(load: LoadTransaction, staged: DataFrame) -> None:
    """Create the four dimensions if needed and insert the members that the staged rows require."""

    def add_locations() -> None:
        city_country_counts = load.scratch.materialize(
            dimensions.count_city_country_pairs(staged)
        )
        grow_countries(load, city_country_counts)
        _add_cities(load, city_country_counts)

    load.create(*DIMENSIONS)
    run_concurrently(
        load.spark,
        add_locations,
        lambda: grow_conditions(load, staged),
        lambda: grow_calendar(load),
    )


def check_no_duplicate_keys(load: LoadTransaction, staged: DataFrame) -> None:
    """Raise `DuplicateKeyError` if multiple loadable rows have the same date and city."""
    conflicts = find_conflicting_keys(staged, load)
    count, example = conflicts.agg(
        F.count("*"), F.min(F.struct("city", "date"))
    ).first()
    if count:
        raise DuplicateKeyError(count, *example)


def log_changes(load: LoadTransaction, table: Table, changes: DataFrame) -> None:
    """Upsert rows by key, or delete them if `is_removed` is true.

    Changes are appended to the table's change log and merged on read. The log is compacted into
    the table only once it reaches `LOG_COMPACTION_RATIO` of the table's size, which keeps write
    amplification low regardless of where in the table the changed rows are.
    """
    if "is_removed" not in changes.columns:
        changes = changes.withColumn("is_removed", F.lit(False))
    if not load.has_rows(table):
        load.replace(table, changes.filter("NOT is_removed"))
        return
    metadata = load.manifest.notes
    capacity_key = f"{table.change_log.name}_room"
    if capacity_key not in metadata or not load.holds(table.change_log):
        metadata[capacity_key] = LOG_COMPACTION_RATIO * load.read(table).count()
    versioned = changes.withColumn("version", F.lit(load.manifest.version)).hint(
        "rebalance"
    )
    metadata[capacity_key] -= load.append(table.change_log, versioned)
    if metadata[capacity_key] < 0:
        load.replace(table, load.read(table))


@dataclass(frozen=True)
class MergeResult:
    """Result of an upsert into the fact `table` of the `tables` snapshot.

    `blocks` holds the rewritten blocks, or None if the whole table was rewritten.
    """

    tables: Snapshot
    table: Table
    blocks: set[int] | None

    def rewritten(self) -> DataFrame:
        """Return the facts in the rewritten blocks, each with its `merge_action`."""
        return self.tables.read(self.table, self.blocks)

    def facts(self) -> DataFrame:
        """Return all facts after the merge, each with its `merge_action`."""
        action = F.col("merge_action")
        if self.blocks is not None:
            was_rewritten = self.tables.layout(self.table).within(self.blocks)
            action = F.when(was_rewritten, action).otherwise(KEPT).alias("merge_action")
        return self.tables.read(self.table).select(*FACTS.columns, action)


def upsert_facts(
    load: LoadTransaction,
    staged: DataFrame,
    load_time: datetime,
    order_by: Sequence[str] = ("stage_id",),
    only_newer: bool = False,
    **extra_aggs: Column,
) -> MergeResult:
    """Upsert the latest loadable row per date and city, rewriting only the affected days.

    Args:
        order_by: columns that determine the latest row; `stage_id` is the staged row's `id`.
        only_newer: skip facts already set by a later row, so batches can arrive out of order.
        extra_aggs: aggregates over each fact's loadable rows, output alongside its `merge_action`.
    """
    latest, blocks = _materialize_latest_facts(
        load, staged, load_time, order_by, **extra_aggs
    )
    existing = load.read(FACTS_WITH_LINEAGE, blocks)
    updated = update_matched_rows(
        existing,
        latest,
        FACTS_WITH_LINEAGE,
        order_by,
        only_newer,
        carry=list(extra_aggs),
    )
    merged = _union_new_facts(load, updated, latest, existing)
    annotated_table = FACTS_WITH_LINEAGE.with_columns(
        **dict(merged.select("merge_action", *extra_aggs).dtypes)
    )
    if blocks is None:
        load.replace(annotated_table, merged)
    else:
        load.replace_blocks(annotated_table, merged)
    return MergeResult(load, annotated_table, blocks)


def log_newer_facts(
    load: LoadTransaction,
    staged: DataFrame,
    load_time: datetime,
    order_by: Sequence[str] = ("stage_id",),
) -> None:
    """Upsert like `upsert_facts` with `only_newer`, but write only new and changed facts."""
    latest, blocks = _materialize_latest_facts(load, staged, load_time, order_by)
    matched = load.read(FACTS_WITH_LINEAGE, blocks).join(
        latest, list(FACTS.key), "left_semi"
    )
    updated = update_matched_rows(
        matched, latest, FACTS_WITH_LINEAGE, order_by, only_newer=True
    )
    changed = updated.filter(F.col("merge_action") != KEPT)
    log_changes(
        load, FACTS_WITH_LINEAGE, _union_new_facts(load, changed, latest, matched)
    )


def materialize_with_blocks(
    load: LoadTransaction, table: Table, df: DataFrame
) -> tuple[DataFrame, set[int] | None]:
    """Materialize `df` and return it with the table blocks it touches (None if too many).

    Blocks are collected as an observed metric during the write, which avoids a second scan. The
    set is small because it is bounded by the number of dates.
    """
    metrics = Observation()
    observed = df.observe(
        metrics, F.collect_set(load.layout(table).block()).alias("blocks")
    )
    materialized = load.scratch.materialize(observed)
    blocks = set(metrics.get["blocks"])
    return materialized, blocks if len(blocks) <= MAX_REWRITTEN_BLOCKS else None


def _materialize_latest_facts(
    load: LoadTransaction,
    staged: DataFrame,
    load_time: datetime,
    order_by: Sequence[str],
    **extra_aggs: Column,
) -> tuple[DataFrame, set[int] | None]:
    """Materialize the latest staged facts and return them with the blocks they touch."""
    load.create(FACTS)
    aggregates = (agg.alias(name) for name, agg in extra_aggs.items())
    latest = get_latest_facts(
        staged.withColumnRenamed("id", "stage_id"), load, order_by, *aggregates
    )
    timestamped = latest.withColumn("insert_time", timestamp_literal(load_time))
    # Prefetch the last ID before the write, overlapping the lookup with this scan.
    facts_and_blocks, _ = run_concurrently(
        load.spark,
        lambda: materialize_with_blocks(load, FACTS, timestamped),
        lambda: load.last_id(FACTS),
    )
    return facts_and_blocks


def _union_new_facts(
    load: LoadTransaction, df: DataFrame, latest: DataFrame, existing: DataFrame
) -> DataFrame:
    """Union `df` with the `latest` facts missing from `existing`, giving those consecutive IDs."""
    new_facts = latest.join(existing, list(FACTS.key), "left_anti")
    numbered = number_rows(
        new_facts, load.scratch, FACTS.identity, start=load.last_id(FACTS) + 1
    )
    inserted = numbered.withColumn("merge_action", F.lit(INSERTED))
    return df.unionByName(inserted, allowMissingColumns=True)


def _add_cities(load: LoadTransaction, city_country_counts: DataFrame) -> None:
    missing = dimensions.find_missing_cities(
        city_country_counts, load.read(DIM_COUNTRY), load.read(DIM_CITY)
    )
    _add_members(load, DIM_CITY, missing)


def _add_members(load: LoadTransaction, dimension: Table, members: DataFrame) -> None:
    # Each write task consumes a range of IDs, so rebalance to use no more tasks than needed.
    load.append(dimension, members.hint("rebalance"))
