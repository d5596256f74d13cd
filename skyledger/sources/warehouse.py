"""Versioned Parquet tables with atomic multi-table commits.

A load never writes to a directory that readers use. It writes new directories and then commits a
small manifest, `_versions/<number>.json`, listing the directories of every table. Readers use the
latest manifest, so they never see a partial load, and an aborted load has no visible effect.
"""

from __future__ import annotations

import copy
import hashlib
import json
import logging
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.changes import apply_changes
from skyledger.operators.constraints import ConstraintViolation, enforce
from skyledger.schemas import (
    ALL_TABLES,
    STAR_TABLES,
    FACTS_WITH_LINEAGE,
    WAREHOUSE_TABLES,
    Table,
)
from skyledger.sources import files
from skyledger.sources.blocks import DAYS_PER_BLOCK, DAYS_PER_BLOCK_SETTING, BlockLayout
from skyledger.sources.scratch import Scratch, new_output_path

log = logging.getLogger(__name__)

# Maximum number of directories per table; further appends trigger compaction.
MAX_FOLDERS = 32


class TableNotFoundError(LookupError):
    """The table does not exist in the warehouse."""


class ConcurrentLoadError(RuntimeError):
    """Another load committed first; this one changed nothing and can be retried."""


@dataclass
class Manifest:
    """Metadata for one version of a warehouse.

    Attributes:
        folders: data directories of each table.
        blocks: per table and block, a directory that supersedes that block's rows in `folders`.
        block_days: block size of each table, in days.
        last_ids: high-water mark of each identity column, populated on first lookup.
        notes: job progress markers, committed atomically with the rows they describe.
        is_guarded: whether every load must satisfy the star schema's key and referential
            integrity constraints.
    """

    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    blocks: dict[str, dict[str, str]] = field(default_factory=dict)
    block_days: dict[str, int] = field(default_factory=dict)
    last_ids: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    is_guarded: bool = False

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Manifest:
        return cls(**json.loads(files.read_text(spark, path)))

    def create(self, spark: SparkSession, path: str) -> None:
        files.create_text_atomically(spark, path, json.dumps(asdict(self), indent=1))


class Snapshot:
    """A view of the tables at one version, isolated from later loads."""

    def __init__(self, spark: SparkSession, manifest: Manifest):
        self.spark = spark
        self.manifest = manifest

    def holds(self, table: Table) -> bool:
        """Return whether the table is registered in the manifest."""
        return table.name in self.manifest.folders

    def is_stored(self, table: Table) -> bool:
        """Return whether the table is registered and its directories exist in storage."""
        folders = self.manifest.folders.get(table.name, ())
        return self.holds(table) and all(
            files.exists(self.spark, folder) for folder in folders
        )

    def has_rows(self, table: Table) -> bool:
        """Return whether any rows have been written to the table, using only the manifest."""
        return any(self._locations(table))

    def layout(self, table: Table) -> BlockLayout:
        """Return the table's block layout, initializing it from the Spark config if unset."""
        if table.name not in self.manifest.block_days:
            days = self.spark.conf.get(DAYS_PER_BLOCK_SETTING, str(DAYS_PER_BLOCK))
            self.manifest.block_days[table.name] = int(days)
        return BlockLayout(table.block_by, self.manifest.block_days[table.name])

    def read(self, table: Table, blocks: Collection[int] | None = None) -> DataFrame:
        """Read the table with its declared schema, optionally limited to the given blocks."""
        folders, rewritten_blocks = self._locations(table)
        df = self._scan(table, folders)
        if rewritten_blocks:
            df = df.filter(~self.layout(table).within(rewritten_blocks))
        if blocks is not None:
            df = df.filter(
                self.layout(table).within(set(blocks) - set(rewritten_blocks))
            )
            rewritten_blocks = {
                block: rewritten_blocks[block]
                for block in blocks
                if block in rewritten_blocks
            }
        if rewritten_blocks:
            df = df.union(self._scan(table, rewritten_blocks.values()))
        if not self.holds(table.change_log):
            return df
        block_filter = (
            F.lit(True) if blocks is None else self.layout(table).within(blocks)
        )
        return apply_changes(
            df, self.read(table.change_log).filter(block_filter), table.key
        )

    def fingerprint(self, *tables: Table) -> str:
        """Return a hash that changes whenever any of the tables changes."""
        digest = hashlib.sha256()
        for table in [
            *tables,
            *filter(self.holds, (table.change_log for table in tables)),
        ]:
            folders, rewritten_blocks = self._locations(table)
            fingerprints = [
                files.fingerprint_path(self.spark, folder) for folder in folders
            ]
            digest.update(
                json.dumps([fingerprints, sorted(rewritten_blocks.values())]).encode()
            )
        return digest.hexdigest()

    def _locations(self, table: Table) -> tuple[list[str], dict[int, str]]:
        if not self.holds(table):
            raise TableNotFoundError(table.name)
        rewritten_blocks = self.manifest.blocks.get(table.name, {})
        return self.manifest.folders[table.name], {
            int(n): path for n, path in rewritten_blocks.items()
        }

    def _scan(self, table: Table, folders: Collection[str]) -> DataFrame:
        if folders:
            return self.spark.read.schema(table.ddl).parquet(*folders)
        null_exprs = (
            f"CAST(NULL AS {sql_type}) AS {name}"
            for name, sql_type in table.columns.items()
        )
        return self.spark.range(0).selectExpr(*null_exprs).filter("false")


class LoadTransaction(Snapshot):
    """A warehouse transaction whose changes are invisible to other readers until `publish`.

    Use it as a context manager: on exit it deletes its scratch tables and any data that was
    neither committed nor checkpointed.
    """

    def __init__(self, warehouse: Warehouse, base_manifest: Manifest):
        super().__init__(warehouse.spark, copy.deepcopy(base_manifest))
        self.manifest.version += 1
        self.scratch = Scratch(self.spark)
        self._root = warehouse.root
        self._unclaimed: list[files.OwnedFolder] = []
        self._appended: dict[str, list[str]] = {}
        self._written: set[str] = set()
        self._truncated: set[str] = set()

    def __enter__(self) -> LoadTransaction:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.scratch.close()
        for folder in self._unclaimed:
            folder.remove()

    def create(self, *tables: Table) -> None:
        """Create any missing tables as empty tables."""
        for table in tables:
            self.manifest.folders.setdefault(table.name, [])

    def take_over(self, table: Table, source: Snapshot) -> None:
        """Shallow clone the table from `source`, referencing its data files in place."""
        name = table.name
        source_manifest = source.manifest
        self.manifest.folders[name] = list(source_manifest.folders[name])
        if name in source_manifest.blocks:
            self.manifest.blocks[name] = dict(source_manifest.blocks[name])
            self.manifest.block_days[name] = source_manifest.block_days[name]
        if source.holds(table.change_log):
            # Rebase the source's versions so changes logged in this warehouse sort after them.
            changes_df = source.read(FACTS_WITH_LINEAGE.change_log)
            rebased_df = changes_df.withColumn(
                "version", F.col("version") - source_manifest.version
            )
            self.append(FACTS_WITH_LINEAGE.change_log, rebased_df)
        for related_table in (table, *table.parents):
            self.manifest.last_ids.pop(related_table.identity, None)

    def last_id(self, table: Table) -> int:
        """Return the highest id assigned by the table or referenced by a foreign key.

        New ids start above it, so an orphaned foreign key cannot accidentally match a new row.
        """
        last_ids = self.manifest.last_ids
        if table.identity not in last_ids:
            child_tables = (
                other for other in WAREHOUSE_TABLES if table in other.parents
            )
            nonempty_tables = (
                t for t in (table, *child_tables) if self.holds(t) and self.has_rows(t)
            )
            max_ids = (
                self.read(t).agg(F.max(table.identity)).first()[0]
                for t in nonempty_tables
            )
            last_ids[table.identity] = max(
                (n for n in max_ids if n is not None), default=0
            )
        return last_ids[table.identity]

    def truncate(self, table: Table, restart_ids: bool = False) -> None:
        """Truncate the table, creating it if it does not exist."""
        if table.identity:
            self.manifest.last_ids[table.identity] = (
                0 if restart_ids else self.last_id(table)
            )
        self._truncated.add(table.name)
        self.manifest.folders[table.name] = []
        self.manifest.folders.pop(table.change_log.name, None)
        self.manifest.blocks.pop(table.name, None)
        self.manifest.block_days.pop(table.name, None)

    def append(self, table: Table, df: DataFrame) -> int:
        """Append `df` and return its row count. The table must have no rewritten blocks."""
        if self.manifest.blocks.get(table.name):
            raise ValueError(f"{table.name} is written block by block")
        folder, row_count = self._write(table, df)
        self.create(table)
        if row_count:
            self._add_folder(table, folder)
        return row_count

    def append_routed(self, df: DataFrame, table_name: Column, *tables: Table) -> None:
        """Append each row to the table in `tables` named by `table_name`, evaluating `df` once."""
        columns = {
            name: sql_type
            for table in tables
            for name, sql_type in table.columns.items()
        }
        routed_df = df.withColumn("table", table_name).filter(
            F.col("table").isNotNull()
        )
        folder, _ = self._write(
            Table(tables[0].name, columns), routed_df, split_by=["table"]
        )
        self.create(*tables)
        partitions = files.list_partitions(self.spark, folder, "table")
        for table in tables:
            if table.name in partitions:
                self._add_folder(table, partitions[table.name])

    def appended(self, table: Table) -> DataFrame:
        """Return the rows appended to the table in this transaction."""
        return self._scan(table, self._appended.get(table.name, ()))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from its current contents."""
        self.truncate(table)
        if table.block_by:
            # Cluster rows by day so scans can skip the files and pages of other days.
            df = df.withColumn("day", F.expr(table.block_by)).hint("rebalance", "day")
            df = df.sortWithinPartitions("day")
        self.append(table, df)

    def replace_blocks(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the blocks that have rows in `df`."""
        # Rebalancing coalesces a small block into one file and splits a large one across tasks.
        rebalanced_df = df.withColumn("block", self.layout(table).block()).hint(
            "rebalance", "block"
        )
        folder, _ = self._write(table, rebalanced_df, split_by=["block"])
        self.create(table)
        partitions = files.list_partitions(self.spark, folder, "block")
        self.manifest.blocks.setdefault(table.name, {}).update(partitions)
        if self.holds(table.change_log):
            is_rewritten = self.layout(table).within(set(map(int, partitions)))
            self.replace(
                table.change_log, self.read(table.change_log).filter(~is_rewritten)
            )

    def save_progress(self, step: str) -> None:
        """Checkpoint the uncommitted writes so a restarted load can resume from them."""
        self._unclaimed.clear()
        self.manifest.create(self.spark, self._progress_path(step))

    def resume(self, step: str) -> bool:
        """Restore this version's checkpoint for `step`, and return whether one was found."""
        path = self._progress_path(step)
        has_checkpoint = files.exists(self.spark, path)
        if has_checkpoint:
            self.manifest = Manifest.read(self.spark, path)
        return has_checkpoint

    def publish(self) -> Snapshot:
        """Commit all changes atomically, validating constraints first if `is_guarded` is set."""
        for table in STAR_TABLES if self.manifest.is_guarded else ():
            has_truncated_parent = any(
                parent.name in self._truncated for parent in table.parents
            )
            if has_truncated_parent or self._written & {
                table.name,
                table.change_log.name,
            }:
                enforce(self, table)
        # Exclude the directories from cleanup first: a commit that raises may still have succeeded.
        pending_folders, self._unclaimed = self._unclaimed, []
        version = self.manifest.version
        try:
            self.manifest.create(
                self.spark, f"{self._root}/_versions/{version:012}.json"
            )
        except FileExistsError as error:
            self._unclaimed = pending_folders
            raise ConcurrentLoadError(
                f"version {version} of {self._root} exists already"
            ) from error
        log.info("published version %d of %s", version, self._root)
        return Snapshot(self.spark, self.manifest)

    def _add_folder(self, table: Table, folder: str) -> None:
        """Add a directory to the table. At `MAX_FOLDERS`, first compact the smallest half."""
        folders = self.manifest.folders[table.name]
        if len(folders) >= MAX_FOLDERS:
            folders.sort(key=lambda path: files.size(self.spark, path))
            smallest_half = slice(MAX_FOLDERS // 2)
            compacted_path, _ = self._write(
                table, self._scan(table, folders[smallest_half]).hint("rebalance")
            )
            folders[smallest_half] = [compacted_path]
        folders.append(folder)
        self._appended.setdefault(table.name, []).append(folder)

    def _write(
        self, table: Table, df: DataFrame, split_by: Sequence[str] = ()
    ) -> tuple[str, int]:
        """Write `df` to a new directory, generating missing ids and checking NOT NULL constraints.

        Each write task generates ids from its own range. This avoids an extra pass over the data
        and keeps ids unique across task retries, but leaves gaps.
        """
        metric_exprs = [
            "count(*) AS rows",
            *(f"count({name}) AS {name}" for name in table.not_null),
        ]
        if table.identity:
            generated_id = F.monotonically_increasing_id() + (self.last_id(table) + 1)
            existing_id_cols = [table.identity] if table.identity in df.columns else []
            df = df.withColumn(
                table.identity, F.coalesce(*existing_id_cols, generated_id)
            )
            metric_exprs.append(f"max({table.identity}) AS last_id")
        folder = files.OwnedFolder(self.spark, f"{self._root}/{table.name}", "load")
        self._unclaimed.append(folder)
        self._written.add(table.name)
        observation = Observation()
        output_df = df.selectExpr(*_build_cast_expressions(table), *split_by)
        observed_df = output_df.observe(observation, *map(F.expr, metric_exprs))
        observed_df.write.partitionBy(*split_by).parquet(folder.path)
        metrics = observation.get
        if cols_with_nulls := [
            name for name in table.not_null if metrics[name] < metrics["rows"]
        ]:
            raise ConstraintViolation(
                f"{table.name} has rows with null {', '.join(cols_with_nulls)}"
            )
        if metrics.get("last_id") is not None:
            self.manifest.last_ids[table.identity] = max(
                metrics["last_id"], self.last_id(table)
            )
        log.info("wrote %d rows for %s", metrics["rows"], table.name)
        return folder.path, metrics["rows"]

    def _progress_path(self, step: str) -> str:
        return f"{self._root}/_progress/{self.manifest.version:012}-{step}.json"


class Warehouse:
    """Versioned tables stored under `root`, which defaults to a new path in shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(
            spark, root or new_output_path(spark, "warehouse")
        )

    def current(self) -> Snapshot:
        """Return the latest committed snapshot."""
        manifest_path = files.find_last_match(
            self.spark, f"{self.root}/_versions/*.json"
        )
        return Snapshot(
            self.spark,
            Manifest.read(self.spark, manifest_path) if manifest_path else Manifest(),
        )

    def begin(self) -> LoadTransaction:
        """Start a transaction based on the current version."""
        return LoadTransaction(self, self.current().manifest)

    def create(self, *tables: Table) -> Snapshot:
        """Create and commit any missing tables as empty tables."""
        snapshot = self.current()
        if all(snapshot.holds(table) for table in tables):
            return snapshot
        with LoadTransaction(self, snapshot.manifest) as load:
            load.create(*tables)
            return load.publish()

    def publish_table(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite one table in its own transaction and return the committed rows."""
        with self.begin() as load:
            load.replace(table, df)
            return load.publish().read(table)

    def adopt(self, source: Snapshot) -> None:
        """Initialize missing star schema and staging tables as shallow clones from `source`.

        The source files are read in place and never modified.
        """
        with self.begin() as load:
            tables_to_clone = [
                t for t in WAREHOUSE_TABLES if not load.holds(t) and source.is_stored(t)
            ]
            for table in tables_to_clone:
                load.take_over(table, source)
            if tables_to_clone:
                load.publish()


def open_tables(spark: SparkSession, data_dir: str) -> Snapshot:
    """Open the warehouse tables in `data_dir`, falling back to `<table>.parquet` for the rest."""
    warehouse = Warehouse(spark, data_dir)
    snapshot = warehouse.current()
    for table in ALL_TABLES:
        snapshot.manifest.folders.setdefault(
            table.name, [f"{warehouse.root}/{table.name}.parquet"]
        )
    return snapshot


def open_for_update(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> tuple[Snapshot, Warehouse]:
    """Return the source snapshot and target warehouse, cloning missing tables into the target."""
    source = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.adopt(source)
    return source, warehouse


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from `data_dir` with its declared schema."""
    return open_tables(spark, data_dir).read(table)


def _build_cast_expressions(table: Table) -> list[str]:
    return [
        f"CAST({name} AS {sql_type}) AS {name}"
        for name, sql_type in table.columns.items()
    ]
