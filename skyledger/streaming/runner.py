"""Run streaming queries that write to a warehouse.

Late data must never be dropped, so there is no watermark to let Spark's state store evict state.
Jobs keep their state in warehouse tables instead and commit it with each micro-batch's results.
Batches are idempotent, which gives exactly-once semantics across restarts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.operators import extract
from skyledger.operators.groups import union_all
from skyledger.schemas import Table
from skyledger.sources.blocks import BlockLayout
from skyledger.sources.streams import read_stream
from skyledger.sources.warehouse import LoadTransaction, Snapshot, Warehouse

_ID_RANGES = 256


@dataclass(frozen=True)
class TriggerOptions:
    """Trigger and batch size settings, which never affect a stream's result.

    Attributes:
        files_per_batch: maximum number of files per micro-batch.
        poll_seconds: polling interval for new files; None processes available files and stops.
    """

    files_per_batch: int = 1000
    poll_seconds: int | None = None


class StreamJob:
    """A named streaming job that checkpoints to its warehouse so it can resume after a restart."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        warehouse_dir: str | None,
        trigger_options: TriggerOptions,
    ):
        self.warehouse = Warehouse(spark, warehouse_dir)
        self._name = name
        self._pace = trigger_options

    def read(self, data_dir: str, table: Table) -> DataFrame:
        """Read the table as a streaming DataFrame."""
        return read_stream(
            self.warehouse.spark, data_dir, table, self._pace.files_per_batch
        )

    def load(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[LoadTransaction, DataFrame], object],
        *tables: Table,
    ) -> Snapshot:
        """Apply each micro-batch to `tables` in its own transaction; return the final snapshot."""

        def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with self.warehouse.begin() as load:
                process_batch(load, batch_df)
                load.publish()

        self.warehouse.create(*tables)
        self.run(stream_df.writeStream.foreachBatch(load_batch))
        return self.warehouse.current()

    def run(self, writer: DataStreamWriter) -> None:
        """Start the query from its last checkpoint and wait for it to terminate."""
        if self._pace.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self._pace.poll_seconds} seconds")
        query = writer.start(
            checkpointLocation=f"{self.warehouse.root}/_streams/{self._name}"
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def deduplicate_deliveries(
    batch_df: DataFrame, snapshot: Snapshot, *target_tables: Table
) -> DataFrame:
    """Deduplicate responses and drop those whose id already exists in any of `target_tables`.

    Only the id ranges present in the batch are scanned, even if it includes a few very old ids.
    """
    responses_df = extract.deduplicate_responses(batch_df)
    existing_id_dfs = [
        snapshot.read(t).select("response_id")
        for t in target_tables
        if snapshot.has_rows(t)
    ]
    if not existing_id_dfs:
        return responses_df
    min_id, max_id = (
        batch_df.agg(F.min("response_id"), F.max("response_id")).fillna(0).first()
    )
    id_ranges = BlockLayout("response_id", (max_id - min_id) // _ID_RANGES + 1)
    seen_ids_df = (
        union_all(existing_id_dfs)
        .filter(id_ranges.within(id_ranges.blocks_of(batch_df)))
        .distinct()
    )
    return responses_df.join(seen_ids_df, "response_id", "left_anti")
