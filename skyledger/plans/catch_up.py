"""Resumable batch processing of a backlog of daily runs.

Each job maintains a checkpoint table with one row per completed run, committed together with that
run's data. After an interruption, the checkpoint therefore identifies exactly which runs are
pending. Each batch of runs is processed in one pass and one commit; `runs_per_commit` limits how
much work an interruption can lose and does not affect the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import utc_now
from skyledger.operators import extract
from skyledger.operators.merge import INSERTED
from skyledger.plans.extraction import (
    INGESTED_OBSERVATIONS,
    ingest_responses,
    extract_valid_observations,
)
from skyledger.plans.steps import MergeResult, extend_dimensions, upsert_facts
from skyledger.schemas import API_RESPONSES, FACTS, Table
from skyledger.session import run_concurrently
from skyledger.sources import landing
from skyledger.sources.warehouse import LoadTransaction, Warehouse, open_for_update

RUNS_PER_COMMIT = 31

INGESTED_RUNS = Table(
    "ingested_runs",
    {
        "run_date": "date",
        "line_count": "bigint",
        "response_count": "bigint",
        "observation_count": "bigint",
        "temp_count": "bigint",
        "first_date": "date",
        "last_date": "date",
    },
    key=("run_date",),
)

REPLAYED_RUNS = Table(
    "replayed_runs",
    {
        "run_date": "date",
        "inserted_count": "bigint",
        "updated_count": "bigint",
        "fact_rows": "bigint",
    },
    key=("run_date",),
)

DAMAGED_LINES = Table("damaged_lines", {"run_date": "date", "damaged_line": "string"})


def ingest_landing_folder(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    runs_per_commit: int = RUNS_PER_COMMIT,
) -> DataFrame:
    """Append observations from new runs in a landing folder and return the checkpoint table.

    `data_dir` has one `run_date=yyyy-mm-dd` partition per run, with one JSON line per response. A
    partition must be complete at ingestion time because its files are not read again. Failed
    responses and malformed lines are quarantined.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    landed_runs = landing.list_landed_runs(spark, data_dir)
    for runs in _iter_pending_run_batches(
        warehouse, INGESTED_RUNS, landed_runs, runs_per_commit
    ):
        with warehouse.begin() as txn:
            _ingest_runs(txn, landing.read_runs(spark, data_dir, runs), runs)
            txn.publish()
    return warehouse.current().read(INGESTED_RUNS)


def replay_daily_runs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime | None = None,
    runs_per_commit: int = RUNS_PER_COMMIT,
) -> DataFrame:
    """Merge responses from missed runs into the existing star schema, oldest first.

    Return the checkpoint table, which records each run's insert and update counts (keyed on city
    and date) and the resulting fact table row count. Replaying a late-arriving run never
    overwrites data from a newer run.
    """
    source, warehouse = open_for_update(spark, data_dir, warehouse_dir)
    responses_df = source.read(API_RESPONSES)
    for runs in _iter_pending_run_batches(
        warehouse, REPLAYED_RUNS, _collect_run_dates(responses_df), runs_per_commit
    ):
        with warehouse.begin() as txn:
            batch_df = responses_df.filter(F.col("run_date").isin(*runs))
            _merge_runs(txn, batch_df, runs, load_time or utc_now())
            txn.publish()
    return warehouse.current().read(REPLAYED_RUNS)


def _collect_run_dates(df: DataFrame) -> set[date]:
    """Collect the distinct run dates to the driver; there is at most one run per calendar day."""
    return {run_date for (run_date,) in df.select("run_date").distinct().collect()}


def _iter_pending_run_batches(
    warehouse: Warehouse,
    checkpoint_table: Table,
    runs: Iterable[date],
    runs_per_commit: int,
) -> Iterator[list[date]]:
    """Yield batches of unprocessed runs, oldest first, creating the checkpoint table if needed."""
    if runs_per_commit < 1:
        raise ValueError("runs_per_commit must be at least 1")
    completed_runs = _collect_run_dates(
        warehouse.create(checkpoint_table).read(checkpoint_table)
    )
    pending_runs = sorted(set(runs) - completed_runs)
    for start in range(0, len(pending_runs), runs_per_commit):
        yield pending_runs[start : start + runs_per_commit]


def _fill_missing_runs(counts_df: DataFrame, runs: Sequence[date]) -> DataFrame:
    """Return counts for every run in `runs`, filling missing counts with zero."""
    all_runs_df = counts_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(runs))).alias("run_date")
    )
    return all_runs_df.join(counts_df, "run_date", "left").fillna(0)


def _ingest_runs(
    txn: LoadTransaction, lines_df: DataFrame, runs: Sequence[date]
) -> None:
    is_well_formed = F.col("damaged_line").isNull()
    deduped_df = txn.scratch.materialize(lines_df.groupBy(*lines_df.columns).count())
    run_concurrently(
        txn.spark,
        lambda: ingest_responses(
            txn, deduped_df.filter(is_well_formed).select(*API_RESPONSES.columns)
        ),
        lambda: txn.append(DAMAGED_LINES, deduped_df.filter(~is_well_formed)),
    )
    input_counts_df = deduped_df.groupBy("run_date").agg(
        F.sum("count").alias("line_count"),
        F.count_if(is_well_formed).alias("response_count"),
    )
    observation_stats_df = (
        txn.appended(INGESTED_OBSERVATIONS)
        .groupBy("run_date")
        .agg(
            F.count("*").alias("observation_count"),
            F.count("temp").alias("temp_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    txn.append(
        INGESTED_RUNS,
        _fill_missing_runs(
            input_counts_df.join(observation_stats_df, "run_date", "left"), runs
        ),
    )


def _merge_runs(
    txn: LoadTransaction,
    responses_df: DataFrame,
    runs: Sequence[date],
    load_time: datetime,
) -> None:
    observations_df = extract_valid_observations(txn, responses_df)
    txn.create(FACTS)
    initial_row_count, _ = run_concurrently(
        txn.spark,
        txn.read(FACTS).count,
        lambda: extend_dimensions(txn, observations_df),
    )
    merge_result = upsert_facts(
        txn,
        observations_df,
        load_time,
        order_by=("run_date", *extract.REPORT_ORDER),
        only_newer=True,
        runs=F.collect_set("run_date"),
    )
    # The unpartitioned window is safe: it holds only one row per run in this batch.
    cumulative_inserts = F.sum("inserted_count").over(Window.orderBy("run_date"))
    checkpoint_df = _fill_missing_runs(_count_changes_per_run(merge_result), runs)
    txn.append(
        REPLAYED_RUNS,
        checkpoint_df.withColumn("fact_rows", cumulative_inserts + initial_row_count),
    )


def _count_changes_per_run(merge_result: MergeResult) -> DataFrame:
    """Count each new fact as an insert for its earliest run; all other observations are updates."""
    changes_df = merge_result.rewritten().withColumn("run_date", F.explode("runs"))
    is_insert = (F.col("merge_action") == INSERTED) & (
        F.col("run_date") == F.array_min("runs")
    )
    return changes_df.groupBy("run_date").agg(
        F.count_if(is_insert).alias("inserted_count"),
        F.count_if(~is_insert).alias("updated_count"),
    )
