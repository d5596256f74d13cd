"""Full reloads of the star schema from staging."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import in_calendar, timestamp_literal, utc_now
from skyledger.functions.temperature import is_finite
from skyledger.operators import constraints, extract
from skyledger.operators.groups import union_all
from skyledger.operators.merge import has_required_values, get_latest_facts
from skyledger.operators.numbering import range_partition_and_sort, number_rows
from skyledger.operators.star import StarSchema
from skyledger.plans.extraction import QUARANTINED_RESPONSES
from skyledger.plans.staging import (
    COMPACTED_STAGING,
    deduplicate_staging,
    replace_staging,
    flatten_ordered_responses,
    with_staging_ids,
)
from skyledger.plans.steps import (
    DuplicateKeyError,
    extend_dimensions,
    check_no_duplicate_keys,
)
from skyledger.schemas import (
    API_RESPONSES,
    DIM_CITY,
    DIMENSIONS,
    FACTS,
    STAGING,
    STAR_TABLES,
    FACTS_WITH_LINEAGE,
    Table,
)
from skyledger.session import run_concurrently
from skyledger.sources.scratch import Scratch
from skyledger.sources.warehouse import (
    LoadTransaction,
    Snapshot,
    Warehouse,
    open_for_update,
    read_table,
)

log = logging.getLogger(__name__)


class ReloadStopped(RuntimeError):
    """Raised when a reload stops early on request. Nothing is published; rerun it to finish."""


def rebuild_star(
    warehouse: Warehouse,
    source: Snapshot,
    load_time: datetime,
    stop_before_facts: bool = False,
    strict: bool = False,
    batch: Table = STAGING,
) -> Snapshot:
    """Rebuild the dimensions and facts from the `batch` table in `source`.

    Ids restart at 1. Readers see the previous version until all five tables are written and
    validated. A retry after an interruption reuses the checkpointed dimensions if the batch is
    unchanged. With `strict`, a batch with duplicate (city, date) keys raises `DuplicateKeyError`
    and nothing is published.
    """
    staged = source.read(batch)
    checkpoint_name = f"dimensions-{source.fingerprint(batch)}"
    with warehouse.begin() as load:
        if not load.resume(checkpoint_name):
            for table in STAR_TABLES:
                load.truncate(table, restart_ids=True)
            extend_dimensions(load, staged)
            load.save_progress(checkpoint_name)
        if strict:
            check_no_duplicate_keys(load, staged)
        if stop_before_facts:
            raise ReloadStopped("stopped with the dimensions built and no fact written")
        run_concurrently(
            load.spark,
            partial(_build_facts, load, staged, load_time),
            *(
                partial(constraints.enforce, load, table, just_written=True)
                for table in DIMENSIONS
            ),
        )
        return load.publish()


def daily_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Extract the responses, overwrite staging, rebuild the star schema and return the readings.

    Invalid records are quarantined without failing the load. For each city and date, the most
    recently fetched complete observation becomes the fact. If the responses contain no
    observations, the star schema is rebuilt from the existing staging data.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    load_time = load_time or utc_now()
    staging = _stage_responses(
        warehouse, read_table(spark, data_dir, API_RESPONSES), load_time
    )
    readings = StarSchema.of(rebuild_star(warehouse, staging, load_time)).readings()
    return readings.select(
        "city_name",
        "full_date",
        "weekday",
        "country_name",
        "condition_name",
        "description",
        "temp",
    )


def warehouse_reload(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Fully reload the star schema from staging and return the facts with their ids and names.

    For each city and date, the latest staged row with a temperature and conditions becomes the
    fact. Dates outside the calendar and cities never staged with a country are dropped (see
    `audit_dropped_rows`). With `strict`, a batch with duplicate (city, date) keys is rejected.
    """
    source, warehouse = open_for_update(spark, data_dir, warehouse_dir)
    snapshot = rebuild_star(warehouse, source, load_time or utc_now(), strict=strict)
    readings = StarSchema.of(snapshot).readings()
    id_columns = ("temperature_id", "date_id", "city_id", "condition_id")
    return readings.select(
        *id_columns, "full_date", "city_name", "country_name", "condition_name", "temp"
    )


def strict_reload(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Attempt a strict reload of raw staging, then of its latest row per city and date.

    An attempt is 'refused' if its batch has multiple loadable rows for a city and date, leaving the
    warehouse unchanged. Returns one row per attempt with its conflict count and the city count,
    fact count and mean temperature visible to readers afterwards.
    """
    source, warehouse = open_for_update(spark, data_dir, warehouse_dir)

    def attempt_reload(
        attempt_name: str, snapshot: Snapshot, batch: Table
    ) -> DataFrame:
        conflict_count = 0
        try:
            rebuild_star(
                warehouse, snapshot, load_time or utc_now(), strict=True, batch=batch
            )
        except DuplicateKeyError as exc:
            log.warning("the reload %s is refused: %s", attempt_name, exc)
            conflict_count = exc.conflict_count
        published = warehouse.create(*STAR_TABLES)
        city_count = published.read(DIM_CITY).agg(F.count("*")).scalar()
        return published.read(FACTS).agg(
            F.lit(attempt_name).alias("attempt"),
            F.lit("refused" if conflict_count else "loaded").alias("outcome"),
            F.lit(conflict_count).cast("bigint").alias("conflict_count"),
            city_count.alias("city_rows"),
            F.count("*").alias("fact_rows"),
            F.avg(F.when(is_finite(), F.col("temp"))).alias("avg_temp"),
        )

    raw_result = attempt_reload("as_staged", source, STAGING)
    with warehouse.begin() as load:
        load.replace(COMPACTED_STAGING, deduplicate_staging(source.read(STAGING)))
        return raw_result.union(attempt_reload("compacted", load, COMPACTED_STAGING))


def reload_restart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Simulate recovery: interrupt a reload, restart it, and return row counts for both phases.

    The 'stopped' counts match the previous version; 'restarted' matches an uninterrupted reload.
    """
    source, warehouse = open_for_update(spark, data_dir, warehouse_dir)
    load_time = load_time or utc_now()
    try:
        rebuild_star(warehouse, source, load_time, stop_before_facts=True)
    except ReloadStopped as exc:
        log.info("reload %s", exc)
    stopped_snapshot = warehouse.current()
    rebuild_star(warehouse, source, load_time)
    return _count_table_rows(stopped_snapshot, "stopped").union(
        _count_table_rows(warehouse.current(), "restarted")
    )


def assign_fact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential ids from 1 to the valid (date, city) keys in staging, in key order.

    The ids depend only on the set of keys, so they are deterministic across runs.
    """
    staged = read_table(spark, data_dir, STAGING)
    keys = (
        staged.filter(has_required_values() & in_calendar("date"))
        .select("date", "city")
        .distinct()
    )
    return number_rows(
        range_partition_and_sort(keys, "date", "city"), Scratch(spark), "temperature_id"
    )


def _build_facts(load: LoadTransaction, staged: DataFrame, load_time: datetime) -> None:
    facts = get_latest_facts(
        staged.withColumnRenamed("id", "stage_id"), load, ["stage_id"]
    )
    timestamped = facts.withColumn("insert_time", timestamp_literal(load_time))
    load.replace(
        FACTS.with_columns(stage_id=FACTS_WITH_LINEAGE.columns["stage_id"]), timestamped
    )
    constraints.enforce(load, FACTS, just_written=True)


def _stage_responses(
    warehouse: Warehouse, responses: DataFrame, load_time: datetime
) -> Snapshot:
    with warehouse.begin() as load:
        flattened = with_staging_ids(load, flatten_ordered_responses(responses))
        load.truncate(QUARANTINED_RESPONSES)
        is_staged, failure_count = run_concurrently(
            load.spark,
            lambda: replace_staging(
                load, extract.select_observations(flattened), load_time
            ),
            lambda: load.append(
                QUARANTINED_RESPONSES,
                extract.select_failures(flattened).hint("rebalance"),
            ),
        )
        if failure_count:
            log.warning(
                "%d failed responses and bad days are in quarantine", failure_count
            )
        if not is_staged:
            log.warning(
                "the responses hold no observation; staging keeps its previous rows"
            )
        return load.publish()


def _count_table_rows(snapshot: Snapshot, phase: str) -> DataFrame:
    return union_all(
        snapshot.read(table).agg(
            F.lit(phase).alias("phase"),
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for table in STAR_TABLES
    )
