"""Jobs that refresh, compact and correct the staging table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import timestamp_literal, utc_now
from skyledger.operators import extract
from skyledger.operators.groups import detect_skewed_keys, get_latest_per_key
from skyledger.operators.joins import skew_aware_left_join
from skyledger.operators.numbering import number_rows
from skyledger.operators.spellings import get_spelling_corrections
from skyledger.schemas import API_RESPONSES, DIM_CITY, STAGING, Table
from skyledger.session import run_concurrently
from skyledger.sources.warehouse import (
    LoadTransaction,
    Warehouse,
    open_for_update,
    read_table,
)

STAGING_RUNS = Table(
    "staging_runs",
    {
        "run_date": "date",
        "outcome": "string",
        "staged_rows": "bigint",
        "staged_run": "date",
    },
    key=("run_date",),
)

COMPACTED_STAGING = Table(
    "stage_compacted", STAGING.columns | {"version_count": "bigint"}, key=STAGING.key
)

_CORRECTED_STAGING = STAGING.with_columns(staged_as="string")

_BODIES_PER_TASK = 2**14


def flatten_ordered_responses(raw_responses: DataFrame) -> DataFrame:
    """Deduplicate and flatten responses in fetch order, ready for ID assignment.

    Bodies are shuffled and parsed once: the range partitioning used for sorting also co-locates
    duplicates. Only responses duplicated enough to cause skew are deduplicated beforehand.
    """
    sort_cols = ["fetched_at", "response_id"]
    if (
        is_skewed := detect_skewed_keys(
            raw_responses, ["response_id"], _BODIES_PER_TASK
        )
    ) is not None:
        deduplicated = extract.deduplicate_responses(raw_responses.filter(is_skewed))
        raw_responses = raw_responses.filter(~is_skewed).unionByName(deduplicated)
    partitioned = raw_responses.repartitionByRange(*sort_cols)
    responses = partitioned.dropDuplicates(sort_cols).sortWithinPartitions(*sort_cols)
    return extract.flatten_responses(responses).drop("run_date", "fetched_at")


def with_staging_ids(load: LoadTransaction, observations: DataFrame) -> DataFrame:
    """Assign sequential IDs to rows from `flatten_ordered_responses`.

    IDs continue from the last staging ID, so a higher ID means a more recent row.
    """
    return number_rows(
        observations, load.scratch, STAGING.identity, start=load.last_id(STAGING) + 1
    )


def replace_staging(
    load: LoadTransaction, batch: DataFrame, load_time: datetime
) -> bool:
    """Overwrite the staging table with a batch of observations that already have IDs.

    Return False and keep the existing rows if the batch is empty.
    """
    load.create(STAGING)
    if batch.isEmpty():
        return False
    load.replace(STAGING, batch.withColumn("insert_time", timestamp_literal(load_time)))
    return True


def deduplicate_staging(staged: DataFrame) -> DataFrame:
    """Return the latest row per city and date, with that key's row count as `version_count`."""
    return get_latest_per_key(
        staged, STAGING.key, ["id"], F.count("*").alias("version_count")
    )


def stage_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime = datetime(2025, 3, 25),
) -> DataFrame:
    """Atomically overwrite staging with the observations in the API responses and return it.

    IDs continue from the last staging ID in fetch order, and every row is stamped with
    `load_time`. Existing rows are kept if there are no observations, if a city or date is null,
    or if the load fails for any other reason.
    """
    source, warehouse = open_for_update(spark, data_dir, warehouse_dir)
    with warehouse.begin() as load:
        if replace_staging(
            load, _build_staging_batch(load, source.read(API_RESPONSES)), load_time
        ):
            load.publish()
        return load.read(STAGING)


def stage_refresh_by_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Refresh staging per run with strict validation and return its state after each run.

    A run's outcome is 'failed' if a successful API call returned an unparseable body or a day
    without a date, 'empty' if it returned no days, and 'replaced' otherwise. All runs are validated
    in one pass. Only the latest valid batch is written, since it would overwrite the earlier ones.
    """
    source, warehouse = open_for_update(spark, data_dir, warehouse_dir)
    responses = source.read(API_RESPONSES)
    with warehouse.begin() as load:
        load.create(STAGING)
        load.replace(
            STAGING_RUNS, _get_run_outcomes(responses, load.read(STAGING).count())
        )
        (last_valid_run,) = load.read(STAGING_RUNS).agg(F.max("staged_run")).first()
        if last_valid_run:
            run_responses = responses.filter(F.col("run_date") == last_valid_run)
            replace_staging(
                load, _build_staging_batch(load, run_responses), load_time or utc_now()
            )
        return load.publish().read(STAGING_RUNS)


def compact_staging(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the latest staged row per city and date, with its version count."""
    latest = deduplicate_staging(read_table(spark, data_dir, STAGING))
    return Warehouse(spark, warehouse_dir).publish_table(COMPACTED_STAGING, latest)


def unify_city_spellings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Normalize staged city names that differ only in case, accents or spaces.

    Loads match names exactly, so this prevents duplicate cities. Each variant maps to the name in
    the city dimension or, for a new city, to the most frequent staged spelling. Names already in
    the dimension are left unchanged, as are variants that match several of them. Rows keep their
    IDs, and `staged_as` holds the original name of the rows changed by this run.
    """
    source, warehouse = open_for_update(spark, data_dir, warehouse_dir)
    staged = source.read(STAGING)
    with warehouse.begin() as load:
        load.create(DIM_CITY)
        variants = get_spelling_corrections(staged, load.read(DIM_CITY))
        corrections = load.scratch.materialize(
            variants.withColumn("staged_as", F.col("city"))
        )
        joined = skew_aware_left_join(staged, corrections, "city", spread_by="id")
        load.replace(
            _CORRECTED_STAGING,
            joined.withColumn("city", F.coalesce("spelling", "city")),
        )
        return load.publish().read(_CORRECTED_STAGING)


def _build_staging_batch(load: LoadTransaction, raw_responses: DataFrame) -> DataFrame:
    successful = raw_responses.filter(extract.is_successful())
    flattened, _ = run_concurrently(
        load.spark,
        lambda: flatten_ordered_responses(successful),
        lambda: load.last_id(STAGING),
    )
    return with_staging_ids(
        load, extract.select_observations(flattened).drop("response_id", "day_index")
    )


def _get_run_outcomes(raw_responses: DataFrame, initial_row_count: int) -> DataFrame:
    error_count = F.count_if(extract.is_successful() & F.col("reason").isNotNull())
    day_count = F.count("date")
    outcome = (
        F.when(error_count > 0, "failed")
        .when(day_count == 0, "empty")
        .otherwise("replaced")
    )
    runs = (
        extract.flatten_responses(extract.deduplicate_responses(raw_responses))
        .groupBy("run_date")
        .agg(outcome.alias("outcome"), day_count.alias("days"))
    )
    # An unpartitioned window is safe here because there is only one row per run date.
    valid_batch = F.when(F.col("outcome") == "replaced", F.struct("run_date", "days"))
    last_valid_batch = F.last(valid_batch, ignorenulls=True).over(
        Window.orderBy("run_date")
    )
    return runs.select(
        "run_date",
        "outcome",
        F.coalesce(last_valid_batch["days"], F.lit(initial_row_count)).alias(
            "staged_rows"
        ),
        last_valid_batch["run_date"].alias("staged_run"),
    )
