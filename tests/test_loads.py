"""Tests for load guarantees: stable surrogate keys, idempotency and failure recovery."""

from collections import defaultdict
from datetime import date, datetime

import pytest

from skyledger.operators import constraints
from skyledger.plans import catch_up, dimensions, merges, reload, staging
from skyledger.plans.extraction import QUARANTINED_RESPONSES
from skyledger.plans.steps import DuplicateKeyError
from skyledger.schemas import (
    DIM_CITY,
    DIM_CONDITIONS,
    DIM_COUNTRY,
    DIM_DATE,
    FACTS,
    STAGING,
    STAR_TABLES,
)
from skyledger.sources.blocks import DAYS_PER_BLOCK_SETTING
from skyledger.sources.warehouse import (
    ConstraintViolation,
    LoadTransaction,
    Warehouse,
    open_tables,
    read_table,
)
from tests.support import (
    assert_matches_sql_definition,
    assert_same_rows,
    changed_settings,
    day,
    failing_call,
    make_response,
    collect_sorted_rows,
    write_series,
    write_tables,
)

MARCH_1 = date(2025, 3, 1)
LOAD_TIME = datetime(2025, 3, 25, 6)
OLD_ROW = (41, "Old", "Varendor", MARCH_1, 1.0, "Fair", None, None)


@pytest.mark.parametrize(
    "job, table",
    [
        (dimensions.load_dim_date, DIM_DATE),
        (dimensions.load_dim_country, DIM_COUNTRY),
        (dimensions.load_dim_city, DIM_CITY),
        (dimensions.load_dim_conditions, DIM_CONDITIONS),
    ],
)
@pytest.mark.usefixtures("as_if_large")
def test_dimension_load_is_append_only_and_idempotent(
    spark, odd_dir, warehouse_dir, job, table
):
    existing_rows = collect_sorted_rows(read_table(spark, odd_dir, table))
    loaded_df = job(spark, odd_dir, warehouse_dir)
    assert (
        collect_sorted_rows(loaded_df.filter("NOT is_new").drop("is_new"))
        == existing_rows
    )
    new_ids = [
        new_id
        for (new_id,) in collect_sorted_rows(loaded_df.filter("is_new"), table.identity)
    ]
    assert len(set(new_ids)) == len(new_ids) and min(new_ids) > existing_rows[-1][0]
    rerun_df = job(spark, odd_dir, warehouse_dir)
    assert collect_sorted_rows(rerun_df) == [
        (*row, False) for row in collect_sorted_rows(loaded_df.drop("is_new"))
    ]


def test_new_date_ids_are_assigned_in_date_order(spark, odd_dir):
    new_rows = collect_sorted_rows(
        dimensions.load_dim_date(spark, odd_dir).filter("is_new")
    )
    assert new_rows == sorted(new_rows, key=lambda row: row[1])


def test_new_dimension_member_uses_most_frequent_attribute(spark, tmp_path):
    attributes = [
        ("A", "rare"),
        ("B", "usual"),
        ("B", "usual"),
        *[("Unlisted", "usual")] * 3,
    ]
    staging_rows = [
        (i, "Alba", country, MARCH_1, 1.0, "Fair", description)
        for i, (country, description) in enumerate(attributes)
    ]
    data_dir = write_tables(
        tmp_path, stage_observation=staging_rows, dim_country=[(1, "B"), (2, "A")]
    )
    assert collect_sorted_rows(dimensions.load_dim_city(spark, data_dir)) == [
        (1, "Alba", 1, True)
    ]
    assert collect_sorted_rows(dimensions.load_dim_conditions(spark, data_dir)) == [
        (1, "Fair", "usual", True)
    ]


def test_empty_batch_leaves_staging_unchanged(spark, tmp_path):
    failed_response = make_response(1, [day("2025-03-01")], status=500)
    data_dir = write_tables(
        tmp_path, api_responses=[failed_response], stage_observation=[OLD_ROW]
    )
    assert collect_sorted_rows(staging.stage_refresh(spark, data_dir)) == [OLD_ROW]


def test_failed_refresh_preserves_existing_rows(spark, tmp_path, warehouse_dir):
    batch = [make_response(1, [day("2025-03-01")])]
    data_dir = write_tables(tmp_path, api_responses=batch, stage_observation=[OLD_ROW])
    with failing_call(LoadTransaction, "replace"):
        staging.stage_refresh(spark, data_dir, warehouse_dir)
    assert collect_sorted_rows(read_table(spark, warehouse_dir, STAGING)) == [OLD_ROW]
    assert collect_sorted_rows(
        staging.stage_refresh(spark, data_dir, warehouse_dir, LOAD_TIME)
    ) == [(42, "Alba", "Brazil", MARCH_1, 20.0, "Fair", "Fair", LOAD_TIME)]


def test_staging_retains_last_successful_run(spark, tmp_path, warehouse_dir):
    payloads = [
        [],
        [day("2025-03-01", 2)],
        [day("2025-03-01", 3)] * 2,
        [day("2025-03-01"), None],
    ]
    responses = [
        make_response(i, payload, run_date=date(2025, 3, i))
        for i, payload in enumerate(payloads, 1)
    ]
    data_dir = write_tables(
        tmp_path, api_responses=responses, stage_observation=[OLD_ROW]
    )
    assert collect_sorted_rows(
        staging.stage_refresh_by_run(spark, data_dir, warehouse_dir)
    ) == [
        (date(2025, 3, 1), "empty", 1, None),
        (date(2025, 3, 2), "replaced", 1, date(2025, 3, 2)),
        (date(2025, 3, 3), "replaced", 2, date(2025, 3, 3)),
        (date(2025, 3, 4), "failed", 2, date(2025, 3, 3)),
    ]
    assert collect_sorted_rows(read_table(spark, warehouse_dir, STAGING), "temp") == [
        (3.0,),
        (3.0,),
    ]


def test_daily_load_without_observations_reloads_previous_batch(
    spark, tmp_path, warehouse_dir
):
    success_dir = write_tables(
        tmp_path / "a", api_responses=[make_response(1, [day("2025-03-01"), None])]
    )
    failure_dir = write_tables(
        tmp_path / "b", api_responses=[make_response(2, "busy", status=503)]
    )
    expected = [("Alba", MARCH_1, 6, "Brazil", "Fair", "Fair", 20.0)]
    for data_dir, reason in ((success_dir, "bad_date"), (failure_dir, "http_error")):
        assert (
            collect_sorted_rows(reload.daily_load(spark, data_dir, warehouse_dir))
            == expected
        )
        quarantined_df = read_table(spark, warehouse_dir, QUARANTINED_RESPONSES)
        assert collect_sorted_rows(quarantined_df, "reason") == [(reason,)]


def test_reload_resets_ids_and_maps_each_to_one_name(spark, odd_dir, warehouse_dir):
    Warehouse(spark, warehouse_dir).adopt(open_tables(spark, odd_dir))
    facts = reload.warehouse_reload(spark, odd_dir, warehouse_dir, LOAD_TIME).collect()
    assert len({fact.temperature_id for fact in facts}) == len(facts)
    names_by_id = defaultdict(set)
    for fact in facts:
        names_by_id["city", fact.city_id].add((fact.city_name, fact.country_name))
        names_by_id["condition", fact.condition_id].add(fact.condition_name)
    assert all(len(names) == 1 for names in names_by_id.values())
    star_tables = open_tables(spark, warehouse_dir)
    assert [
        collect_sorted_rows(star_tables.read(table), table.identity)[0]
        for table in STAR_TABLES
    ] == [(1,)] * 5
    assert set(collect_sorted_rows(star_tables.read(FACTS), "insert_time")) == {
        (LOAD_TIME,)
    }


def test_reload_preserves_star_schema_on_constraint_violation(
    spark, tmp_path, warehouse_dir
):
    write_series(tmp_path, {"Alba": [5, 6]})
    data_dir = write_tables(
        tmp_path, stage_observation=[(1, None, "Varendor", MARCH_1, 1.0, "Fair")]
    )
    with pytest.raises(ConstraintViolation, match="null city_name"):
        reload.warehouse_reload(spark, data_dir, warehouse_dir)
    before = open_tables(spark, data_dir)
    after = open_tables(spark, warehouse_dir)
    for table in STAR_TABLES:
        assert (
            collect_sorted_rows(after.read(table))
            == collect_sorted_rows(before.read(table))
            != []
        )


def test_restarted_reload_detects_staging_changes(spark, tmp_path, warehouse_dir):
    data_dir = write_tables(tmp_path, stage_observation=[OLD_ROW])
    with pytest.raises(reload.ReloadStopped):
        source = open_tables(spark, data_dir)
        reload.rebuild_star(Warehouse(spark, warehouse_dir), source, LOAD_TIME, True)
    write_tables(
        tmp_path, stage_observation=[(42, "Newer", "Varendor", MARCH_1, 2.0, "Fair")]
    )
    assert collect_sorted_rows(
        reload.warehouse_reload(spark, data_dir, warehouse_dir), "city_name"
    ) == [("Newer",)]


@pytest.mark.parametrize(
    "job",
    [
        merges.merge_fact,
        merges.rolling_window_merge,
        merges.incremental_load,
        catch_up.replay_daily_runs,
    ],
)
def test_merge_preserves_ids_and_is_idempotent(spark, odd_dir, warehouse_dir, job):
    existing_keys = collect_sorted_rows(
        read_table(spark, odd_dir, FACTS), "temperature_id", *FACTS.key
    )
    assert_matches_sql_definition(job, job(spark, odd_dir, warehouse_dir), odd_dir)
    merged_df = read_table(spark, warehouse_dir, FACTS).drop("insert_time")
    keys = collect_sorted_rows(merged_df, "temperature_id", *FACTS.key)
    assert (
        len(keys) > len(existing_keys) and keys[: len(existing_keys)] == existing_keys
    )
    assert len({row[0] for row in keys}) == len({row[1:] for row in keys}) == len(keys)
    job(spark, odd_dir, warehouse_dir)
    assert_same_rows(
        read_table(spark, warehouse_dir, FACTS).toArrow(), merged_df.toArrow()
    )


def test_daily_refreshes_and_merges_are_cumulative(spark, tmp_path, warehouse_dir):
    write_series(tmp_path, {"Alba": [5, 6]}, start=date(2025, 2, 27))
    for days in (
        [day("2025-02-28", 7), day("2025-03-01", 8)],
        [day("2025-03-01", 9, "Hail")],
    ):
        data_dir = write_tables(tmp_path, api_responses=[make_response(1, days)])
        staging.stage_refresh(spark, data_dir, warehouse_dir)
        facts_df = merges.incremental_load(spark, warehouse_dir, warehouse_dir)
    assert collect_sorted_rows(
        facts_df, "temperature_id", "condition_name", "temp", "merge_action"
    ) == [
        (0, "Fair", 5.0, "kept"),
        (1, "Fair", 7.0, "kept"),
        (2, "Hail", 9.0, "updated"),
    ]


def test_window_merge_leaves_rows_outside_window_unchanged(
    spark, tmp_path, warehouse_dir
):
    write_series(tmp_path, {"Alba": [5] * 200})
    staging_rows = [(d, "Alba", None, date(2024, 3, d), 9.0, "Fair") for d in (1, 6, 7)]
    data_dir = write_tables(tmp_path, stage_observation=staging_rows)
    # The window spans two fact table blocks, and the first has no staged rows.
    window_df = merges.rolling_window_merge(
        spark, data_dir, warehouse_dir, run_date=date(2024, 3, 6)
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(window_df, "full_date", "temp", "merge_action")
    ] == [
        *[(5.0, "kept")] * 4,
        (9.0, "updated"),
    ]
    assert read_table(spark, warehouse_dir, FACTS).filter("temp = 5").count() == 199
    assert (
        len(Warehouse(spark, warehouse_dir).current().manifest.blocks[FACTS.name]) == 1
    )


def test_table_retains_initial_block_size_after_config_change(
    spark, odd_dir, warehouse_dir
):
    def get_blocks():
        return Warehouse(spark, warehouse_dir).current().manifest.blocks[FACTS.name]

    merges.rolling_window_merge(
        spark, odd_dir, warehouse_dir, run_date=date(2025, 1, 2)
    )
    initial_blocks = get_blocks()
    with changed_settings(spark, {DAYS_PER_BLOCK_SETTING: 64}):
        merges.rolling_window_merge(
            spark, odd_dir, warehouse_dir, run_date=date(2025, 1, 3)
        )
    assert (
        len(initial_blocks),
        len(get_blocks()),
        len(initial_blocks.items() & get_blocks().items()),
    ) == (5, 6, 1)
    merged_df = merges.merge_fact(spark, odd_dir, warehouse_dir)
    expected_df = merges.merge_fact(spark, odd_dir).drop(
        "temperature_id", "merge_action"
    )
    assert_same_rows(merged_df.toArrow(), expected_df.toArrow())


def test_failed_incremental_load_does_not_commit_dimension_rows(
    spark, odd_dir, warehouse_dir
):
    with failing_call(merges, "upsert_facts"):
        merges.incremental_load(spark, odd_dir, warehouse_dir)
    cities = [
        collect_sorted_rows(read_table(spark, path, DIM_CITY))
        for path in (warehouse_dir, odd_dir)
    ]
    assert cities[0] == cities[1]


def test_replay_resumes_without_reapplying_runs(spark, odd_dir, warehouse_dir):
    job = catch_up.replay_daily_runs
    with failing_call(catch_up, "upsert_facts", number=2):
        job(spark, odd_dir, warehouse_dir, runs_per_commit=5)
    assert read_table(spark, warehouse_dir, catch_up.REPLAYED_RUNS).count() == 5
    assert_matches_sql_definition(job, job(spark, odd_dir, warehouse_dir), odd_dir)


@pytest.mark.parametrize(
    "job",
    [
        merges.merge_fact,
        merges.rolling_window_merge,
        merges.incremental_load,
        reload.warehouse_reload,
    ],
)
def test_strict_load_rejects_batch_with_duplicate_keys(
    spark, odd_dir, warehouse_dir, job
):
    with pytest.raises(DuplicateKeyError):
        job(spark, odd_dir, warehouse_dir, strict=True)
    before = open_tables(spark, odd_dir)
    after = open_tables(spark, warehouse_dir)
    assert after.fingerprint(*STAR_TABLES) == before.fingerprint(*STAR_TABLES)


def test_batch_validation_result_is_published(spark, odd_dir, empty_dir, warehouse_dir):
    for data_dir, is_rejected in ((odd_dir, True), (empty_dir, False)):
        conflict_count = merges.merge_conflicts(spark, data_dir, warehouse_dir).count()
        validation_df = read_table(spark, warehouse_dir, merges.BATCH_VALIDATION)
        assert collect_sorted_rows(validation_df) == [(is_rejected, conflict_count)]


@pytest.mark.parametrize(
    "fact, problem",
    [
        ((-64, 63, 1, None), "repeated temperature_id"),
        ((7, -1, 1, None), "repeated date_id and city_id"),
        ((None, 63, 1, None), "null temperature_id"),
        ((7, 63, 2, None), "unknown city_id"),
    ],
)
def test_error_message_identifies_violated_constraint(spark, tmp_path, fact, problem):
    data_dir = write_tables(
        tmp_path,
        dim_date=[(-1, date(2025, 1, 1)), (0, date(2025, 1, 2)), (63, MARCH_1)],
        dim_city=[(1, "Alba")],
        fact_observation=[(-64, -1, 1), (0, 0, 1), fact],
    )
    with pytest.raises(ConstraintViolation, match=f"with {problem}$"):
        constraints.enforce(open_tables(spark, data_dir), FACTS)
