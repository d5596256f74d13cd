"""Tests that warehouse loads commit atomically and delete only the files they wrote."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from skyledger.schemas import DIM_CITY, DIM_COUNTRY, FACTS
from skyledger.sources.blocks import DAYS_PER_BLOCK
from skyledger.sources.scratch import Scratch, get_shared_folder
from skyledger.sources.warehouse import (
    ConcurrentLoadError,
    TableNotFoundError,
    Warehouse,
    open_tables,
)
from tests.support import collect_sorted_rows, write_tables


@pytest.fixture
def warehouse(spark, warehouse_dir):
    return Warehouse(spark, warehouse_dir)


def make_countries_df(spark, *names):
    return spark.sql("SELECT explode(?) AS country_name", args=[list(names)])


def read_parquet_bytes(folder):
    return {path: path.read_bytes() for path in Path(folder).rglob("*.parquet")}


def test_load_is_invisible_to_readers_until_published(spark, warehouse):
    warehouse.publish_table(DIM_COUNTRY, make_countries_df(spark, "Old"))
    snapshot_before = warehouse.current()
    with warehouse.begin() as txn:
        txn.replace(DIM_COUNTRY, make_countries_df(spark, "New"))
        txn.create(DIM_CITY)
        assert collect_sorted_rows(warehouse.current().read(DIM_COUNTRY)) == [
            (1, "Old")
        ]
        with pytest.raises(TableNotFoundError):
            warehouse.current().read(DIM_CITY)
        txn.publish()
    assert collect_sorted_rows(warehouse.current().read(DIM_COUNTRY)) == [(2, "New")]
    assert collect_sorted_rows(snapshot_before.read(DIM_COUNTRY)) == [(1, "Old")]


def test_unpublished_load_cleans_up_its_files(spark, warehouse, warehouse_dir):
    warehouse.publish_table(DIM_COUNTRY, make_countries_df(spark, "Old"))
    files_before = read_parquet_bytes(warehouse_dir)
    with warehouse.begin() as txn:
        txn.replace(DIM_COUNTRY, make_countries_df(spark, "New"))
    assert read_parquet_bytes(warehouse_dir) == files_before


def test_second_concurrent_load_fails_to_publish(spark, warehouse):
    with warehouse.begin() as first_txn, warehouse.begin() as second_txn:
        first_txn.append(DIM_COUNTRY, make_countries_df(spark, "First"))
        second_txn.append(DIM_COUNTRY, make_countries_df(spark, "Second"))
        first_txn.publish()
        with pytest.raises(ConcurrentLoadError):
            second_txn.publish()
    assert collect_sorted_rows(warehouse.current().read(DIM_COUNTRY)) == [(1, "First")]


def test_surrogate_keys_are_unique_across_partitions_and_loads(spark, warehouse):
    countries_df = spark.range(100, numPartitions=5).selectExpr(
        "string(id) AS country_name"
    )
    for _ in range(2):
        with warehouse.begin() as txn:
            assert txn.append(DIM_COUNTRY, countries_df) == 100
            txn.publish()
    assert (
        len(
            set(
                collect_sorted_rows(warehouse.current().read(DIM_COUNTRY), "country_id")
            )
        )
        == 200
    )


def test_repeated_appends_are_compacted_to_max_folders(spark, warehouse, monkeypatch):
    monkeypatch.setattr("skyledger.sources.warehouse.MAX_FOLDERS", 4)
    for name in "ABCDEFG":
        with warehouse.begin() as txn:
            txn.append(DIM_COUNTRY, make_countries_df(spark, name))
            assert collect_sorted_rows(txn.appended(DIM_COUNTRY), "country_name") == [
                (name,)
            ]
            snapshot = txn.publish()
    assert collect_sorted_rows(snapshot.read(DIM_COUNTRY)) == list(
        enumerate("ABCDEFG", 1)
    )
    assert len(snapshot.manifest.folders[DIM_COUNTRY.name]) == 4


def test_new_surrogate_key_does_not_collide_with_orphaned_foreign_key(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(
        tmp_path, dim_country=[(1, "Old")], dim_city=[(1, "Orphan", 2)]
    )
    warehouse.adopt(open_tables(spark, data_dir))
    with warehouse.begin() as txn:
        txn.append(DIM_COUNTRY, make_countries_df(spark, "New"))
        assert collect_sorted_rows(txn.appended(DIM_COUNTRY)) == [(3, "New")]


def test_replace_blocks_preserves_other_blocks_and_adopted_files(
    spark, warehouse, tmp_path
):
    date_ids = [-1, 0, DAYS_PER_BLOCK - 1, DAYS_PER_BLOCK]
    fact_rows = [
        (row_id, date_id, 1, 1, 5.0) for row_id, date_id in enumerate(date_ids)
    ]
    data_dir = write_tables(tmp_path / "data", fact_observation=fact_rows)
    files_before = read_parquet_bytes(data_dir)
    warehouse.adopt(open_tables(spark, data_dir))
    for _ in range(2):
        with warehouse.begin() as txn:
            block_df = txn.read(FACTS, [0])
            txn.replace_blocks(FACTS, block_df.withColumn("temp", block_df.temp + 1))
            txn.publish()
    temps = collect_sorted_rows(warehouse.current().read(FACTS), "date_id", "temp")
    assert temps == list(zip(date_ids, [5.0, 7.0, 7.0, 5.0]))
    assert read_parquet_bytes(data_dir) == files_before


def test_scratch_tables_are_written_to_shared_folder_and_deleted_on_close(spark):
    with Scratch(spark) as scratch:
        (uri,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
        path = Path(uri.removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
