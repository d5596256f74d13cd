"""Helpers for writing small test tables, querying them with SQL and comparing results."""

import json
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from skyledger.definitions import expand_subqueries, get_sql_definition
from skyledger.schemas import ALL_TABLES

# Disable broadcast joins and partition coalescing so Spark plans small tables like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def write_file(path, table, rows):
    """Write row tuples to a single Parquet file. Trailing nulls may be omitted."""
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in table.columns.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.columns, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, **rows_by_table):
    """Write the given tables and create any other missing tables as empty."""
    for table in ALL_TABLES:
        path = folder / f"{table.name}.parquet"
        if table.name in rows_by_table or not path.exists():
            write_file(path, table, rows_by_table.get(table.name, []))
    return str(folder)


def write_series(folder, temps_by_city, start=date(2024, 1, 1)):
    """Write a single-country star schema from daily temperatures per city; None skips a day."""
    num_days = max(map(len, temps_by_city.values()))
    return write_tables(
        folder,
        dim_date=[(offset, start + timedelta(offset)) for offset in range(num_days)],
        dim_country=[(1, "Varendor")],
        dim_conditions=[(1, "Fair")],
        dim_city=[(city_id, name, 1) for city_id, name in enumerate(temps_by_city)],
        fact_observation=[
            (city_id * num_days + offset, offset, city_id, 1, float(temp))
            for city_id, temps in enumerate(temps_by_city.values())
            for offset, temp in enumerate(temps)
            if temp is not None
        ],
    )


def make_response(
    response_id, body, city="Alba", run_date=date(2025, 3, 1), status=200, hour=6
):
    """Build an `api_responses` row. A list body is serialized as the JSON `days` array."""
    body_text = json.dumps({"days": body}) if isinstance(body, list) else body
    return (
        response_id,
        city,
        run_date,
        datetime.combine(run_date, time(hour)),
        status,
        body_text,
    )


def day(datetime_text, temp=20, conditions="Fair", **extra_fields):
    """Build one element of a response's `days` array."""
    return {
        "datetime": datetime_text,
        "temp": temp,
        "conditions": conditions,
        **extra_fields,
    }


@contextmanager
def changed_settings(spark, values):
    """Temporarily override Spark session settings."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def failing_call(owner, name, number=1):
    """Patch a function to raise after call `number` completes, and expect the block to fail."""
    original_func = getattr(owner, name)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        result = original_func(*args, **kwargs)
        if next(call_counter) == number:
            raise RuntimeError("simulated crash")
        return result

    with patch.object(owner, name, failing_wrapper), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


def collect_sorted_rows(df, *columns):
    """Collect the DataFrame's rows as tuples, sorted for deterministic comparison."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def run_sql(folder, sql):
    """Run a DuckDB query over the tables in `folder` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table in ALL_TABLES:
            path = Path(folder) / f"{table.name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table.name} AS FROM '{files}'")
        return pa.table(conn.sql(expand_subqueries(sql)))


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables match on all expected columns, ignoring row order."""
    assert actual.num_rows == expected.num_rows
    non_float_fields = (
        field for field in expected.schema if not pa.types.is_floating(field.type)
    )
    sort_keys = [
        (field.name, "ascending")
        for field in non_float_fields
        if not pa.types.is_nested(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, expected_col in zip(expected.column_names, expected.columns):
        actual_col = actual[name]
        assert actual_col.type == expected_col.type or pa.types.is_nested(
            expected_col.type
        ), name
        if pa.types.is_floating(expected_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), 1e-9, 1e-9, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def assert_matches_sql_definition(job, result_df, folder):
    """Assert that the job's result matches its SQL definition run on the tables in `folder`."""
    full_sql = get_sql_definition(job)
    expected = run_sql(folder, full_sql or get_sql_definition(job, partial=True))
    assert not full_sql or result_df.columns == expected.column_names
    assert_same_rows(result_df.toArrow(), expected)
