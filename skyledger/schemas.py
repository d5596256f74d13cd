"""Warehouse table schemas, keys and partitioning, declared once and never inferred."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Used when an observation's source does not specify a country.
DEFAULT_COUNTRY = "Brazil"


@dataclass(frozen=True)
class Table:
    """A table definition.

    Attributes:
        columns: mapping of column name to SQL type, in storage order.
        identity: the surrogate key, generated by the warehouse.
        key: the natural key, which should be unique.
        required: non-nullable columns, in addition to the identity column.
        parents: tables whose identity column this table references as a foreign key.
        block_by: SQL expression for a row's day number, if partitioned into blocks of days.
    """

    name: str
    columns: dict[str, str]
    identity: str | None = None
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    parents: tuple[Table, ...] = ()
    block_by: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.columns.items()
        )

    @property
    def not_null(self) -> tuple[str, ...]:
        """All non-nullable columns."""
        return (self.identity, *self.required) if self.identity else self.required

    @property
    def unique_keys(self) -> tuple[tuple[str, ...], ...]:
        """The surrogate key, if any, and the natural key, each as a tuple of column names."""
        return ((self.identity,), self.key) if self.identity else (self.key,)

    @property
    def change_log(self) -> Table:
        """The change log table, which holds changes not yet compacted into this table."""
        metadata_cols = {"version": "bigint", "is_removed": "boolean"}
        return Table(
            f"{self.name}_changes", self.columns | metadata_cols, self.identity
        )

    def with_columns(self, **columns: str) -> Table:
        """Return a copy with additional columns, which are null in rows written without them."""
        return replace(self, columns=self.columns | columns)


API_RESPONSES = Table(
    "api_responses",
    {
        "response_id": "bigint",
        "city": "string",
        "run_date": "date",
        "fetched_at": "timestamp_ntz",
        "status_code": "int",
        "body": "string",
    },
    required=("response_id", "city", "run_date", "fetched_at", "status_code"),
)

TRACKED_CITIES = Table("tracked_cities", {"city": "string"}, required=("city",))

DASHBOARD_FILTERS = Table(
    "dashboard_filters",
    {
        "filter_id": "bigint",
        "conditions": "array<string>",
        "countries": "array<string>",
        "cities": "array<string>",
        "temp_ranges": "array<string>",
    },
    identity="filter_id",
)

STAGING = Table(
    "stage_observation",
    {
        "id": "bigint",
        "city": "string",
        "country": "string",
        "date": "date",
        "temp": "double",
        "conditions": "string",
        "description": "string",
        "insert_time": "timestamp_ntz",
    },
    identity="id",
    key=("city", "date"),
    required=("city", "date"),
)

DIM_DATE = Table(
    "dim_date",
    {
        "date_id": "bigint",
        "full_date": "date",
        "year": "int",
        "month": "int",
        "day": "int",
        "weekday": "int",
        "is_weekend": "boolean",
    },
    identity="date_id",
    key=("full_date",),
    required=("full_date",),
)

DIM_COUNTRY = Table(
    "dim_country",
    {"country_id": "bigint", "country_name": "string"},
    identity="country_id",
    key=("country_name",),
    required=("country_name",),
)

DIM_CITY = Table(
    "dim_city",
    {"city_id": "bigint", "city_name": "string", "country_id": "bigint"},
    identity="city_id",
    key=("city_name",),
    required=("city_name",),
    parents=(DIM_COUNTRY,),
)

DIM_CONDITIONS = Table(
    "dim_conditions",
    {"condition_id": "bigint", "condition_name": "string", "description": "string"},
    identity="condition_id",
    key=("condition_name",),
    required=("condition_name",),
)

FACTS = Table(
    "fact_observation",
    {
        "temperature_id": "bigint",
        "date_id": "bigint",
        "city_id": "bigint",
        "condition_id": "bigint",
        "temp": "double",
        "insert_time": "timestamp_ntz",
    },
    identity="temperature_id",
    key=("date_id", "city_id"),
    parents=(DIM_DATE, DIM_CITY, DIM_CONDITIONS),
    block_by="date_id",
)

# Lineage columns record the latest staged row, run and response applied to a fact, so that stale
# data cannot overwrite it. Every job that writes facts preserves all of these columns.
FACTS_WITH_LINEAGE = FACTS.with_columns(
    stage_id="bigint",
    run_date="date",
    fetched_at="timestamp_ntz",
    response_id="bigint",
    day_index="int",
)

DIMENSIONS = (DIM_DATE, DIM_COUNTRY, DIM_CITY, DIM_CONDITIONS)
STAR_TABLES = (*DIMENSIONS, FACTS)
WAREHOUSE_TABLES = (*STAR_TABLES, STAGING)
ALL_TABLES = (*WAREHOUSE_TABLES, API_RESPONSES, TRACKED_CITIES, DASHBOARD_FILTERS)
