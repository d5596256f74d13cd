"""Readings: the facts joined to their dimensions."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.temperature import is_finite
from skyledger.operators.joins import fits_broadcast
from skyledger.schemas import FACTS, STAR_TABLES
from skyledger.sources.blocks import BlockLayout
from skyledger.sources.scratch import Scratch
from skyledger.sources.warehouse import Snapshot, open_tables

# Grouping key for the readings of one country on one date.
COUNTRY_DAY_KEY = ["date_id", "country_id"]

_DAYS_PER_RANGE = 64


def city_date_window() -> WindowSpec:
    """Return a window partitioned by city and ordered by date."""
    return Window.partitionBy("city_id").orderBy("full_date")


def previous_day_value(column: str) -> Column:
    """Return the city's `column` value for the previous calendar day, or null if it has no row."""
    window = city_date_window()
    is_next_day = F.datediff("full_date", F.lag("full_date").over(window)) == 1
    return F.when(is_next_day, F.lag(column).over(window))


def prune_facts_by_date(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Filter facts to a few ranges covering every `date_id` in `dates` to enable data skipping."""
    layout = BlockLayout(FACTS.block_by, _DAYS_PER_RANGE)
    return facts.filter(layout.within(layout.blocks_of(dates)))


@dataclass(frozen=True)
class StarSchema:
    """The fact table and four dimensions of one warehouse version.

    A reading is a fact with a matching date, condition, city and country. The city dimension
    grows with the data, so it is joined separately: a per-city report aggregates `facts()` by
    `city_id` and calls `with_city` on the much smaller result.

    A city has at most one fact per date. The calendar therefore bounds every per-city window or
    list regardless of table size; per-country and per-date groups have no such bound.
    """

    fact_observation: DataFrame
    dim_date: DataFrame
    dim_city: DataFrame
    dim_country: DataFrame
    dim_conditions: DataFrame

    @classmethod
    def of(cls, snapshot: Snapshot) -> StarSchema:
        """Read the star schema from a snapshot."""
        return cls(**{table.name: snapshot.read(table) for table in STAR_TABLES})

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> StarSchema:
        """Read the star schema from a warehouse or a plain directory of tables."""
        return cls.of(open_tables(spark, data_dir))

    def only_cities(self, city_names: Collection[str]) -> StarSchema:
        """Filter the star schema to a small set of cities.

        Their ids (at most one per name) are collected eagerly so that the filter can be pushed
        down to the fact scan.
        """
        cities = self.dim_city.filter(F.col("city_name").isin(*city_names))
        city_ids = [city_id for (city_id,) in cities.select("city_id").collect()]
        facts = self.fact_observation.filter(F.col("city_id").isin(*city_ids))
        return replace(self, fact_observation=facts, dim_city=cities)

    def since(self, first_date: date) -> StarSchema:
        """Filter the star schema to dates on or after `first_date`."""
        dates = self.dim_date.filter(F.col("full_date") >= first_date)
        facts = prune_facts_by_date(self.fact_observation, dates)
        return replace(self, fact_observation=facts, dim_date=dates)

    def with_date_columns(self, **columns: Column) -> StarSchema:
        """Add columns to the date dimension, computing them once per date instead of per fact."""
        return replace(self, dim_date=self.dim_date.withColumns(columns))

    def facts(self) -> DataFrame:
        """Inner join the facts to the date and condition dimensions."""
        facts_with_dates = self.fact_observation.join(self.dim_date, "date_id")
        return facts_with_dates.join(self.dim_conditions, "condition_id")

    def measured_facts(self) -> DataFrame:
        """Return the rows of `facts()` that have a finite temperature."""
        return self.facts().filter(is_finite())

    def with_city(self, df: DataFrame) -> DataFrame:
        """Join the city and country dimensions via `city_id`, dropping unmatched rows."""
        return df.join(self.dim_city, "city_id").join(self.dim_country, "country_id")

    def by_city_name(self, df: DataFrame) -> DataFrame:
        """Like `with_city`, but only replace `city_id` with `city_name` as the first column."""
        other_columns = (column for column in df.columns if column != "city_id")
        return self.with_city(df).select("city_name", *other_columns)

    def readings(self) -> DataFrame:
        """Return all readings, with every column of the five tables."""
        return self.with_city(self.facts())

    def unplaced_readings(self) -> DataFrame:
        """Return all readings without the city and country dimension columns.

        If the city dimension is too large to broadcast, unmatched city ids are computed eagerly and
        excluded with an anti join instead. There are usually few, which avoids shuffling the facts.
        """
        facts = self.facts()
        if fits_broadcast(self.dim_city):
            return self.with_city(facts).select(*facts.columns)
        valid_cities = self.dim_city.join(self.dim_country, "country_id")
        city_ids = self.fact_observation.select("city_id").distinct()
        unmatched_ids = Scratch(city_ids.sparkSession).materialize(
            city_ids.join(valid_cities, "city_id", "left_anti")
        )
        return facts.join(unmatched_ids, "city_id", "left_anti")

    def measured_readings(self) -> DataFrame:
        """Return the readings that have a finite temperature."""
        return self.with_city(self.measured_facts())
