"""Partitioning into blocks of consecutive days, for tables that declare `block_by`."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One-day blocks let a merge rewrite only the changed days; larger blocks reduce the file count of
# small tables. A table picks up its block size from this setting when it is written in full.
DAYS_PER_BLOCK_SETTING = "spark.skyledger.daysPerBlock"
DAYS_PER_BLOCK = 1


@dataclass(frozen=True)
class BlockLayout:
    """Partition layout with `days` days per block; `day` is the SQL for a row's day number."""

    day: str
    days: int = DAYS_PER_BLOCK

    def block(self) -> Column:
        """Return an expression for a row's block number."""
        return F.expr(f"({self.day} - pmod({self.day}, {self.days})) div {self.days}")

    def blocks_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct blocks in `df`; the result is bounded by the number of dates."""
        return {block for (block,) in df.select(self.block()).distinct().collect()}

    def within(self, blocks: Collection[int]) -> Column:
        """Return a predicate for rows in `blocks`, using day ranges to enable data skipping."""
        starts = sorted(
            block * self.days for block in blocks if block - 1 not in blocks
        )
        ends = sorted(
            (block + 1) * self.days - 1 for block in blocks if block + 1 not in blocks
        )
        ranges = (
            f"{self.day} BETWEEN {start} AND {end}" for start, end in zip(starts, ends)
        )
        return F.expr(" OR ".join(ranges) or "false")
