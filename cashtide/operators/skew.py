"""Utilities for handling data skew caused by hot keys, such as a catch-all ATM ID."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, lit

from cashtide.session import create_local_df

# Session option: groups up to this many rows are never split.
SLICE_ROWS_OPTION = "spark.cashtide.sliceRows"
DEFAULT_SLICE_ROWS = 40_000
# Slice size scales with the table to cap the number of large groups at this value, which bounds the broadcast size.
MAX_SLICES = 32_768

SLICES = "_slices"


@dataclass(frozen=True)
class LargeGroups:
    """The skewed groups of a table, i.e. those with more than ``slice_rows`` rows.

    ``table`` holds their keys and slice counts, or is None if there are no such groups. ``slice_rows`` is at least the
    mean size of the :data:`MAX_SLICES` largest groups, so ``table`` has fewer than :data:`MAX_SLICES` rows and can be
    broadcast.
    """

    keys: list[str]
    slice_rows: int
    table: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "LargeGroups":
        """Detect large groups. Triggers one job that scans the key columns, which must not be null."""
        spark = df.sparkSession
        min_slice_rows = int(spark.conf.get(SLICE_ROWS_OPTION, str(DEFAULT_SLICE_ROWS)))
        group_sizes = df.groupBy(*keys).count().filter(f"count > {min_slice_rows}")
        largest_groups = group_sizes.orderBy(desc("count")).take(MAX_SLICES)
        slice_rows = max(
            min_slice_rows,
            math.ceil(sum(size for *_, size in largest_groups) / MAX_SLICES),
        )
        slice_counts = [
            (*key, math.ceil(size / slice_rows))
            for *key, size in largest_groups
            if size > slice_rows
        ]
        schema = group_sizes.withColumnRenamed("count", SLICES).schema.toDDL()
        return cls(
            list(keys),
            slice_rows,
            create_local_df(spark, slice_counts, schema) if slice_counts else None,
        )

    def __bool__(self) -> bool:
        return self.table is not None

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to a large group."""
        return df.join(broadcast(self.table), self.keys, "left_semi")

    def other_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not belong to a large group."""
        return df.join(broadcast(self.table), self.keys, "left_anti") if self else df

    def with_slices(self, df: DataFrame) -> DataFrame:
        """Add a column with the slice count of each row's group, which is 1 unless the group is large."""
        if not self:
            return df.withColumn(SLICES, lit(1))
        return df.join(broadcast(self.table), self.keys, "left").fillna(1, [SLICES])


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a computed lookup table with one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join read directly from a
    shuffle, which an aggregate on the join key does not. Rebalancing the lookup table adds that shuffle and exposes the
    table's actual size, so Spark broadcasts it if it is small and splits the skewed partitions otherwise.
    """
    return df.join(lookup_df.hint("rebalance"), list(join_keys), how)


def repartition_for_fan_out(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition rows with unique keys across all cores ahead of a fan-out.

    AQE sizes tasks by their input, so it would otherwise use too few tasks for a small table with a large output.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
