"""Helpers for materializing intermediate tables in the shared checkpoint directory and for distributed prefix sums."""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    shiftright,
)

from cashtide.session import create_local_df
from cashtide.sources.store import Store, scratch_scope

_SHUFFLE_CLEANUP_OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_switching = Lock()
_running_writes = Counter()
_own_settings = {}


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while (name := f"_{name}") in existing_names:
        pass
    return name


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as compressed Parquet that survives executor loss, and free its shuffle files immediately."""
    return materialize_with_cleanup(rows.sparkSession, lambda: rows)


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Like :func:`stored`, but also delete the intermediate tables that ``build_fn`` materializes."""
    path = Store.scratch(spark).path("table")
    with scratch_scope():
        df = build_fn()
        with _shuffle_cleanup_enabled(spark):
            df.write.option("parquet.compression.codec.zstd.level", 1).parquet(
                path, compression="zstd"
            )
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup. The setting is session-wide, so the last concurrent write to finish restores it."""
    with _switching:
        _own_settings.setdefault(spark, spark.conf.get(_SHUFFLE_CLEANUP_OPTION))
        _running_writes[spark] += 1
        spark.conf.set(_SHUFFLE_CLEANUP_OPTION, "true")
    try:
        yield
    finally:
        with _switching:
            _running_writes[spark] -= 1
            if not _running_writes[spark]:
                del _running_writes[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_OPTION, _own_settings.pop(spark))


def with_exclusive_prefix_sum(
    rows: DataFrame, order: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Add a column summing the integer ``value`` over all preceding rows. Only one total per partition is collected."""
    indexed_df = stored(
        rows.orderBy(*order).withColumn("_place", monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn("_range", shiftright("_place", 33))
    partition_totals = dict(
        sorted(indexed_df.groupBy("_range").agg(F.sum(value)).collect())
    )
    offsets = zip(partition_totals, accumulate(partition_totals.values(), initial=0))
    local_prefix_sum = (
        F.sum(value).over(Window.partitionBy("_range").orderBy("_place")) - value
    )
    joined_df = indexed_df.join(
        broadcast(
            create_local_df(rows.sparkSession, offsets, "_range long, _carried long")
        ),
        "_range",
    )
    return joined_df.select(
        *rows.columns, (col("_carried") + local_prefix_sum).alias(output_col)
    )
