"""Read and deduplicate file streams, and start checkpointed streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cashtide.functions.sql import to_aliased_columns
from cashtide.sources.store import Store
from cashtide.sources.tables import SCHEMAS

# Duplicates can arrive arbitrarily late, so seen IDs are never evicted. RocksDB keeps them on disk instead of the heap.
STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost an extra lookup for every new ID.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_table_stream(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Stream Parquet files from a directory using an input table's declared schema."""
    return spark.readStream.schema(SCHEMAS[table_name]).parquet(path)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Emit one row per key, in the batch where the key first appears. Rows with the same key must be identical.

    Spark's ``dropDuplicates`` shuffles every duplicate to the key's state partition. Partial aggregation combines them
    map-side first, avoiding hot keys. Batch timestamps are stable across retries, so a key is new if it has only one.
    """
    agg_exprs = {name: f"first({name})" for name in stream_df.columns if name != key}
    timestamped_df = stream_df.selectExpr("*", "current_timestamp() AS _batch_time")
    agg_df = timestamped_df.groupBy(key).agg(
        *to_aliased_columns(
            {**agg_exprs, "_is_new": "min(_batch_time) = max(_batch_time)"}
        )
    )
    return agg_df.filter("_is_new").select(*stream_df.columns)


def start(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start the query ``name``, or resume it from its checkpoint in ``store``.

    It runs every ``trigger_interval``, such as ``"5 minutes"``. Without one, it processes the available input and stops.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", store.path(f"progress/{name}"))
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config on start, so these defaults only need to be set temporarily.
    conf = stream_df.sparkSession.conf
    unset_options = [
        option for option in STATE_OPTIONS if conf.get(option, None) is None
    ]
    for option in unset_options:
        conf.set(option, STATE_OPTIONS[option])
    try:
        return writer.start()
    finally:
        for option in unset_options:
            conf.unset(option)
