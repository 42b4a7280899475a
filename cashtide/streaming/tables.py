"""Parquet tables that support idempotent micro-batch writes.

Each batch has its own directory and depends only on earlier batches. When Spark retries a failed batch, it overwrites
the first attempt with the same rows, so nothing is lost or double-counted.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, pmod, rank, xxhash64

from cashtide.errors import MissingTableError
from cashtide.session import create_local_df
from cashtide.sources.store import Store, materialize

BATCH_COLUMN = "batch"
BUCKET_COLUMN = "bucket"
# Session config key for the approximate maximum number of rows per bucket in a keyed table.
BUCKET_ROWS_OPTION = "spark.cashtide.stateBucketRows"
DEFAULT_BUCKET_ROWS = 1_000_000
# A layer is compacted with all newer layers once their total row count reaches this multiple of its own.
MERGE_RATIO = 3


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table partitioned by batch ID."""

    store: Store
    name: str

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch and return a DataFrame backed by the written files."""
        return self.store.write(f"{self.name}/{BATCH_COLUMN}={batch_id}", df)

    def batches(self) -> list[int]:
        """Return the IDs of the fully written batches in ascending order."""
        return sorted(
            int(batch_dir.partition("=")[2])
            for batch_dir in self.store.tables_in(self.name)
        )

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        if not batch_ids:
            raise MissingTableError(
                f"no batch has been written to {self.store.path(self.name)}"
            )
        path = self.store.path(self.name)
        return self.store.spark.read.option("basePath", path).parquet(
            *(f"{path}/{BATCH_COLUMN}={n}" for n in batch_ids)
        )

    def read(self) -> DataFrame:
        """Read all fully written batches."""
        return self.read_batches(self.batches()).drop(BATCH_COLUMN)


class Layer(NamedTuple):
    """Metadata for one layer of a keyed table: its batch ID, row count and bucket count (a power of two)."""

    batch: int
    rows: int
    buckets: int


class Manifest(NamedTuple):
    """A snapshot of a keyed table as of one batch: its schema and its layers, oldest first."""

    schema: str
    layers: list[Layer]


class KeyedTable:
    """A merge-on-read table in which each batch upserts rows by key.

    A batch writes only its changed rows as a new layer, followed by a manifest. Reads resolve each key to the newest
    layer that contains it. A layer is compacted only with at least :data:`MERGE_RATIO` times as many newer rows, so
    both the layer count and write amplification grow logarithmically with table size.

    Each layer is hash-bucketed on the first key column, with a bucket count based on its size, and a batch reads only
    the buckets for its keys. Layers written by this instance are deleted once no retry can need them.
    """

    def __init__(self, store: Store, name: str, *keys: str):
        self._store = store
        self._name = name
        self._keys = list(keys)
        self._own_layers: set[int] = set()
        self._own_manifests: set[int] = set()

    def last_batch(self, before: int | None = None) -> int | None:
        """Return the latest committed batch ID, if any, optionally limited to IDs less than ``before``."""
        if (
            before
            and self._store.read_note(self._manifest_name(before - 1)) is not None
        ):
            return before - 1
        batch_ids = (
            int(name) for name in self._store.notes_in(f"{self._name}/manifests")
        )
        return max(
            (batch_id for batch_id in batch_ids if before is None or batch_id < before),
            default=None,
        )

    def stored_rows(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Look up the rows stored before this batch for the keys in ``batch_df``."""
        schema, layers = self._manifest_before(batch_id, batch_df)
        max_buckets = max((layer.buckets for layer in layers), default=1)
        bucket_ids = (
            [
                n
                for (n,) in batch_df.select(self._bucket(max_buckets))
                .distinct()
                .collect()
            ]
            if max_buckets > 1
            else None
        )
        versions_df = self._versions(schema, layers, bucket_ids)
        return self._newest(
            versions_df.join(
                batch_df.select(*self._keys).distinct(), self._keys, "left_semi"
            ),
            layers,
        )

    def with_stored_rows(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Union ``batch_df`` with its :meth:`stored_rows`."""
        return (
            batch_df.unionByName(self.stored_rows(batch_id, batch_df))
            if batch_id
            else batch_df
        )

    def upsert(self, batch_id: int, updates_df: DataFrame) -> DataFrame:
        """Upsert ``updates_df`` by key, unless the batch is already committed. Return a scratch copy of the updates."""
        materialized_df = materialize(updates_df)
        previous_manifest = self._manifest_before(batch_id, updates_df)
        if self._store.read_note(self._manifest_name(batch_id)) is None:
            manifest = Manifest(
                previous_manifest.schema,
                self._write_layer(batch_id, materialized_df, previous_manifest),
            )
            self._store.write_note(self._manifest_name(batch_id), json.dumps(manifest))
            self._own_manifests.add(batch_id)
        self._prune(batch_id, previous_manifest)
        return materialized_df

    def read(self) -> DataFrame:
        """Read the current snapshot. It stays readable during the next batch, but the batch after may delete its files."""
        if (last_batch_id := self.last_batch()) is None:
            raise MissingTableError(
                f"no batch has been written to {self._store.path(self._name)}"
            )
        schema, layers = self._manifest(last_batch_id)
        return self._newest(self._versions(schema, layers), layers)

    def _write_layer(
        self, batch_id: int, df: DataFrame, before: Manifest
    ) -> list[Layer]:
        """Write ``df`` as a new layer, compacting any eligible layers into it, and return the updated layer list."""
        if not (row_count := df.count()):
            return before.layers
        num_retained = count_retained_layers(
            [layer.rows for layer in before.layers], row_count
        )
        if layers_to_compact := before.layers[num_retained:]:
            existing_df = self._newest(
                self._versions(before.schema, layers_to_compact), layers_to_compact
            )
            df = materialize(
                df.unionByName(existing_df.join(df, self._keys, "left_anti"))
            )
            row_count = df.count()
        rows_per_bucket = int(
            self._store.spark.conf.get(BUCKET_ROWS_OPTION, str(DEFAULT_BUCKET_ROWS))
        )
        num_buckets = 1 << ((row_count - 1) // rows_per_bucket).bit_length()
        bucketed_df = df.withColumn(BUCKET_COLUMN, self._bucket(num_buckets)).hint(
            "rebalance", BUCKET_COLUMN
        )
        bucketed_df.write.mode("overwrite").partitionBy(BUCKET_COLUMN).parquet(
            self._store.path(self._layer_name(batch_id))
        )
        self._own_layers.add(batch_id)
        return [*before.layers[:num_retained], Layer(batch_id, row_count, num_buckets)]

    def _prune(self, batch_id: int, committed: Manifest) -> None:
        """Delete stale layers and manifests. Spark commits batches in order, so a retry needs only the previous snapshot."""
        stale_layers = {n for n in self._own_layers if n < batch_id} - {
            layer.batch for layer in committed.layers
        }
        stale_manifests = {n for n in self._own_manifests if n < batch_id - 1}
        self._own_layers -= stale_layers
        self._own_manifests -= stale_manifests
        for name in [
            *map(self._layer_name, stale_layers),
            *map(self._manifest_name, stale_manifests),
        ]:
            file_system, path = self._store.locate(self._store.path(name))
            file_system.delete(path, True)

    def _versions(
        self,
        schema: str,
        layers: Sequence[Layer],
        bucket_ids: Collection[int] | None = None,
    ) -> DataFrame:
        """Read row versions with their ``batch``, optionally pruned to ``bucket_ids`` of the layer with the most buckets."""
        spark = self._store.spark

        def read_layer(layer: Layer) -> DataFrame:
            df = spark.read.schema(f"{schema}, {BUCKET_COLUMN} int").parquet(
                self._store.path(self._layer_name(layer.batch))
            )
            if bucket_ids is not None:
                df = df.filter(
                    col(BUCKET_COLUMN).isin(
                        {bucket_id % layer.buckets for bucket_id in bucket_ids}
                    )
                )
            return df.drop(BUCKET_COLUMN).withColumn(BATCH_COLUMN, lit(layer.batch))

        return (
            reduce(DataFrame.union, map(read_layer, layers))
            if layers
            else create_local_df(spark, [], schema)
        )

    def _newest(self, versions_df: DataFrame, layers: Sequence[Layer]) -> DataFrame:
        if len(layers) > 1:
            version_rank = rank().over(
                Window.partitionBy(*self._keys).orderBy(desc(BATCH_COLUMN))
            )
            versions_df = versions_df.withColumn("_age", version_rank).filter(
                "_age = 1"
            )
        return versions_df.drop(BATCH_COLUMN, "_age")

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self._keys[0]), lit(num_buckets))

    def _manifest_before(self, batch_id: int, df: DataFrame) -> Manifest:
        """Return the latest manifest before ``batch_id``, or an empty one with the schema of ``df`` for a new table."""
        if (last_batch_id := self.last_batch(batch_id)) is not None:
            return self._manifest(last_batch_id)
        return Manifest(
            ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes), []
        )

    def _manifest(self, batch_id: int) -> Manifest:
        schema, layers = json.loads(
            self._store.read_note(self._manifest_name(batch_id))
        )
        return Manifest(schema, [Layer(*layer) for layer in layers])

    def _manifest_name(self, batch_id: int) -> str:
        return f"{self._name}/manifests/{batch_id}"

    def _layer_name(self, batch_id: int) -> str:
        return f"{self._name}/{BATCH_COLUMN}={batch_id}"


def count_retained_layers(sizes: Sequence[int], new_size: int) -> int:
    """Return how many of the oldest layers skip compaction when a new layer is added. All sizes are row counts."""
    return next(
        (
            n
            for n, size in enumerate(sizes)
            if MERGE_RATIO * size <= sum(sizes[n + 1 :]) + new_size
        ),
        len(sizes),
    )
