"""Sharded counters that aggregate across blocks and return totals to each block, without collecting to one node."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cashtide.llm.arrays import sum_by_key
from cashtide.llm.blocks import Blocks
from cashtide.llm.parcels import PAYLOAD_TYPE, group_by_destination, pack, unpack
from cashtide.llm.tasks import Columns, map_cogroups, map_groups

# Session config: the maximum shard count at which blocks send directly to shards. Relaying doubles the shuffled cells,
# which pays off once a direct payload would hold only a few dozen.
DIRECT_SHARDS_OPTION = "spark.cashtide.directShards"
DEFAULT_DIRECT_SHARDS = 65_536
_MESSAGE_SCHEMA = f"block long, shard long, parcel {PAYLOAD_TYPE}"

# Returns a block's sorted, distinct cell indices and their counts.
CountFunction = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ShardedCounters:
    """Counters range-partitioned into ``shards`` shards of ``shard_cells`` consecutive cells.

    Each block sends one pre-aggregated count per cell, and no task holds more than one shard.
    ``total(cells, counts)`` returns the cell total for each entry of a shard; cell indices are shard-relative.
    """

    shards: int
    shard_cells: int
    count_type: str
    total: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def exchange(self, blocks: Blocks, count_fn: CountFunction) -> DataFrame:
        """Aggregate counts across all blocks and return the totals for each block's cells, keyed by block."""
        max_direct_shards = int(
            blocks.rows.sparkSession.conf.get(
                DIRECT_SHARDS_OPTION, str(DEFAULT_DIRECT_SHARDS)
            )
        )
        if self.shards > max_direct_shards:
            return self._relayed(blocks, count_fn)
        return map_groups(
            self._posted(blocks, count_fn), "shard", self._merge, _MESSAGE_SCHEMA
        )

    def totals(self, replies: pa.Table) -> np.ndarray:
        """Return the corpus-wide count of each cell that a block sent, in the order sent."""
        return unpack(replies.sort_by("shard")["parcel"], self.count_type)[0]

    def _relayed(self, blocks: Blocks, count_fn: CountFunction) -> DataFrame:
        """Aggregate in two stages, for shard counts so high that a block would send only a few cells to each.

        A relay pre-aggregates one group of blocks over one range of shards (about one block's worth of data), then
        exchanges counts with those shards as a block would. Each stage has a fan-out of about ``sqrt(shards)``.
        """
        fanout = isqrt(self.shards)
        coarse = replace(
            self,
            shards=ceil(self.shards / fanout),
            shard_cells=self.shard_cells * fanout,
        )
        group_start = col("block") - col("block") % coarse.shards
        relay_df = (
            coarse._posted(blocks, count_fn)
            .withColumn("relay", group_start + col("shard"))
            .repartition("relay")
        )
        partials_df = map_groups(
            relay_df,
            "relay",
            lambda group: self._send(group["relay"][0], *coarse._pool(group)),
            _MESSAGE_SCHEMA,
        )
        replies_df = map_groups(
            partials_df, "shard", self._merge, _MESSAGE_SCHEMA
        ).withColumnRenamed("block", "relay")
        return map_cogroups(
            relay_df, replies_df, "relay", coarse._hand_back, _MESSAGE_SCHEMA
        )

    def _posted(self, blocks: Blocks, count_fn: CountFunction) -> DataFrame:
        return blocks.map(
            lambda block: self._send(block["block"][0], *count_fn(block)),
            _MESSAGE_SCHEMA,
        )

    @property
    def _entry(self) -> np.dtype:
        return np.dtype(
            [("gap", np.min_scalar_type(self.shard_cells)), ("count", self.count_type)]
        )

    def _send(
        self, sender: pa.Scalar, cells: np.ndarray, counts: np.ndarray
    ) -> Iterator[Columns]:
        """Emit one message per destination shard. Cell indices are delta-encoded because small deltas compress well."""
        shard_ids, local_cells = np.divmod(cells, np.uint64(self.shard_cells))
        shard_ids, offsets = group_by_destination(shard_ids)
        entries = np.empty(len(cells), self._entry)
        entries["gap"], entries["count"] = (
            np.diff(local_cells, prepend=np.uint64(0)),
            counts,
        )
        entries["gap"][offsets[:-1]] = local_cells[offsets[:-1]]
        yield np.full(len(shard_ids), sender.as_py()), shard_ids, pack(entries, offsets)

    def _receive(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode one shard's messages into cell indices, counts and per-sender offsets."""
        entries, offsets = unpack(messages["parcel"], self._entry)
        deltas, starts = entries["gap"], offsets[:-1]
        # The cumulative sum may overflow, but differences within a payload remain correct.
        cells = np.cumsum(deltas, dtype=deltas.dtype)
        cells -= np.repeat(cells[starts] - deltas[starts], np.diff(offsets))
        return cells, entries["count"], offsets

    def _merge(self, messages: pa.Table) -> Iterator[Columns]:
        cells, counts, offsets = self._receive(messages)
        yield messages["block"], messages["shard"], pack(
            self.total(cells, counts).astype(self.count_type), offsets
        )

    def _pool(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Sum counts by cell across a shard's senders, saturating at the count type's maximum."""
        cells, counts, _ = self._receive(messages)
        cells, sums = sum_by_key(cells, counts)
        shard_start = np.uint64(messages["shard"][0].as_py() * self.shard_cells)
        return shard_start + cells, np.minimum(sums, np.iinfo(self.count_type).max)

    def _hand_back(self, messages: pa.Table, replies: pa.Table) -> Iterator[Columns]:
        cells, _, offsets = self._receive(messages)
        inverse_indices = np.unique(cells, return_inverse=True)[1]
        yield messages["block"], messages["shard"], pack(
            self.totals(replies)[inverse_indices], offsets
        )
