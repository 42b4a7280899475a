"""Skew-safe, ordered access to each ATM's history: no single task processes a very long history.

There are two entry points. :func:`get_recent_orders` keeps a fixed number of latest orders per ATM, which is all that
planning and most forecasts need. :class:`Segments` supports window functions over the full history.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    desc,
    row_number,
    size,
    sort_array,
    struct,
)

from cashtide.functions.sql import with_columns
from cashtide.operators.skew import MAX_SLICES, LargeGroups
from cashtide.schema import HISTORY_SORT_KEYS
from cashtide.sources.store import materialize

RECENCY = "recency"
SEGMENT = "_segment"
IS_OVERLAP = "_borrowed"
SEGMENT_KEYS = ("atm_id", SEGMENT)

BLOCKS_PER_SEGMENT = 8
MIN_SAMPLES_PER_BLOCK = 16
# Twice the block boundaries needed for the maximum number of slices: 16 MB.
MAX_BROADCAST_BOUNDARIES = 2 * MAX_SLICES * BLOCKS_PER_SEGMENT


def chronological_window(keys: Sequence[str], frame: str = "") -> str:
    """Return an ``OVER`` clause partitioned by ``keys``, oldest order first. Use only for groups of bounded size."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(HISTORY_SORT_KEYS)} {frame})"


def preceding_window(count: int | str, keys: Sequence[str]) -> str:
    """Return an ``OVER`` clause for up to ``count`` orders immediately before the current row."""
    return chronological_window(keys, f"ROWS BETWEEN {count} PRECEDING AND 1 PRECEDING")


def trailing_window(count: int, keys: Sequence[str]) -> str:
    """Return an ``OVER`` clause for up to ``count`` orders ending with the current row."""
    return chronological_window(
        keys, f"ROWS BETWEEN {count - 1} PRECEDING AND CURRENT ROW"
    )


def get_recent_orders(
    orders: DataFrame, count: int, keys: Sequence[str] = ("atm_id",)
) -> DataFrame:
    """Return the last ``count`` orders of each group, ranked by ``recency`` (1 is the latest).

    Spark also applies the rank limit before the shuffle, so each task sends at most ``count`` rows per group.
    """
    recency_window = Window.partitionBy(*keys).orderBy(*map(desc, HISTORY_SORT_KEYS))
    return orders.withColumn(RECENCY, row_number().over(recency_window)).filter(
        f"{RECENCY} <= {count}"
    )


def get_latest_orders(orders: DataFrame) -> DataFrame:
    """Return each ATM's latest order unchanged, which represents its current state."""
    return get_recent_orders(orders, 1).drop(RECENCY)


def count_long_histories(orders: DataFrame) -> LargeGroups:
    """Find the ATMs that have too many orders for a single task."""
    return LargeGroups.of(orders, ["atm_id"])


@dataclass(frozen=True)
class Segments:
    """Order histories split into overlapping segments of bounded length.

    A typical ATM has one segment. A very long history is split into blocks of consecutive orders, each at least as long
    as the window lookback and lookahead, and several blocks form a segment. Each segment also includes a copy of the
    adjacent block from the previous or next segment, so a window over ``rows`` partitioned by :data:`SEGMENT_KEYS`
    gives the same result as one over the full history. :meth:`own_rows` drops these overlap rows.

    ``cut_orders`` holds the orders of the split histories, once each with their segment, or None if none were split.
    ``numbers`` holds the keys of those segments, which are available without scanning the orders.
    """

    rows: DataFrame
    cut_orders: DataFrame | None = None
    numbers: DataFrame | None = None

    @classmethod
    def of(
        cls,
        orders: DataFrame,
        before: int = 0,
        after: int = 0,
        long_histories: LargeGroups | None = None,
    ) -> "Segments":
        """Build segments for windows that span ``before`` preceding and ``after`` following orders.

        The key columns of ``orders`` are scanned eagerly, so it should be a materialized table. ``long_histories``
        is computed if not provided.
        """
        if long_histories is None:
            long_histories = count_long_histories(orders)
        if not long_histories:
            return cls.uncut(orders)
        boundaries = materialize(
            _sample_block_boundaries(orders, long_histories, max(before, after))
        )
        indexed_orders = _with_block_index(orders, boundaries)
        primary_segment = f"_block div {BLOCKS_PER_SEGMENT}"
        first_segment = (
            f"greatest(_block - 1, 0) div {BLOCKS_PER_SEGMENT}"
            if after
            else primary_segment
        )
        last_segment = (
            f"(_block + 1) div {BLOCKS_PER_SEGMENT}" if before else primary_segment
        )
        df = with_columns(
            indexed_orders,
            {SEGMENT: f"explode(sequence({first_segment}, {last_segment}))"},
            {IS_OVERLAP: f"{SEGMENT} != {primary_segment}"},
        )
        # Repartition explicitly, because partitioning by ATM alone also satisfies the windows' required distribution.
        repartitioned = df.drop("_block").repartition(*SEGMENT_KEYS)
        segment_ids_expr = (
            f"explode(sequence(0, size(_marks) div {BLOCKS_PER_SEGMENT}))"
        )
        segment_ids = with_columns(boundaries, {SEGMENT: segment_ids_expr}).drop(
            "_marks"
        )
        return cls(
            repartitioned,
            with_columns(
                long_histories.rows_of(indexed_orders), {SEGMENT: primary_segment}
            ).drop("_block"),
            segment_ids,
        )

    @classmethod
    def uncut(cls, orders: DataFrame) -> "Segments":
        """Build one segment per ATM, for histories known to be short."""
        return cls(with_columns(orders, {SEGMENT: "0", IS_OVERLAP: "false"}))

    @staticmethod
    def own_rows(df: DataFrame) -> DataFrame:
        """Drop overlap rows and segment columns, leaving one row per order. Call after computing the windows."""
        return df.filter(f"NOT {IS_OVERLAP}").drop(SEGMENT, IS_OVERLAP)

    def in_parts(self, num_partitions: int) -> "Segments":
        """Repartition into ``num_partitions`` partitions, keeping each segment within a single partition."""
        partition_keys = ["atm_id"] if self.cut_orders is None else SEGMENT_KEYS
        return replace(
            self, rows=self.rows.repartition(num_partitions, *partition_keys)
        )

    def own_rows_with(self, df: DataFrame, per_atm: DataFrame) -> DataFrame:
        """Left-join a table that has at most one row per ATM, then drop overlap rows with :meth:`own_rows`."""
        return self.own_rows(self.rows_with(df, per_atm))

    def rows_with(self, df: DataFrame, per_atm: DataFrame) -> DataFrame:
        """Left-join a table that has at most one row per ATM, keeping overlap rows.

        Each ATM's row is replicated to all of its segments. Joining on ATM alone would reshuffle the orders once the
        table is too large to broadcast, and would put a long history back into a single task.
        """
        if self.cut_orders is None:
            return df.join(per_atm, "atm_id", "left")
        per_segment = per_atm.join(broadcast(self.numbers), "atm_id", "left").fillna(
            0, [SEGMENT]
        )
        return df.join(per_segment, list(SEGMENT_KEYS), "left")


def _sample_block_boundaries(
    orders: DataFrame, long_histories: LargeGroups, min_block_size: int
) -> DataFrame:
    """Return ``_marks`` for each long history: a sorted array of the sort keys at which a new block starts.

    Boundaries are evenly spaced in a hash sample of the history, which affects only where the work is split. They are
    at least ``min_block_size`` orders apart in the sample, and therefore in the full history too. The sample size does
    not grow with the table, because the slice size does.
    """
    samples_per_block = max(min_block_size, MIN_SAMPLES_PER_BLOCK)
    stride = max(
        1, long_histories.slice_rows // (BLOCKS_PER_SEGMENT * samples_per_block)
    )
    sample = orders.select("atm_id", *HISTORY_SORT_KEYS).filter(
        f"pmod(xxhash64(order_id), {stride}) = 0"
    )
    return (
        with_columns(
            long_histories.rows_of(sample),
            {"earlier": f"row_number() {chronological_window(['atm_id'])} - 1"},
        )
        .filter(f"earlier > 0 AND earlier % {samples_per_block} = 0")
        .groupBy("atm_id")
        .agg(sort_array(collect_list(struct(*HISTORY_SORT_KEYS))).alias("_marks"))
    )


def _with_block_index(orders: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add ``_block``, the number of the ATM's block boundaries at or before each order."""
    total_boundaries, max_per_atm = boundaries.agg(
        F.sum(size("_marks")), F.max(size("_marks"))
    ).first()
    joined = orders.join(
        (
            broadcast(boundaries)
            if (total_boundaries or 0) <= MAX_BROADCAST_BOUNDARIES
            else boundaries
        ),
        "atm_id",
        "left",
    )
    # Binary search with one projection per bit, so generated code reads the array in place without a per-row copy.
    steps = [1 << bit for bit in reversed(range((max_per_atm or 0).bit_length()))]
    search_projections = [
        {
            "_block": f"_block + IF(try_element_at(_marks, _block + {step}) <= struct(order_date, order_id), {step}, 0)"
        }
        for step in steps
    ]
    return with_columns(joined, {"_block": "0"}, *search_projections).select(
        *orders.columns, "_block"
    )
