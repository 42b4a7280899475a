"""Clean a stream of raw order rows and write each order to the clean table exactly once."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cashtide.config import CleaningRules
from cashtide.functions.sql import with_columns
from cashtide.operators.cleaning import (
    filter_candidate_rows,
    cast_and_fill,
    filter_valid_amounts,
)
from cashtide.schema import ARRIVAL_ORDER_COLUMN
from cashtide.sources.store import Store, scratch_scope
from cashtide.streaming.runner import deduplicate_stream, start
from cashtide.streaming.tables import BATCH_COLUMN, AppendOnlyTable

LIVE_ORDERS = "live/clean_orders"


class View(Protocol):
    """An incrementally maintained materialized view over the clean orders."""

    def last_batch(self, before: int) -> int | None:
        """Return the latest processed batch ID less than ``before``, if any."""

    def update(self, batch_id: int, orders_df: DataFrame) -> None:
        """Apply the clean orders added since the last processed batch. Must be idempotent for a given ``batch_id``."""

    def read(self) -> DataFrame:
        """Return the current contents of the view."""


def ingest_stream(
    exports_df: DataFrame,
    store: Store,
    views: Sequence[View] = (),
    rules: CleaningRules = CleaningRules(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Clean export rows that arrive in ``row_no`` order, append the new orders and update the views.

    The streaming state identifies new order IDs. It tracks only IDs to stay small; the first occurrence of each order
    is selected within the micro-batch.

    A view that is new or has missed batches is backfilled from the clean table on its next batch.
    """
    candidates_df = filter_candidate_rows(exports_df, rules)
    new_ids_df = deduplicate_stream(candidates_df.select("order_id"), "order_id")
    table = AppendOnlyTable(store, LIVE_ORDERS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = filter_valid_amounts(_deduplicate_new_orders(batch_df), rules)
        orders_df = table.append(
            batch_id, cast_and_fill(valid_df, keep=["exported_at"])
        )
        for view in views:
            last_batch_id = view.last_batch(before=batch_id)
            pending_ids = range(
                0 if last_batch_id is None else last_batch_id + 1, batch_id + 1
            )
            with scratch_scope():
                view.update(
                    batch_id,
                    (
                        orders_df
                        if len(pending_ids) == 1
                        else table.read_batches(pending_ids).drop(BATCH_COLUMN)
                    ),
                )

    return start(
        candidates_df.unionByName(new_ids_df, allowMissingColumns=True),
        store,
        "orders",
        process_batch,
        trigger_interval,
    )


def read_live_orders(store: Store) -> DataFrame:
    """Read the clean orders written by the stream so far."""
    return AppendOnlyTable(store, LIVE_ORDERS).read().drop("exported_at")


def _deduplicate_new_orders(batch_df: DataFrame) -> DataFrame:
    """Keep the first occurrence of each new order ID: the row after its marker, whose null ``row_no`` sorts first."""
    window = f"OVER (PARTITION BY order_id ORDER BY {ARRIVAL_ORDER_COLUMN} NULLS FIRST)"
    ranked_df = with_columns(batch_df, {"_place": f"row_number() {window}"}).filter(
        "_place <= 2"
    )
    return with_columns(
        ranked_df, {"_before": f"lag({ARRIVAL_ORDER_COLUMN}) {window}"}
    ).filter("_place = 2 AND _before IS NULL")
