"""Incremental updates of the stored tables from new exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.sql import literal
from cashtide.operators.features import ROLLING_AMOUNT_FEATURES, HISTORY_FEATURES
from cashtide.plans import enrichment, ingestion, updates
from cashtide.plans.ingestion import RawOrders
from cashtide.plans.outputs import ENRICHED
from cashtide.schema import ARRIVAL_ORDER_COLUMN, CONSUMPTION_COLUMNS, ORDER_KEYS
from cashtide.sources.store import Store
from cashtide.sources.tables import read_table

FIRST_NEW_EXPORT = date(2026, 12, 31)


def apply_new_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the exports from ``FIRST_NEW_EXPORT`` onward and return each order's history features and change type."""
    store = Store.scratch(spark)
    raw_orders = read_table(spark, data_dir, "cash_orders")
    (first_new_row_no,) = (
        raw_orders.filter(f"exported_at >= {literal(FIRST_NEW_EXPORT)}")
        .selectExpr(f"min({ARRIVAL_ORDER_COLUMN})")
        .first()
    )
    is_new = (
        "false"
        if first_new_row_no is None
        else f"{ARRIVAL_ORDER_COLUMN} >= {first_new_row_no}"
    )
    initial_orders = raw_orders.filter(f"NOT {is_new}")
    if initial_orders.isEmpty():
        updates.create_empty_tables(store)
    else:
        ingestion.ingest(store, RawOrders(initial_orders))
        enrichment.enrich(store)
    changes = updates.apply_new_exports(store, RawOrders(raw_orders.filter(is_new)))
    enriched = store.read(ENRICHED).select(
        *ORDER_KEYS, *HISTORY_FEATURES, *ROLLING_AMOUNT_FEATURES, *CONSUMPTION_COLUMNS
    )
    return enriched.join(changes, "order_id", "left").fillna("unchanged")
