"""Incremental updates of the clean and enriched tables from new exports.

A late-arriving order affects only the features of later orders for the same ATM. Only ATMs with new orders are
therefore re-enriched, and only months with changed rows are rewritten.
"""

import logging

from pyspark.sql import DataFrame

from cashtide.config import CleaningRules
from cashtide.errors import VerificationError
from cashtide.functions.dates import Calendar
from cashtide.functions.sql import to_aliased_columns
from cashtide.operators import cleaning, features
from cashtide.plans import enrichment
from cashtide.plans.ingestion import STORED_ORDER, RawOrders
from cashtide.plans.outputs import (
    CLEAN,
    ENRICHED,
    INVALID_IDS,
    save_calendar,
    load_calendar,
    write_all,
)
from cashtide.schema import CLEAN_SCHEMA, LOADED_COLUMNS
from cashtide.session import run_concurrently, create_local_df
from cashtide.sources.store import Store, materialize

log = logging.getLogger(__name__)

CHANGES = "last_update"
_YEAR_MONTH_EXPR = "100 * year(order_date) + month(order_date)"
_SORT_KEY_EXPR = "struct(order_date, order_id)"


def create_empty_tables(store: Store, calendar: Calendar = Calendar()) -> None:
    """Initialize empty tables for a fleet whose orders will all be loaded incrementally."""
    empty_df = create_local_df(store.spark, [], CLEAN_SCHEMA)
    write_all(store, {CLEAN: empty_df, INVALID_IDS: empty_df.select("order_id")})
    enrichment.enrich(store, calendar=calendar)


def apply_new_exports(
    store: Store, raw: RawOrders, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Update the clean and enriched tables to match a full rebuild from the earlier exports followed by these.

    Writes and returns the ``order_id`` and ``change_kind`` of each order that was ``added``, or ``revised`` because an
    added order precedes it. The update is idempotent: reapplying an export leaves both tables unchanged.

    An order counts as processed once it is in the clean table, which is written last, so an interrupted update can be
    completed by reapplying the same exports.
    """
    clean = store.read(CLEAN)
    position_columns = [name for name in raw.position if name in clean.columns]
    deduplicated = cleaning.deduplicate_orders(
        cleaning.filter_candidate_rows(raw.rows, rules), raw.position
    )
    incoming = materialize(cleaning.cast_and_fill(deduplicated, position_columns))
    # Keep the stored IDs on the streamed side of the join, with the small incoming batch as the build side.
    existing_ids = (
        clean.select("order_id")
        .union(store.read(INVALID_IDS))
        .join(incoming, "order_id", "left_semi")
    )
    new_orders = materialize(incoming.join(existing_ids, "order_id", "left_anti"))
    added = _align_columns(clean, cleaning.filter_valid_amounts(new_orders, rules))

    calendar = load_calendar(store)
    upserts = materialize(enrich_changed_rows(clean, added, calendar))
    store.merge(ENRICHED, upserts, "order_id", _YEAR_MONTH_EXPR)
    save_calendar(store, calendar)
    change_kinds = upserts.select("order_id").join(
        added.selectExpr("order_id", "'added' AS change_kind"), "order_id", "left"
    )
    changes = store.write(CHANGES, change_kinds.fillna("revised"))
    store.append(INVALID_IDS, cleaning.find_invalid_amount_ids(new_orders, rules))
    store.append(CLEAN, added.orderBy(*STORED_ORDER))

    count_tasks = [store.read(name).count for name in (CLEAN, ENRICHED)]
    n_clean, n_enriched, change_counts = run_concurrently(
        store.spark, [*count_tasks, changes.groupBy("change_kind").count().collect]
    )
    if n_clean != n_enriched:
        raise VerificationError(
            f"{n_clean} clean orders have {n_enriched} enriched rows; run the enrichment step"
        )
    log.info(
        "update: %(added)d orders added, %(revised)d revised",
        {"added": 0, "revised": 0, **dict(change_counts)},
    )
    return changes


def enrich_changed_rows(
    clean: DataFrame, added: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the enriched rows for each affected ATM, from its earliest added order onward.

    Cumulative means depend on all of an ATM's earlier orders, so its full history is read.
    """
    first_changes = materialize(
        added.groupBy("atm_id").agg(
            *to_aliased_columns({"_first_change": f"min({_SORT_KEY_EXPR})"})
        )
    )
    input_columns = [name for name in clean.columns if name in LOADED_COLUMNS]
    histories = (
        clean.join(first_changes, "atm_id", "left_semi")
        .unionByName(added)
        .select(*input_columns)
    )
    enriched = features.enrich(histories, calendar)
    return (
        enriched.join(first_changes, "atm_id")
        .filter(f"{_SORT_KEY_EXPR} >= _first_change")
        .select(*enriched.columns)
    )


def _align_columns(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Align ``source_df`` to the columns of ``target_df``, since row position columns vary by source type."""
    return (
        target_df.limit(0)
        .unionByName(source_df, allowMissingColumns=True)
        .select(*target_df.columns)
    )
