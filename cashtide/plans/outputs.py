"""Table names, stage snapshots and logging helpers shared by the batch jobs."""

import json
import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame

from cashtide.errors import MissingTableError
from cashtide.functions.dates import Calendar
from cashtide.functions.sql import literal, to_aliased_columns
from cashtide.session import run_concurrently
from cashtide.sources.store import Store

log = logging.getLogger(__name__)

CLEAN = "clean_orders"
# IDs of orders with an invalid amount in any record. Together with the clean table, these cover every order seen so far.
INVALID_IDS = "invalid_order_ids"
ENRICHED = "enriched_orders"
# Sidecar metadata kept in the enriched table's directory, so it is deleted when the table is overwritten.
_HOLIDAYS = f"{ENRICHED}/_holidays"
CLEAN_CSV = "clean_orders_csv"
ENRICHED_CSV = "enriched_orders_csv"
SNAPSHOTS = "snapshots"
SNAPSHOT_JOBS = ("ingestion", "enrichment")

REPORT_LINES = 50


def report(title: str, summary: DataFrame) -> None:
    """Log up to :data:`REPORT_LINES` rows of a summary DataFrame."""
    for row in summary.take(REPORT_LINES):
        log.info(
            "%s: %s",
            title,
            ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
        )


def write_all(store: Store, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Overwrite multiple independent tables concurrently."""
    written = run_concurrently(
        store.spark, [partial(store.write, name, df) for name, df in tables.items()]
    )
    return dict(zip(tables, written, strict=True))


def save_calendar(store: Store, calendar: Calendar) -> None:
    """Save the holidays used to build the enriched table as table metadata."""
    store.write_note(_HOLIDAYS, json.dumps(calendar.listed))


def load_calendar(store: Store) -> Calendar:
    """Load the enriched table's calendar, which all downstream steps use."""
    return Calendar.of(json.loads(store.read_note(_HOLIDAYS) or "null"))


def keep_snapshots(store: Store, job: str, stages: Mapping[str, DataFrame]) -> None:
    """Overwrite the snapshot of each stage of a job."""
    write_all(store, {f"{SNAPSHOTS}/{job}/{stage}": df for stage, df in stages.items()})


def get_snapshot_sizes(store: Store) -> DataFrame:
    """Return the row and column counts of every stored snapshot."""

    def get_size(job: str, stage: str) -> DataFrame:
        snapshot = store.read(f"{SNAPSHOTS}/{job}/{stage}")
        labels = {"job": literal(job), "stage": literal(stage)}
        return snapshot.agg(
            *to_aliased_columns(
                {
                    **labels,
                    "row_count": "count(*)",
                    "column_count": str(len(snapshot.columns)),
                }
            )
        )

    tasks = [
        partial(get_size, job, stage)
        for job in SNAPSHOT_JOBS
        for stage in store.tables_in(f"{SNAPSHOTS}/{job}")
    ]
    if not tasks:
        raise MissingTableError(f"{store.root} has no snapshots")
    return reduce(DataFrame.union, run_concurrently(store.spark, tasks))
