"""Queries that load, clean and validate the raw order sources."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.sql import literal
from cashtide.operators import cleaning, profiling
from cashtide.plans import enrichment, ingestion
from cashtide.plans.outputs import get_snapshot_sizes
from cashtide.sources import workbooks
from cashtide.sources.store import Store
from cashtide.sources.tables import read_with_inferred_schema, read_table, table_path

PROFILED_TABLES = ("cash_orders", "order_headers", "order_details")


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw export and return the persisted clean table, with one validated row per order."""
    store = Store.scratch(spark)
    return ingestion.ingest(
        store, ingestion.load_export(store, table_path(data_dir, "cash_orders"))
    )


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid workbooks and return the clean orders with their source file and sheet row."""
    store = Store.scratch(spark)
    return ingestion.ingest(
        store,
        ingestion.load_workbooks(store, read_table(spark, data_dir, "order_workbooks")),
    )


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid workbooks and cast their rows to the standard schema without cleaning them."""
    orders = workbooks.extract_order_rows(
        workbooks.decode_workbooks(read_table(spark, data_dir, "order_workbooks"))
    )
    return orders.replace(workbooks.UNREADABLE_AMOUNT, None, ["amount"])


def audit_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each workbook can be ingested, with the rejection reason if it cannot."""
    return workbooks.audit_files(
        workbooks.decode_workbooks(
            read_table(spark, data_dir, "order_workbooks"), with_rows=False
        )
    )


def profile_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every workbook sheet's columns to find extra or misspelt headers, missing values and candidate keys."""
    return ingestion.profile_workbooks(
        Store.scratch(spark), read_table(spark, data_dir, "order_workbooks")
    )


def reload_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported CSV files and cast their records to the standard schema without cleaning them."""
    return ingestion.load_csv_files(
        Store.scratch(spark), read_table(spark, data_dir, "order_csv_files")
    ).rows


def merge_header_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the header and detail exports into a single order export."""
    headers, details = (
        read_with_inferred_schema(spark, data_dir, name)
        for name in ("order_headers", "order_details")
    )
    return ingestion.merge_exports(Store.scratch(spark), headers, details)


def stage_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion and enrichment and return the row and column counts of each stage's snapshot."""
    store = Store.scratch(spark)
    ingestion.ingest(
        store,
        ingestion.load_export(store, table_path(data_dir, "cash_orders")),
        snapshots=True,
    )
    enrichment.enrich(store, snapshots=True)
    return get_snapshot_sizes(store)


def rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows dropped during cleaning, each with its rejection reason."""
    return cleaning.find_rejected_rows(read_table(spark, data_dir, "cash_orders"))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows dropped by each cleaning rule and the clean orders that remain."""
    return cleaning.compute_cleaning_counts(read_table(spark, data_dir, "cash_orders"))


def source_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, time range and distinct ATM count of the raw export's non-cancelled rows."""
    return profiling.compute_source_coverage(read_table(spark, data_dir, "cash_orders"))


def approx_source_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct order and ATM counts per month for the raw export's non-cancelled rows."""
    return profiling.estimate_monthly_coverage(
        read_table(spark, data_dir, "cash_orders")
    )


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw export column, reporting its missing values and whether it is a candidate join key."""

    def profile_table(table_name: str) -> DataFrame:
        column_stats = profiling.profile_columns(
            read_with_inferred_schema(spark, data_dir, table_name)
        )
        return column_stats.selectExpr(f"{literal(table_name)} AS table_name", "*")

    return reduce(DataFrame.union, map(profile_table, PROFILED_TABLES))
