"""The Parquet input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from cashtide.schema import (
    ARRIVAL_ORDER_COLUMN,
    FIELDS,
    REQUIRED_COLUMNS,
    per_denomination,
    require_columns,
)

# Exports store the order date as a timestamp and the planned dates as manually entered strings.
_RAW_TYPES = {
    "order_date": "timestamp_ntz",
    "delivery_date": "string",
    "loading_date": "string",
}
EXPORT_TYPES = {
    field.export_name: _RAW_TYPES.get(field.name, field.type) for field in FIELDS
}


def _build_denomination_ddl(prefix: str, data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in per_denomination(prefix))


SCHEMAS = {
    "cash_orders": (
        f"{ARRIVAL_ORDER_COLUMN} bigint, {', '.join(f'{name} {data_type}' for name, data_type in EXPORT_TYPES.items())}, "
        "exported_at timestamp_ntz"
    ),
    "atm_settings": (
        f"atm_id bigint, {_build_denomination_ddl('nb_cassettes', 'int')}, nb_conteneurs int, insurance_amount double, "
        "mode_livraison string, mode_chargement string, agency_key string"
    ),
    "pending_orders": f"atm_id bigint, loading_date date, {_build_denomination_ddl('pending', 'double')}",
    "delivery_rounds": "atm_id bigint, round_date date, round_id bigint",
    "draft_orders": (
        f"draft_id bigint, atm_id bigint, delivery_date date, {_build_denomination_ddl('notes', 'bigint')}, committed_eur double"
    ),
    "forecast_requests": "request_id bigint, atm_id bigint, target_date date, horizon int, requested_at timestamp_ntz",
    "order_workbooks": "file_name string, content binary",
    "order_csv_files": "file_name string, content string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an input table, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an order export with its declared schema, after validating that it has the required columns.

    Without the check, a missing column would read as nulls and cleaning would silently drop every row. Missing optional
    columns do read as nulls, while a missing ``row_no`` is omitted.
    """
    inferred_df = spark.read.parquet(path)
    require_columns(
        inferred_df,
        [field.export_name for field in FIELDS if field.name in REQUIRED_COLUMNS],
    )
    export_df = spark.read.schema(SCHEMAS["cash_orders"]).parquet(path)
    return (
        export_df
        if ARRIVAL_ORDER_COLUMN in inferred_df.columns
        else export_df.drop(ARRIVAL_ORDER_COLUMN)
    )
