"""Profile raw source data before a run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr

from cashtide.functions.sql import literal, to_aliased_columns, with_columns
from cashtide.operators.merging import ORDER_KEY_WORDS, looks_like_order_key
from cashtide.schema import FIELDS

# Rows with a null cancellation flag are also excluded, matching the source database.
NOT_CANCELLED_FILTER = "dc_annule != 1"

# A HyperLogLog sketch with 2^14 registers estimates distinct counts with a standard error under one percent.
SKETCH_BITS = 14

_SHEET_KEYS = ["file_name", "sheet_no", "sheet_name"]


def compute_source_coverage(export: DataFrame) -> DataFrame:
    """Return a single row with the row count, time range and distinct ATM count of an export's non-cancelled rows."""
    per_atm = export.filter(NOT_CANCELLED_FILTER).groupBy("dc_automate_id")
    atm_stats = per_atm.agg(
        *to_aliased_columns(
            {
                "row_count": "count(*)",
                "first": "min(dc_date_cmd)",
                "last": "max(dc_date_cmd)",
            }
        )
    )
    return atm_stats.selectExpr(
        "coalesce(sum(row_count), 0) AS total_rows",
        "min(first) AS first_order_at",
        "max(last) AS last_order_at",
        "count(dc_automate_id) AS atm_count",
    )


def estimate_monthly_coverage(export: DataFrame) -> DataFrame:
    """Count non-cancelled rows and estimate distinct orders and ATMs per month, merging sketches for an ``all`` row."""
    monthly_aggregates = {
        "row_count": "count(*)",
        "orders": f"hll_sketch_agg(dc_commande_id, {SKETCH_BITS})",
        "atms": f"hll_sketch_agg(dc_automate_id, {SKETCH_BITS})",
    }
    total_aggregates = {
        "order_month": "'all'",
        "row_count": "coalesce(sum(row_count), 0)",
        "orders": "hll_union_agg(orders)",
        "atms": "hll_union_agg(atms)",
    }
    monthly_stats = (
        export.filter(NOT_CANCELLED_FILTER)
        .groupBy(expr("trunc(dc_date_cmd, 'month') AS month"))
        .agg(*to_aliased_columns(monthly_aggregates))
        .selectExpr(
            "coalesce(date_format(month, 'yyyy-MM'), 'unknown') AS order_month",
            *monthly_aggregates,
        )
    )
    return monthly_stats.union(
        monthly_stats.agg(*to_aliased_columns(total_aggregates))
    ).selectExpr(
        "order_month",
        "row_count",
        "hll_sketch_estimate(orders) AS approx_orders",
        "hll_sketch_estimate(atms) AS approx_atms",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, null count and, for candidate join keys, distinct count."""
    dtypes = df.dtypes
    quoted_cols = [f"`{name.replace('`', '``')}`" for name, _ in dtypes]
    aggregates = {"row_count": "count(*)"}
    distinct_counts, row_exprs = [], []
    for position, ((name, data_type), column) in enumerate(
        zip(dtypes, quoted_cols, strict=True), start=1
    ):
        is_nan = f"isnan({column})" if data_type in ("double", "float") else "false"
        aggregates[f"nulls_{position}"] = f"count_if({column} IS NULL OR {is_nan})"
        is_candidate = looks_like_order_key(name)
        if is_candidate:
            # Use a separate subquery so only this column is shuffled, without the null counts of all the others.
            distinct_counts.append(
                df.agg(count_distinct(column)).scalar().alias(f"distinct_{position}")
            )
        row_exprs.append(
            f"struct({literal(name)} AS column_name, {position} AS column_no, {literal(data_type)} AS data_type, "
            f"row_count, nulls_{position} AS null_count, {is_candidate} AS is_key_candidate, "
            f"{f'distinct_{position}' if is_candidate else 'bigint(NULL)'} AS distinct_count)"
        )
    return (
        df.agg(*to_aliased_columns(aggregates))
        .select("*", *distinct_counts)
        .selectExpr(f"inline(array({', '.join(row_exprs)}))")
    )


def profile_sheets(cells: DataFrame) -> DataFrame:
    """Profile each sheet from its non-empty cells, returning one row per column up to the last populated column.

    Row 1 is the header. Blank rows above the last populated row are counted, and their cells are treated as null.
    """
    column_keys = [*_SHEET_KEYS, "column_no"]
    aggregates = {
        "column_name": "max(IF(sheet_row = 1 AND kind = 'text', text, NULL))",
        "data_type": "array_join(sort_array(collect_set(IF(sheet_row > 1, kind, NULL))), ', ')",
        "filled": "count_if(sheet_row > 1)",
        "last_row": "max(sheet_row)",
    }
    is_candidate = " AND ".join(
        f"contains(lower(column_name), {literal(word)})" for word in ORDER_KEY_WORDS
    )
    column_stats = with_columns(
        cells.groupBy(*column_keys).agg(*to_aliased_columns(aggregates)),
        {"is_key_candidate": is_candidate},
    )
    sheet_sizes = column_stats.groupBy(*_SHEET_KEYS).agg(
        *to_aliased_columns(
            {"row_count": "max(last_row) - 1L", "width": "max(column_no)"}
        )
    )
    # Compare numbers by value, regardless of formatting. Decimals distinguish long IDs that would collide as doubles.
    numeric_expr = "struct(try_cast(text AS decimal(38, 0)) AS whole, try_cast(text AS double) AS near)"
    value_expr = f"struct(kind, IF(kind = 'number', NULL, text), IF(kind = 'number', {numeric_expr}, NULL))"
    key_cells = cells.filter("sheet_row > 1").join(
        column_stats.filter("is_key_candidate"), column_keys, "left_semi"
    )
    distinct_counts = key_cells.groupBy(*column_keys).agg(
        *to_aliased_columns({"distinct_count": f"count(DISTINCT {value_expr})"})
    )
    all_columns = with_columns(
        sheet_sizes, {"column_no": "explode(sequence(1, width))"}
    )
    return (
        all_columns.join(column_stats, column_keys, "left")
        .join(distinct_counts, column_keys, "left")
        .selectExpr(
            *column_keys,
            "column_name",
            f"(column_name IN ({', '.join(literal(field.header) for field in FIELDS)})) IS TRUE AS is_loaded",
            "IF(filled > 0, data_type, 'empty') AS data_type",
            "row_count",
            "row_count - coalesce(filled, 0) AS null_count",
            "is_key_candidate IS TRUE AS is_key_candidate",
            "IF(is_key_candidate, coalesce(distinct_count, 0), NULL) AS distinct_count",
        )
    )


def preview_sheets(cells: DataFrame, n_rows: int = 3) -> DataFrame:
    """Return each sheet's header and first ``n_rows`` rows, with ``cells`` as a map keyed by column number."""
    cell_map_expr = (
        "map_from_entries(sort_array(collect_list(struct(column_no, text))))"
    )
    return (
        cells.filter(f"sheet_row <= {n_rows + 1}")
        .groupBy(*_SHEET_KEYS, "sheet_row")
        .agg(*to_aliased_columns({"cells": cell_map_expr}))
    )
