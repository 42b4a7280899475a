"""DuckDB SQL for the clean orders that the other queries build on, plus shared SQL helpers."""

from cashtide.schema import DENOMINATIONS, FIELDS

HISTORY_WINDOW = "PARTITION BY atm_id ORDER BY order_date, order_id"
NEWEST_FIRST = "ORDER BY order_date DESC, order_id DESC"


def expand_denominations(template: str, separator: str = ", ") -> str:
    """Substitute each denomination for ``<c>`` in ``template`` and join the results with ``separator``."""
    return separator.join(
        template.replace("<c>", str(denomination)) for denomination in DENOMINATIONS
    )


def round_half_even(expr: str, decimals: int = 2) -> str:
    """Build SQL that rounds ``expr`` to ``decimals`` places by scaling, rounding half to even and scaling back."""
    return f"(round_even(({expr})::DOUBLE * {10**decimals}, 0) / {10**decimals})"


def parse_strict_date(expr: str) -> str:
    """Build SQL that parses ``expr`` as a date, yielding NULL unless it is a valid date in exact YYYY-MM-DD format."""
    is_iso = rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'"
    return f"CASE WHEN {is_iso} THEN try_cast({expr} AS DATE) END"


def build_clean_orders_sql(relation: str) -> str:
    """Build SQL that selects the clean orders and ``exported_at`` from a relation with the raw export schema."""

    def build_column_expr(name: str, source_column: str, data_type: str) -> str:
        if name == "order_date":
            return f"{source_column}::DATE"
        exprs_by_type = {
            "string": source_column,
            "date": parse_strict_date(source_column),
            "double": f"if(isfinite({source_column}), {source_column}, 0)",
        }
        return exprs_by_type.get(data_type, f"coalesce({source_column}, 0)")

    columns = ", ".join(
        f"{build_column_expr(field.name, field.export_name, field.type)} AS {field.name}"
        for field in FIELDS
    )
    return f"""
        SELECT {columns}, exported_at
        FROM (
            SELECT * FROM {relation}
            WHERE dc_annule IS DISTINCT FROM 1 AND year(dc_date_cmd) = 2026
              AND dc_commande_id IS NOT NULL AND dc_automate_id IS NOT NULL AND isfinite(dc_montant_cmd)
            QUALIFY row_no = min(row_no) OVER (PARTITION BY dc_commande_id)
        )
        WHERE dc_montant_cmd BETWEEN 0 AND 500000"""


CLEAN_ORDERS = (
    f"SELECT * EXCLUDE (exported_at) FROM ({build_clean_orders_sql('cash_orders')})"
)

REQUESTS = "SELECT DISTINCT request_id, atm_id, target_date FROM forecast_requests"
