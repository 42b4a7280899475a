"""DuckDB SQL equivalent of the query in :mod:`cashtide.queries.updates`."""

from cashtide.queries.features_sql import AMOUNT_FEATURES, CONSUMPTION, HISTORY_FEATURES
from cashtide.queries.inputs_sql import HISTORY_WINDOW, build_clean_orders_sql

_EARLIER_ROWS = """(
    SELECT * FROM cash_orders WHERE row_no < ALL (SELECT row_no FROM cash_orders WHERE exported_at >= '2026-12-31'))"""

CHANGED_FEATURES = f"""
    SELECT * EXCLUDE (added),
           CASE WHEN added THEN 'added' WHEN bool_or(added) OVER ({HISTORY_WINDOW}) THEN 'revised' ELSE 'unchanged' END
           AS change_kind
    FROM (
        SELECT *, order_id NOT IN (SELECT order_id FROM ({build_clean_orders_sql(_EARLIER_ROWS)})) AS added
        FROM ({HISTORY_FEATURES}) JOIN ({AMOUNT_FEATURES}) USING (order_id, atm_id, order_date)
        JOIN ({CONSUMPTION}) USING (order_id, atm_id, order_date)
    )"""
