"""DuckDB SQL equivalents of the queries in :mod:`cashtide.queries.model_inputs`."""

from cashtide.queries.features_sql import CONSUMPTION, ENRICHED_ORDERS, holidays_sql
from cashtide.queries.inputs_sql import (
    CLEAN_ORDERS,
    HISTORY_WINDOW,
    NEWEST_FIRST,
    REQUESTS,
    expand_denominations,
)

_PASSTHROUGH_COLUMNS = (
    "volatilite_dmq, evenement_en_cours, risque_atm_vide, total_soldes, total_ajustement, total_k7hs, "
    f"cassettes_actives, {expand_denominations('dmq_<c>')}, dmq_trend_7j, dmq_trend_28j, dmq_debut_mois_ratio"
)
_TARGETS = f"""
    SELECT atm_id, order_date, target, y
    FROM (SELECT * FROM ({CLEAN_ORDERS}) JOIN ({CONSUMPTION}) USING (order_id, atm_id, order_date))
    UNPIVOT (y FOR target IN (amount, {expand_denominations("dmq_<c>")}))"""

TARGET_STATISTICS = f"""
    WITH targets AS ({_TARGETS}), fleet AS (
        SELECT target, avg(y) AS fleet_mean, if(min(y) = max(y), 0, stddev_samp(y)) AS fleet_std,
               median(y) AS fleet_median
        FROM targets GROUP BY target
    )
    SELECT atm_id, target, count(*) AS order_count, avg(y) AS atm_mean,
           if(count(*) = 1 AND target = 'amount', fleet_std, if(min(y) = max(y), 0, stddev_samp(y))) AS atm_std,
           median(y) AS atm_median, min(y) AS atm_min, max(y) AS atm_max,
           if(count(*) > 1, (max(order_date) - min(order_date)) / (count(*) - 1), 0) AS atm_avg_frequency,
           fleet_mean, fleet_std, fleet_median
    FROM targets JOIN fleet USING (target) GROUP BY atm_id, target, fleet_mean, fleet_std, fleet_median"""

CONSTANT_TARGETS = f"""
    SELECT target, count(DISTINCT y) > 1 AS needs_model, if(needs_model, NULL, min(y)) AS constant
    FROM ({_TARGETS}) WHERE target <> 'amount' GROUP BY target"""

_AMOUNT_STATISTICS = (
    f"SELECT * EXCLUDE (target) FROM ({TARGET_STATISTICS}) WHERE target = 'amount'"
)


def _with_seasonal_means(source_sql: str) -> str:
    return f"""
        WITH clean AS ({CLEAN_ORDERS}),
        by_weekday AS (SELECT atm_id, isodow(order_date) AS dow, avg(amount) AS usual FROM clean GROUP BY ALL),
        by_month AS (SELECT atm_id, month(order_date) AS moy, avg(amount) AS usual FROM clean GROUP BY ALL),
        by_atm AS (SELECT atm_id, avg(amount) AS usual FROM clean GROUP BY ALL)
        SELECT r.*, coalesce(w.usual, a.usual, (SELECT avg(amount) FROM clean)) AS atm_weekday_mean,
               coalesce(m.usual, a.usual, (SELECT avg(amount) FROM clean)) AS atm_month_mean
        FROM ({source_sql}) r LEFT JOIN by_atm a ON a.atm_id = r.atm_id
        LEFT JOIN by_weekday w ON w.atm_id = r.atm_id AND dow = isodow(target_date)
        LEFT JOIN by_month m ON m.atm_id = r.atm_id AND moy = month(target_date)"""


SEASONAL_MEANS = _with_seasonal_means(REQUESTS)

BASE_ROWS = f"""
    SELECT order_id, atm_id, order_date, atm_mean, atm_std, atm_median, atm_avg_frequency, amount AS last_amount,
           coalesce(lag(amount) OVER ({HISTORY_WINDOW}), atm_mean) AS prev_amount, avg(amount) OVER five AS rolling_mean_5cmd,
           avg(amount) OVER ({HISTORY_WINDOW} ROWS 9 PRECEDING) AS rolling_mean_10cmd,
           if(min(amount) OVER five = max(amount) OVER five, 0, stddev_samp(amount) OVER five) AS rolling_std_5cmd,
           rolling_mean_5cmd - rolling_mean_10cmd AS recent_trend, days_since_last_order::DOUBLE AS days_since_last,
           {_PASSTHROUGH_COLUMNS}
    FROM ({ENRICHED_ORDERS}) JOIN ({_AMOUNT_STATISTICS}) USING (atm_id) WINDOW five AS ({HISTORY_WINDOW} ROWS 4 PRECEDING)"""

ORDER_PAIRS = f"""
    WITH placed AS (SELECT *, row_number() OVER ({HISTORY_WINDOW}) AS place FROM ({CLEAN_ORDERS}))
    SELECT a.order_id, a.atm_id, a.order_date, horizon::INT AS horizon, b.order_id AS target_order_id,
           b.order_date AS target_date, b.amount AS target
    FROM (SELECT *, unnest(range(1, 15) || [21, 30, 45, 60, 75, 90]) AS horizon FROM placed) a
    JOIN placed b ON b.atm_id = a.atm_id AND b.place = a.place + horizon"""


def _with_features(source_sql: str, key_column: str, extra_columns: str = "") -> str:
    """Build SQL for the 49 features. Rows need a ``horizon``, a ``target_date`` and, if ``known``, a base order."""
    cycle_fractions = {
        "weekday": "(isodow(target_date) - 1) / 7",
        "month": "month(target_date) / 12",
        "day_of_year": "dayofyear(target_date) / 365.25",
    }
    cyclical_exprs = ", ".join(
        f"if(abs({trig_fn}(2 * pi() * {fraction})) <= 1e-9, 0, {trig_fn}(2 * pi() * {fraction})) AS target_{name}_{trig_fn}"
        for name, fraction in cycle_fractions.items()
        for trig_fn in ("sin", "cos")
    )
    lag_defaults = {
        **dict.fromkeys(
            ("last_amount", "prev_amount", "rolling_mean_5cmd", "rolling_mean_10cmd"),
            "atm_mean",
        ),
        "rolling_std_5cmd": "atm_std",
        "recent_trend": "0",
        "days_since_last": "atm_avg_frequency",
    }
    lag_exprs = ", ".join(
        f"if(known AND horizon <= 14, {name}, {default}) AS {name}"
        for name, default in lag_defaults.items()
    )
    passthrough_exprs = ", ".join(
        f"coalesce({name}, 0) AS {name}" for name in _PASSTHROUGH_COLUMNS.split(", ")
    )
    return f"""
        WITH examples AS ({_with_seasonal_means(source_sql)}),
        holidays AS ({holidays_sql("SELECT DISTINCT year(target_date) + unnest([0, 1]) AS y FROM examples")})
        SELECT {key_column}, target_date, horizon, ln(1 + horizon) AS horizon_log, (horizon <= 14)::INT AS is_short_term,
               atm_id, atm_mean, atm_std, atm_median, atm_avg_frequency,
               (isodow(target_date) - 1)::INT AS target_weekday, month(target_date)::INT AS target_month,
               day(target_date)::INT AS target_day, quarter(target_date)::INT AS target_quarter,
               (isodow(target_date) > 5)::INT AS target_is_weekend,
               (day(target_date) <= 5)::INT AS target_is_month_start,
               (day(target_date) >= 26)::INT AS target_is_month_end, dayofyear(target_date)::INT AS target_day_of_year,
               {cyclical_exprs}, atm_weekday_mean, atm_month_mean, {passthrough_exprs},
               (known AND target_date IN (SELECT holiday_date FROM holidays))::INT AS target_is_holiday,
               (known AND target_date + 1 IN (SELECT holiday_date FROM holidays))::INT AS target_is_eve_holiday,
               (known AND (day(target_date) = 5 OR day(target_date) >= 28))::INT AS target_is_payday, {lag_exprs} {extra_columns}
        FROM examples"""


TRAINING_EXAMPLES = _with_features(
    f"SELECT *, true AS known FROM ({ORDER_PAIRS}) JOIN ({BASE_ROWS}) USING (order_id, atm_id, order_date)",
    "order_id",
    ", target",
)

SCORING_EXAMPLES = _with_features(
    f"""
    WITH fleet AS ({_AMOUNT_STATISTICS})
    SELECT * REPLACE (
        least(if(horizon >= 1, horizon, if(target_date > order_date, target_date - order_date, 1)), 90)::INT AS horizon,
        coalesce(atm_mean, (SELECT max(fleet_mean) FROM fleet)) AS atm_mean,
        coalesce(atm_std, (SELECT max(fleet_std) FROM fleet)) AS atm_std,
        coalesce(atm_median, (SELECT max(fleet_median) FROM fleet)) AS atm_median,
        coalesce(atm_avg_frequency, 0) AS atm_avg_frequency
    ), order_id IS NOT NULL AS known
    FROM (SELECT DISTINCT request_id, atm_id, target_date, horizon FROM forecast_requests)
    LEFT JOIN (SELECT * FROM ({BASE_ROWS}) QUALIFY row_number() OVER (PARTITION BY atm_id {NEWEST_FIRST}) = 1)
    USING (atm_id)""",
    "request_id",
)
