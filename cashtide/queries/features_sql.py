"""DuckDB SQL equivalents of the queries in :mod:`cashtide.queries.features`."""

from cashtide.queries.inputs_sql import (
    CLEAN_ORDERS,
    HISTORY_WINDOW,
    expand_denominations,
    round_half_even,
)


def holidays_sql(years_sql: str) -> str:
    """Build SQL that lists the holidays for each year ``y`` in ``years_sql``.

    Easter is computed with the anonymous Gregorian algorithm.
    """
    return f"""
        WITH steps AS (
            SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c,
                   (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h,
                   (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l,
                   make_date(y, 3, 22) + (h + l - 7 * ((a + 11 * h + 22 * l) // 451))::INT AS easter
            FROM ({years_sql})
        ), days AS (
            SELECT unnest([make_date(y, 1, 1), make_date(y, 5, 1), make_date(y, 5, 8), make_date(y, 7, 14),
                           make_date(y, 8, 15), make_date(y, 11, 1), make_date(y, 11, 11), make_date(y, 12, 25)])
                   AS holiday_date, true AS fixed FROM steps
            UNION ALL SELECT unnest([easter + 1, easter + 39, easter + 50]), false FROM steps
        )
        SELECT holiday_date, year(holiday_date)::INT AS year, bool_or(fixed) AS is_fixed,
               bool_or(NOT fixed) AS is_movable
        FROM days GROUP BY holiday_date"""


HOLIDAYS = holidays_sql(
    "SELECT unnest(generate_series(year(min(dc_date_cmd)), year(max(dc_date_cmd)) + 1)) AS y FROM cash_orders"
)

CALENDAR_FEATURES = f"""
    WITH holidays AS ({holidays_sql("SELECT unnest([2026, 2027]) AS y")})
    SELECT order_id, atm_id, order_date,
           year(order_date)::INT AS year, month(order_date)::INT AS month, day(order_date)::INT AS day,
           (isodow(order_date) - 1)::INT AS weekday,
           ['Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche'][isodow(order_date)]
           AS weekday_name,
           isodow(order_date) > 5 AS is_weekend, weekofyear(order_date)::INT AS week_number,
           order_date IN (SELECT holiday_date FROM holidays) AS is_holiday,
           order_date + 1 IN (SELECT holiday_date FROM holidays) AS is_eve_holiday,
           day(order_date) = 5 OR day(order_date) >= 28 AS is_payday
    FROM ({CLEAN_ORDERS})"""

SEASONAL_FEATURES = f"""
    SELECT order_id, atm_id, order_date, dayofyear(order_date)::INT AS day_of_year, quarter(order_date)::INT AS quarter,
           day(order_date) <= 5 AS is_month_start, day(order_date) BETWEEN 11 AND 20 AS is_month_middle,
           day(order_date) >= 26 AS is_month_end,
           sin(2 * pi() * day_of_year / 365.25) AS day_of_year_sin,
           cos(2 * pi() * day_of_year / 365.25) AS day_of_year_cos,
           sin(2 * pi() * (isodow(order_date) - 1) / 7) AS weekday_sin,
           cos(2 * pi() * (isodow(order_date) - 1) / 7) AS weekday_cos
    FROM ({CLEAN_ORDERS})"""

STATE_FEATURES = f"""
    SELECT order_id, atm_id, order_date, {expand_denominations("soldes_<c>", " + ")} AS total_soldes,
           {expand_denominations("ajustement_<c>", " + ")} AS total_ajustement, {expand_denominations("k7hs_<c>::BIGINT", " + ")} AS total_k7hs,
           len([n FOR n IN [cassette_1, cassette_2, cassette_3, cassette_4, cassette_5] IF n > 0])::INT
           AS cassettes_actives,
           coalesce(delivery_date - order_date, 0)::INT AS delivery_delay,
           coalesce(loading_date - order_date, 0)::INT AS loading_delay
    FROM ({CLEAN_ORDERS})"""

HISTORY_FEATURES = f"""
    SELECT order_id, atm_id, order_date, gap::INT AS days_since_last_order,
           coalesce(lag(amount) OVER ({HISTORY_WINDOW}), 0) AS last_order_amount,
           {round_half_even("sum(gap) OVER so_far / count(*) OVER so_far")} AS avg_reload_frequency,
           {round_half_even("coalesce(avg(amount) OVER earlier, 0)")} AS avg_order_amount,
           {round_half_even("coalesce(stddev_samp(amount) OVER earlier, 0)")} AS std_order_amount,
           count(*) OVER (PARTITION BY atm_id ORDER BY order_date
                          RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS order_count_last_30d
    FROM (SELECT *, coalesce(order_date - lag(order_date) OVER ({HISTORY_WINDOW}), 0) AS gap FROM ({CLEAN_ORDERS}))
    WINDOW so_far AS ({HISTORY_WINDOW} ROWS UNBOUNDED PRECEDING),
           earlier AS ({HISTORY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def _slope_sql(list_expr: str) -> str:
    """Build SQL for the least-squares slope of a list's values against their indices."""
    centred_index = f"(i - (len({list_expr}) + 1) / 2)"
    sum_of_products = (
        f"list_sum(list_transform({list_expr}, lambda y, i: y * {centred_index}))"
    )
    sum_of_squares = f"list_sum(list_transform({list_expr}, lambda y, i: {centred_index} * {centred_index}))"
    return f"if(len({list_expr}) > 1, {sum_of_products} / {sum_of_squares}, 0)"


AMOUNT_FEATURES = f"""
    SELECT order_id, atm_id, order_date, {round_half_even("coalesce(list_stddev_samp(last_28), 0)")} AS dmq_volatilite,
           {round_half_even(_slope_sql("last_7"))} AS dmq_trend_7j, {round_half_even(_slope_sql("last_28"))} AS dmq_trend_28j,
           {round_half_even("coalesce(amount / nullif(list_avg(last_28), 0), 1)", 3)} AS dmq_debut_mois_ratio
    FROM (
        SELECT *, list(amount) OVER ({HISTORY_WINDOW} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS last_7,
                  list(amount) OVER ({HISTORY_WINDOW} ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS last_28
        FROM ({CLEAN_ORDERS})
    )"""

BALANCE_DROPS = f"""
    SELECT order_id, atm_id, order_date, {expand_denominations(f"lag(soldes_<c>) OVER ({HISTORY_WINDOW}) - soldes_<c> AS fall_<c>")}
    FROM ({CLEAN_ORDERS})"""

RAW_CONSUMPTION = f"""
    SELECT order_id, atm_id, order_date, {expand_denominations("greatest(fall_<c>, 0) AS dmq_<c>")} FROM ({BALANCE_DROPS})"""

_SMOOTHED_CONSUMPTION = round_half_even(
    "if(count(fall_<c>) OVER earlier >= 3, avg(if(fall_<c> < 0, 0, fall_<c>)) OVER earlier, 0)"
)
CONSUMPTION = f"""
    SELECT order_id, atm_id, order_date, {expand_denominations(f"{_SMOOTHED_CONSUMPTION} AS dmq_<c>")}
    FROM ({BALANCE_DROPS}) WINDOW earlier AS ({HISTORY_WINDOW} ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)"""

INSURANCE_FILL_RATIOS = f"""
    SELECT order_id, atm_id, order_date, total_soldes,
           {round_half_even("if(isfinite(insurance_amount) AND insurance_amount <> 0, total_soldes / insurance_amount, 0)", 3)}
           AS soldes_ratio_assurance
    FROM ({STATE_FEATURES}) LEFT JOIN atm_settings USING (atm_id)"""

ENRICHED_ORDERS = f"SELECT * FROM ({CLEAN_ORDERS})" + "".join(
    f" JOIN ({feature_sql}) USING (order_id, atm_id, order_date)"
    for feature_sql in (
        CALENDAR_FEATURES,
        HISTORY_FEATURES,
        STATE_FEATURES,
        SEASONAL_FEATURES,
        AMOUNT_FEATURES,
        CONSUMPTION,
    )
)
