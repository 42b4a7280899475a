"""DuckDB SQL equivalents of the queries in :mod:`cashtide.queries.reports`."""

from cashtide.queries.features_sql import CALENDAR_FEATURES, HISTORY_FEATURES
from cashtide.queries.inputs_sql import CLEAN_ORDERS, NEWEST_FIRST, round_half_even

_DATED = (
    f"({CLEAN_ORDERS}) JOIN ({CALENDAR_FEATURES}) USING (order_id, atm_id, order_date)"
)

ORDER_SUMMARY = f"""
    SELECT count(*) AS order_count, count(DISTINCT order_date) AS date_count, count(DISTINCT atm_id) AS atm_count,
           coalesce(sum(amount), 0) AS total_amount, avg(amount) AS mean_amount,
           min(order_date) AS first_date, max(order_date) AS last_date
    FROM ({CLEAN_ORDERS})"""

ENRICHED_SUMMARY = f"SELECT *, 74 AS column_count FROM ({ORDER_SUMMARY})"

WEEKDAY_STATISTICS = f"""
    SELECT weekday, weekday_name, count(*) AS order_count, {round_half_even("avg(amount)")} AS mean_amount,
           {round_half_even("median(amount)")} AS median_amount, {round_half_even("sum(amount)")} AS total_amount,
           {round_half_even("stddev_samp(amount)")} AS std_amount
    FROM {_DATED} GROUP BY ALL"""

ATM_WEEKDAY_STATISTICS = f"""
    SELECT atm_id, weekday_name, count(*) AS order_count, {round_half_even("avg(amount)")} AS mean_amount,
           {round_half_even("sum(amount)")} AS total_amount, {round_half_even("stddev_samp(amount)")} AS std_amount
    FROM {_DATED} GROUP BY ALL"""

ATM_PATTERNS = f"""
    WITH strongest AS (
        SELECT atm_id, first(weekday_name ORDER BY mean_amount DESC, weekday_name) AS strongest_weekday
        FROM ({ATM_WEEKDAY_STATISTICS}) GROUP BY atm_id
    )
    SELECT atm_id, count(*) AS order_count, sum(amount) AS total_amount, avg(amount) AS mean_amount,
           (max(order_date) - min(order_date)) / count(*) AS mean_gap_days, strongest_weekday
    FROM ({CLEAN_ORDERS}) JOIN strongest USING (atm_id) GROUP BY ALL"""

WEEKEND_MEANS = f"""
    SELECT count(*) FILTER (is_weekend) AS weekend_count, count(*) FILTER (NOT is_weekend) AS weekday_count,
           avg(amount) FILTER (is_weekend) AS weekend_mean, avg(amount) FILTER (NOT is_weekend) AS weekday_mean,
           weekend_mean / nullif(weekday_mean, 0) AS weekend_ratio
    FROM {_DATED}"""

AMOUNT_HISTOGRAMS = f"""
    WITH amounts AS (SELECT is_weekend, amount FROM {_DATED}), bins AS (
        SELECT is_weekend, count(*) AS size, unnest(range(1, 31))::INT AS bin_no,
               min(amount) - if(min(amount) = max(amount), 0.5, 0) AS lo,
               max(amount) + if(min(amount) = max(amount), 0.5, 0) AS hi
        FROM amounts GROUP BY is_weekend
    )
    SELECT b.is_weekend, bin_no, lo + (bin_no - 1) * ((hi - lo) / 30) AS bin_start,
           lo + bin_no * ((hi - lo) / 30) AS bin_end,
           count(amount) AS order_count, count(amount) / (size * ((hi - lo) / 30)) AS density
    FROM bins b LEFT JOIN amounts a
      ON a.is_weekend = b.is_weekend AND bin_no = least(floor(30 * (amount - lo) / (hi - lo)) + 1, 30)
    GROUP BY b.is_weekend, bin_no, size, lo, hi"""

LATEST_ORDERS = f"SELECT * FROM ({CLEAN_ORDERS}) QUALIFY row_number() OVER (PARTITION BY atm_id {NEWEST_FIRST}) = 1"

FIRST_HISTORY_LINES = f"""
    SELECT row_number() OVER (ORDER BY atm_id, order_date, order_id)::INT AS line_no, order_id, atm_id, order_date,
           amount, days_since_last_order, last_order_amount, avg_order_amount, weekday_name
    FROM {_DATED} JOIN ({HISTORY_FEATURES}) USING (order_id, atm_id, order_date)
    QUALIFY line_no <= 10"""
