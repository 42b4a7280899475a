"""DuckDB SQL equivalents of the queries in :mod:`cashtide.queries.baselines`."""

from cashtide.queries.features_sql import CONSUMPTION
from cashtide.queries.inputs_sql import (
    CLEAN_ORDERS,
    NEWEST_FIRST,
    REQUESTS,
    expand_denominations,
    round_half_even,
)

_DEFAULT_MODELS = "Naive, Historical_Mean, Moving_Average_5cmd, Moving_Average_10cmd, Weekday_Mean, Seasonal_Naive, Trend_30cmd"
_COMPARISON_MODELS = "Naive, Historical_Mean, Weekday_Mean, Moving_Average_7cmd, Moving_Average_30cmd, Seasonal_Naive, Trend_30cmd"
_ERROR_METRICS = """avg(abs(actual - prediction)) AS mae, sqrt(avg(pow(actual - prediction, 2))) AS rmse,
    coalesce(100 * avg(abs((actual - prediction) / nullif(actual, 0))), 'inf'::DOUBLE) AS mape"""


def _forecasts_sql(train_sql: str, requests_sql: str) -> str:
    """Build SQL that forecasts each request with every baseline.

    ``train_sql`` must provide ``series``, ``order_id``, ``order_date`` and ``y``.
    ``requests_sql`` must provide ``series`` and ``target_date``.
    """
    moving_avg_aggs = ", ".join(
        f"avg(y) FILTER (age <= {n}) AS last_{n}" for n in (1, 5, 7, 10, 30)
    )
    moving_avg_columns = ", ".join(
        f"coalesce(last_{n}, 0) AS Moving_Average_{n}cmd" for n in (5, 7, 10, 30)
    )
    return f"""
        WITH train AS (SELECT *, row_number() OVER (PARTITION BY series {NEWEST_FIRST}) AS age FROM ({train_sql})),
        asked AS (SELECT *, isodow(target_date) AS dow FROM ({requests_sql})),
        levels AS (
            SELECT series, avg(y) AS overall, {moving_avg_aggs}, max(order_date) AS last_day,
                   if(count(*) > 1, regr_slope(y, -age) FILTER (age <= 30), 0) AS gradient
            FROM train GROUP BY series
        ),
        weekdays AS (SELECT series, isodow(order_date) AS dow, avg(y) AS same_weekday FROM train GROUP BY ALL),
        any_weekday AS (SELECT series, avg(same_weekday) AS other_weekdays FROM weekdays GROUP BY series),
        last_week AS (
            SELECT series, target_date, avg(y) AS nearby_days,
                   arg_min(y, order_id) FILTER (order_date = target_date - 7) AS same_day
            FROM (SELECT DISTINCT series, target_date FROM asked) JOIN train USING (series)
            WHERE order_date BETWEEN target_date - 10 AND target_date - 4 GROUP BY ALL
        )
        SELECT *, coalesce(last_1, 0) AS Naive, coalesce(overall, 0) AS Historical_Mean, {moving_avg_columns},
               coalesce(same_weekday, other_weekdays, 0) AS Weekday_Mean,
               coalesce(same_day, nearby_days, 0) AS Seasonal_Naive,
               last_1 + gradient * (target_date - last_day) AS extended, if(extended > 1e-6, extended, 0) AS Trend_30cmd
        FROM asked LEFT JOIN levels USING (series) LEFT JOIN weekdays USING (series, dow)
             LEFT JOIN any_weekday USING (series) LEFT JOIN last_week USING (series, target_date)"""


def _unpivot_models_sql(forecasts_sql: str, models: str = _DEFAULT_MODELS) -> str:
    return f"(SELECT * FROM ({forecasts_sql}) UNPIVOT (prediction FOR model IN ({models})))"


_AMOUNTS = (
    f"SELECT atm_id AS series, order_id, order_date, amount AS y FROM ({CLEAN_ORDERS})"
)
_REQUEST_FORECASTS = _forecasts_sql(
    _AMOUNTS, f"SELECT *, atm_id AS series FROM ({REQUESTS})"
)

LEVEL_FORECASTS = f"""
    SELECT request_id, atm_id, target_date, Naive AS naive, Historical_Mean AS historical_mean,
           Moving_Average_7cmd AS moving_average
    FROM ({_REQUEST_FORECASTS})"""

WEEKDAY_FORECASTS = f"""
    SELECT request_id, atm_id, target_date, Weekday_Mean AS prediction,
           if(same_weekday IS NOT NULL, 'weekday', if(overall IS NULL, 'unknown_atm', 'other_weekdays')) AS basis
    FROM ({_REQUEST_FORECASTS})"""

SEASONAL_FORECASTS = f"""
    SELECT request_id, atm_id, target_date, Seasonal_Naive AS prediction,
           if(same_day IS NOT NULL, 'same_day', if(nearby_days IS NULL, 'none', 'nearby_days')) AS basis
    FROM ({_REQUEST_FORECASTS})"""

TREND_FORECASTS = f"""
    SELECT request_id, atm_id, target_date, if(abs(gradient) > 1e-6, gradient, 0) AS slope, Trend_30cmd AS prediction
    FROM ({_REQUEST_FORECASTS})"""

ENSEMBLE_FORECASTS = f"SELECT request_id, atm_id, target_date, list_avg([{_DEFAULT_MODELS}]) AS prediction FROM ({_REQUEST_FORECASTS})"


def _new_year_forecasts_sql(days: int) -> str:
    atms_sql = f"SELECT DISTINCT atm_id, atm_id AS series FROM ({CLEAN_ORDERS})"
    requests_sql = f"SELECT *, DATE '2027-01-01' + unnest(range({days}))::INT AS target_date FROM ({atms_sql})"
    return _forecasts_sql(_AMOUNTS, requests_sql)


JANUARY_FORECAST = f"""
    SELECT target_date AS forecast_date, atm_id, round_even(Weekday_Mean, 0)::BIGINT AS prediction_whole,
           {round_half_even("Weekday_Mean")} AS prediction, {round_half_even("overall")} AS historical_mean,
           {round_half_even(f"prediction - {round_half_even('overall')}")} AS gap_to_history,
           dayname(target_date) AS day_name, dow > 5 AS is_weekend, 'Weekday_Mean' AS model
    FROM ({_new_year_forecasts_sql(31)})"""

FORECAST_TOTALS = f"""
    SELECT min(forecast_date) AS first_date, max(forecast_date) AS last_date,
           count(DISTINCT forecast_date) AS day_count, count(DISTINCT atm_id) AS atm_count,
           coalesce(sum(prediction_whole), 0)::BIGINT AS total_forecast,
           avg(prediction) AS mean_forecast, min(prediction) AS min_forecast, max(prediction) AS max_forecast
    FROM ({JANUARY_FORECAST})"""

BUSIEST_ATMS = f"""
    SELECT row_number() OVER (ORDER BY sum(prediction_whole) DESC, atm_id)::INT AS total_rank, atm_id,
           sum(prediction_whole)::BIGINT AS total_forecast
    FROM ({JANUARY_FORECAST}) GROUP BY atm_id QUALIFY total_rank <= 5"""

WEEK_FORECASTS = f"SELECT atm_id, target_date, model, prediction FROM {_unpivot_models_sql(_new_year_forecasts_sql(7))}"

FORECAST_COMPARISON = f"""
    SELECT *, row_number() OVER (
        PARTITION BY atm_id
        ORDER BY {round_half_even("mean_forecast", 4)} DESC, list_position(split('{_COMPARISON_MODELS}', ', '), model)
    )::INT AS mean_rank
    FROM (
        SELECT atm_id, model, if(min(prediction) = max(prediction), min(prediction), avg(prediction)) AS mean_forecast,
               min(prediction) AS min_forecast, max(prediction) AS max_forecast,
               if(min_forecast = max_forecast, 0, stddev_pop(prediction)) AS std_forecast
        FROM {_unpivot_models_sql(_new_year_forecasts_sql(7), _COMPARISON_MODELS)} GROUP BY atm_id, model
    )"""

# One row per clean order and split that includes it.
SPLIT_ORDERS = f"""
    WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY order_date) - 1 AS date_no FROM ({CLEAN_ORDERS})),
    dates AS (SELECT count(DISTINCT order_date) AS n FROM numbered),
    splits(split_name, fold, a, z) AS (
        SELECT 'tail', NULL, n - greatest(7, n // 10), n FROM dates
        UNION ALL SELECT 'ratio', NULL, 4 * n // 5, n FROM dates
        UNION ALL SELECT 'fold_' || f, f::INT, f * n // 4, (f + 1) * n // 4
                  FROM (SELECT n, unnest([1, 2, 3]) AS f FROM dates WHERE n >= 4)
    )
    SELECT split_name, fold, date_no >= a AS tests, order_id, atm_id, order_date, amount
    FROM numbered JOIN splits ON date_no < z"""

SPLITS = f"""
    SELECT split_name, max(order_date) FILTER (NOT tests) AS train_end, min(order_date) FILTER (tests) AS test_start,
           max(order_date) AS test_end, count(*) FILTER (NOT tests) AS n_train, count(*) FILTER (tests) AS n_test,
           count(DISTINCT atm_id) - count(DISTINCT atm_id) FILTER (NOT tests) AS unseen_atms
    FROM ({SPLIT_ORDERS}) GROUP BY split_name HAVING n_train > 0 AND n_test > 0"""


def _backtest_sql(split_sql: str) -> str:
    """Build SQL that forecasts the test rows of ``split_sql``, which must include ``series``, ``y`` and ``tests``."""
    test_sql = f"SELECT *, order_date AS target_date, y AS actual FROM ({split_sql}) WHERE tests"
    return _forecasts_sql(f"SELECT * FROM ({split_sql}) WHERE NOT tests", test_sql)


_HOLDOUT_SPLIT = f"SELECT *, atm_id AS series, amount AS y FROM ({SPLIT_ORDERS}) WHERE split_name = 'tail'"
_FOLDS = f"SELECT *, [fold, atm_id] AS series, amount AS y FROM ({SPLIT_ORDERS}) WHERE fold IS NOT NULL"
_CONSUMPTION = f"""
    SELECT *, [denomination, atm_id] AS series FROM (
        SELECT tests, order_id, atm_id, order_date, unnest([{expand_denominations("<c>")}]) AS denomination,
               unnest([{expand_denominations("dmq_<c>")}]) AS y
        FROM ({SPLIT_ORDERS}) JOIN ({CONSUMPTION}) USING (order_id, atm_id, order_date) WHERE split_name = 'ratio'
    )"""

LEADERBOARD = f"""
    SELECT *, row_number() OVER (ORDER BY mae, model)::INT AS mae_rank
    FROM (SELECT model, count(*) AS n_test, {_ERROR_METRICS} FROM {_unpivot_models_sql(_backtest_sql(_HOLDOUT_SPLIT))} GROUP BY model)"""

FOLD_ERRORS = f"""
    SELECT model, fold, train_end, test_start, test_end, n_train, n_test, {_ERROR_METRICS}
    FROM {_unpivot_models_sql(_backtest_sql(_FOLDS))} JOIN ({SPLITS}) USING (split_name) GROUP BY ALL"""

BEST_ACROSS_FOLDS = f"""
    SELECT row_number() OVER (ORDER BY avg(mae), model)::INT AS mae_rank, model, avg(mae) AS mean_mae,
           stddev_samp(mae) AS std_mae
    FROM ({FOLD_ERRORS}) GROUP BY model QUALIFY mae_rank <= 3"""

BEST_PER_ATM = f"""
    WITH errors AS (
        SELECT atm_id, model, count(*) AS n_test, avg(abs(actual - prediction)) AS mae,
               min(mae) OVER (PARTITION BY atm_id) AS best_mae
        FROM {_unpivot_models_sql(_backtest_sql(_HOLDOUT_SPLIT))} GROUP BY atm_id, model
    ), sizes AS (SELECT atm_id, count(*) AS n_train FROM ({_HOLDOUT_SPLIT}) WHERE NOT tests GROUP BY atm_id)
    SELECT atm_id, n_train, n_test, min(model) FILTER (mae <= best_mae + 1e-6) AS best_model, best_mae,
           min(mae) FILTER (model = 'Weekday_Mean') AS weekday_mae
    FROM errors JOIN sizes USING (atm_id) GROUP BY ALL"""

CONSUMPTION_FORECASTS = f"""
    SELECT order_id, atm_id, order_date, denomination, actual, Weekday_Mean AS prediction
    FROM ({_backtest_sql(_CONSUMPTION)})"""

_CONSUMPTION_FOLDS = f"""
    SELECT *, (fold, target, atm_id) AS series, avg(y) FILTER (NOT tests) OVER (PARTITION BY fold, target) AS flat
    FROM (SELECT * FROM ({SPLIT_ORDERS}) JOIN ({CONSUMPTION}) USING (order_id, atm_id, order_date) WHERE fold > 0)
    UNPIVOT (y FOR target IN ({expand_denominations("dmq_<c>")}))"""

WEEKDAY_CONSUMPTION_FOLDS = f"""
    SELECT 'Weekday_Mean' AS model, target, fold, 7 AS horizon, train_end, test_start, test_end, n_train, n_test,
           avg(abs(actual - flat)) AS flat_mae, {_ERROR_METRICS}
    FROM (SELECT *, Weekday_Mean AS prediction FROM ({_backtest_sql(_CONSUMPTION_FOLDS)}))
    JOIN ({SPLITS}) USING (split_name) GROUP BY ALL"""

CONSUMPTION_ERRORS = f"""
    WITH scores AS (
        SELECT model, coalesce(denomination::VARCHAR, 'TOTAL') AS denomination, count(*) AS n_samples, {_ERROR_METRICS}
        FROM {_unpivot_models_sql(_backtest_sql(_CONSUMPTION))} f GROUP BY GROUPING SETS ((model, f.denomination), (model))
    ), rival AS (SELECT denomination, mae AS rival_mae FROM scores WHERE model = 'Weekday_Mean')
    SELECT scores.*,
           count(*) FILTER (denomination <> 'TOTAL' AND mae <= rival_mae) OVER (PARTITION BY model)::INT AS wins,
           wins >= 4 AS passed
    FROM scores JOIN rival USING (denomination)"""
