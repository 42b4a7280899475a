"""Clean raw order rows into validated, deduplicated orders.

Rules are applied in a fixed order: cancelled, out of period, incomplete, duplicate, invalid amount. As a result, an
order is dropped if its first occurrence has an invalid amount, but falls back to the next if the first is cancelled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, row_number, struct

from cashtide.config import CleaningRules
from cashtide.functions.numbers import finite_or_default, is_finite
from cashtide.functions.parsing import parse
from cashtide.functions.sql import literal, to_aliased_columns, with_columns
from cashtide.operators.skew import skew_aware_join
from cashtide.schema import (
    ARRIVAL_ORDER_COLUMN,
    FIELDS,
    REQUIRED_COLUMNS,
    STANDARD_NAMES,
    require_columns,
)

REJECTION_REASONS = ("cancelled", "out_of_period", "missing_value")

_ORDER_DATE_EXPR = "try_cast(order_date AS date)"


def standardize_column_names(raw_df: DataFrame) -> DataFrame:
    """Rename source columns to their standard names, raising if a required column is missing."""
    orders = raw_df.toDF(*(STANDARD_NAMES.get(name, name) for name in raw_df.columns))
    require_columns(orders, REQUIRED_COLUMNS)
    return orders


def drop_cancelled(orders: DataFrame) -> DataFrame:
    """Drop rows whose cancellation flag, under any of its aliases, is 1. Rows without a flag are kept."""
    return orders.filter(f"NOT {_is_cancelled(orders)}")


def filter_to_period(orders: DataFrame, rules: CleaningRules) -> DataFrame:
    """Filter orders to the configured period and cast ``order_date`` to a date."""
    return with_columns(
        orders.filter(_is_in_period(rules)), {"order_date": _ORDER_DATE_EXPR}
    )


def drop_incomplete(orders: DataFrame) -> DataFrame:
    """Drop rows with a missing order ID, ATM ID, date or amount."""
    return orders.filter(_is_complete(orders))


def deduplicate_orders(
    orders: DataFrame, position: Sequence[str] = (ARRIVAL_ORDER_COLUMN,)
) -> DataFrame:
    """Keep the first row per ``order_id``, ordered by the ``position`` columns, or by all columns if none are given.

    Spark also applies the rank limit before the shuffle, so a heavily duplicated order shuffles only one row per task.
    """
    window = Window.partitionBy("order_id").orderBy(*(position or orders.columns))
    return (
        orders.withColumn("_copy", row_number().over(window))
        .filter("_copy = 1")
        .drop("_copy")
    )


def filter_valid_amounts(orders: DataFrame, rules: CleaningRules) -> DataFrame:
    """Keep orders whose amount is numeric and within the configured limits."""
    return orders.filter(_is_valid_amount(rules))


def find_invalid_amount_ids(orders: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the distinct ``order_id`` values of the rows that :func:`filter_valid_amounts` drops."""
    invalid_df = orders.filter(f"{_is_valid_amount(rules)} IS NOT TRUE")
    return invalid_df.selectExpr("try_cast(order_id AS bigint) AS order_id").distinct()


def cast_and_fill(orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast the available schema columns, fill missing optional numbers with 0, and pass through the ``keep`` columns."""
    source_types = dict(orders.dtypes)

    def build_cast_expr(name: str, target_type: str) -> str:
        expr = (
            name
            if source_types[name] == target_type
            else f"try_cast({name} AS {target_type})"
        )
        if name in REQUIRED_COLUMNS:
            return expr
        if source_types[name] == "string":
            expr = parse(name, target_type)
        if target_type in ("date", "string"):
            return expr
        return (
            finite_or_default(expr, "0")
            if target_type == "double"
            else f"coalesce({expr}, 0)"
        )

    exprs = [
        f"{build_cast_expr(name, target_type)} AS {name}"
        for name, _, target_type in FIELDS
        if name in source_types
    ]
    return orders.selectExpr(*exprs, *keep)


def filter_candidate_rows(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Apply the row-level filters that precede deduplication. Also supports streaming DataFrames."""
    return drop_incomplete(
        filter_to_period(drop_cancelled(standardize_column_names(raw_df)), rules)
    )


def clean_orders(
    raw_df: DataFrame,
    rules: CleaningRules = CleaningRules(),
    position: Sequence[str] = (ARRIVAL_ORDER_COLUMN,),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one validated row per order, with the schema columns and those named in ``keep``."""
    deduplicated_df = deduplicate_orders(filter_candidate_rows(raw_df, rules), position)
    return cast_and_fill(filter_valid_amounts(deduplicated_df, rules), keep)


def clean_orders_with_metrics(
    raw_df: DataFrame,
    rules: CleaningRules,
    position: Sequence[str],
    keep: Sequence[str],
    order: Sequence[str],
) -> tuple[DataFrame, Observation]:
    """Return sorted :func:`clean_orders` output and an Observation counting ``first_copies`` and ``clean_rows`` on write.

    The metrics are observed after the sort because the sort scans its input an extra time for sampling.
    """
    sorted_df = cast_and_fill(
        deduplicate_orders(filter_candidate_rows(raw_df, rules), position), keep
    ).orderBy(*order)
    observation = Observation()
    metrics = {
        "first_copies": "count(*)",
        "clean_rows": f"count_if({_is_valid_amount(rules)})",
    }
    return (
        filter_valid_amounts(
            sorted_df.observe(observation, *to_aliased_columns(metrics)), rules
        ),
        observation,
    )


def count_rejections_by_reason(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return one row of counts for :data:`REJECTION_REASONS` and remaining ``candidates``, without shuffling the input."""
    orders = standardize_column_names(raw_df)
    counts = {reason: f"count_if(fault = '{reason}')" for reason in REJECTION_REASONS}
    reasons_df = orders.selectExpr(f"{_rejection_reason_sql(orders, rules)} AS fault")
    return reasons_df.agg(
        *to_aliased_columns(
            {"raw_rows": "count(*)", **counts, "candidates": "count_if(fault IS NULL)"}
        )
    )


def build_cleaning_stages(
    raw_df: DataFrame, rules: CleaningRules
) -> dict[str, DataFrame]:
    """Return the intermediate DataFrame for each cleaning stage before deduplication, keyed by stage name."""
    loaded_df = raw_df.select(
        *(name for name in raw_df.columns if name in STANDARD_NAMES)
    )
    not_cancelled_df = drop_cancelled(loaded_df)
    standardized_df = standardize_column_names(not_cancelled_df)
    return {
        "01_raw_loaded": loaded_df,
        "02_filtered_cancelled": not_cancelled_df,
        "03_standardized": standardized_df,
        "04_filtered_period": filter_to_period(standardized_df, rules),
    }


def find_rejected_rows(
    raw_df: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return each rejected row with its reason and, for duplicates, the row number of the first occurrence."""
    orders = standardize_column_names(raw_df)
    flagged_df = orders.selectExpr(
        ARRIVAL_ORDER_COLUMN,
        "order_id",
        "atm_id",
        f"{_rejection_reason_sql(orders, rules)} AS reason",
        f"{_is_valid_amount(rules)} IS TRUE AS is_valid",
    )
    candidates_df = flagged_df.filter("reason IS NULL")
    # Join back only the few orders that have duplicates or an invalid amount.
    affected_orders = (
        candidates_df.groupBy("order_id")
        .agg(
            *to_aliased_columns(
                {
                    "first_row_no": f"min({ARRIVAL_ORDER_COLUMN})",
                    "loses_a_row": "count(*) > 1 OR NOT every(is_valid)",
                }
            )
        )
        .filter("loses_a_row")
    )
    affected_rows_df = with_columns(
        skew_aware_join(candidates_df, affected_orders, ["order_id"], "inner"),
        {
            "reason": f"IF({ARRIVAL_ORDER_COLUMN} > first_row_no, 'duplicate', IF(is_valid, NULL, 'invalid_amount'))",
            "first_row_no": f"nullif(first_row_no, {ARRIVAL_ORDER_COLUMN})",
        },
    )
    rejected_df = flagged_df.unionByName(
        affected_rows_df, allowMissingColumns=True
    ).filter("reason IS NOT NULL")
    return rejected_df.select(
        ARRIVAL_ORDER_COLUMN, "order_id", "atm_id", "reason", "first_row_no"
    )


def compute_cleaning_counts(
    raw_df: DataFrame,
    rules: CleaningRules = CleaningRules(),
    position: Sequence[str] = (ARRIVAL_ORDER_COLUMN,),
) -> DataFrame:
    """Return one row with ``raw_rows``, the number of rows dropped by each rule, and the remaining ``clean_rows``."""
    orders = standardize_column_names(raw_df)
    sort_key = (
        position[0] if len(position) == 1 else struct(*(position or orders.columns))
    )
    grouped_df = (
        with_columns(
            orders,
            {
                "fault": _rejection_reason_sql(orders, rules),
                "order_date": _ORDER_DATE_EXPR,
            },
        )
        .groupBy("fault", F.expr("IF(fault IS NULL, order_id, NULL)"))
        .agg(count("*").alias("copies"), min_by("amount", sort_key).alias("amount"))
    )
    counts = {
        "raw_rows": "sum(copies)",
        **{
            reason: f"sum(IF(fault = '{reason}', copies, 0))"
            for reason in REJECTION_REASONS
        },
        "duplicate": "sum(IF(fault IS NULL, copies - 1, 0))",
        "invalid_amount": f"count_if(fault IS NULL AND {_is_valid_amount(rules)} IS NOT TRUE)",
        "clean_rows": f"count_if(fault IS NULL AND {_is_valid_amount(rules)})",
    }
    return grouped_df.agg(
        *to_aliased_columns(
            {name: f"coalesce({expr}, 0)" for name, expr in counts.items()}
        )
    )


def _rejection_reason_sql(orders: DataFrame, rules: CleaningRules) -> str:
    """Build SQL for a row's first match in :data:`REJECTION_REASONS`, or null if none. Duplicates are not checked."""
    return (
        f"CASE WHEN {_is_cancelled(orders)} THEN 'cancelled' "
        f"WHEN {_is_in_period(rules)} IS NOT TRUE THEN 'out_of_period' "
        f"WHEN {_is_complete(orders)} IS NOT TRUE THEN 'missing_value' END"
    )


def _is_cancelled(orders: DataFrame) -> str:
    flag_column = next(
        (name for name in orders.columns if STANDARD_NAMES.get(name) == "annule"), None
    )
    return f"({flag_column} <=> 1)" if flag_column else "false"


def _is_in_period(rules: CleaningRules) -> str:
    return f"({_ORDER_DATE_EXPR} >= {literal(rules.period_start)} AND {_ORDER_DATE_EXPR} <= {literal(rules.period_end)})"


def _is_complete(orders: DataFrame) -> str:
    """Build a SQL predicate for required values. NaN and infinities count as missing; non-numeric strings do not."""
    dtypes = dict(orders.dtypes)
    conditions = [
        is_finite(name) if dtypes[name] == "double" else f"{name} IS NOT NULL"
        for name in REQUIRED_COLUMNS
    ]
    return f"({' AND '.join(conditions)})"


def _is_valid_amount(rules: CleaningRules) -> str:
    return f"(try_cast(amount AS double) BETWEEN {literal(rules.min_amount)} AND {literal(rules.max_amount)})"
