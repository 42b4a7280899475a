"""Medians for groups too large for Spark's ``median``, which buffers each group's values in a single task's memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cashtide.functions.sql import to_aliased_columns, with_columns

# The rank error of ``percentile_approx`` is at most the group size divided by the accuracy.
BRACKET_ACCURACY = 10_000
ESTIMATE_ACCURACY = 1_000


def with_exact_median(
    rows: DataFrame, keys: Sequence[str], value: str, aggregates: Mapping[str, str]
) -> DataFrame:
    """Compute the given aggregates and the exact ``median`` of a non-null column per group, in two scans.

    The number of groups must be bounded (weekdays, targets, large ATMs), but groups can be any size. The first scan
    bounds the median between two approximate quantiles. Clamping values to those bounds preserves the median, so the
    second scan only has to count the distinct values in the middle 0.06 percent.
    """
    margin = 3 / BRACKET_ACCURACY
    bounds_expr = f"percentile_approx({value}, array({0.5 - margin}D, {0.5 + margin}D), {BRACKET_ACCURACY})"
    group_stats = rows.groupBy(*keys).agg(
        *to_aliased_columns(
            {**aggregates, "_size": "count(*)", "_bracket": bounds_expr}
        )
    )
    passthrough_cols = [*aggregates, "_size"]
    value_counts = (
        rows.select(*keys, value)
        .join(broadcast(group_stats), list(keys))
        .groupBy(
            *keys, expr(f"least(greatest({value}, _bracket[0]), _bracket[1]) AS _value")
        )
        .agg(
            *to_aliased_columns(
                {
                    "_count": "count(*)",
                    **{name: f"first({name})" for name in passthrough_cols},
                }
            )
        )
    )
    ranked = with_columns(
        value_counts,
        {"_rank": f"sum(_count) OVER (PARTITION BY {', '.join(keys)} ORDER BY _value)"},
    )
    output_exprs = {
        **{name: f"first({name})" for name in aggregates},
        "median": _median_from_ranks_sql("_value"),
    }
    return ranked.groupBy(*keys).agg(*to_aliased_columns(output_exprs))


def with_sorted_median(
    rows: DataFrame, keys: Sequence[str], value: str, aggregates: Mapping[str, str]
) -> DataFrame:
    """Like :func:`with_exact_median`, but for any number of groups, each small enough to sort in a single task."""
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {value}"
    rank_exprs = {
        "_rank": f"row_number() OVER ({window_spec})",
        "_size": f"count(*) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    }
    return (
        with_columns(rows, rank_exprs)
        .groupBy(*keys)
        .agg(
            *to_aliased_columns({**aggregates, "median": _median_from_ranks_sql(value)})
        )
    )


def estimate_amount_medians(orders: DataFrame) -> DataFrame:
    """Estimate the median amount fleet-wide, per weekday and per ATM in one scan, within 0.1 percent rank error."""
    group_expr = "stack(3, 'fleet', 0L, 'weekday', bigint(weekday(order_date)), 'atm', atm_id) AS (group_kind, group_id)"
    aggregates = {
        "order_count": "count(*)",
        "median_amount": f"percentile_approx(amount, 0.5D, {ESTIMATE_ACCURACY})",
    }
    return (
        orders.selectExpr(group_expr, "amount")
        .groupBy("group_kind", "group_id")
        .agg(*to_aliased_columns(aggregates))
    )


def _median_from_ranks_sql(value: str) -> str:
    """Return a SQL aggregate averaging the two middle values, given ``_size`` and each value's highest ``_rank``."""
    lower, upper = (
        f"min(IF(_rank >= {rank}, {value}, NULL))"
        for rank in ("(_size + 1) div 2", "_size div 2 + 1")
    )
    return f"{lower} / 2 + {upper} / 2"
