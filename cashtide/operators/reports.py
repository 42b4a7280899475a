"""Fleet-level and per-ATM descriptive statistics for clean orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from cashtide.functions.dates import is_weekend, weekday_name
from cashtide.functions.numbers import sample_stddev, round_half_even
from cashtide.functions.sql import to_aliased_columns, with_columns
from cashtide.operators.features import with_history_features
from cashtide.operators.history import Segments
from cashtide.operators.medians import with_exact_median
from cashtide.operators.ranking import rank_top_n
from cashtide.schema import HISTORY_SORT_KEYS, REQUIRED_COLUMNS

HISTOGRAM_BINS = 30
SERIES_COLUMNS = [
    *REQUIRED_COLUMNS,
    "days_since_last_order",
    "last_order_amount",
    "avg_order_amount",
    "weekday_name",
]

_AMOUNT_AGGREGATES = {
    "order_count": "count(*)",
    "mean_amount": round_half_even("avg(amount)"),
    "total_amount": round_half_even("sum(amount)"),
    "std_amount": round_half_even(sample_stddev("amount")),
}


def filter_by_atms(df: DataFrame, atm_ids: Sequence[int] | None) -> DataFrame:
    """Filter to the given ATMs, or return all rows if ``atm_ids`` is None."""
    return df if atm_ids is None else df.filter(col("atm_id").isin(list(atm_ids)))


def summarize_orders(orders: DataFrame) -> DataFrame:
    """Return one row with the order, date and ATM counts, the total and mean amount, and the date range."""
    return orders.selectExpr(
        "count(*) AS order_count",
        "count(DISTINCT order_date) AS date_count",
        "count(DISTINCT atm_id) AS atm_count",
        "coalesce(sum(amount), 0) AS total_amount",
        "avg(amount) AS mean_amount",
        "min(order_date) AS first_date",
        "max(order_date) AS last_date",
    )


def compute_weekday_statistics(orders: DataFrame) -> DataFrame:
    """Compute the fleet-wide count, mean, exact median, sum and standard deviation of amounts by weekday."""
    amounts = orders.selectExpr("weekday(order_date) AS weekday", "amount")
    return with_exact_median(
        amounts, ["weekday"], "amount", _AMOUNT_AGGREGATES
    ).selectExpr(
        "weekday",
        f"{weekday_name('weekday')} AS weekday_name",
        "order_count",
        "mean_amount",
        f"{round_half_even('median')} AS median_amount",
        "total_amount",
        "std_amount",
    )


def compare_weekend_means(orders: DataFrame) -> DataFrame:
    """Return one row with the order count and mean amount for weekends and weekdays, and the ratio of the means."""
    weekend_expr = is_weekend("order_date")
    stats = orders.selectExpr(
        f"count_if({weekend_expr}) AS weekend_count",
        f"count_if(NOT {weekend_expr}) AS weekday_count",
        f"avg(IF({weekend_expr}, amount, NULL)) AS weekend_mean",
        f"avg(IF({weekend_expr}, NULL, amount)) AS weekday_mean",
    )
    return with_columns(
        stats, {"weekend_ratio": "try_divide(weekend_mean, weekday_mean)"}
    )


def compute_amount_histograms(
    orders: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute density histograms of weekend and weekday amounts, each over its own range, including empty bins.

    Binning uses decimal arithmetic, so an amount on the edge between two bins always falls in the upper bin.
    """
    amount_counts = orders.groupBy(
        expr(f"{is_weekend('order_date')} AS is_weekend"), "amount"
    ).count()
    padding = "IF(min(amount) = max(amount), 0.5D, 0)"
    range_aggs = {
        "low": f"min(amount) - {padding}",
        "high": f"max(amount) + {padding}",
        "size": "sum(count)",
    }
    amount, low, high = (
        f"cast({name} AS decimal(30, 12))" for name in ("amount", "low", "high")
    )
    bin_expr = f"IF({amount} = {high}, {bins}, ({bins} * ({amount} - {low})) div ({high} - {low}) + 1)"
    bin_counts = ", ".join(
        f"sum(IF(bin_no = {bin_no}, count, 0))" for bin_no in range(1, bins + 1)
    )
    bin_width = f"((high - low) / {bins})"
    return (
        amount_counts.join(
            broadcast(
                amount_counts.groupBy("is_weekend").agg(*to_aliased_columns(range_aggs))
            ),
            "is_weekend",
        )
        .withColumn("bin_no", expr(bin_expr))
        .groupBy("is_weekend", *range_aggs)
        .agg(expr(f"array({bin_counts}) AS counts"))
        .selectExpr("*", "posexplode(counts) AS (bins_below, order_count)")
        .selectExpr(
            "is_weekend",
            "bins_below + 1 AS bin_no",
            f"low + bins_below * {bin_width} AS bin_start",
            f"low + (bins_below + 1) * {bin_width} AS bin_end",
            "order_count",
            f"order_count / (size * {bin_width}) AS density",
        )
    )


def compute_atm_weekday_statistics(orders: DataFrame) -> DataFrame:
    """Compute the count, mean, sum and standard deviation of amounts for each ATM and weekday with orders."""
    stats = orders.groupBy("atm_id", expr("weekday(order_date) AS weekday")).agg(
        *to_aliased_columns(_AMOUNT_AGGREGATES)
    )
    return stats.selectExpr(
        "atm_id", f"{weekday_name('weekday')} AS weekday_name", *_AMOUNT_AGGREGATES
    )


def compute_atm_patterns(orders: DataFrame) -> DataFrame:
    """Compute each ATM's order volume, mean order interval and weekday with the highest mean amount.

    Ties are broken alphabetically by French weekday name.
    """
    weekday_means = {
        f"mean_{day}": round_half_even(
            f"avg(IF(weekday(order_date) = {day}, amount, NULL))"
        )
        for day in range(7)
    }
    aggregates = {
        "order_count": "count(*)",
        "total_amount": "sum(amount)",
        "mean_amount": "avg(amount)",
        # The first order counts as a gap of 0 days.
        "mean_gap_days": "datediff(max(order_date), min(order_date)) / count(*)",
    }
    candidates = [
        f"IF(mean_{day} IS NULL, NULL, struct(-mean_{day} AS weakness, {weekday_name(str(day))} AS name))"
        for day in range(7)
    ]
    return (
        orders.groupBy("atm_id")
        .agg(*to_aliased_columns({**aggregates, **weekday_means}))
        .selectExpr(
            "atm_id",
            *aggregates,
            f"least({', '.join(candidates)}).name AS strongest_weekday",
        )
    )


def preview_history(
    orders: DataFrame, limit: int = 10, atm_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the first ``limit`` orders by ATM and date, with their history features.

    The features depend only on an ATM's earlier orders, which are always among the selected rows, so the limit can be
    applied before enrichment.
    """
    first_orders = rank_top_n(
        filter_by_atms(orders, atm_ids).select(*REQUIRED_COLUMNS),
        limit,
        ["atm_id", *HISTORY_SORT_KEYS],
        "line_no",
    )
    enriched = with_history_features(Segments.uncut(first_orders))
    preview = with_columns(
        enriched, {"weekday_name": weekday_name("weekday(order_date)")}
    )
    return preview.select("line_no", *SERIES_COLUMNS)
