"""Compute features for each clean order from its date, its own columns and its ATM's earlier orders.

Windows are measured in orders, not days, even where an established column name suggests days (``dmq_trend_7j``). The
one exception is ``order_count_last_30d``. No feature depends on a later order.

``add_*`` operators accept histories of any length. Those that use earlier orders scan their input more than once
(see :class:`Segments`), so pass them a materialized table. ``with_*`` operators require groups of bounded size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cashtide.functions import dates
from cashtide.functions.notes import per_denomination_columns
from cashtide.functions.numbers import finite_or_default, round_half_even, slope
from cashtide.functions.sql import to_aliased_columns, with_columns
from cashtide.operators.history import (
    IS_OVERLAP,
    SEGMENT,
    SEGMENT_KEYS,
    Segments,
    chronological_window,
    preceding_window,
)
from cashtide.operators.skew import LargeGroups
from cashtide.schema import (
    BALANCE_COLUMNS,
    CONSUMPTION_COLUMNS,
    DENOMINATIONS,
    CASSETTE_COLUMNS,
    per_denomination,
)
from cashtide.sources.store import materialize

SMOOTHING_ORDERS = 28
SHORT_TREND_ORDERS = 7
MIN_BALANCE_DROPS = 3
RECENT_DAYS = 30
# Lookback for rolling features: the oldest balance drop in a window frame needs one extra order.
LOOKBACK_ORDERS = SMOOTHING_ORDERS + 1

CALENDAR_FEATURES = list(dates.calendar_columns("order_date"))
HISTORY_FEATURES = [
    "days_since_last_order",
    "last_order_amount",
    "avg_reload_frequency",
    "avg_order_amount",
    "std_order_amount",
    "order_count_last_30d",
]
STATE_FEATURES = [
    "total_soldes",
    "total_ajustement",
    "total_k7hs",
    "cassettes_actives",
    "delivery_delay",
    "loading_delay",
]
SEASONAL_FEATURES = list(dates.seasonal_columns("order_date"))
ROLLING_AMOUNT_FEATURES = [
    "dmq_volatilite",
    "dmq_trend_7j",
    "dmq_trend_28j",
    "dmq_debut_mois_ratio",
]

# Enrichment stages, mapped to the features that each adds.
STAGES = {
    "01_loaded": [],
    "02_temporal": CALENDAR_FEATURES,
    "03_atm_history": HISTORY_FEATURES,
    "04_atm_data": STATE_FEATURES,
    "05_seasonal": SEASONAL_FEATURES,
    "05b_dmq": [*ROLLING_AMOUNT_FEATURES, "soldes_ratio_assurance"],
    "05c_dmq_per_coupure": CONSUMPTION_COLUMNS,
}

_FILL_RATIO = {
    "soldes_ratio_assurance": round_half_even(
        f"coalesce(try_divide(total_soldes, {finite_or_default('insurance_amount')}), 0)",
        3,
    )
}


def enrich(orders: DataFrame, calendar: dates.Calendar = dates.Calendar()) -> DataFrame:
    """Add the features of all :data:`STAGES` to clean orders in a single shuffle.

    ``soldes_ratio_assurance`` is added only if the orders include their ATM's ``insurance_amount``.
    """
    segments = Segments.of(orders, before=LOOKBACK_ORDERS)
    # Interleave row-wise features with the windows: a single generated method would be too large for the JIT.
    df = with_columns(
        add_calendar_features(with_history_features(segments), calendar),
        _steps(orders, SEGMENT_KEYS),
    )
    df = with_columns(
        add_seasonal_features(add_state_features(df)),
        _rolling_feature_exprs(SEGMENT_KEYS),
    )
    df = segments.own_rows(df)
    if {"total_soldes", "insurance_amount"} <= set(df.columns):
        df = with_columns(df, _FILL_RATIO)
    available_columns = set(df.columns)
    return _select_output_columns(
        df,
        orders,
        [
            name
            for group in STAGES.values()
            for name in group
            if name in available_columns
        ],
    )


def build_enrichment_stages(enriched: DataFrame) -> dict[str, DataFrame]:
    """Return a snapshot of the enriched table after each stage in :data:`STAGES`."""
    feature_groups = list(STAGES.values())
    return {
        stage: enriched.drop(
            *(name for group in feature_groups[index + 1 :] for name in group)
        )
        for index, stage in enumerate(STAGES)
    }


def add_calendar_features(
    orders: DataFrame, calendar: dates.Calendar = dates.Calendar()
) -> DataFrame:
    """Add the calendar fields of the order date and its holiday and payday flags."""
    return with_columns(orders, dates.calendar_columns("order_date", calendar))


def add_seasonal_features(orders: DataFrame) -> DataFrame:
    """Add features for the position of the order date within its month and year."""
    return with_columns(orders, dates.seasonal_columns("order_date"))


def add_state_features(orders: DataFrame) -> DataFrame:
    """Add unweighted totals of balances, adjustments and faults, the active cassette count, and lead times in days.

    A feature is omitted if all of its input columns are missing.
    """
    available_columns = set(orders.columns)
    feature_specs = {
        "total_soldes": ("coalesce({}, 0)", BALANCE_COLUMNS),
        "total_ajustement": ("coalesce({}, 0)", per_denomination("ajustement")),
        "total_k7hs": ("coalesce({}, 0L)", per_denomination("k7hs")),
        "cassettes_actives": ("IF({} > 0, 1, 0)", CASSETTE_COLUMNS),
        "delivery_delay": ("coalesce(datediff({}, order_date), 0)", ["delivery_date"]),
        "loading_delay": ("coalesce(datediff({}, order_date), 0)", ["loading_date"]),
    }
    sum_exprs = {
        feature: " + ".join(
            template.format(name) for name in input_columns if name in available_columns
        )
        for feature, (template, input_columns) in feature_specs.items()
    }
    return with_columns(
        orders, {feature: expr for feature, expr in sum_exprs.items() if expr}
    )


def add_insurance_fill_ratio(orders: DataFrame, atm_settings: DataFrame) -> DataFrame:
    """Add ``soldes_ratio_assurance``: ``total_soldes`` (notes) divided by the insured amount (EUR), or 0 if none."""
    joined = orders.join(
        atm_settings.select("atm_id", "insurance_amount"), "atm_id", "left"
    )
    return joined.select(*orders.columns, *to_aliased_columns(_FILL_RATIO))


def add_history_features(orders: DataFrame) -> DataFrame:
    """Add the ATM's reload frequency and expanding-window statistics of its earlier amounts."""
    return Segments.own_rows(with_history_features(Segments.of(orders, before=1)))


def add_rolling_amount_features(orders: DataFrame) -> DataFrame:
    """Add the rolling volatility and trends of previous amounts, and the ratio of the current amount to their mean."""
    segments = Segments.of(orders, before=SMOOTHING_ORDERS)
    return segments.own_rows(
        _with_rolling(segments.rows, SEGMENT_KEYS, _rolling_amount_exprs(SEGMENT_KEYS))
    )


def add_consumption(orders: DataFrame) -> DataFrame:
    """Add consumption ``dmq_<c>``, the rolling mean of earlier balance drops; 0 for denominations without a balance."""
    return Segments.own_rows(
        with_consumption(Segments.of(orders, before=LOOKBACK_ORDERS).rows, SEGMENT_KEYS)
    )


def add_rolling_features(
    orders: DataFrame, long_histories: LargeGroups | None = None
) -> DataFrame:
    """Add the features of :func:`add_rolling_amount_features` and :func:`add_consumption` in a single shuffle."""
    segments = Segments.of(
        orders, before=LOOKBACK_ORDERS, long_histories=long_histories
    )
    return Segments.own_rows(with_rolling_features(segments.rows, SEGMENT_KEYS))


def add_raw_consumption(orders: DataFrame) -> DataFrame:
    """Add each missing ``dmq_<c>`` column as the unsmoothed balance drop since the previous order, or 0."""
    drop_exprs = {
        f"dmq_{c}": _balance_drop_sql(orders, c, SEGMENT_KEYS)
        for c in DENOMINATIONS
        if f"dmq_{c}" not in orders.columns
    }
    return (
        Segments.own_rows(with_columns(Segments.of(orders, before=1).rows, drop_exprs))
        if drop_exprs
        else orders
    )


def with_consumption(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the features of :func:`add_consumption` using windows partitioned by ``keys``."""
    return _with_rolling(df, keys, _consumption_exprs(keys))


def with_rolling_features(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the features of :func:`add_rolling_features` using windows partitioned by ``keys``."""
    return _with_rolling(df, keys, _rolling_feature_exprs(keys))


def with_history_features(segments: Segments) -> DataFrame:
    """Add history features by merging each segment's running aggregates with those of its preceding segments."""
    non_overlap_amount = f"IF({IS_OVERLAP}, NULL, amount)"
    ordered_window = chronological_window(SEGMENT_KEYS)
    expanding_window = preceding_window("UNBOUNDED", SEGMENT_KEYS)
    segment_exprs = {
        "days_since_last_order": f"coalesce(datediff(order_date, lag(order_date) {ordered_window}), 0)",
        "last_order_amount": f"lag(amount, 1, 0D) {ordered_window}",
        "_count": f"count({non_overlap_amount}) {expanding_window}",
        "_total": f"coalesce(sum({non_overlap_amount}) {expanding_window}, 0)",
        "_variance": f"coalesce(var_pop({non_overlap_amount}) {expanding_window}, 0)",
        "_first_date": f"min(order_date) {ordered_window}",
        "_recent": _recent_days_aggregate_sql(
            f"count({non_overlap_amount})", SEGMENT_KEYS
        ),
    }
    count = "(_count + _count_before)"
    # Parallel variance formula: add both sums of squared deviations, plus a term for the difference in means.
    mean_delta = "coalesce(try_divide(_total, _count) - try_divide(_total_before, _count_before), 0)"
    sum_sq_dev = f"_variance * _count + _scatter_before + pow({mean_delta}, 2) * _count * _count_before / {count}"
    # The intervals between consecutive orders sum to the days since the first order.
    days_since_first = "datediff(order_date, coalesce(_atm_first_date, _first_date))"
    merged_exprs = {
        "avg_reload_frequency": round_half_even(f"{days_since_first} / ({count} + 1)"),
        "avg_order_amount": round_half_even(
            f"IF({count} > 0, (_total + _total_before) / {count}, 0)"
        ),
        "std_order_amount": round_half_even(
            f"IF({count} > 1, sqrt(({sum_sq_dev}) / ({count} - 1)), 0)"
        ),
        "order_count_last_30d": "coalesce(_atm_recent, _recent)",
    }
    df = with_columns(
        _with_prior_segment_aggregates(
            with_columns(segments.rows, segment_exprs), segments
        ),
        merged_exprs,
    )
    return _select_output_columns(df, segments.rows, HISTORY_FEATURES)


def _with_rolling(
    df: DataFrame, keys: Sequence[str], feature_exprs: Mapping[str, str]
) -> DataFrame:
    """Add features that use the helper columns ``_earlier`` (prior order count) and ``_drop_<c>`` (balance drops)."""
    helper_exprs = _steps(df, keys)
    return with_columns(df, helper_exprs, feature_exprs).drop(*helper_exprs)


def _steps(df: DataFrame, keys: Sequence[str]) -> dict[str, str]:
    return {
        "_earlier": f"row_number() {chronological_window(keys)} - 1",
        **{f"_drop_{c}": _balance_drop_sql(df, c, keys) for c in DENOMINATIONS},
    }


def _rolling_feature_exprs(keys: Sequence[str]) -> dict[str, str]:
    return {**_rolling_amount_exprs(keys), **_consumption_exprs(keys)}


def _rolling_amount_exprs(keys: Sequence[str]) -> dict[str, str]:
    smoothing_window = preceding_window(SMOOTHING_ORDERS, keys)
    mean = f"try_divide(sum(amount) {smoothing_window}, least(_earlier, {SMOOTHING_ORDERS}))"

    def trend_sql(window_size: int) -> str:
        window = preceding_window(window_size, keys)
        count = f"least(_earlier, {window_size})"
        total = f"sum(amount) {window}"
        weighted_total = f"sum(amount * _earlier) {window}"
        return round_half_even(
            slope(count, total, weighted_total, f"_earlier - ({count} + 1) / 2")
        )

    return {
        "dmq_volatilite": round_half_even(
            f"coalesce(stddev_samp(amount) {smoothing_window}, 0)"
        ),
        "dmq_trend_7j": trend_sql(SHORT_TREND_ORDERS),
        "dmq_trend_28j": trend_sql(SMOOTHING_ORDERS),
        "dmq_debut_mois_ratio": round_half_even(
            f"coalesce(try_divide(amount, {mean}), 1)", 3
        ),
    }


def _consumption_exprs(keys: Sequence[str]) -> dict[str, str]:
    # Spark re-aggregates a sliding frame for every row, so derive the count instead. The first order has no drop.
    drop_count = f"least(_earlier - 1, {SMOOTHING_ORDERS})"
    mean = f"IF({drop_count} >= {MIN_BALANCE_DROPS}, sum(_drop_{{c}}) {preceding_window(SMOOTHING_ORDERS, keys)} / {drop_count}, 0)"
    return per_denomination_columns(dmq=round_half_even(mean))


def _balance_drop_sql(df: DataFrame, denomination: int, keys: Sequence[str]) -> str:
    """Return SQL for the balance drop since the previous order; 0 for an increase, a first order or no balance."""
    balance_column = f"soldes_{denomination}"
    return (
        f"greatest(lag({balance_column}) {chronological_window(keys)} - {balance_column}, 0D)"
        if balance_column in df.columns
        else "0D"
    )


def _select_output_columns(
    df: DataFrame, input_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Select the columns of ``input_df`` followed by ``features``, dropping any helper columns."""
    return df.selectExpr(
        *(f"`{name}`" for name in input_df.columns if name not in features), *features
    )


def _recent_days_aggregate_sql(aggregate: str, keys: Sequence[str]) -> str:
    """Return SQL for an additive aggregate over the prior 30 days, using two running totals to avoid frame buffering."""
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY order_date RANGE BETWEEN UNBOUNDED PRECEDING"
    return " - ".join(
        f"coalesce({aggregate} OVER ({window_prefix} AND {days} PRECEDING), 0)"
        for days in (1, RECENT_DAYS + 1)
    )


def _with_prior_segment_aggregates(df: DataFrame, segments: Segments) -> DataFrame:
    """Add cross-segment aggregates for long histories, from a summary with one row per segment and day."""
    zero_totals = {
        "_count_before": "0L",
        "_total_before": "0D",
        "_scatter_before": "0D",
    }
    if segments.cut_orders is None:
        return with_columns(
            df,
            {
                **zero_totals,
                "_atm_first_date": "date(NULL)",
                "_atm_recent": "bigint(NULL)",
            },
        )
    moment_exprs = {
        "orders": "count(*)",
        "total": "sum(amount)",
        "scatter": "var_pop(amount) * count(*)",
    }
    daily_stats = segments.cut_orders.groupBy(*SEGMENT_KEYS, "order_date").agg(
        *to_aliased_columns(moment_exprs)
    )
    prior_window = f"OVER (PARTITION BY atm_id ORDER BY {SEGMENT} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    # Shift by the first day's mean to avoid catastrophic cancellation with large, nearly equal amounts.
    shifted_mean = f"total / orders - first(total / orders) OVER (PARTITION BY atm_id ORDER BY {SEGMENT}, order_date)"
    sum_sq_dev = f"sum(scatter + orders * pow(shift, 2)) {prior_window} - pow(sum(orders * shift) {prior_window}, 2) / sum(orders) {prior_window}"
    cross_segment_exprs = {
        "_count_before": f"sum(orders) {prior_window}",
        "_total_before": f"sum(total) {prior_window}",
        "_scatter_before": f"greatest({sum_sq_dev}, 0)",
        "_atm_first_date": "min(order_date) OVER (PARTITION BY atm_id)",
        "_atm_recent": _recent_days_aggregate_sql("sum(orders)", ["atm_id"]),
    }
    summary = materialize(
        with_columns(daily_stats, {"shift": shifted_mean}).select(
            *SEGMENT_KEYS, "order_date", *to_aliased_columns(cross_segment_exprs)
        )
    )
    return df.join(summary, [*SEGMENT_KEYS, "order_date"], "left").fillna(
        0, list(zero_totals)
    )
