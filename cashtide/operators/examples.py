"""Build training and scoring examples for the gradient-boosted models.

An example pairs a *base order*, which supplies the point-in-time features, with a later ``target_date``. The horizon is
measured in orders for training and in days for forecasting. Training and scoring share one projection. The exception
is block processing of large histories, where :mod:`example_blocks` computes identical lags and seasonal means.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cashtide.functions import dates
from cashtide.functions.numbers import snap_to_zero
from cashtide.functions.sql import literal, to_aliased_columns, with_columns
from cashtide.operators.history import (
    IS_OVERLAP,
    RECENCY,
    SEGMENT_KEYS,
    Segments,
    chronological_window,
    get_recent_orders,
    trailing_window,
)
from cashtide.operators.skew import LargeGroups, skew_aware_join
from cashtide.operators.statistics import SEASONAL_MEANS, TargetStatistics
from cashtide.schema import CONSUMPTION_COLUMNS, HISTORY_SORT_KEYS, ORDER_KEYS
from cashtide.sources.store import materialize

# Training horizons: every step for the first two weeks, then increasingly sparse.
HORIZONS = (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 21, 30, 45, 60, 75, 90)
MAX_HORIZON = HORIZONS[-1]
MAX_SHORT_TERM_HORIZON = 14
LAG_ORDERS = 10

ATM_STATISTICS = ["atm_mean", "atm_std", "atm_median", "atm_avg_frequency"]
# Columns of the enriched table that are copied from the base order to each example.
PASSTHROUGH_FEATURES = [
    "volatilite_dmq",
    "evenement_en_cours",
    "risque_atm_vide",
    "total_soldes",
    "total_ajustement",
    "total_k7hs",
    "cassettes_actives",
    *CONSUMPTION_COLUMNS,
    "dmq_trend_7j",
    "dmq_trend_28j",
    "dmq_debut_mois_ratio",
]
# Lag features, mapped to the fallback used beyond the short-term horizon or when there is no base order.
LAG_FALLBACKS = {
    "last_amount": "atm_mean",
    "prev_amount": "atm_mean",
    "rolling_mean_5cmd": "atm_mean",
    "rolling_mean_10cmd": "atm_mean",
    "rolling_std_5cmd": "atm_std",
    "recent_trend": "0D",
    "days_since_last": "atm_avg_frequency",
}

_TARGET_DATE_EXPRS = {
    **dates.calendar_columns("target_date"),
    **dates.seasonal_columns("target_date"),
}
_DATE_FIELDS = (
    "weekday",
    "month",
    "day",
    "quarter",
    "is_weekend",
    "is_month_start",
    "is_month_end",
    "day_of_year",
)
_CYCLE_PERIODS = {"weekday": 7, "month": 12, "day_of_year": dates.DAYS_PER_YEAR}
TARGET_DATE_FEATURES = {
    **{f"target_{name}": f"int({_TARGET_DATE_EXPRS[name]})" for name in _DATE_FIELDS},
    **{
        column: snap_to_zero(expr, 1e-9)
        for name, period in _CYCLE_PERIODS.items()
        for column, expr in dates.cyclical_encoding(
            f"target_{name}", _TARGET_DATE_EXPRS[name], period
        ).items()
    },
}
TARGET_EVENT_FEATURES = {
    f"target_{name}": name for name in ("is_holiday", "is_eve_holiday", "is_payday")
}
_IS_SHORT_TERM = f"horizon <= {MAX_SHORT_TERM_HORIZON}"
HORIZON_FEATURES = {
    "horizon": "horizon",
    "horizon_log": "log1p(horizon)",
    "is_short_term": f"int({_IS_SHORT_TERM})",
}

FEATURES = [
    *HORIZON_FEATURES,
    "atm_id",
    *ATM_STATISTICS,
    *TARGET_DATE_FEATURES,
    *SEASONAL_MEANS,
    *PASSTHROUGH_FEATURES,
    *TARGET_EVENT_FEATURES,
    *LAG_FALLBACKS,
]

_LEAD_PREFIX = "_later_"
_TARGET_FIELDS = {"target_date": "order_date", "target": "value"}
_FIGURES = [*ATM_STATISTICS, "order_count"]
_SEASONS = {"weekday_means": 7, "month_means": 12}
# Expressions that unpack the ATM's statistics and seasonal means from the array on the first row of a sequence.
UNPACKED_STATISTICS = {
    **{name: f"get(statistics, {n})" for n, name in enumerate(ATM_STATISTICS)},
    "order_count": f"bigint(get(statistics, {len(ATM_STATISTICS)}))",
    "weekday_means": f"slice(statistics, {len(_FIGURES) + 1}, 7)",
    "month_means": f"slice(statistics, {len(_FIGURES) + 8}, 12)",
}


def horizons_up_to(max_horizon: int, horizons: Sequence[int] = HORIZONS) -> list[int]:
    """Return the ``horizons`` that do not exceed ``max_horizon``."""
    if max_horizon < min(horizons):
        raise ValueError(f"the maximum horizon must be at least {min(horizons)}")
    return [horizon for horizon in horizons if horizon <= max_horizon]


def build_base_rows(
    history: DataFrame,
    statistics: TargetStatistics,
    long_histories: LargeGroups | None = None,
) -> DataFrame:
    """Return the ATM statistics, lags and passthrough features for each order in a materialized history."""
    segments = Segments.of(
        _select_inputs(history, statistics.target), LAG_ORDERS - 1, 0, long_histories
    )
    bases = segments.own_rows_with(
        _with_lags(segments.rows, SEGMENT_KEYS), statistics.per_atm
    )
    imputed = with_columns(
        bases,
        statistics.fallbacks(),
        {"prev_amount": "coalesce(prev_amount, atm_mean)"},
    )
    return imputed.selectExpr(
        *ORDER_KEYS, *ATM_STATISTICS, *LAG_FALLBACKS, *PASSTHROUGH_FEATURES
    )


def build_order_pairs(
    history: DataFrame, horizons: Sequence[int] = HORIZONS, target: str = "amount"
) -> DataFrame:
    """Pair each order in a materialized history with the same ATM's order ``horizon`` rows later."""
    segments = Segments.of(
        history.selectExpr(*ORDER_KEYS, f"{target} AS value"), after=max(horizons)
    )
    with_leads = _with_lead_columns(
        segments.rows, horizons, {"target_order_id": "order_id", **_TARGET_FIELDS}
    )
    return _one_row_per_horizon(segments.own_rows(with_leads)).drop("value")


def build_bases_with_leads(
    history: DataFrame,
    statistics: TargetStatistics,
    horizons: Sequence[int] = HORIZONS,
    long_histories: LargeGroups | None = None,
) -> DataFrame:
    """Build base rows with lead columns from a materialized history, for :func:`build_training_examples`.

    Windows, the join and any repartitioning belong here, before each row is expanded to one row per horizon.
    """
    segments = Segments.of(
        _select_inputs(history, statistics.target),
        LAG_ORDERS - 1,
        max(horizons),
        long_histories,
    )
    bases = _with_lead_columns(
        _with_lags(segments.rows, SEGMENT_KEYS), horizons, _TARGET_FIELDS
    )
    return with_columns(
        segments.own_rows_with(bases, statistics.per_atm), statistics.fallbacks()
    )


def build_training_examples(
    bases: DataFrame,
    calendar: dates.Calendar = dates.Calendar(),
    history: DataFrame | None = None,
) -> DataFrame:
    """Expand :func:`build_bases_with_leads` output into :data:`FEATURES`, ``target`` and ``order_count`` per horizon.

    Calendar features are computed once per date; computing them per example would make the generated method too large
    for the JIT. Passing the source ``history`` makes the distinct dates cheaper to find than scanning ``bases``.
    """
    pairs = _one_row_per_horizon(bases)
    target_dates = (
        pairs.select("target_date")
        if history is None
        else history.selectExpr("order_date AS target_date")
    )
    date_features = with_columns(target_dates.distinct(), date_feature_exprs(calendar))
    examples = with_columns(
        pairs.join(broadcast(date_features), "target_date", "left"),
        _derived_feature_exprs(),
    )
    return examples.selectExpr(
        "order_id", "target_date", *FEATURES, "target", "order_count"
    )


def order_sequences(
    history: DataFrame,
    statistics: TargetStatistics,
    reach: int,
    num_partitions: int,
    long_histories: LargeGroups | None = None,
    extra_statistics: Sequence[TargetStatistics] = (),
) -> DataFrame:
    """Encode the training examples of a materialized history, up to horizon ``reach``, as one row per order.

    Each row holds its order's ``target`` and passthrough features. Rows are grouped into sequences, each contained in
    one of about ``num_partitions`` partitions. ``place`` is the 1-based index within the sequence and ``position`` is a
    monotonically increasing row ID. The first row of a sequence holds the ATM's ``statistics``. An example pairs a
    non-overlap row (``borrowed`` is false) with the row ``horizon`` positions later in its sequence, and is equivalent
    to a row of :func:`build_training_examples`.

    The targets in ``extra_statistics`` share the same rows through :func:`select_target_sequences`. In that case every
    target must be non-null (see :func:`find_non_null_targets`).
    """
    stats_by_suffix = {
        "": statistics,
        **{f"_{stats.target}": stats for stats in extra_statistics},
    }
    inputs = _select_inputs(
        history, statistics.target, [stats.target for stats in extra_statistics]
    )
    segments = Segments.of(inputs, LAG_ORDERS - 1, reach, long_histories).in_parts(
        num_partitions
    )
    rows = with_columns(
        segments.rows, {"place": f"row_number() {chronological_window(SEGMENT_KEYS)}"}
    )
    rows = segments.rows_with(
        rows, _pack_statistics(stats_by_suffix)
    ).sortWithinPartitions(*SEGMENT_KEYS, *HISTORY_SORT_KEYS)
    return rows.selectExpr(
        "order_id",
        "order_date AS target_date",
        *PASSTHROUGH_FEATURES,
        f"{IS_OVERLAP} AS borrowed",
        "place",
        "monotonically_increasing_id() AS position",
        *(f"value{suffix} AS target{suffix}" for suffix in stats_by_suffix),
        *(
            f"IF(place = 1, coalesce(statistics{suffix}, {_fallback_statistics_sql(stats)}), NULL) AS statistics{suffix}"
            for suffix, stats in stats_by_suffix.items()
        ),
    )


def select_target_sequences(sequences: DataFrame, target: str) -> DataFrame:
    """Expose one target of a multi-target :func:`order_sequences` table as ``target`` and ``statistics``."""
    target_columns = {name: f"{name}_{target}" for name in ("target", "statistics")}
    return (
        with_columns(sequences, target_columns)
        if target_columns["statistics"] in sequences.columns
        else sequences
    )


def find_non_null_targets(history: DataFrame, targets: Sequence[str]) -> list[str]:
    """Return the targets with no nulls. The others each drop their null rows, so they need separate lags and pairs."""
    total_count, *non_null_counts = history.selectExpr(
        "count(*)", *(f"count({target})" for target in targets)
    ).first()
    return [
        target
        for target, count in zip(targets, non_null_counts, strict=True)
        if count == total_count
    ]


def build_examples_from_sequences(
    sequences: DataFrame, bases: str, horizons: Sequence[int], calendar: dates.Calendar
) -> DataFrame:
    """Build examples from materialized :func:`order_sequences` for base orders matching the SQL predicate ``bases``.

    Each base order is joined to its lookback rows, its target rows and the first row of its sequence. The lookup keys
    are broadcast, so the predicate should match only a few orders.
    """
    offsets = ", ".join(map(str, [*range(1 - LAG_ORDERS, 1), *horizons]))
    join_keys = ["position", "place"]
    base_columns = ["order_id", *LAG_FALLBACKS, *PASSTHROUGH_FEATURES]
    lookups = with_columns(
        sequences.filter(f"NOT borrowed AND ({bases})").selectExpr(
            *join_keys, "position AS base"
        ),
        {"horizon": f"explode(array_union(array({offsets}), array(1 - place)))"},
        {key: f"{key} + horizon" for key in join_keys},
    )
    matched = with_columns(
        sequences.join(broadcast(lookups), join_keys),
        {"order_date": "target_date", "value": "target"},
    )
    source_exprs = {
        "known": f"IF(horizon = 0, struct({', '.join(base_columns)}), NULL)",
        "statistics": "statistics",
    }
    forward_fill_exprs = {
        name: f"first({expr}, true) {chronological_window(['base'])}"
        for name, expr in source_exprs.items()
    }
    pairs = with_columns(_with_lags(matched, ["base"]), forward_fill_exprs).filter(
        "horizon > 0"
    )
    pairs = with_columns(
        pairs.select("known.*", "horizon", *_TARGET_FIELDS, "statistics"),
        UNPACKED_STATISTICS,
    )
    return with_columns(
        pairs, {**_derived_feature_exprs(), **date_feature_exprs(calendar)}
    )


def lag_feature_exprs(is_short_term: str) -> dict[str, str]:
    """Return expressions that use the base order's lags at short-term horizons and :data:`LAG_FALLBACKS` otherwise."""
    return {
        name: f"coalesce(IF({is_short_term}, {name}, NULL), {fallback})"
        for name, fallback in LAG_FALLBACKS.items()
    }


def get_latest_base_rows(history: DataFrame, target: str) -> DataFrame:
    """Return each ATM's latest order as a base row, with its order date as ``base_date``."""
    latest = _with_lags(
        get_recent_orders(_select_inputs(history, target), LAG_ORDERS), ["atm_id"]
    ).filter(f"{RECENCY} = 1")
    return latest.selectExpr(
        "atm_id", "order_date AS base_date", *LAG_FALLBACKS, *PASSTHROUGH_FEATURES
    )


def recent_history(history: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Materialize the recent orders that :func:`get_latest_base_rows` needs for ``targets``, which must be non-null."""
    columns = [
        name
        for name in history.columns
        if name in (*ORDER_KEYS, *PASSTHROUGH_FEATURES) and name not in targets
    ]
    return materialize(
        get_recent_orders(history.select(*columns, *targets), LAG_ORDERS).drop(RECENCY)
    )


def build_scoring_examples(
    requests: DataFrame,
    bases: DataFrame,
    statistics: TargetStatistics,
    max_horizon: int = MAX_HORIZON,
    calendar: dates.Calendar = dates.Calendar(),
) -> DataFrame:
    """Add :data:`FEATURES`, ``order_count`` and ``known_atm`` to requests (``atm_id``, ``target_date``).

    The horizon is the request's ``horizon`` if present and at least 1, otherwise the days since the base order, clamped
    to [1, ``max_horizon``]. ATMs missing from :func:`get_latest_base_rows` are flagged unknown and get neutral defaults.
    """
    requested_horizon = (
        "IF(horizon >= 1, horizon, NULL)" if "horizon" in requests.columns else "NULL"
    )
    context_exprs = {
        **statistics.fallbacks(),
        **{name: f"coalesce({name}, 0)" for name in PASSTHROUGH_FEATURES},
        "known_atm": "base_date IS NOT NULL",
        "horizon": f"int(least(greatest(coalesce({requested_horizon}, datediff(target_date, base_date)), 1), {max_horizon}))",
    }
    joined = skew_aware_join(
        requests, bases.join(statistics.per_atm, "atm_id", "full"), ["atm_id"]
    )
    request_columns = [
        name for name in requests.columns if name not in (*FEATURES, "known_atm")
    ]
    examples = with_columns(
        joined,
        context_exprs,
        {
            **_derived_feature_exprs(),
            **date_feature_exprs(calendar, has_base="known_atm"),
        },
    )
    return examples.selectExpr(*request_columns, *FEATURES, "order_count", "known_atm")


def date_feature_exprs(
    calendar: dates.Calendar, has_base: str = "true"
) -> dict[str, str]:
    """Return the ``target_date`` feature expressions. Holiday, eve and payday flags are 0 without a base order."""
    calendar_exprs = dates.calendar_columns("target_date", calendar)
    return {
        **TARGET_DATE_FEATURES,
        **{
            name: f"IF({has_base}, int({calendar_exprs[flag]}), 0)"
            for name, flag in TARGET_EVENT_FEATURES.items()
        },
    }


def _select_inputs(
    history: DataFrame, target: str, extra_targets: Sequence[str] = ()
) -> DataFrame:
    """Select the target as ``value``, extra targets as ``value_<name>``, and passthrough features (0 if missing)."""
    available_columns = set(history.columns)
    passthrough_exprs = [
        (
            f"coalesce({name}, 0) AS {name}"
            if name in available_columns
            else f"0D AS {name}"
        )
        for name in PASSTHROUGH_FEATURES
    ]
    value_exprs = [
        f"double({target}) AS value",
        *(f"double({name}) AS value_{name}" for name in extra_targets),
    ]
    return history.filter(f"{target} IS NOT NULL").selectExpr(
        *ORDER_KEYS, *value_exprs, *passthrough_exprs
    )


def _pack_statistics(stats_by_suffix: Mapping[str, TargetStatistics]) -> DataFrame:
    """Pack each ATM's statistics and seasonal means into one ``statistics<suffix>`` array per target."""
    mean_exprs = [
        f"coalesce({name}[{n}], atm_mean)"
        for name, count in _SEASONS.items()
        for n in range(count)
    ]
    array_expr = f"array({', '.join([*_FIGURES, *mean_exprs])})"
    tables = [
        with_columns(stats.per_atm, stats.fallbacks()).selectExpr(
            "atm_id", f"{array_expr} AS statistics{suffix}"
        )
        for suffix, stats in stats_by_suffix.items()
    ]
    if len(tables) == 1:
        return tables[0]
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    return unioned.groupBy("atm_id").agg(
        *to_aliased_columns(
            {name: f"first({name}, true)" for name in unioned.columns[1:]}
        )
    )


def _fallback_statistics_sql(statistics: TargetStatistics) -> str:
    """Return SQL for the default :func:`_pack_statistics` array, used for ATMs without statistics."""
    fleet = statistics.fleet
    values = [
        fleet.mean,
        fleet.std,
        fleet.median,
        0.0,
        0.0,
        *[fleet.mean] * sum(_SEASONS.values()),
    ]
    return f"array({', '.join(map(literal, values))})"


def _with_lags(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    short_window = trailing_window(5, keys)
    long_window = trailing_window(LAG_ORDERS, keys)
    lag_exprs = {
        "last_amount": "value",
        "prev_amount": f"lag(value) {chronological_window(keys)}",
        "rolling_mean_5cmd": f"avg(value) {short_window}",
        "rolling_mean_10cmd": f"avg(value) {long_window}",
        "rolling_std_5cmd": f"coalesce(stddev_samp(value) {short_window}, 0)",
        "recent_trend": f"avg(value) {short_window} - avg(value) {long_window}",
        "days_since_last": f"coalesce(datediff(order_date, lag(order_date) {chronological_window(keys)}), 0D)",
    }
    return with_columns(rows, lag_exprs)


def _with_lead_columns(
    rows: DataFrame, horizons: Sequence[int], fields: Mapping[str, str]
) -> DataFrame:
    """Add ``_later_<h>_<field>`` for each horizon: the ``fields`` of the order ``h`` rows ahead, or null if none.

    Flat columns take half the space of structs in a shuffle, and are cheaper to store and to scan.
    """
    lead_exprs = {
        f"{_LEAD_PREFIX}{horizon}_{field}": f"lead({source}, {horizon}) {chronological_window(SEGMENT_KEYS)}"
        for horizon in horizons
        for field, source in fields.items()
    }
    return with_columns(rows, lead_exprs)


def _one_row_per_horizon(rows: DataFrame) -> DataFrame:
    lead_columns = [name for name in rows.columns if name.startswith(_LEAD_PREFIX)]
    horizons, fields = map(
        dict.fromkeys,
        zip(*(name.removeprefix(_LEAD_PREFIX).split("_", 1) for name in lead_columns)),
    )
    stack_args = ", ".join(
        ", ".join([h, *(f"{_LEAD_PREFIX}{h}_{field}" for field in fields)])
        for h in horizons
    )
    pairs = rows.selectExpr(
        "*", f"stack({len(horizons)}, {stack_args}) AS (horizon, {', '.join(fields)})"
    )
    return pairs.filter(" OR ".join(f"{field} IS NOT NULL" for field in fields)).drop(
        *lead_columns
    )


def _derived_feature_exprs() -> dict[str, str]:
    """Return expressions for features that depend on the horizon, or on both the ATM and the target date."""
    return {**HORIZON_FEATURES, **SEASONAL_MEANS, **lag_feature_exprs(_IS_SHORT_TERM)}
