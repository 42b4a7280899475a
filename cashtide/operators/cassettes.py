"""Derive cassette states from each ATM's order history.

A *state* is one row per ATM with ``last_order_date`` and, for each denomination:

- ``soldes_<c>``, the latest balance;
- ``stuck_<c>``, whether the balance has stopped changing;
- ``stocked_<c>``, whether the balance was ever positive;
- ``dmq_total_<c>`` / ``dmq_divisor_<c>``, the consumption. It is stored as a fraction so that planning can round and
  compare it exactly.

All fields except ``stocked_<c>`` use a fixed number of recent orders, regardless of the history length.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cashtide.config import PlanningRules
from cashtide.functions.notes import per_denomination_columns
from cashtide.functions.numbers import finite_or_default, non_negative, round_half_even
from cashtide.functions.sql import literal, to_aliased_columns, with_columns
from cashtide.operators.features import LOOKBACK_ORDERS, with_consumption
from cashtide.operators.history import (
    RECENCY,
    SEGMENT_KEYS,
    Segments,
    chronological_window,
    get_recent_orders,
    trailing_window,
)
from cashtide.schema import (
    BALANCE_COLUMNS,
    CONSUMPTION_COLUMNS,
    DENOMINATIONS,
    per_denomination,
)
from cashtide.session import create_local_df

STOCKED_COLUMNS = per_denomination("stocked")

_ATM_KEYS = ("atm_id",)
_STUCK_COLUMNS = per_denomination("stuck")
_MEASURE_COLUMNS = [
    name
    for prefix in ("soldes", "stuck", "dmq_total", "dmq_divisor")
    for name in per_denomination(prefix)
]


def required_order_count(rules: PlanningRules) -> int:
    """Return the number of recent clean orders needed for a state, including the lookback for consumption features."""
    return _required_enriched_order_count(rules) + LOOKBACK_ORDERS


def compute_current_states(
    history: DataFrame, rules: PlanningRules = PlanningRules()
) -> DataFrame:
    """Compute each ATM's state after its latest order.

    Consumption is the mean of the latest ``dmq_<c>`` values, falling back to the mean balance drop if that column is
    missing. A denomination without a balance column is flagged as stuck.
    """
    recent_orders = get_recent_orders(history, _required_enriched_order_count(rules))
    states = compute_states_from_recent_orders(recent_orders, rules).join(
        infer_stocked_denominations(history), "atm_id"
    )
    fallback_denominations = [
        c for c in DENOMINATIONS if f"dmq_{c}" not in history.columns
    ]
    if not fallback_denominations:
        return states
    fallback_exprs = {
        f"dmq_{part}_{c}": f"drop_{part}_{c}"
        for c in fallback_denominations
        for part in ("total", "divisor")
    }
    return with_columns(
        states.join(aggregate_balance_drops(history), "atm_id"), fallback_exprs
    ).selectExpr(*states.columns)


def compute_states_from_clean_orders(
    orders: DataFrame, rules: PlanningRules = PlanningRules()
) -> DataFrame:
    """Like :func:`compute_current_states`, but take clean orders and derive features for the latest ones only."""
    return compute_states_from_recent_orders(
        compute_recent_consumption(orders, rules), rules
    ).join(infer_stocked_denominations(orders), "atm_id")


def compute_states_as_of(
    history: DataFrame,
    plan_dates: Sequence[date],
    rules: PlanningRules = PlanningRules(),
) -> DataFrame:
    """Compute point-in-time states for each ``plan_date`` from the enriched orders on or before that date.

    The dates split the history into periods (the ``stretch`` column). The state at the end of a period depends on its
    latest orders and, if there are too few, on those of earlier periods. So only each period's latest orders are needed.
    """
    plan_dates = sorted(set(plan_dates))
    if not plan_dates:
        raise ValueError("at least one day is needed")
    period_cases = " ".join(
        f"WHEN order_date <= {literal(plan_date)} THEN {index}"
        for index, plan_date in enumerate(plan_dates)
    )
    orders_with_period = with_columns(
        history.filter(f"order_date <= {literal(plan_dates[-1])}"),
        {"stretch": f"CASE {period_cases} END"},
    )
    recent_orders = get_recent_orders(
        orders_with_period, _required_enriched_order_count(rules), ["atm_id", "stretch"]
    )
    period_end_states = compute_states_from_recent_orders(
        recent_orders, rules, keep=["stretch"]
    )
    first_stocked_exprs = per_denomination_columns(
        stocked="min(IF(soldes_{c} > 0, order_date, NULL))"
    )
    states = with_columns(
        period_end_states.join(
            history.groupBy("atm_id").agg(*to_aliased_columns(first_stocked_exprs)),
            "atm_id",
        ),
        {
            "next_stretch": f"lead(stretch, 1, {len(plan_dates)}) OVER (PARTITION BY atm_id ORDER BY stretch)"
        },
        # Forward-fill each state until the next period in which the ATM has an order.
        {
            "plan_date": f"explode(slice(array({', '.join(map(literal, plan_dates))}), stretch + 1, next_stretch - stretch))"
        },
        per_denomination_columns(stocked="(stocked_{c} <= plan_date) IS TRUE"),
    )
    return states.drop("stretch", "next_stretch")


def compute_recent_consumption(
    orders: DataFrame, rules: PlanningRules = PlanningRules()
) -> DataFrame:
    """Return each ATM's latest clean orders, ranked by ``recency``, with ``dmq_<c>`` added."""
    recent_orders = with_consumption(
        get_recent_orders(orders, required_order_count(rules)), _ATM_KEYS
    )
    return recent_orders.filter(f"{RECENCY} <= {_required_enriched_order_count(rules)}")


def detect_stuck_cassettes(
    history: DataFrame, rules: PlanningRules = PlanningRules()
) -> DataFrame:
    """Return ``last_order_date``, ``soldes_<c>`` and ``stuck_<c>`` per ATM. Fault flags in the source are ignored."""
    flagged = _with_stuck_flags(
        get_recent_orders(history, rules.stuck_changes + 1), rules
    ).filter(f"{RECENCY} = 1")
    return flagged.selectExpr(
        "atm_id", "order_date AS last_order_date", *BALANCE_COLUMNS, *_STUCK_COLUMNS
    )


def compute_states_from_recent_orders(
    recent_orders: DataFrame,
    rules: PlanningRules = PlanningRules(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute the state, excluding ``stocked_<c>``, after each order whose ``recency`` is 1."""
    window = trailing_window(rules.consumption_orders, _ATM_KEYS)
    # Scale two-decimal features to whole hundredths so that they sum exactly.
    hundredths = f"IF(dmq_{{c}} = {round_half_even('dmq_{c}')}, rint(dmq_{{c}} * 100), dmq_{{c}} * 100)"
    states = with_columns(
        _with_stuck_flags(
            _add_missing_columns_as_zero(recent_orders, CONSUMPTION_COLUMNS), rules
        ),
        per_denomination_columns(
            dmq_total=f"sum({hundredths}) {window}",
            dmq_divisor=f"100D * count(*) {window}",
        ),
    )
    return states.filter(f"{RECENCY} = 1").selectExpr(
        "atm_id", "order_date AS last_order_date", *_MEASURE_COLUMNS, *keep
    )


def infer_stocked_denominations(history: DataFrame) -> DataFrame:
    """Return ``stocked_<c>`` per ATM: whether the denomination ever had a positive balance."""
    stocked_exprs = per_denomination_columns(stocked="any(soldes_{c} > 0)")
    return (
        _add_missing_columns_as_zero(history, BALANCE_COLUMNS)
        .groupBy("atm_id")
        .agg(*to_aliased_columns(stocked_exprs))
    )


def aggregate_balance_drops(history: DataFrame) -> DataFrame:
    """Return the mean of each ATM's strictly positive balance drops as ``drop_total_<c>`` / ``drop_divisor_<c>``."""
    segments = Segments.of(
        _add_missing_columns_as_zero(history, BALANCE_COLUMNS), before=1
    )
    drop_exprs = per_denomination_columns(
        fall=f"lag(soldes_{{c}}) {chronological_window(SEGMENT_KEYS)} - soldes_{{c}}"
    )
    agg_exprs = per_denomination_columns(
        drop_total="sum(greatest(fall_{c}, 0))",
        drop_divisor="greatest(count_if(fall_{c} > 0), 1D)",
    )
    return (
        segments.own_rows(with_columns(segments.rows, drop_exprs))
        .groupBy("atm_id")
        .agg(*to_aliased_columns(agg_exprs))
    )


def override_consumption(states: DataFrame, consumption: DataFrame) -> DataFrame:
    """Replace each state's consumption with ``dmq_<c>`` values joined on ``atm_id``. Unmatched ATMs get zero."""
    joined = states.join(
        consumption.select("atm_id", *CONSUMPTION_COLUMNS), "atm_id", "left"
    )
    fraction_exprs = per_denomination_columns(
        dmq_total=non_negative("dmq_{c}"), dmq_divisor="1D"
    )
    return with_columns(joined, fraction_exprs).drop(*CONSUMPTION_COLUMNS)


def create_empty_history(spark: SparkSession) -> DataFrame:
    """Create an empty order history DataFrame."""
    return create_local_df(spark, [], "order_id bigint, atm_id bigint, order_date date")


def compute_states_from_balances(
    balances: DataFrame, history: DataFrame, rules: PlanningRules = PlanningRules()
) -> DataFrame:
    """Compute states from current ATM balances, deriving consumption and stuck flags from the enriched history.

    Cassettes of an ATM with no history default to stuck, since there is no evidence that they work. For other ATMs,
    ``rules.stuck_counts_current`` includes the current balance as an additional order in stuck detection.
    """
    balances = normalize_balances(balances)
    states = compute_current_states(history, rules)
    if rules.stuck_counts_current:
        synthetic_orders = with_columns(
            balances, {"order_id": "0L", "order_date": literal(date.max)}
        )
        common_columns = [
            name for name in synthetic_orders.columns if name in history.columns
        ]
        stuck_flags = detect_stuck_cassettes(
            history.select(*common_columns).union(
                synthetic_orders.select(*common_columns)
            ),
            rules,
        ).select("atm_id", *_STUCK_COLUMNS)
        states = states.drop(*_STUCK_COLUMNS).join(stuck_flags, "atm_id")
    defaults = per_denomination_columns(
        stuck="coalesce(stuck_{c}, true)",
        stocked="(stocked_{c} OR soldes_{c} > 0) IS TRUE",
        dmq_total="coalesce(dmq_total_{c}, 0)",
        dmq_divisor="coalesce(dmq_divisor_{c}, 1)",
    )
    return with_columns(
        balances.join(states.drop(*BALANCE_COLUMNS), "atm_id", "left"), defaults
    )


def normalize_balances(balances: DataFrame) -> DataFrame:
    """Deduplicate by ``atm_id``, taking the minimum ``soldes_<c>``. Missing or non-finite balances default to 0."""
    min_balance_exprs = per_denomination_columns(
        soldes=f"min({finite_or_default('double(soldes_{c})', '0D')})"
    )
    return (
        _add_missing_columns_as_zero(balances, BALANCE_COLUMNS)
        .filter("atm_id IS NOT NULL")
        .groupBy("atm_id")
        .agg(*to_aliased_columns(min_balance_exprs))
    )


def _with_stuck_flags(recent_orders: DataFrame, rules: PlanningRules) -> DataFrame:
    """Add ``stuck_<c>`` to each order: whether the balance was unchanged, within tolerance, in its trailing window."""
    input_columns = set(recent_orders.columns)
    window = trailing_window(rules.stuck_changes, _ATM_KEYS)
    fits_window = rules.stuck_changes < rules.stuck_window
    change_expr = f"soldes_{{c}} - lag(soldes_{{c}}) {chronological_window(_ATM_KEYS)}"
    unchanged_exprs = per_denomination_columns(
        _still=f"abs({change_expr}) <= {literal(rules.stuck_tolerance)}"
    )
    stuck_exprs = per_denomination_columns(
        stuck=f"{fits_window} AND count_if(_still_{{c}}) {window} = {rules.stuck_changes}"
    )
    missing_balance_flags = {
        f"stuck_{c}": "true"
        for c in DENOMINATIONS
        if f"soldes_{c}" not in input_columns
    }
    return with_columns(
        _add_missing_columns_as_zero(recent_orders, BALANCE_COLUMNS),
        unchanged_exprs,
        {**stuck_exprs, **missing_balance_flags},
    ).drop(*unchanged_exprs)


def _required_enriched_order_count(rules: PlanningRules) -> int:
    return max(rules.consumption_orders, rules.stuck_changes + 1)


def _add_missing_columns_as_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    missing_columns = {name: "0D" for name in columns if name not in df.columns}
    return with_columns(df, missing_columns) if missing_columns else df
