"""Compute each ATM's replenishment order from its cassette states.

Rules are applied in this order: fill cassettes to capacity, zero out orders below the minimum, apply carrier limits,
assess stockout risk, choose between a top-up, an exceptional order and a swap, and apply insurance limits. Each step
adds columns and keeps one row per ATM.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cashtide.config import PlanningRules
from cashtide.functions.notes import (
    ORDER_VALUE,
    any_denomination,
    per_denomination_columns,
    exact_total_weight,
    explode_denominations,
)
from cashtide.functions.numbers import finite_or_default
from cashtide.functions.sql import literal, to_aliased_columns, with_columns
from cashtide.operators.allocation import share_insurance
from cashtide.operators.cassettes import override_consumption
from cashtide.operators.limits import (
    apply_carrier_limits,
    apply_insurance,
    apply_minimum,
    delivery_term_exprs,
)
from cashtide.schema import DENOMINATIONS, NOTE_COLUMNS, per_denomination
from cashtide.session import create_local_df
from cashtide.sources.tables import SCHEMAS

_ALERT_COLUMNS = ("below_minimum", "at_risk", "authorized", "has_pending")


@dataclass(frozen=True)
class PlanDays:
    """The order and delivery dates of a plan."""

    order_day: date
    delivery_day: date

    @classmethod
    def of(
        cls,
        history: DataFrame,
        rules: PlanningRules = PlanningRules(),
        order_day: date | None = None,
        delivery_day: date | None = None,
    ) -> "PlanDays":
        """Resolve the plan dates. By default, order on the latest date in ``history`` and deliver after the lead time."""
        order_day = (
            order_day or history.agg(F.max("order_date")).first()[0] or date.today()
        )
        return cls(
            order_day, delivery_day or order_day + timedelta(days=rules.lead_days)
        )


@dataclass(frozen=True)
class PlanningInputs:
    """Optional input tables for planning.

    Without settings, cassettes are inferred and no carrier or agency limit applies. Without delivery rounds, an
    exceptional delivery is always possible. ``consumption`` (``atm_id``, ``dmq_<c>``) overrides historical consumption.
    """

    atm_settings: DataFrame | None = None
    pending_orders: DataFrame | None = None
    delivery_rounds: DataFrame | None = None
    consumption: DataFrame | None = None


def with_configuration(
    atms: DataFrame,
    atm_settings: DataFrame | None,
    rules: PlanningRules = PlanningRules(),
) -> DataFrame:
    """Add cassette counts and delivery terms. For ATMs without settings, counts are ``inferred`` from ``stocked_<c>``."""
    settings = _table_or_empty(atm_settings, atms, "atm_settings").withColumn(
        "inferred", lit(False)
    )
    cassette_exprs = {
        f"nb_cassettes_{c}": f"IF(inferred, IF(stocked_{c}, {count}, 0), greatest(nb_cassettes_{c}, 0))"
        for c, count in rules.inferred_cassettes.items()
    }
    joined = atms.join(settings, "atm_id", "left")
    resolved = with_columns(
        joined,
        {"inferred": "inferred IS NULL"},
        {**cassette_exprs, **delivery_term_exprs(rules)},
    )
    return resolved.drop("mode_livraison", "mode_chargement")


def with_pending_inflow(
    atms: DataFrame, pending_orders: DataFrame | None, days: PlanDays
) -> DataFrame:
    """Add ``inflow_<c>`` and ``due_count`` for pending orders loaded after the order day and by the delivery day.

    ``has_pending`` is true if the ATM has any pending order, whether or not it is due.
    """
    is_due = f"loading_date > {literal(days.order_day)} AND loading_date <= {literal(days.delivery_day)}"
    aggregates = {
        **per_denomination_columns(
            inflow=f"sum(IF({is_due}, {finite_or_default('pending_{c}', '0')}, 0D))"
        ),
        "due_count": f"count_if({is_due})",
    }
    inflow = (
        _table_or_empty(pending_orders, atms, "pending_orders")
        .groupBy("atm_id")
        .agg(*to_aliased_columns(aggregates))
    )
    output_exprs = {
        **{name: f"coalesce({name}, 0)" for name in aggregates},
        "has_pending": "due_count IS NOT NULL",
    }
    return with_columns(atms.join(inflow, "atm_id", "left"), output_exprs)


def compute_top_ups(
    states: DataFrame,
    days: PlanDays,
    rules: PlanningRules = PlanningRules(),
    inputs: PlanningInputs = PlanningInputs(),
) -> DataFrame:
    """Add ``notes_<c>``, the notes needed to fill each in-service cassette at loading time, before applying limits."""
    if inputs.consumption is not None:
        states = override_consumption(states, inputs.consumption)
    atms = with_pending_inflow(
        with_configuration(states, inputs.atm_settings, rules),
        inputs.pending_orders,
        days,
    )
    capacity_exprs = {
        f"capacity_{c}": f"bigint(nb_cassettes_{c}) * {notes}"
        for c, notes in rules.notes_per_cassette.items()
    }
    return with_columns(
        atms,
        capacity_exprs,
        per_denomination_columns(
            out_of_service="stuck_{c} OR capacity_{c} = 0",
            balance_at_loading=f"{_scaled_balance_sql(days, rules.loading_factor)} / dmq_divisor_{{c}}",
        ),
        per_denomination_columns(
            notes="IF(out_of_service_{c}, 0, bigint(greatest(capacity_{c} - rint(balance_at_loading_{c}), 0)))"
        ),
    )


def assess_risk(
    states: DataFrame,
    days: PlanDays,
    rules: PlanningRules = PlanningRules(),
    inputs: PlanningInputs = PlanningInputs(),
) -> DataFrame:
    """Compute top-ups, apply the minimum and carrier limits, and flag ATMs that still risk a stockout.

    An ATM is ``at_risk`` if an in-service cassette's balance on the evening of loading is below its consumption. An
    exceptional delivery is ``authorized`` if the ATM also has a round scheduled on the delivery day (``has_round``).
    """
    orders = apply_minimum(compute_top_ups(states, days, rules, inputs), rules)
    if inputs.atm_settings is not None:
        orders = apply_carrier_limits(orders, rules)
    if inputs.delivery_rounds is None:
        orders = with_columns(orders, {"has_round": "true"})
    else:
        scheduled_atms = (
            inputs.delivery_rounds.filter(f"round_date = {literal(days.delivery_day)}")
            .select("atm_id")
            .distinct()
        )
        orders = orders.join(
            with_columns(scheduled_atms, {"has_round": "true"}), "atm_id", "left"
        ).fillna(False, ["has_round"])
    evening_balance = f"({_scaled_balance_sql(days, rules.evening_factor)} + notes_{{c}} * dmq_divisor_{{c}})"
    is_low_stock = f"NOT out_of_service_{{c}} AND dmq_total_{{c}} > 0 AND {evening_balance} < dmq_total_{{c}}"
    return with_columns(
        orders,
        {
            **per_denomination_columns(
                evening=f"{evening_balance} / dmq_divisor_{{c}}"
            ),
            "at_risk": any_denomination(is_low_stock),
        },
        {"authorized": "at_risk AND has_round"},
    )


def choose_orders(assessed_orders: DataFrame) -> DataFrame:
    """Assign each order's ``kind`` by priority: exceptional half load, full cassette swap, then top-up.

    Exceptional orders and swaps are exempt from the minimum and carrier limits.
    """
    return with_columns(
        assessed_orders,
        {
            "kind": "CASE WHEN authorized THEN 'exceptional' WHEN swap_loading THEN 'swap' ELSE 'top_up' END"
        },
        per_denomination_columns(
            notes="CASE WHEN out_of_service_{c} THEN 0 WHEN kind = 'exceptional' THEN capacity_{c} div 2 "
            "WHEN kind = 'swap' THEN capacity_{c} ELSE notes_{c} END"
        ),
    )


def plan_orders(
    states: DataFrame,
    days: PlanDays,
    rules: PlanningRules = PlanningRules(),
    inputs: PlanningInputs = PlanningInputs(),
) -> DataFrame:
    """Build the decision table: notes to order (``predictif_<c>``), out-of-service flags (``k7hs_<c>``) and alerts.

    If ``states`` has a ``plan_date`` column, one plan is produced per date.
    """
    date_cols = [name for name in states.columns if name == "plan_date"]
    selected_orders = choose_orders(assess_risk(states, days, rules, inputs))
    requested_orders = selected_orders.selectExpr(
        *date_cols,
        "atm_id",
        "agency_key",
        "insurance_amount",
        *NOTE_COLUMNS,
        *per_denomination("out_of_service"),
        *_ALERT_COLUMNS,
    )
    if inputs.atm_settings is None:
        insured_orders = apply_insurance(requested_orders, "0", rules)
    else:
        insured_orders = share_insurance(requested_orders, rules, within=date_cols)
    column_templates = ("notes_{c} AS predictif_{c}", "out_of_service_{c} AS k7hs_{c}")
    return insured_orders.selectExpr(
        *date_cols,
        "atm_id",
        *(template.format(c=c) for c in DENOMINATIONS for template in column_templates),
        f"{ORDER_VALUE} > 0 AS is_command",
        "authorized AS is_command_exceptionnelle",
        "at_risk AS alerte_risque_vide",
        "below_minimum OR zeroed AS alerte_commande_supprimee",
        "has_pending AS alerte_commande_precedente_non_chargee",
        f"{exact_total_weight()} AS montant_total",
    )


def summarize_plan(plan: DataFrame) -> DataFrame:
    """Return a single row with a decision table's ATM, order and alert counts and its total value."""
    return plan.selectExpr(
        "count(*) AS atm_count",
        "count_if(is_command) AS order_count",
        "count_if(is_command_exceptionnelle) AS exceptional_count",
        "count_if(alerte_risque_vide) AS risk_count",
        "count_if(alerte_commande_supprimee) AS suppressed_count",
        "coalesce(sum(montant_total), 0) AS total_eur",
    )


def aggregate_notes_by_agency(plan: DataFrame, atm_settings: DataFrame) -> DataFrame:
    """Aggregate ordered notes by agency and denomination. ATMs without an agency are grouped under an empty string."""
    aggregates = {
        "atm_count": "count(*)",
        "ordering_atms": "count_if(ordered > 0)",
        "out_of_service_atms": "count_if(out_of_service)",
        "notes": "sum(ordered)",
        "value_eur": "sum(ordered) * denomination",
    }
    return (
        plan.join(atm_settings.select("atm_id", "agency_key"), "atm_id", "left")
        .selectExpr(
            "coalesce(agency_key, '') AS agency_key",
            explode_denominations(ordered="predictif_{c}", out_of_service="k7hs_{c}"),
        )
        .groupBy("agency_key", "denomination")
        .agg(*to_aliased_columns(aggregates))
    )


def _scaled_balance_sql(days: PlanDays, factor: float) -> str:
    """Return SQL for the balance plus pending inflow minus ``factor`` times consumption, scaled by ``dmq_divisor_<c>``.

    Scaling keeps every term exact. The same factor applies to any positive lead time.
    """
    if days.delivery_day <= days.order_day:
        return "(soldes_{c} * dmq_divisor_{c})"
    return f"greatest((soldes_{{c}} + inflow_{{c}}) * dmq_divisor_{{c}} - {literal(factor)} * dmq_total_{{c}}, 0)"


def _table_or_empty(
    df: DataFrame | None, reference_df: DataFrame, table_name: str
) -> DataFrame:
    """Return ``df``, or an empty DataFrame if it is None. Spark optimises away joins against the empty DataFrame."""
    return (
        create_local_df(reference_df.sparkSession, [], SCHEMAS[table_name])
        if df is None
        else df
    )
