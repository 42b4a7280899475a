"""Queries for replenishment plans and the individual planning rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtide.config import CleaningRules, PlanningRules, Settings
from cashtide.functions.notes import explode_denominations
from cashtide.operators import cassettes, limits, replenishment
from cashtide.operators.allocation import share_insurance
from cashtide.operators.forecasts import Period
from cashtide.operators.replenishment import PlanDays, PlanningInputs
from cashtide.plans.boosting import LEARNED_CONSUMPTION
from cashtide.plans.replenishment import backfill, plan
from cashtide.queries import inputs
from cashtide.queries.boosting import LIGHT_SETTINGS
from cashtide.schema import CONSUMPTION_COLUMNS, NOTE_COLUMNS, per_denomination
from cashtide.sources.store import materialize
from cashtide.sources.tables import read_table

MONTH_ENDS = [
    Period.month(CleaningRules().period_end.year, month).end for month in range(1, 13)
]

_INSURANCE_FLAGS = ["cut_by_agency", "cut_by_global", "zeroed"]


def replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the notes per denomination that each ATM should order today, using only its order history."""
    return plan(
        inputs.create_scratch_store(inputs.load_consumption_history(spark, data_dir))
    )


def configured_replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build today's plan using ATM settings, pending orders, delivery rounds and each agency's shared insurance."""
    store = inputs.create_scratch_store(
        inputs.load_consumption_history(spark, data_dir)
    )
    return plan(store, inputs=load_planning_inputs(spark, data_dir))


def learned_replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the configured plan from gradient-boosted consumption forecasts and join those forecasts to it."""
    store = inputs.create_scratch_store(inputs.load_model_history(spark, data_dir))
    decisions = plan(
        store,
        Settings(consumption="learned", boosting=LIGHT_SETTINGS),
        load_planning_inputs(spark, data_dir),
    )
    return decisions.join(
        store.read(LEARNED_CONSUMPTION).select("atm_id", *CONSUMPTION_COLUMNS), "atm_id"
    )


def month_end_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a plan for each month end of the year, using the history as of that date."""
    return backfill(
        inputs.create_scratch_store(inputs.load_consumption_history(spark, data_dir)),
        MONTH_ENDS,
    )


def plan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize today's plan with its ATM, order and alert counts and its total value."""
    return replenishment.summarize_plan(
        replenishment.plan_orders(*_load_current_states(spark, data_dir))
    )


def agency_note_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the notes the cash centre must prepare under the configured plan, by agency and denomination."""
    planning_inputs = load_planning_inputs(spark, data_dir)
    decisions = replenishment.plan_orders(
        *_load_current_states(spark, data_dir), inputs=planning_inputs
    )
    return replenishment.aggregate_notes_by_agency(
        decisions, planning_inputs.atm_settings
    )


def atm_configuration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ATM's planning settings, applying defaults and inferring cassettes where none are configured."""
    stocked = cassettes.infer_stocked_denominations(
        inputs.load_balances(spark, data_dir)
    )
    config_df = replenishment.with_configuration(
        stocked, read_table(spark, data_dir, "atm_settings")
    )
    term_exprs = limits.delivery_term_exprs(PlanningRules())
    return config_df.select(
        "atm_id", "inferred", *per_denomination("nb_cassettes"), *term_exprs
    )


def stuck_cassettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest balance per ATM and denomination, flagging balances that have stopped changing."""
    flags = cassettes.detect_stuck_cassettes(inputs.load_balances(spark, data_dir))
    return flags.selectExpr(
        "atm_id", explode_denominations(last_balance="soldes_{c}", stuck="stuck_{c}")
    )


def historical_dmq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current consumption per ATM and denomination, as both the planning estimate and the mean balance drop."""
    orders = materialize(inputs.load_balances(spark, data_dir))
    estimates = explode_denominations(
        dmq="dmq_total_{c} / dmq_divisor_{c}",
        mean_drop="drop_total_{c} / drop_divisor_{c}",
    )
    states = cassettes.compute_states_from_recent_orders(
        cassettes.compute_recent_consumption(orders)
    )
    return states.join(cassettes.aggregate_balance_drops(orders), "atm_id").selectExpr(
        "atm_id", estimates
    )


def pending_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the notes from pending orders due to be loaded into each ATM by the delivery day."""
    atms = materialize(
        inputs.amounts(spark, data_dir)
        .groupBy("atm_id")
        .agg(F.max("order_date").alias("order_date"))
    )
    pending = read_table(spark, data_dir, "pending_orders")
    return replenishment.with_pending_inflow(
        atms.select("atm_id"), pending, PlanDays.of(atms)
    )


def top_up_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cassette's projected balance at loading time and the notes needed to fill it, before limits."""
    top_ups = replenishment.compute_top_ups(
        *_load_current_states(spark, data_dir),
        inputs=load_planning_inputs(spark, data_dir),
    )
    columns = {
        name: f"{name}_{{c}}"
        for name in ("capacity", "out_of_service", "balance_at_loading", "notes")
    }
    return top_ups.selectExpr(
        "atm_id", explode_denominations(**columns, value_eur="notes_{c} * {c}")
    )


def stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ATMs at risk of a stockout despite their order, and whether an exceptional delivery is possible."""
    risk_df = replenishment.assess_risk(
        *_load_current_states(spark, data_dir),
        inputs=load_planning_inputs(spark, data_dir),
    )
    flags = ["at_risk", "has_round", "authorized"]
    return risk_df.selectExpr(
        "atm_id", *NOTE_COLUMNS, "below_minimum", *per_denomination("evening"), *flags
    )


def order_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each ATM's order type (top-up, swap or exceptional delivery) and note counts, before insurance limits."""
    risk_df = replenishment.assess_risk(
        *_load_current_states(spark, data_dir),
        inputs=load_planning_inputs(spark, data_dir),
    )
    selected_orders = limits.with_totals(replenishment.choose_orders(risk_df))
    return selected_orders.select(
        "atm_id", "kind", *NOTE_COLUMNS, "note_count", "value_eur"
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each draft order's value per denomination, total value and note count, before limits."""
    drafts = read_table(spark, data_dir, "draft_orders").select(
        "draft_id", "atm_id", *NOTE_COLUMNS
    )
    return limits.with_totals(limits.normalize_note_counts(drafts))


def carrier_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the minimum order value and the carrier's value and note limits to the draft orders."""
    orders = limits.with_totals(
        limits.apply_carrier_limits(limits.apply_minimum(_load_drafts(spark, data_dir)))
    )
    flags = ["below_minimum", "cut_by_value", "cut_by_notes"]
    return orders.selectExpr(
        "draft_id", "atm_id", *NOTE_COLUMNS, "note_count", "value_eur", *flags
    )


def insurance_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit each draft order to the coverage remaining under its agency's insurance and the global cap."""
    orders = limits.with_totals(
        limits.apply_insurance(_load_drafts(spark, data_dir), "committed_eur")
    )
    return orders.selectExpr(
        "draft_id", "atm_id", *NOTE_COLUMNS, "value_eur", *_INSURANCE_FLAGS
    )


def agency_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each agency's insurance coverage sequentially across its draft orders for each delivery date."""
    allocated_orders = share_insurance(
        _load_drafts(spark, data_dir),
        within=["delivery_date"],
        turn=["atm_id", "draft_id"],
    )
    keys = ["draft_id", "atm_id", "delivery_date", "agency_key"]
    return limits.with_totals(allocated_orders).selectExpr(
        *keys, "used_before", *NOTE_COLUMNS, "value_eur", *_INSURANCE_FLAGS
    )


def load_planning_inputs(spark: SparkSession, data_dir: str) -> PlanningInputs:
    """Load the ATM settings, pending orders and delivery rounds from ``data_dir``."""
    table_names = ("atm_settings", "pending_orders", "delivery_rounds")
    return PlanningInputs(
        **{name: read_table(spark, data_dir, name) for name in table_names}
    )


def _load_current_states(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, PlanDays]:
    orders = materialize(inputs.load_balances(spark, data_dir))
    return cassettes.compute_states_from_clean_orders(orders), PlanDays.of(orders)


def _load_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    drafts, settings = (
        read_table(spark, data_dir, name) for name in ("draft_orders", "atm_settings")
    )
    return limits.with_delivery_terms(drafts, settings)
