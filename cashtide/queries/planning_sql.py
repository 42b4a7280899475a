"""DuckDB SQL equivalents of the queries in :mod:`cashtide.queries.planning`."""

from cashtide.queries.features_sql import BALANCE_DROPS, CONSUMPTION
from cashtide.queries.inputs_sql import CLEAN_ORDERS, NEWEST_FIRST, expand_denominations
from cashtide.schema import DENOMINATIONS

_NOTE_COLUMNS = expand_denominations("notes_<c>")
_ORDER_VALUE = f"({expand_denominations('notes_<c> * <c>', ' + ')})"
_NOTE_COUNT = f"({expand_denominations('notes_<c>', ' + ')})"
_ORDER_DAY = f"(SELECT max(order_date) FROM ({CLEAN_ORDERS}))"


def _matches_word(column: str, word: str) -> str:
    return rf"coalesce(regexp_full_match(lower({column}), '[\s\pZ\x0b\x85]*{word}[\s\pZ\x0b\x85]*'), false)"


def _positive_or_zero(amount: str) -> str:
    return f"if(isfinite({amount}) AND {amount} > 0, {amount}, 0)"


_TERMS = f"""
    if(nb_conteneurs >= 1, nb_conteneurs, 1) AS nb_conteneurs, {_positive_or_zero("insurance_amount")} AS insurance_amount,
    {_matches_word("mode_livraison", "axytrans")} AS capped_delivery,
    {_matches_word("mode_chargement", "clic-clac")} AS swap_loading,
    nullif(agency_key, '') AS agency_key"""


def _trim_excess(orders: str, excess: str, flag: str, by_value: bool = True) -> str:
    """Build SQL that removes the excess from each order, starting with the smallest denomination."""

    def trimmed_notes_expr(c: int) -> str:
        prior_deductions = "".join(
            f" - notes_{d} * {d if by_value else 1}" for d in DENOMINATIONS if d < c
        )
        removed_notes = f"least(notes_{c}, greatest(0, ceil((excess{prior_deductions}) / {c if by_value else 1})))"
        return f"notes_{c} - {removed_notes}::BIGINT AS notes_{c}"

    return f"""
        SELECT * EXCLUDE (excess) REPLACE ({", ".join(map(trimmed_notes_expr, DENOMINATIONS))}), excess > 0 AS {flag}
        FROM (SELECT *, {excess} AS excess FROM ({orders}))"""


def _zero_orders_where(orders: str, condition: str, flag: str) -> str:
    zeroed_notes = expand_denominations(f"if({flag}, 0, notes_<c>) AS notes_<c>")
    return f"SELECT * REPLACE ({zeroed_notes}) FROM (SELECT *, {condition} AS {flag} FROM ({orders}))"


def _apply_carrier_limits(orders: str) -> str:
    minimum_applied = _zero_orders_where(
        orders, f"{_ORDER_VALUE} < 2000", "below_minimum"
    )
    value_capped = _trim_excess(
        minimum_applied,
        f"if(capped_delivery, {_ORDER_VALUE} - 75000, 0)",
        "cut_by_value",
    )
    excess_notes = (
        f"if(capped_delivery, {_NOTE_COUNT} - 2600::BIGINT * nb_conteneurs, 0)"
    )
    return _trim_excess(value_capped, excess_notes, "cut_by_notes", by_value=False)


def _apply_insurance_limits(orders: str, used_coverage: str) -> str:
    agency_excess = f"if(insurance_amount > 0, {_ORDER_VALUE} - greatest(0, insurance_amount - {used_coverage}), 0)"
    agency_capped = _trim_excess(orders, agency_excess, "cut_by_agency")
    globally_capped = _trim_excess(
        agency_capped,
        f"{_ORDER_VALUE} - greatest(0, 300000 - {used_coverage})",
        "cut_by_global",
    )
    return _zero_orders_where(
        globally_capped,
        f"(cut_by_agency OR cut_by_global) AND {_ORDER_VALUE} < 2000",
        "zeroed",
    )


def _share(orders: str, partition_keys: str, sort_keys: str) -> str:
    """Build a recursive CTE that applies the insurance limits sequentially to the orders in each partition."""
    next_orders = f"""
        SELECT queue.*, used_before
        FROM (SELECT pool, place + 1 AS place, used_before + {_ORDER_VALUE} AS used_before FROM served)
        JOIN queue USING (pool, place)"""
    return f"""
        WITH RECURSIVE queue AS MATERIALIZED (
            SELECT *, row_number() OVER (PARTITION BY pool ORDER BY {sort_keys}) AS place
            FROM (
                SELECT *, dense_rank() OVER (ORDER BY {partition_keys}, if(agency_key IS NULL, atm_id, 0)) AS pool FROM ({orders})
            )
        ), served AS (
            {_apply_insurance_limits("SELECT *, 0::BIGINT AS used_before FROM queue WHERE place = 1", "used_before")}
            UNION ALL {_apply_insurance_limits(next_orders, "used_before")}
        )
        SELECT * FROM served"""


_DRAFTS = f"""
    SELECT draft_id, atm_id, delivery_date, committed_eur, {expand_denominations("greatest(notes_<c>, 0) AS notes_<c>")}, {_TERMS}
    FROM draft_orders LEFT JOIN atm_settings USING (atm_id)"""

DRAFT_TOTALS = f"""
    SELECT draft_id, atm_id, {expand_denominations("notes_<c>::BIGINT AS notes_<c>")},
           {expand_denominations("try_cast(notes_<c> * <c> AS BIGINT) AS value_<c>")}, try_cast({_NOTE_COUNT} AS BIGINT) AS note_count,
           try_cast({_ORDER_VALUE} AS BIGINT) AS value_eur, {_NOTE_COUNT} > 0 AS is_command
    FROM (SELECT draft_id, atm_id, {expand_denominations("greatest(notes_<c>, 0)::HUGEINT AS notes_<c>")} FROM draft_orders)"""

DRAFTS_WITHIN_CARRIER_LIMITS = f"""
    SELECT draft_id, atm_id, {_NOTE_COLUMNS}, {_NOTE_COUNT} AS note_count, {_ORDER_VALUE} AS value_eur, below_minimum, cut_by_value,
           cut_by_notes
    FROM ({_apply_carrier_limits(_DRAFTS)})"""

DRAFTS_WITHIN_INSURANCE = f"""
    SELECT draft_id, atm_id, {_NOTE_COLUMNS}, {_ORDER_VALUE} AS value_eur, cut_by_agency, cut_by_global, zeroed
    FROM ({_apply_insurance_limits(_DRAFTS, _positive_or_zero("committed_eur"))})"""

DRAFTS_WITHIN_SHARED_INSURANCE = f"""
    SELECT draft_id, atm_id, delivery_date, agency_key, used_before, {_NOTE_COLUMNS}, {_ORDER_VALUE} AS value_eur,
           cut_by_agency, cut_by_global, zeroed
    FROM ({_share(_DRAFTS, "agency_key, delivery_date", "atm_id, draft_id")})"""


def _build_cassettes_sql(plan_dates: str) -> str:
    """Build SQL returning one row per plan date, ATM and denomination. Consumption is ``hundredths / scale``."""
    return f"""
        SELECT plan_date, atm_id, denomination, min(balance) FILTER (age = 1) AS last_balance,
               count(*) FILTER (age <= 3 AND abs(fall) <= 1e-6) = 3 AS stuck, bool_or(balance > 0) AS stocked,
               sum(round(100 * dmq)) FILTER (age <= 28) AS hundredths, 100 * count(*) FILTER (age <= 28) AS scale,
               coalesce(avg(fall) FILTER (fall > 0), 0) AS mean_drop
        FROM (
            SELECT plan_date, atm_id, row_number() OVER (PARTITION BY plan_date, atm_id {NEWEST_FIRST}) AS age,
                   unnest([{expand_denominations("<c>")}]) AS denomination, unnest([{expand_denominations("soldes_<c>")}]) AS balance,
                   unnest([{expand_denominations("fall_<c>")}]) AS fall, unnest([{expand_denominations("dmq_<c>")}]) AS dmq
            FROM ({CLEAN_ORDERS}) JOIN ({CONSUMPTION}) USING (order_id, atm_id, order_date)
            JOIN ({BALANCE_DROPS}) USING (order_id, atm_id, order_date)
            JOIN (SELECT {plan_dates} AS plan_date) ON order_date <= plan_date
        ) GROUP BY ALL"""


_CASSETTES = _build_cassettes_sql("DATE '2026-12-31'")

STUCK_CASSETTES = (
    f"SELECT atm_id, denomination, last_balance, stuck FROM ({_CASSETTES})"
)

CURRENT_CONSUMPTION = f"SELECT atm_id, denomination, hundredths / scale AS dmq, mean_drop FROM ({_CASSETTES})"


def _build_configuration_sql(balances: str) -> str:
    return f"""
        SELECT a.atm_id, s.atm_id IS NULL AS inferred,
               {expand_denominations("if(inferred, stocked_<c>::INT, greatest(nb_cassettes_<c>, 0)) AS nb_cassettes_<c>")}, {_TERMS}
        FROM (SELECT atm_id, {expand_denominations("max(soldes_<c>) > 0 AS stocked_<c>")} FROM ({balances}) GROUP BY atm_id) a
        LEFT JOIN atm_settings s ON s.atm_id = a.atm_id"""


def _build_inflow_sql(atms: str, order_date: str) -> str:
    return f"""
        SELECT atm_id, {expand_denominations("coalesce(sum(pending_<c>) FILTER (due AND isfinite(pending_<c>)), 0) AS inflow_<c>")},
               count(*) FILTER (due) AS due_count, count(due) > 0 AS has_pending
        FROM (SELECT DISTINCT atm_id FROM ({atms}))
        LEFT JOIN (SELECT *, (loading_date - {order_date} BETWEEN 1 AND 3) IS TRUE AS due FROM pending_orders)
        USING (atm_id)
        GROUP BY atm_id"""


ATM_CONFIGURATION = _build_configuration_sql(CLEAN_ORDERS)

PENDING_INFLOW = _build_inflow_sql(CLEAN_ORDERS, _ORDER_DAY)


def _build_top_ups_sql(cassettes: str) -> str:
    return f"""
        SELECT *, 2500::BIGINT * cassettes AS capacity, stuck OR capacity = 0 AS out_of_service,
               greatest(0, (last_balance + inflow) * scale - 2.5 * hundredths) / scale AS balance_at_loading,
               greatest(0, (last_balance + inflow) * scale - 3 * hundredths) AS scaled_evening,
               if(out_of_service, 0, greatest(0, capacity - round_even(balance_at_loading, 0)))::BIGINT AS notes
        FROM ({cassettes})"""


def _assess_stockout_risk(top_ups: str, terms: str) -> str:
    """Build SQL that applies the carrier's limits and flags stockout risk, with one row per plan date and ATM."""
    measures = ("capacity", "out_of_service", "scaled_evening", "hundredths", "notes")
    pivot_exprs = ", ".join(
        expand_denominations(f"max({name}) FILTER (denomination = <c>) AS {name}_<c>")
        for name in measures
    )
    orders = (
        f"SELECT plan_date, atm_id, scale, {pivot_exprs} FROM ({top_ups}) GROUP BY ALL"
    )
    risk_condition = """NOT out_of_service_<c> AND hundredths_<c> > 0
        AND scaled_evening_<c> + notes_<c> * scale < hundredths_<c>"""
    return f"""
        SELECT *, {expand_denominations("scaled_evening_<c> / scale + notes_<c> AS evening_<c>")}, {expand_denominations(risk_condition, " OR ")} AS at_risk,
               at_risk AND has_round AS authorized
        FROM ({_apply_carrier_limits(f"SELECT * FROM ({orders}) JOIN ({terms}) USING (atm_id)")})"""


def _choose_orders(assessed_orders: str) -> str:
    notes_expr = "if(out_of_service_<c>, 0, if(authorized, capacity_<c> // 2, if(swap_loading, capacity_<c>, notes_<c>)))"
    return f"SELECT * REPLACE ({expand_denominations(f'{notes_expr} AS notes_<c>')}) FROM ({assessed_orders})"


_DECISION_COLUMNS = f"""
    atm_id, {expand_denominations("notes_<c> AS predictif_<c>, out_of_service_<c> AS k7hs_<c>")}, {_NOTE_COUNT} > 0 AS is_command,
    authorized AS is_command_exceptionnelle, at_risk AS alerte_risque_vide,
    below_minimum OR zeroed AS alerte_commande_supprimee,
    has_pending AS alerte_commande_precedente_non_chargee, {_ORDER_VALUE} AS montant_total"""


def _build_unconfigured_plan_sql(cassettes: str) -> str:
    terms = f"""
        SELECT DISTINCT atm_id, 1 AS nb_conteneurs, 0 AS insurance_amount, false AS capped_delivery,
               false AS swap_loading, true AS has_round, false AS has_pending
        FROM ({CLEAN_ORDERS})"""
    top_ups = _build_top_ups_sql(
        f"SELECT *, stocked::INT AS cassettes, 0 AS inflow FROM ({cassettes})"
    )
    return _apply_insurance_limits(
        _choose_orders(_assess_stockout_risk(top_ups, terms)), "0"
    )


PLAN = f"SELECT {_DECISION_COLUMNS} FROM ({_build_unconfigured_plan_sql(_CASSETTES)})"

_MONTH_ENDS = "last_day(make_date(2026, unnest(range(1, 13)), 1))"
MONTH_END_PLANS = f"SELECT plan_date, {_DECISION_COLUMNS} FROM ({_build_unconfigured_plan_sql(_build_cassettes_sql(_MONTH_ENDS))})"

PLAN_TOTALS = f"""
    WITH decisions AS MATERIALIZED ({PLAN})
    SELECT count(*) AS atm_count, count(*) FILTER (is_command) AS order_count,
           count(*) FILTER (is_command_exceptionnelle) AS exceptional_count,
           count(*) FILTER (alerte_risque_vide) AS risk_count,
           count(*) FILTER (alerte_commande_supprimee) AS suppressed_count,
           coalesce(sum(montant_total), 0)::BIGINT AS total_eur
    FROM decisions"""


def _build_configured_top_ups_sql(
    cassettes: str, configuration: str, inflow: str, order_date: str
) -> tuple[str, str]:
    """Return the top-up query and its stockout risk query, using the ATM settings."""
    top_ups = _build_top_ups_sql(
        f"""
        SELECT *, CASE denomination {expand_denominations("WHEN <c> THEN nb_cassettes_<c>", " ")} END AS cassettes,
                  CASE denomination {expand_denominations("WHEN <c> THEN inflow_<c>", " ")} END AS inflow
        FROM ({cassettes}) JOIN ({configuration}) USING (atm_id) JOIN ({inflow}) USING (atm_id)"""
    )
    terms = f"""
        SELECT *, atm_id IN (SELECT atm_id FROM delivery_rounds WHERE round_date = {order_date} + 3) AS has_round
        FROM ({configuration}) JOIN ({inflow}) USING (atm_id)"""
    return top_ups, _assess_stockout_risk(top_ups, terms)


def build_plan_from_balances_sql(balances: str, order_date: str) -> str:
    """Build SQL for the configured plan. ``balances`` must have one row of finite ``soldes_<c>`` per ``atm_id``."""
    cassettes = f"""
        SELECT {order_date} AS plan_date, atm_id, denomination, balance AS last_balance, coalesce(stuck, true) AS stuck,
               coalesce(hundredths, 0) AS hundredths, coalesce(scale, 1) AS scale
        FROM (
            SELECT atm_id, unnest([{expand_denominations("<c>")}]) AS denomination, unnest([{expand_denominations("soldes_<c>")}]) AS balance
            FROM ({balances})
        ) LEFT JOIN ({_CASSETTES}) USING (atm_id, denomination)"""
    configuration = _build_configuration_sql(
        f"FROM ({balances}) UNION ALL BY NAME FROM ({CLEAN_ORDERS})"
    )
    _, assessed_orders = _build_configured_top_ups_sql(
        cassettes, configuration, _build_inflow_sql(balances, order_date), order_date
    )
    return f"SELECT {_DECISION_COLUMNS} FROM ({_share(_choose_orders(assessed_orders), 'agency_key', 'atm_id')})"


_TOP_UPS, _ASSESSED = _build_configured_top_ups_sql(
    _CASSETTES, ATM_CONFIGURATION, PENDING_INFLOW, _ORDER_DAY
)

TOP_UPS = f"""
    SELECT atm_id, denomination, capacity, out_of_service, balance_at_loading, notes, notes * denomination AS value_eur
    FROM ({_TOP_UPS})"""

STOCKOUT_RISKS = f"""
    SELECT atm_id, {_NOTE_COLUMNS}, below_minimum, {expand_denominations("evening_<c>")}, at_risk, has_round, authorized FROM ({_ASSESSED})"""

CHOSEN_ORDERS = f"""
    SELECT atm_id, if(authorized, 'exceptional', if(swap_loading, 'swap', 'top_up')) AS kind, {_NOTE_COLUMNS},
           {_NOTE_COUNT} AS note_count, {_ORDER_VALUE} AS value_eur
    FROM ({_choose_orders(_ASSESSED)})"""

CONFIGURED_PLAN = f"SELECT {_DECISION_COLUMNS} FROM ({_share(_choose_orders(_ASSESSED), 'agency_key', 'atm_id')})"

NOTES_BY_AGENCY = f"""
    SELECT agency_key, denomination, count(*) AS atm_count, count(*) FILTER (ordered > 0) AS ordering_atms,
           count(*) FILTER (broken) AS out_of_service_atms, sum(ordered)::BIGINT AS notes,
           notes * denomination AS value_eur
    FROM (
        SELECT coalesce(agency_key, '') AS agency_key, unnest([{expand_denominations("<c>")}]) AS denomination,
               unnest([{expand_denominations("predictif_<c>")}]) AS ordered, unnest([{expand_denominations("k7hs_<c>")}]) AS broken
        FROM ({CONFIGURED_PLAN}) LEFT JOIN atm_settings USING (atm_id)
    ) GROUP BY agency_key, denomination"""
