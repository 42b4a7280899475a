"""Per-order limits: minimum value, carrier limits and insurance coverage.

The operators take and return ``notes_<c>`` as non-negative counts, and add a flag column for each rule.
"""

from pyspark.sql import DataFrame

from cashtide.config import PlanningRules
from cashtide.functions.notes import (
    ORDER_VALUE,
    per_denomination_columns,
    exact_total_weight,
    exact_weight,
    trim_notes_to_limit,
    weighted_note_sum,
)
from cashtide.functions.numbers import non_negative
from cashtide.functions.parsing import equals_ignore_case
from cashtide.functions.sql import to_aliased_columns, with_columns


def delivery_term_exprs(rules: PlanningRules) -> dict[str, str]:
    """Return SQL expressions that derive an ATM's delivery terms from its raw settings, any of which may be null."""
    return {
        "nb_conteneurs": "greatest(nb_conteneurs, 1)",
        # 0 means there is no agency-level limit.
        "insurance_amount": non_negative("insurance_amount"),
        "capped_delivery": equals_ignore_case(
            "mode_livraison", rules.capped_delivery_mode
        ),
        "swap_loading": equals_ignore_case("mode_chargement", rules.swap_loading_mode),
        "agency_key": "nullif(agency_key, '')",
    }


def with_delivery_terms(
    draft_orders: DataFrame,
    atm_settings: DataFrame,
    rules: PlanningRules = PlanningRules(),
) -> DataFrame:
    """Add the :func:`delivery_term_exprs` columns to draft orders and replace null or negative note counts with 0."""
    joined = draft_orders.join(atm_settings, "atm_id", "left").select(
        *draft_orders.columns, *to_aliased_columns(delivery_term_exprs(rules))
    )
    return normalize_note_counts(joined)


def normalize_note_counts(draft_orders: DataFrame) -> DataFrame:
    """Replace null or negative note counts with 0."""
    return with_columns(
        draft_orders, per_denomination_columns(notes="greatest(notes_{c}, 0L)")
    )


def apply_minimum(
    orders: DataFrame, rules: PlanningRules = PlanningRules()
) -> DataFrame:
    """Zero out orders below the minimum value and flag them as ``below_minimum``, even if already empty."""
    return with_columns(
        orders,
        {"below_minimum": f"{ORDER_VALUE} < {rules.minimum_order}"},
        _zero_notes_exprs("below_minimum"),
    )


def apply_carrier_limits(
    orders: DataFrame, rules: PlanningRules = PlanningRules()
) -> DataFrame:
    """Trim ``capped_delivery`` orders to the carrier's maximum value, then to their containers' note capacity."""
    note_limit = f"bigint(nb_conteneurs) * {rules.carrier_notes_per_container}"
    value_capped = trim_to_value(
        orders, f"{rules.carrier_max_value}L", "cut_by_value", "capped_delivery"
    )
    return trim_to_count(value_capped, note_limit, "cut_by_notes", "capped_delivery")


def apply_insurance(
    orders: DataFrame, committed_eur: str, rules: PlanningRules = PlanningRules()
) -> DataFrame:
    """Trim orders to the agency coverage and global cap that remain after subtracting ``committed_eur``.

    Orders trimmed to below the minimum are emptied and flagged as ``zeroed``. Untrimmed orders below it are kept.
    """

    def remaining_coverage_sql(coverage: str) -> str:
        return f"floor(greatest({coverage} - {non_negative(committed_eur)}, 0))"

    insured = trim_to_value(
        orders,
        remaining_coverage_sql("insurance_amount"),
        "cut_by_agency",
        "insurance_amount > 0",
    )
    capped = trim_to_value(
        insured, remaining_coverage_sql(str(rules.global_cap)), "cut_by_global"
    )
    trimmed_below_minimum = (
        f"(cut_by_agency OR cut_by_global) AND {ORDER_VALUE} < {rules.minimum_order}"
    )
    return with_columns(
        capped, {"zeroed": trimmed_below_minimum}, _zero_notes_exprs("zeroed")
    )


def trim_to_value(
    orders: DataFrame, limit: str, flag_col: str, condition: str = "true"
) -> DataFrame:
    """Cap the order value at ``limit``, removing the smallest denominations first. ``flag_col`` marks trimmed orders."""
    return _trim(orders, limit, "{c}", flag_col, condition)


def trim_to_count(
    orders: DataFrame, limit: str, flag_col: str, condition: str = "true"
) -> DataFrame:
    """Cap the note count at ``limit``, removing the smallest denominations first. ``flag_col`` marks trimmed orders."""
    return _trim(orders, limit, "1", flag_col, condition)


def with_totals(orders: DataFrame) -> DataFrame:
    """Add ``value_<c>`` per denomination, ``note_count``, ``value_eur`` and ``is_command`` (true for non-empty orders).

    Results are exact for any note count. A value that overflows bigint becomes null without affecting other columns.
    """
    totals = {
        "note_count": exact_total_weight("1"),
        "value_eur": exact_total_weight(),
        "is_command": f"{ORDER_VALUE} > 0",
    }
    return with_columns(
        orders, {**per_denomination_columns(value=exact_weight()), **totals}
    )


def _trim(
    orders: DataFrame, limit: str, weight: str, flag_col: str, condition: str
) -> DataFrame:
    limit_exprs = {
        "_limit": limit,
        flag_col: f"{condition} AND {weighted_note_sum(weight)} > {limit}",
    }
    trimmed_notes = {
        f"notes_{c}": f"IF({flag_col}, {notes}, notes_{c})"
        for c, notes in trim_notes_to_limit("_limit", weight=weight).items()
    }
    return with_columns(orders, limit_exprs, trimmed_notes).drop("_limit")


def _zero_notes_exprs(condition: str) -> dict[str, str]:
    return per_denomination_columns(notes=f"IF({condition}, 0, notes_{{c}})")
