"""Feature queries over the clean orders, for individual feature groups and the full enriched table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cashtide.operators import features
from cashtide.operators.holidays import generate_holidays_for_dates
from cashtide.plans import enrichment
from cashtide.plans.outputs import CLEAN, ENRICHED_CSV
from cashtide.queries import inputs
from cashtide.schema import CONSUMPTION_COLUMNS, ORDER_KEYS
from cashtide.sources.csv_tables import read_stored_csv
from cashtide.sources.store import Store, materialize
from cashtide.sources.tables import read_table


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the enriched table, with all 40 features for each clean order."""
    return enrichment.enrich(_create_store_with_clean_orders(spark, data_dir))


def scan_stage_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched table's CSV export for downstream teams and read it back."""
    store = _create_store_with_clean_orders(spark, data_dir)
    return read_stored_csv(
        store, ENRICHED_CSV, enrichment.enrich(store, csv_copy=True).schema
    )


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return French public holidays for the years spanned by the raw orders, plus the following year."""
    return generate_holidays_for_dates(
        read_table(spark, data_dir, "cash_orders"), "dc_date_cmd"
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's calendar fields and its holiday and payday flags."""
    return _select_with_order_keys(
        features.add_calendar_features(inputs.amounts(spark, data_dir)),
        features.CALENDAR_FEATURES,
    )


def seasonal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's position within the month and year, with cyclical encodings."""
    return _select_with_order_keys(
        features.add_seasonal_features(inputs.amounts(spark, data_dir)),
        features.SEASONAL_FEATURES,
    )


def order_state_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's balance, adjustment and fault totals, active cassette count and lead times."""
    return _select_with_order_keys(
        features.add_state_features(inputs.load_clean_orders(spark, data_dir)),
        features.STATE_FEATURES,
    )


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ATM's reload frequency and prior amount statistics for each order."""
    orders = materialize(inputs.amounts(spark, data_dir))
    return _select_with_order_keys(
        features.add_history_features(orders), features.HISTORY_FEATURES
    )


def amount_signal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ATM's rolling amount volatility and trends for each order, plus its ratio to the rolling mean."""
    return _select_with_order_keys(
        features.add_rolling_amount_features(
            materialize(inputs.amounts(spark, data_dir))
        ),
        features.ROLLING_AMOUNT_FEATURES,
    )


def consumption_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ATM's smoothed banknote consumption per denomination for each order."""
    return _select_with_order_keys(
        inputs.load_consumption_history(spark, data_dir), CONSUMPTION_COLUMNS
    )


def raw_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the banknote consumption between each order and its ATM's previous order."""
    return _select_with_order_keys(
        features.add_raw_consumption(
            materialize(inputs.load_balances(spark, data_dir))
        ),
        CONSUMPTION_COLUMNS,
    )


def insurance_fill_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's total balance and its ratio to the ATM's insured amount."""
    with_totals = features.add_state_features(inputs.load_balances(spark, data_dir))
    with_ratio = features.add_insurance_fill_ratio(
        with_totals, read_table(spark, data_dir, "atm_settings")
    )
    return _select_with_order_keys(
        with_ratio, ["total_soldes", "soldes_ratio_assurance"]
    )


def _create_store_with_clean_orders(spark: SparkSession, data_dir: str) -> Store:
    store = Store.scratch(spark)
    store.write(CLEAN, inputs.load_clean_orders(spark, data_dir))
    return store


def _select_with_order_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(*ORDER_KEYS, *columns)
