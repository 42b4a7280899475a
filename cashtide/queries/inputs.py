"""Shared query inputs: clean orders as lazy or materialized DataFrames, or as a job's enriched table."""

from pyspark.sql import DataFrame, SparkSession

from cashtide.operators import features
from cashtide.operators.cleaning import clean_orders
from cashtide.operators.examples import PASSTHROUGH_FEATURES
from cashtide.plans.outputs import ENRICHED
from cashtide.schema import BALANCE_COLUMNS, ORDER_KEYS, REQUIRED_COLUMNS
from cashtide.sources.store import Store, materialize
from cashtide.sources.tables import read_table

_MODEL_COLUMNS = [*REQUIRED_COLUMNS, *BALANCE_COLUMNS, *PASSTHROUGH_FEATURES]


def load_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean orders as a lazy DataFrame, for queries that scan them only once."""
    return clean_orders(read_table(spark, data_dir, "cash_orders"))


def amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and amounts of the clean orders as a lazy DataFrame."""
    return load_clean_orders(spark, data_dir).selectExpr(*REQUIRED_COLUMNS)


def load_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and balances of the clean orders as a lazy DataFrame."""
    return load_clean_orders(spark, data_dir).selectExpr(*ORDER_KEYS, *BALANCE_COLUMNS)


def load_consumption_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys, balances and consumption features of the clean orders."""
    return features.add_consumption(materialize(load_balances(spark, data_dir)))


def load_model_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the row-level columns of :func:`load_model_history`, excluding the rolling features."""
    with_state = features.add_state_features(load_clean_orders(spark, data_dir))
    return materialize(
        with_state.selectExpr(
            *(name for name in with_state.columns if name in _MODEL_COLUMNS)
        )
    )


def load_model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched table columns used by the boosted models and planning."""
    return features.add_rolling_features(load_model_orders(spark, data_dir)).selectExpr(
        *_MODEL_COLUMNS
    )


def create_scratch_store(history: DataFrame) -> Store:
    """Create a scratch store with ``history`` as its enriched table.

    ``history`` only needs the columns that the downstream job reads.
    """
    store = Store.scratch(history.sparkSession)
    store.write(ENRICHED, history)
    return store
