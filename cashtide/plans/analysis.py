"""Descriptive analysis of the stored enriched table. The output tables provide the data for charts."""

from pyspark.sql import DataFrame

from cashtide.errors import UnknownAtmError
from cashtide.operators import reports
from cashtide.plans.outputs import ENRICHED, report, write_all
from cashtide.sources.store import Store


def analyse_fleet(store: Store) -> DataFrame:
    """Write the weekday statistics, weekend comparison and amount histograms, and return the weekday statistics."""
    orders = store.read(ENRICHED)
    results = {
        "fleet/weekdays": reports.compute_weekday_statistics(orders),
        "fleet/weekend": reports.compare_weekend_means(orders),
        "fleet/histograms": reports.compute_amount_histograms(orders),
    }
    return write_all(store, results)["fleet/weekdays"]


def analyse_atms(store: Store, atm_id: int | None = None) -> DataFrame:
    """Write the ordering patterns and weekday statistics for each ATM, and return the patterns.

    If ``atm_id`` is given, analyse only that ATM, write to its own directory, and include its order time series.
    """
    orders = store.read(ENRICHED)
    output_dir = "atms/all"
    results = {}
    if atm_id is not None:
        orders = reports.filter_by_atms(orders, [atm_id])
        output_dir = f"atms/{atm_id}"
        if orders.isEmpty():
            raise UnknownAtmError(f"ATM {atm_id} has no orders")
        results[f"{output_dir}/series"] = orders.select(
            *reports.SERIES_COLUMNS
        ).orderBy("order_date", "order_id")
    results[f"{output_dir}/patterns"] = reports.compute_atm_patterns(orders)
    results[f"{output_dir}/weekdays"] = reports.compute_atm_weekday_statistics(orders)
    patterns = write_all(store, results)[f"{output_dir}/patterns"]
    if atm_id is not None:
        report("ordering pattern", patterns)
    return patterns
