"""Tests for medians, histograms, column profiling and approximate aggregations."""

import statistics
from collections import defaultdict

import pytest

from cashtide.errors import MissingTableError, UnknownAtmError
from cashtide.operators import features, medians, reports
from cashtide.operators.profiling import profile_columns
from cashtide.plans import analysis
from cashtide.plans.outputs import ENRICHED
from cashtide.queries import ingestion, inputs
from cashtide.queries.reports import approx_amount_medians
from tests.builders import collect_column, make_df, make_history
from tests.compare import run_duckdb_query


@pytest.mark.parametrize(
    "method", [medians.with_exact_median, medians.with_sorted_median]
)
def test_medians_are_exact(spark, method):
    groups = {
        "distinct": (200_000, "xxhash64(id) / 1e12"),
        "odd": (50_001, "exp(id % 997 / 50)"),
        "two_values": (40_000, "id % 2 * 10"),
        "mostly_zero": (30_000, "IF(id % 3 = 0, id, 0)"),
        **{f"size_{n}": (n, "-id * id") for n in range(1, 6)},
    }
    queries = [
        f"SELECT '{name}' AS name, double({sql}) AS value FROM range({n})"
        for name, (n, sql) in groups.items()
    ]
    df = spark.sql(" UNION ALL ".join(queries))
    expected = {
        name: statistics.median(values)
        for name, values in df.toArrow().to_pandas().groupby("name").value
    }
    assert dict(method(df, ["name"], "value", {}).collect()) == expected


def test_approx_medians_have_rank_error_within_one_percent(spark, medium_dir):
    amounts_by_group = defaultdict(list)
    for order in inputs.amounts(spark, medium_dir).collect():
        for key in (
            ("fleet", 0),
            ("weekday", order.order_date.weekday()),
            ("atm", order.atm_id),
        ):
            amounts_by_group[key].append(order.amount)
    estimates = approx_amount_medians(spark, medium_dir).collect()
    assert len(estimates) == len(amounts_by_group)
    for group_type, group_id, count, median in estimates:
        amounts = amounts_by_group[group_type, group_id]
        assert count == len(amounts)
        assert (
            max(sum(a < median for a in amounts), sum(a > median for a in amounts))
            <= 0.51 * count
        )


def test_approx_distinct_counts_are_within_five_percent(spark, medium_dir):
    exact_counts = run_duckdb_query(
        medium_dir,
        """SELECT coalesce(m, 'all'), count(*), count(DISTINCT dc_commande_id), count(DISTINCT dc_automate_id)
        FROM (SELECT *, coalesce(strftime(dc_date_cmd, '%Y-%m'), 'unknown') AS m FROM cash_orders WHERE dc_annule <> 1)
        GROUP BY ROLLUP (m) ORDER BY 1""",
    )
    estimates = sorted(ingestion.approx_source_diagnostics(spark, medium_dir).collect())
    for estimate, row in zip(estimates, exact_counts.to_pylist(), strict=True):
        month, row_count, order_count, atm_count = row.values()
        assert estimate == (
            month,
            row_count,
            pytest.approx(order_count, rel=0.05, abs=2),
            pytest.approx(atm_count, rel=0.05, abs=2),
        )


def test_histogram_assigns_amount_on_bin_edge_to_upper_bin(spark):
    amounts = [n / 10 for n in range(1, 32)]
    bins = reports.compute_amount_histograms(
        make_history(spark, [0] * 31, amount=amounts)
    )
    assert collect_column(bins, "order_count", by="bin_no") == [1] * 29 + [2]


def test_histogram_uses_unit_range_when_all_amounts_are_equal(spark):
    (non_empty_bin,) = (
        reports.compute_amount_histograms(make_history(spark, [5, 6], amount=[7, 7]))
        .filter("order_count > 0")
        .collect()
    )
    assert non_empty_bin == (
        True,
        16,
        7.0,
        pytest.approx(7 + 1 / 30),
        2,
        pytest.approx(30),
    )


def test_profile_treats_nan_as_null_and_counts_distinct_values_of_candidate_keys(spark):
    rows = [
        {"Id Commande": 1, "x": float("nan"), "s": ""},
        {"Id Commande": 1, "x": 2.0},
        {"x": None},
    ]
    assert profile_columns(make_df(spark, rows)).collect() == [
        ("Id Commande", 1, "bigint", 3, 1, True, 1),
        ("x", 2, "double", 3, 2, False, None),
        ("s", 3, "string", 3, 2, False, None),
    ]


def test_export_table_profiles_match_pandas(spark, small_dir):
    profile = ingestion.profile_tables(spark, small_dir).collect()
    for name in ingestion.PROFILED_TABLES:
        table = run_duckdb_query(small_dir, f"SELECT * FROM {name}").to_pandas()
        actual = [
            (row.column_name, row.null_count, row.distinct_count)
            for row in profile
            if row.table_name == name
        ]
        distinct_counts = {"dc_commande_id": table.dc_commande_id.nunique()}
        assert actual == [
            (column, table[column].isna().sum(), distinct_counts.get(column))
            for column in table
        ]


def test_strongest_weekday_breaks_ties_by_name(spark):
    assert (
        reports.compute_atm_patterns(make_history(spark, [0, 3, 4], amount=[5, 5, 1]))
        .first()
        .strongest_weekday
        == "Jeudi"
    )


def test_preview_history_applies_atm_filter_and_row_limit(spark):
    orders = make_history(spark, amount=[1, 2]).union(
        make_history(spark, atm_id=2, amount=[10, 20, 60])
    )
    assert collect_column(
        reports.preview_history(orders, 5, [2]), "avg_order_amount"
    ) == [0, 10, 15]
    assert collect_column(reports.preview_history(orders, 3), "last_order_amount") == [
        0,
        1,
        0,
    ]


def test_analysis_jobs_write_output_tables_and_validate_input(spark, store):
    with pytest.raises(MissingTableError):
        analysis.analyse_fleet(store)
    store.write(
        ENRICHED,
        features.enrich(
            make_history(spark, amount=[1, 2]).union(
                make_history(spark, atm_id=2, amount=[5])
            )
        ),
    )
    analysis.analyse_fleet(store)
    assert store.tables_in("fleet") == ["histograms", "weekdays", "weekend"]
    assert collect_column(
        analysis.analyse_atms(store, 1), "total_amount", by="atm_id"
    ) == [3]
    assert store.tables_in("atms/1") == ["patterns", "series", "weekdays"]
    with pytest.raises(UnknownAtmError):
        analysis.analyse_atms(store, 3)
