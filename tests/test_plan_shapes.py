"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id
from cashtide.operators import baselines, cleaning, examples, features, merging
from cashtide.operators.skew import LargeGroups
from cashtide.operators.statistics import TargetStatistics
from cashtide.queries import inputs, model_inputs, planning, reports
from cashtide.sources.store import materialize
from cashtide.sources.tables import read_table
from tests.compare import physical_plan


@pytest.fixture
def large_tables(configure):
    """Disable automatic broadcast joins and lower the AQE thresholds so a few kilobytes count as a skewed partition."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.shuffle.partitions", 50)


@pytest.fixture
def hot_orders(spark):
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "xxhash64(id) AS order_id",
        "IF(id % 3 = 0, 0, id % 5000) AS atm_id",
        "DATE '2026-01-01' + int(id % 365) AS order_date",
        "double(id) AS amount",
    )


def test_cleaning_prunes_columns_and_pushes_down_filters(spark, small_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 2_000)
    plan = physical_plan(reports.weekend_comparison(spark, small_dir))
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*?)>", plan)[1]
    )
    assert scanned_columns == [
        "row_no",
        "dc_commande_id",
        "dc_automate_id",
        "dc_date_cmd",
        "dc_montant_cmd",
        "dc_annule",
    ]
    assert (
        "GreaterThanOrEqual(dc_date_cmd" in plan
        and "Not(EqualNullSafe(dc_annule,1))" in plan
    )


def test_duplicates_and_old_orders_are_dropped_before_shuffle(spark, small_dir):
    plan = physical_plan(planning.stuck_cassettes(spark, small_dir))
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 2


def test_enrichment_uses_one_shuffle_and_one_sort(spark, small_dir):
    plan = physical_plan(
        features.enrich(materialize(inputs.load_clean_orders(spark, small_dir)))
    )
    assert (plan.count("Exchange "), plan.count("Sort ")) == (1, 1)


def test_training_matrix_detects_large_groups_once(spark, small_dir, monkeypatch):
    calls, original_of = [], LargeGroups.of
    monkeypatch.setattr(
        LargeGroups, "of", lambda df, keys: calls.append(keys) or original_of(df, keys)
    )
    model_inputs.training_matrix(spark, small_dir)
    assert calls == [["atm_id"]]


@pytest.mark.usefixtures("large_tables")
def test_forecast_uses_skew_join_when_fitted_table_is_too_large_to_broadcast(
    hot_orders,
):
    fitted = baselines.fit([baselines.WeekdayMean(), baselines.Naive()], hot_orders)
    forecasts = fitted.forecast(
        hot_orders.withColumnRenamed("order_date", "target_date")
    )
    assert forecasts.toArrow().num_rows == 60_000
    assert "skew=true" in physical_plan(forecasts)


@pytest.mark.usefixtures("large_tables")
def test_merge_details_uses_skew_join_for_hot_key(spark, hot_orders):
    merged = merging.merge_details(
        spark.range(6_000).select(col("id").alias("atm_id")), hot_orders, "atm_id"
    )
    assert merged.toArrow().num_rows == 61_000
    assert "skew=true" in physical_plan(merged)


@pytest.mark.usefixtures("large_tables", "tiny_slices")
def test_long_history_stays_split_across_partitions_when_statistics_are_too_large_to_broadcast(
    hot_orders, configure
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 8)
    orders = materialize(hot_orders.filter("atm_id < 50"))
    bases = examples.build_bases_with_leads(orders, TargetStatistics.of(orders))
    partition_counts = (
        bases.groupBy(spark_partition_id())
        .agg(count_if(col("order_count") > 1_000))
        .collect()
    )
    assert (
        max(n for _, n in partition_counts) * 3
        < sum(n for _, n in partition_counts)
        == orders.filter("atm_id = 0").count()
    )
