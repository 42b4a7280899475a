"""Tests that code generated for wide projections is small enough to JIT-compile, even with Spark's default configuration."""

import re

import pytest

from cashtide.functions.dates import Calendar
from cashtide.functions.sql import with_feature_vector
from cashtide.operators import examples, features
from cashtide.operators.learner import ANCHOR_FEATURES, Encoding
from cashtide.operators.statistics import TargetStatistics
from cashtide.plans import updates
from cashtide.schema import FIELDS
from cashtide.sources.store import materialize
from tests.compare import assert_jit_compiles


@pytest.fixture(autouse=True)
def fixed_plans(configure, tiny_slices):
    configure("spark.sql.adaptive.enabled", False)


@pytest.fixture(scope="module")
def orders(spark):
    """Clean orders with the full schema, for two ATMs whose histories are long enough to be segmented."""
    overrides = {
        "atm_id": "id % 2",
        **{
            name: "DATE '2026-01-01' + int(id)"
            for name, _, dtype in FIELDS
            if dtype == "date"
        },
    }
    columns = [
        f"cast({overrides.get(name, 'id')} AS {dtype}) AS {name}"
        for name, _, dtype in FIELDS
    ]
    return materialize(spark.range(0, 300, 1, 1).selectExpr(*columns))


def test_scoring_feature_vectors_jit_compile(orders):
    requests = orders.selectExpr("atm_id", "order_date AS target_date")
    base_rows = examples.get_latest_base_rows(orders, "amount")
    scoring_examples = examples.build_scoring_examples(
        requests, base_rows, TargetStatistics.of(orders)
    )
    assert_jit_compiles(
        Encoding(1.0, ANCHOR_FEATURES[0])
        .with_vectors(scoring_examples)
        .select("atm_id", "features")
    )


def test_vector_elements_are_not_interpreted_inside_higher_order_functions(spark):
    vectors = with_feature_vector(spark.range(2), ["sqrt(id)", "id + 2"])
    assert [row.features.toArray().tolist() for row in vectors.collect()] == [
        [0, 2],
        [1, 3],
    ]
    plan = vectors._jdf.queryExecution().optimizedPlan().expressions().mkString()
    assert "SQRT" in plan and not re.search(r"(transform|filter)\(array\(SQRT", plan)


def test_training_examples_jit_compile(orders):
    assert_jit_compiles(
        examples.build_training_examples(
            examples.build_bases_with_leads(orders, TargetStatistics.of(orders))
        )
    )


def test_full_and_incremental_enrichment_jit_compile(orders):
    assert_jit_compiles(features.enrich(orders))
    assert_jit_compiles(
        updates.enrich_changed_rows(
            orders.filter("order_id > 0"), orders.filter("order_id = 0"), Calendar()
        )
    )
