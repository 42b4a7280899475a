"""Test source mixing against hand-computed targets and the invariants of pivotal rounding."""

from collections import defaultdict

import numpy as np
import pytest

from cashtide.llm import queries
from cashtide.llm.mixing import (
    cyclic_weights,
    pivotal_step,
    mix_sources,
    explode_copies,
)
from cashtide.session import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    collect_and_check_rows,
    make_edge_case_documents,
)


def assert_near_targets(rows) -> dict:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        target, sizes = source_rows[0].target, [row.size for row in source_rows]
        assert {row.source_size for row in source_rows} == {
            sum(sizes)
        } and target <= 3 * sum(sizes)
        assert (
            abs(sum(row.taken for row in source_rows) - target) <= max(sizes) / 2 + 1e-6
        )
        assert all(
            abs(row.copies - target / sum(sizes)) < 1 for row in source_rows if row.size
        )
    return {
        source: source_rows[0].target for source, source_rows in rows_by_source.items()
    }


def make_sized_documents(spark, sizes_by_source: dict):
    rows = [
        (source, "w " * size)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return create_local_df(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, source string, text string",
    )


@pytest.mark.parametrize(
    ("a", "size_a", "b", "size_b"),
    [(0.3, 1, 0.4, 1), (0.9, 5, 0.5, 80), (0.5, 80, 0.99, 3)],
)
def test_pivotal_step_rounds_one_side_and_preserves_weighted_sum_and_expectation(
    a, size_a, b, size_b
):
    uniform_draws = (np.arange(100_000) + 0.5) / 100_000
    new_a, new_b = pivotal_step(
        *(np.full(len(uniform_draws), value) for value in (a, size_a, b, size_b)),
        uniform_draws,
    )
    assert (np.isin(new_a, [0, 1]) | np.isin(new_b, [0, 1])).all()
    assert np.allclose(new_a * size_a + new_b * size_b, a * size_a + b * size_b)
    assert (new_a.mean(), new_b.mean()) == pytest.approx((a, b), abs=1e-4)


def test_excess_from_capped_source_can_saturate_next_source(spark):
    docs = make_sized_documents(
        spark, {"a": [80] * 10, "b": [10] * 15, "c": [4, 6], "d": [0], "unlisted": [40]}
    )
    mixed_df = mix_sources(docs, {"a": 1, "b": 2, "c": 3, "d": 1})
    targets = assert_near_targets(mixed_df.collect())
    assert targets == pytest.approx(
        {"a": 520, "b": 450, "c": 30, "d": 0, "unlisted": 0}
    )
    exploded_df = explode_copies(mixed_df).filter("source = 'c'")
    assert sorted(exploded_df.select("size", "copy").collect()) == [
        (size, copy) for size in (4, 6) for copy in range(3)
    ]


def test_sampling_is_independent_of_fan_in_and_partitioning(spark):
    docs = make_sized_documents(
        spark, {"hot": [1 + n % 50 for n in range(1_500)], None: range(200)}
    )
    weights = {"hot": 1, None: 2}
    baseline = collect_sorted_by_id(mix_sources(docs, weights))
    assert_near_targets(baseline)
    assert (
        collect_sorted_by_id(mix_sources(docs.repartition(3), weights, fan_in=8))
        == baseline
    )
    for is_short in (True, False):
        copies = [
            row.copies
            for row in baseline
            if row.source == "hot" and (row.size < 25) == is_short
        ]
        assert np.mean(copies) == pytest.approx(
            baseline[0].target / baseline[0].source_size, abs=0.06
        )


def test_sources_stay_near_target_despite_long_documents(spark):
    sizes = {f"s{n}": [9_000, 4_000 + n, *range(10 + n, 400, 7)] for n in range(12)}
    rows = mix_sources(
        make_sized_documents(spark, sizes),
        {source: 7 + n for n, source in enumerate(sizes)},
    ).collect()
    for source, target in assert_near_targets(rows).items():
        assert (
            abs(sum(row.taken for row in rows if row.source == source) - target)
            <= min(sizes[source]) / 2
        )


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(
        spark, "size", "target", "copies", "weight", "chance"
    )
    weights = cyclic_weights(docs, [1, 2, 3])
    assert dict(weights.collect()) == {"": 1, "Z": 2, "a": 3, "b": 1, "é": 2, None: 3}
    rows = collect_and_check_rows(mix_sources(docs, weights))
    assert [row.size for row in rows] == [
        len(brute_force.split_words(text)) for text in EDGE_CASE_TEXTS
    ]
    assert sum(assert_near_targets(rows).values()) == pytest.approx(
        sum(row.size for row in rows)
    )
    assert {row.copies for row in rows if not row.size} == {0}


def test_empty_input(spark):
    docs = make_documents(spark, [])
    assert mix_sources(docs, cyclic_weights(docs, [1, 2])).collect() == []


def test_report_on_sample_documents(spark, small_dir):
    rows = queries.source_mixing(spark, small_dir).collect()
    targets = assert_near_targets(rows)
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert targets["src1"] == pytest.approx(2 * targets["src0"])


def test_report_matches_reference_and_is_within_two_percent_of_targets(
    spark, medium_dir
):
    rows = (
        queries.source_mixing(spark, medium_dir)
        .selectExpr("*", "xxhash64(doc_id, 0) AS leaf")
        .collect()
    )
    for source, target in assert_near_targets(rows).items():
        source_rows = [row for row in rows if row.source == source and row.size]
        base_copies, extra_probability = divmod(target / source_rows[0].source_size, 1)
        extras = brute_force.sample_pivotal_extras(
            {row.leaf: row.size for row in source_rows}, extra_probability
        )
        assert [row.copies for row in source_rows] == [
            base_copies + (row.leaf in extras) for row in source_rows
        ]
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.02)
