"""Test contamination detection against a brute-force search of all benchmark windows. All test data is synthetic."""

import random
import re

import pytest

from cashtide.llm import queries, queries_sql
from cashtide.llm.decontamination import (
    BenchmarkIndex,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from cashtide.session import create_local_df
from tests.compare import assert_same_rows, physical_plan, run_duckdb_query
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    collect_and_check_rows,
    make_edge_case_documents,
    generate_text,
)


def build_index(spark, items, window: int = 10) -> BenchmarkIndex:
    return BenchmarkIndex.build(
        create_local_df(spark, items, "item_id long, text string"), window
    )


def assert_matches_reference(rows, texts, items, window: int) -> None:
    """Compare rows with the brute-force reference. Contaminated spans must already have been removed."""
    for row, text in zip(rows, texts, strict=True):
        hit_mask, item_ids = brute_force.contamination(text, items, window)
        assert (row.n_words, row.n_hit, row.contaminated) == (
            len(hit_mask),
            sum(hit_mask),
            any(hit_mask),
        )
        assert (row.hit_spans, row.item_ids) == (
            brute_force.find_marked_runs(hit_mask),
            item_ids,
        )
        assert list(brute_force.normalize_words(row.text)) == brute_force.drop_marked(
            brute_force.normalize_words(text), hit_mask
        )
        assert row.contaminated or row.text == text


@pytest.mark.parametrize(
    "broadcast_hashes",
    [10**6, 40, 1],
    ids=["whole set", "folded", "every window passes"],
)
def test_dense_overlaps_of_long_and_short_items(spark, broadcast_hashes):
    rng = random.Random(0)

    def random_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAbé7É") + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(n_words)
        )

    items = [(n, random_text(rng.randint(3, 12))) for n in range(40)]
    texts = [random_text(n) for n in range(150)]
    flagged_df = find_contamination(
        make_documents(spark, texts), build_index(spark, items, 5), broadcast_hashes
    )
    rows = collect_sorted_by_id(remove_contaminated_spans(flagged_df))
    assert_matches_reference(rows, texts, items, 5)
    assert 50 < sum(row.contaminated for row in rows) < len(rows)


def test_removes_contaminated_spans_or_whole_documents(spark):
    index = build_index(
        spark,
        [(10, "What is the capital of Peru?"), (9, "capital of PERU"), (3, "é b")],
        4,
    )
    texts = [
        "> Quiz: WHAT is... the capital\nof peru?! (Lima.)",
        "The capital of Chile, É b",
        "capital-of-peru",
        None,
    ]
    flagged_df = find_contamination(make_documents(spark, texts), index)
    rows = collect_sorted_by_id(remove_contaminated_spans(flagged_df))
    assert [row.text for row in rows] == ["> Quiz: Lima.)", texts[1], "", None]
    assert [row.item_ids for row in rows] == [["10", "9"], [], ["9"], []]
    assert [
        row.doc_id for row in collect_sorted_by_id(drop_contaminated(flagged_df))
    ] == [1, 3]
    assert [
        row.doc_id
        for row in collect_sorted_by_id(
            drop_contaminated(flagged_df, tolerated_share=0.75)
        )
    ] == [0, 1, 3]


def test_edge_case_rows_and_items(spark):
    items = [
        (1, generate_text(1, 60)),
        (1, "ONE"),
        (1, "ONE"),
        (None, "cd ab"),
        (2, None),
        (3, "?!"),
        (-4, generate_text(7, 30)),
    ]
    docs = make_edge_case_documents(
        spark,
        "n_words",
        "item_ids",
        "hit_spans",
        "contaminated",
        "words",
        "start",
        "hash",
    )
    rows = collect_and_check_rows(
        remove_contaminated_spans(find_contamination(docs, build_index(spark, items)))
    )
    assert_matches_reference(rows, EDGE_CASE_TEXTS, items, 10)


def test_finds_match_at_end_of_very_long_text(spark):
    text = " ".join(map(str, range(500_000)))
    row = remove_contaminated_spans(
        find_contamination(
            make_documents(spark, [text]), build_index(spark, [(1, text[-76:])])
        )
    ).first()
    assert (row.hit_spans, row.text) == ([(499_989, 500_000)], text[:-76])


def test_empty_inputs(spark):
    assert (
        find_contamination(
            make_documents(spark, []), build_index(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert (
        not find_contamination(
            make_documents(spark, ["a " * 20]), build_index(spark, [])
        )
        .first()
        .contaminated
    )


def test_search_runs_in_jvm_without_shuffling_text(spark):
    matches_df = build_index(spark, [(1, "a b")]).occurrences(
        make_documents(spark, ["a b c"]).selectExpr("n AS key", "text")
    )
    assert matches_df.collect() == [(0, 0, 2, ["1"])]
    assert "LeftSemi" in physical_plan(matches_df) and not re.search(
        "Python|Arrow|hashpartitioning", physical_plan(matches_df)
    )


def test_report_matches_sql(spark, medium_dir):
    expected = run_duckdb_query(medium_dir, queries_sql.BENCHMARK_OVERLAPS)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_decontamination(spark, medium_dir), expected)
