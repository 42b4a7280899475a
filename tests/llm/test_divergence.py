"""Test the sparse merge against dense distributions computed in pure Python. All test texts are synthetic."""

from itertools import permutations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cashtide.llm import queries, queries_sql
from cashtide.llm.divergence import TermCounts
from cashtide.llm.galloping import galloping_search, intersect_sorted
from cashtide.session import create_local_df
from tests.compare import assert_same_rows, run_duckdb_query
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def rank_within_source(rows: list[tuple], sort_index: int) -> list[tuple]:
    """Rank rows within each language and source by descending ``row[sort_index]``, inserting the rank after it."""
    rows = sorted(rows, key=lambda row: (*row[:2], -row[sort_index], row[2].encode()))
    group_keys = [row[:2] for row in rows]
    return sorted(
        (
            *row[: sort_index + 1],
            n - group_keys.index(row[:2]) + 1,
            *row[sort_index + 1 :],
        )
        for n, row in enumerate(rows)
    )


def expected_distances(shares: dict) -> list[tuple]:
    rows = []
    for (lang, source), (other_lang, other_source) in permutations(
        (group for group in shares if group[1] is not None), 2
    ):
        if lang == other_lang:
            diffs_by_presence = {
                (True, True): [],
                (True, False): [],
                (False, True): [],
                (False, False): [],
            }
            for (count, share), (other_count, other_share) in zip(
                *(shares[lang, s].values() for s in (source, other_source))
            ):
                diffs_by_presence[count > 0, other_count > 0].append(
                    abs(share - other_share)
                )
            metrics = [
                aggregate(diffs)
                for diffs in diffs_by_presence.values()
                for aggregate in (len, sum)
            ]
            rows.append((lang, source, other_source, sum(metrics[1::2]), *metrics))
    return rank_within_source(rows, 3)


def expected_terms(shares: dict, top_k: int) -> list[tuple]:
    rows = [
        (lang, source, term, count, share - shares[lang, None][term][1])
        for (lang, source), terms in shares.items()
        for term, (count, share) in terms.items()
    ]
    return [
        row
        for row in rank_within_source([row for row in rows if row[3] and row[4] > 0], 4)
        if row[-1] <= top_k
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.sets(st.integers(0, 300)),
    st.sets(st.integers(0, 300)) | st.builds(range, st.integers(0, 300)).map(set),
)
def test_intersect_sorted_matches_numpy(left, right):
    left, right = (np.array(sorted(values), np.int32) for values in (left, right))
    expected = np.intersect1d(left, right, return_indices=True)[1:]
    assert [indices.tolist() for indices in intersect_sorted(left, right)] == [
        indices.tolist() for indices in expected
    ]


def test_galloping_search_handles_every_offset_and_stays_in_bounds():
    targets = np.arange(-1, 300)
    assert (
        galloping_search(np.arange(0, 260, 2), targets, np.full(301, 3))
        == np.clip((targets + 1) // 2, 3, 130)
    ).all()


def test_results_are_independent_of_shard_and_tile_size_with_skewed_source(spark):
    rows = [
        (generate_text(n, 5 + n % 60), "xy"[n % 2], "hot" if n % 3 else f"s{n % 11}")
        for n in range(300)
    ]
    rows += [
        ("7 - 8", "x", "no terms"),
        ("rare", "x", "no kept terms"),
        ("once", "z", "a"),
        ("twice", "z", "b"),
    ]
    counts = TermCounts.of(
        create_local_df(spark, rows, "text string, lang string, source string"),
        3,
        smoothing=2,
    )
    shares = brute_force.term_shares(rows, 3, 2)
    for layout in (
        {},
        {"shard_terms": 7, "tile_sources": 3},
        {"shard_terms": 100, "tile_sources": 1},
    ):
        assert sorted(counts.distances(**layout).collect()) == expected_distances(
            shares
        )
    assert sorted(counts.overused_terms(9).collect()) == expected_terms(shares, 9)


def test_edge_case_rows(spark):
    counts = TermCounts.of(
        make_edge_case_documents(spark, "term", "count", "total", "rank"),
        min_documents=2,
    )
    shares = brute_force.term_shares([row[2:] for row in EDGE_CASE_ROWS], 2, 5)
    assert sorted(counts.distances().collect()) == expected_distances(shares)
    assert sorted(counts.overused_terms().collect()) == expected_terms(shares, 50)


def test_shares_are_exact_for_very_large_counts(spark):
    counts_by_source = {
        "a": {"t": 7 * 10**14 - 6, "u": 3 * 10**14 - 4},
        "b": {"t": 10**13, "u": 2 * 10**13},
    }
    counts_by_source[None] = {
        term: counts_by_source["a"][term] + counts_by_source["b"][term] for term in "tu"
    }
    totals = {
        source: sum(term_counts.values())
        for source, term_counts in counts_by_source.items()
    }
    entries = [
        (
            "x",
            source,
            term,
            ord(term),
            counts_by_source[source][term],
            counts_by_source[None][term],
        )
        for source in "ab"
        for term in "tu"
    ]
    groups = [("x", source, totals[source], totals[None], 2) for source in "ab"]
    key_schema = "lang string, source string"
    counts = TermCounts(
        create_local_df(
            spark,
            entries,
            f"{key_schema}, term string, term_id long, count long, lang_count long",
        ),
        create_local_df(
            spark, groups, f"{key_schema}, total long, lang_total long, vocabulary long"
        ),
        smoothing=5,
    )
    shares = {
        ("x", source): {
            term: (n, 1 + 10**9 * (n + 5) // (totals[source] + 10))
            for term, n in term_counts.items()
        }
        for source, term_counts in counts_by_source.items()
    }
    assert sorted(counts.distances().collect()) == expected_distances(shares)
    assert sorted(counts.overused_terms().collect()) == expected_terms(shares, 50)


def test_empty_input(spark):
    counts = TermCounts.of(make_documents(spark, []))
    assert counts.distances().collect() == counts.overused_terms().collect() == []


def test_report_matches_sql(spark, medium_dir):
    expected = run_duckdb_query(medium_dir, queries_sql.SOURCE_DIVERGENCES)
    assert set(expected["part"].to_pylist()) == {"pair", "term"}
    assert_same_rows(queries.source_divergence(spark, medium_dir), expected)
