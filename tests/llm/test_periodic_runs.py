"""Test periodic run detection against a brute-force scan of every period. All test texts are synthetic."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cashtide.llm import queries
from cashtide.llm.periodic_runs import (
    RunRule,
    find_periodic_runs,
    find_maximal_runs,
    minimizer_seeds,
)
from tests.compare import physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    collect_and_check_rows,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)

# Nested repeats, each ending in a partial period. The small vocabulary produces nested, adjacent and overlapping runs.
_NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 2), max_size=20),
    lambda inner: st.builds(
        lambda parts, n_repeats, tail_length: sum(parts, []) * n_repeats
        + sum(parts, [])[:tail_length],
        st.lists(inner, max_size=3),
        st.integers(1, 5),
        st.integers(0, 40),
    ),
    max_leaves=6,
).map(lambda words: words[:3_000])


def add_sentinels(words) -> np.ndarray:
    return np.array([-1, *words, -2], np.int32)


def find_runs(words, rule: RunRule = RunRule()) -> list[tuple[int, int, int]]:
    return [
        (start - 1, end - start, period)
        for start, end, period in zip(*find_maximal_runs(add_sentinels(words), rule))
    ]


def expected_report(text: str | None) -> tuple:
    words = brute_force.split_words(text)
    runs = brute_force.periodic_runs(words)
    strongest = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    digests = (
        hashlib.sha256(s.encode()).hexdigest()
        for s in (serialized_runs, " ".join(brute_force.collapsed(words, runs)))
    )
    return (
        len(runs),
        *(
            (*strongest, 1000 * strongest[1] // strongest[2])
            if strongest
            else [None] * 4
        ),
        *digests,
    )


@settings(deadline=None, database=None, max_examples=400)
@given(_NESTED_REPEATS, st.integers(3, 5), st.sampled_from([1, 6, 90]))
def test_nested_repeats(words, min_repeats, min_words):
    assert find_runs(
        words, RunRule(min_repeats, min_words)
    ) == brute_force.periodic_runs(words, min_repeats, min_words)


@pytest.mark.parametrize("min_repeats", [3, 4])
def test_detects_runs_at_minimum_length_but_not_below(min_repeats):
    rule = RunRule(min_repeats, 6)
    for period in [*range(2, 140), 255, 256, 257, 1_023, 1_024, 4_095]:
        run = random.Random(period).sample(range(10**6), period) * min_repeats
        assert find_runs(run, rule) == [(0, len(run), period)]
        assert find_runs([10**7, *run, 10**7 + 1], rule) == [(1, len(run), period)]
        assert find_runs(run[1:], rule) == []


def test_million_word_run_is_extended_from_single_seed():
    words = np.arange(1_000_000) % 1_000
    assert (
        sum(
            len(positions)
            for positions, _ in minimizer_seeds(add_sentinels(words), RunRule())
        )
        == 1
    )
    assert find_runs(words) == [(0, 1_000_000, 1_000)]


def test_fibonacci_word_has_cubes_but_no_fourth_powers():
    previous, words = [0], [0, 1]
    while len(words) < 4_000:
        previous, words = words, words + previous
    assert (
        find_runs(words)
        == []
        != find_runs(words, RunRule(3))
        == brute_force.periodic_runs(words, 3)
    )


def test_collapsing_preserves_whitespace_and_runs_do_not_span_documents(spark):
    texts = [
        "Go:\tab cd\nab cd ab  cd ab cd ab\n\nend ",
        "x x x",
        "x x x",
        "a a a a a a b b b b b b",
        "A a A a a a",
    ]
    rows = collect_sorted_by_id(
        find_periodic_runs(make_documents(spark, texts).coalesce(1))
    )
    assert [row.runs for row in rows] == [
        [(1, 9, 2)],
        [],
        [],
        [(0, 6, 1), (6, 6, 1)],
        [],
    ]
    assert [row.collapsed for row in rows] == [
        "Go:\tab cd\n\nend ",
        "x x x",
        "x x x",
        "a b",
        texts[-1],
    ]
    assert [row.strongest_run for row in rows] == [
        (1, 9, 2),
        None,
        None,
        (0, 6, 1),
        None,
    ]


def test_edge_case_rows(spark):
    rows = collect_and_check_rows(
        find_periodic_runs(
            make_edge_case_documents(
                spark, "runs", "collapsed", "n_words", "strongest_run"
            )
        )
    )
    for row, text in zip(rows, EDGE_CASE_TEXTS, strict=True):
        words = brute_force.split_words(text)
        collapsed_words = brute_force.collapsed(words, row.runs)
        assert (row.text, row.n_words, row.runs) == (
            text,
            len(words),
            brute_force.periodic_runs(words),
        )
        assert (brute_force.split_words(row.collapsed), row.n_dropped) == (
            collapsed_words,
            len(words) - len(collapsed_words),
        )
        assert row.runs or row.collapsed == text


def test_empty_input(spark):
    assert queries.periodic_run_report(make_documents(spark, [])).collect() == []


def test_rejects_min_repeats_of_two():
    with pytest.raises(ValueError, match="min_repeats"):
        RunRule(min_repeats=2)


def test_report_on_sample_and_repetitive_documents_matches_reference_without_shuffle(
    spark, small_dir
):
    texts = [row["text"] for row in read_sample_rows(small_dir)] + [None]
    texts += [
        f"{generate_text(n, n)} " + f"{generate_text(n + 1, n * n)} " * (3 + n % 4)
        for n in range(1, 30)
    ]
    report = queries.periodic_run_report(make_documents(spark, texts))
    assert [row[1:] for row in collect_sorted_by_id(report)] == [
        expected_report(text) for text in texts
    ]
    assert "Exchange" not in physical_plan(report)
