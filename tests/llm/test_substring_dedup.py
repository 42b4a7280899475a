"""Word-window deduplication matches a brute-force reference regardless of sketch size."""

import hashlib
import re

import numpy as np
import pytest

from cashtide.llm import queries, queries_sql
from cashtide.llm.arrays import mix64
from cashtide.llm.substring_dedup import CountMinSketch, remove_repeated_windows
from tests.compare import assert_same_rows, physical_plan, run_duckdb_query
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    replace_random_words,
    collect_and_check_rows,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)


def assert_matches_reference(rows, texts, window: int) -> None:
    sequences = [tuple(brute_force.split_words(text)) for text in texts]
    for row, text, duplicate_mask in zip(
        rows, texts, brute_force.mark_repeated_windows(sequences, window), strict=True
    ):
        assert (row.n_words, row.n_removed) == (
            len(duplicate_mask),
            sum(duplicate_mask),
        )
        assert brute_force.split_words(row.text) == brute_force.drop_marked(
            brute_force.split_words(text), duplicate_mask
        )
        assert any(duplicate_mask) or row.text == text


def test_sketch_never_underestimates_and_has_few_false_positives():
    hashes = mix64(
        np.concatenate([np.arange(10_000), np.arange(500)]).astype(np.uint64)
    )
    sketch = CountMinSketch(shards=3, depth=2, width=20_000)
    estimates = sketch.estimates(hashes, sketch.tally(hashes)[1])
    assert (estimates[:500] == 2).all() and 0 < (
        estimates[500:10_000] == 2
    ).mean() < 0.04


def test_edge_case_documents(spark):
    assert_matches_reference(
        collect_and_check_rows(
            remove_repeated_windows(
                make_edge_case_documents(spark, "n_words", "N_REMOVED")
            )
        ),
        EDGE_CASE_TEXTS,
        20,
    )


@pytest.mark.parametrize(
    ("window", "cells_per_byte"), [(20, 1.0), (20, 1e-6), (3, 0.2), (1, 1.0)]
)
def test_dedup_is_exact_with_many_blocks_and_saturated_sketch(
    spark, window, cells_per_byte
):
    passage = generate_text(0, 70)
    texts = [
        f"{generate_text(n, n % 40)} {replace_random_words(passage, n, n % 3) if n % 3 else ''} {generate_text(n // 2, 21)}"
        for n in range(300)
    ]
    result = remove_repeated_windows(
        make_documents(spark, texts),
        window,
        cells_per_byte=cells_per_byte,
        block_bytes=12_000,
    )
    assert_matches_reference(collect_sorted_by_id(result), texts, window)


def test_preserves_formatting_around_removed_span(spark):
    rows = collect_sorted_by_id(
        remove_repeated_windows(
            make_documents(spark, ["a b c", "x\n\ta  b\nc  y\nz", "a b", "c"]), window=3
        )
    )
    assert [row.text for row in rows] == ["a b c", "x\n\ty\nz", "a b", "c"]


def test_empty_input(spark):
    assert remove_repeated_windows(make_documents(spark, [])).collect() == []


def test_report_matches_sql_and_scans_input_once(spark, small_dir):
    report = queries.substring_dedup(spark, small_dir)
    assert_same_rows(
        report, run_duckdb_query(small_dir, queries_sql.WORDS_OUTSIDE_REPEATS)
    )
    assert len(re.findall("FileScan", physical_plan(report))) == 1


def test_report_matches_reference_on_sample_documents(spark, medium_dir):
    texts = [
        tuple(brute_force.split_words(row["text"]))
        for row in read_sample_rows(medium_dir)
    ]
    rows = collect_sorted_by_id(queries.substring_dedup(spark, medium_dir))
    for row, words, duplicate_mask in zip(
        rows, texts, brute_force.mark_repeated_windows(texts, 20), strict=True
    ):
        digest = hashlib.sha256(
            " ".join(brute_force.drop_marked(words, duplicate_mask)).encode()
        ).hexdigest()
        assert row[1:] == (len(words), sum(duplicate_mask), digest)
