"""Suffix array deduplication matches a brute-force reference."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cashtide.llm import queries
from cashtide.llm.corpus import Corpus
from cashtide.llm.suffix_dedup import (
    bucketed_suffixes,
    deal_suffixes,
    remove_repeated_bytes,
    sample_splitters,
)
from cashtide.llm.suffixes import SuffixLayout, multikey_quicksort
from cashtide.llm.text import Texts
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


def assert_matches_reference(rows, texts, length: int) -> None:
    contents = [(text or "").encode() for text in texts]
    for row, content, duplicate_mask in zip(
        rows, contents, brute_force.mark_repeated_windows(contents, length), strict=True
    ):
        assert (row.n_bytes, row.removed_spans) == (
            len(content),
            brute_force.find_marked_runs(duplicate_mask),
        )
        assert row.kept_bytes == bytes(brute_force.drop_marked(content, duplicate_mask))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"\0" * 8, b"a" * 8, b"aaaaaaab", b"\xff" * 8]),
            min_size=3,
            max_size=3,
        )
    )
)
def test_multikey_quicksort_sorts_bytes(tokens):
    strings = [b"".join(row) for row in tokens]
    order = multikey_quicksort(
        np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 24)
    )
    assert [strings[n] for n in order] == sorted(strings) and sorted(order) == list(
        range(len(strings))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=90), min_size=1, max_size=4), st.integers(1, 50))
def test_each_window_is_in_exactly_one_entry_for_any_chunk_size(contents, chunk_size):
    layout = SuffixLayout(20)
    texts = Texts.of(pa.array(contents, pa.binary()))
    windows = [
        (int(entry["key"]) - 2**63, entry["anchor"] - shift)
        for start in range(0, texts.offsets[-1], chunk_size)
        for entry in layout.entries(
            texts, np.arange(len(contents)), start, start + chunk_size
        )
        for shift in range(entry["nearest"], entry["farthest"] + 1)
    ]
    assert sorted(windows) == [
        (n, start) for n, text in enumerate(contents) for start in range(len(text) - 19)
    ]


def test_edge_case_documents(spark):
    rows = collect_and_check_rows(
        remove_repeated_bytes(
            make_edge_case_documents(spark, "n_bytes", "kept_bytes", "start", "window")
        )
    )
    assert_matches_reference(rows, EDGE_CASE_TEXTS, 100)
    assert [row.text is None for row in rows] == [
        text is None for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize("length", [16, 41])
def test_dense_overlaps_across_many_bucket_boundaries(spark, length):
    rng = random.Random(length)
    parts = ["".join(rng.choices("ab\0", k=rng.randint(1, length))) for _ in range(7)]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(150)]
    assert_matches_reference(
        collect_sorted_by_id(
            remove_repeated_bytes(
                make_documents(spark, texts), length, bucket_bytes=500
            )
        ),
        texts,
        length,
    )


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark):
    texts = [
        f"{generate_text(n, n % 3)} {generate_text(0, 25)} {generate_text(-n, n % 4)}"
        for n in range(3_000)
    ]
    docs = make_documents(spark, texts)
    layout = SuffixLayout(100)
    concatenated = Texts.of(pa.array(texts, pa.binary()))
    entries = layout.entries(
        concatenated, np.arange(len(texts)), 0, concatenated.offsets[-1]
    )
    splitters = sample_splitters(Corpus.of(docs), layout, 40)
    assert (
        np.bincount(np.searchsorted(splitters, entries.view(splitters.dtype))).max()
        < 3 * len(entries) / 40
    )
    assert_matches_reference(
        collect_sorted_by_id(remove_repeated_bytes(docs, bucket_bytes=20_000)),
        texts,
        100,
    )


def test_buckets_stay_balanced_when_broadcast_splitters_are_limited(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    texts = [
        f"{generate_text(n, 30)} {generate_text(n % 5, 25)} {'ab ' * 90 * (n % 9 == 0)}"
        for n in range(1_000)
    ]
    docs = make_documents(spark, texts)
    with bucketed_suffixes(
        Corpus.of(docs), SuffixLayout(100), buckets=60, max_splitters=3
    ) as bucketed_df:
        sizes = [
            size or 0
            for _, size in bucketed_df.groupBy("bucket")
            .agg(F.sum("entries.records"))
            .collect()
        ]
    assert len(sizes) > 30 and max(sizes) < 4 * sum(sizes) / 60
    assert_matches_reference(
        collect_sorted_by_id(
            remove_repeated_bytes(docs, bucket_bytes=8_000, max_splitters=3)
        ),
        texts,
        100,
    )


def test_match_requires_full_length_and_may_split_multibyte_character(spark):
    prefix = "".join(map(chr, range(28, 127)))
    rows = collect_sorted_by_id(
        remove_repeated_bytes(
            make_documents(
                spark, [prefix + "é", prefix + "x", prefix + "è", prefix, "é"]
            )
        )
    )
    assert [row.text for row in rows[1:]] == [prefix + "x", "\ufffd", prefix, "é"]


def test_keeps_occurrence_with_lowest_id_even_if_duplicates_are_read_first(spark):
    texts = [generate_text(0, 60, "abcdefgh")[:100]] * 3
    docs = (
        make_documents(spark, texts)
        .coalesce(1)
        .sortWithinPartitions("doc_id", ascending=False)
    )
    assert_matches_reference(
        collect_sorted_by_id(remove_repeated_bytes(docs)), texts, 100
    )


def test_task_retry_on_reordered_rows_produces_same_bucket_counts(spark):
    texts = [f"{generate_text(n, 30)} {'ab ' * (100 + n)}" for n in range(40)]
    layout = SuffixLayout(100)
    splitters = spark.sparkContext.broadcast(
        sample_splitters(Corpus.of(make_documents(spark, texts)), layout, 8)
    )
    batch = pa.record_batch(
        {"key": range(len(texts)), "text": pa.array(texts, pa.binary())}
    )

    def count_records_per_bucket(input_batch: pa.RecordBatch) -> Counter:
        counts = Counter()
        for buckets, *payload_columns in deal_suffixes(
            iter([input_batch]), layout, splitters
        ):
            for column_index, payloads in enumerate(payload_columns):
                for bucket, payload in zip(buckets, pa.array(payloads).to_pylist()):
                    counts[bucket, column_index] += payload["records"] if payload else 0
        return counts

    assert count_records_per_bucket(batch) == count_records_per_bucket(batch[::-1])


def test_empty_input(spark):
    assert remove_repeated_bytes(make_documents(spark, [])).collect() == []


def test_report_matches_reference_on_sample_documents(spark, small_dir):
    contents = [row["text"].encode() for row in read_sample_rows(small_dir)]
    rows = collect_sorted_by_id(queries.suffix_array_dedup(spark, small_dir))
    for row, content, duplicate_mask in zip(
        rows, contents, brute_force.mark_repeated_windows(contents, 100), strict=True
    ):
        digest = hashlib.sha256(
            bytes(brute_force.drop_marked(content, duplicate_mask))
        ).hexdigest()
        assert row[1:] == (
            len(content),
            sum(duplicate_mask),
            len(brute_force.find_marked_runs(duplicate_mask)),
            digest,
        )
