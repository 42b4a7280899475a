"""Test that packing preserves all token IDs, leaves no gaps and fills sequences as well as exhaustive subset search."""

import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cashtide.llm import packing, queries
from cashtide.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    solve_subset_sum,
    minimum_bin_slack,
    pack_pieces,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    read_sample_rows,
)
from tests.llm.tokens import encoder, reference_token_ids


@pytest.fixture(scope="module")
def byte_pairs():
    return encoder(queries.PACKING_TOKENIZER)


def check_sequence_lengths(placements, capacity: int) -> list[int]:
    """Assert that each sequence's pieces are contiguous and fit within ``capacity``, and return the sequence lengths."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id] and offset + length <= capacity
        end_offsets[sequence_id] += length
    return list(end_offsets.values())


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 3), max_size=5),
    st.integers(0, 80),
)
def test_subset_sum_is_optimal(length_counts, capacity):
    selected = solve_subset_sum(sorted(length_counts), Counter(length_counts), capacity)
    sums = map(
        sum,
        product(
            *(
                range(0, length * count + 1, length)
                for length, count in length_counts.items()
            )
        ),
    )
    assert sum(selected.elements()) == max(
        total for total in sums if total <= capacity
    ) and selected <= Counter(length_counts)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 32), min_size=1, max_size=80))
def test_all_pieces_are_placed_without_overlap(lengths):
    assert sum(
        check_sequence_lengths(
            zip(*minimum_bin_slack(np.array(lengths), 32), lengths), 32
        )
    ) == sum(lengths)


def test_finds_perfect_packing_missed_by_first_fit_decreasing():
    lengths = [5, 4, 4, 3, 2, 2]
    assert check_sequence_lengths(
        zip(*minimum_bin_slack(np.array(lengths), 10), lengths), 10
    ) == [10, 10]


def test_edge_case_rows_across_multiple_pools(spark, byte_pairs):
    pieces = tokenize_and_split(
        make_edge_case_documents(spark, "start", "length", "ids"), byte_pairs, 256
    )
    name_collision_df = pieces.selectExpr(
        "*", "'extra' AS _pool", "'extra' AS _place", "'extra' AS offset"
    )
    rows = pack_pieces(name_collision_df, 256, pool_pieces=100).collect()
    check_sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in rows], 256
    )
    assert Counter(
        (row.doc_id, row.start, row.doc_tokens, row.ids) for row in rows
    ) == Counter(
        (doc_id, start // 4, len(ids) // 4, ids[start : start + 1024])
        for (_, doc_id, *_), ids in zip(
            EDGE_CASE_ROWS, reference_token_ids(byte_pairs, EDGE_CASE_TEXTS)
        )
        for start in range(0, len(ids), 1024)
    )


def test_placements_are_independent_of_partitioning_and_duplicates_are_numbered(spark):
    # One piece accounts for a third of the rows; all other pieces appear twice.
    pieces = spark.range(3_000).selectExpr(
        "IF(id % 3 = 0, -1, id div 3) doc_id", "0 start", "9 + doc_id % 40 length"
    )
    first, second = (
        sorted(pack_pieces(pieces.repartition(n), 64, pool_pieces=300).collect())
        for n in (3, 4)
    )
    assert first == second
    assert [row.copy for row in first] == [*range(1_000), *[0, 1] * 1_000]
    assert max(Counter(row.sequence_id % 10 for row in first).values()) < 400
    check_sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in first], 64
    )


def test_packing_does_not_send_token_ids_to_python(spark, monkeypatch):
    sent_columns = []
    original_map_groups = packing.map_groups
    monkeypatch.setattr(
        packing,
        "map_groups",
        lambda df, *args: sent_columns.extend(df.columns)
        or original_map_groups(df, *args),
    )
    pieces = spark.range(500).selectExpr(
        "id % 200 AS doc_id", "1 + id % 50 AS length", "binary(string(doc_id)) AS ids"
    )
    packed_df = pack_pieces(pieces, 64, pool_pieces=100)
    assert "length" in sent_columns and "ids" not in sent_columns
    assert packed_df.columns == [*pieces.columns, "copy", "sequence_id", "offset"]
    assert sorted(packed_df.select(*pieces.columns).collect()) == sorted(
        pieces.collect()
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark, byte_pairs):
    pieces = tokenize_and_split(
        make_documents(spark, [" a" * 6, " a" * 5, " a" * 3, None]), byte_pairs, 8
    )
    rows = (
        assemble_sequences(pack_pieces(pieces, 8), 8, pad_id=300)
        .orderBy("sequence_id")
        .collect()
    )
    assert [(row.doc_ids, np.frombuffer(row.ids, "<u4").tolist()) for row in rows] == [
        ([0, 3], [257] * 6 + [1, 1]),
        ([1], [257] * 5 + [1, 300, 300]),
        ([2], [257] * 3 + [1]),
    ]


def test_rejects_pieces_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.range(10).toDF("length"), 8)


def test_empty_input(spark, byte_pairs):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_and_split(make_documents(spark, []), byte_pairs))
        ).collect()
        == []
    )


def test_sample_documents_need_under_two_percent_padding(spark, small_dir, byte_pairs):
    ids = reference_token_ids(
        byte_pairs, [row["text"] for row in read_sample_rows(small_dir)]
    )
    rows = queries.sequence_packing(spark, small_dir).collect()
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][4 * row.start :][: 4 * row.length])
        for row in rows
    )
    sequence_lengths = check_sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in rows], 2048
    )
    assert (
        0.98 * 2048 * len(sequence_lengths)
        < sum(sequence_lengths)
        == sum(map(len, ids)) // 4
    )
