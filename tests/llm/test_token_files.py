"""Lossless round trips through the range coder and token files. All data corruption here is simulated."""

import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from cashtide.errors import MissingTableError, VerificationError
from cashtide.llm import queries
from cashtide.llm.range_coder import MAX_ALPHABET, decode_block, encode_block
from cashtide.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_edge_case_documents,
    read_sample_rows,
)
from tests.llm.tokens import encoder, reference_token_ids


@pytest.fixture(scope="module")
def word_pairs():
    return encoder(queries.STORAGE_TOKENIZER)


def bits_per_id(ids: np.ndarray) -> float:
    block = encode_block(ids)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


def starts(encoded_docs: list[bytes]) -> list[int]:
    return list(accumulate((len(ids) // 4 for ids in encoded_docs[:-1]), initial=0))


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 65_535, 65_536]) | st.integers(0, 300), max_size=60
    )
)
def test_short_blocks_round_trip(ids):
    assert decode_block(encode_block(np.array(ids, np.uint32))).tolist() == ids


def test_compression_rate_for_each_context_order():
    rng, size = np.random.default_rng(0), 300_000
    assert bits_per_id(rng.integers(MAX_ALPHABET, size=20_000)) < 21
    assert bits_per_id(np.full(size, 9)) < 0.5
    assert 4 < bits_per_id(1_000 * rng.integers(16, size=size)) < 4.5
    assert bits_per_id(np.resize(rng.permutation(1_001), size)) < 1
    # Each id is the sum of the previous two, so an order-1 context cannot predict it.
    fibonacci_ids = [0, 1]
    while len(fibonacci_ids) < size:
        fibonacci_ids.append((fibonacci_ids[-1] + fibonacci_ids[-2]) % 625)
    assert bits_per_id(np.array(fibonacci_ids)) < 1


def test_detects_corrupted_blocks():
    block = encode_block(np.arange(50))
    bit_flipped = [
        block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for offset in range(len(block))
    ]
    for corrupted in (*bit_flipped, block[:-1], b""):
        with pytest.raises(VerificationError):
            decode_block(corrupted)


def test_rejects_ids_outside_alphabet():
    with pytest.raises(ValueError):
        encode_block(np.array([MAX_ALPHABET]))


def test_edge_case_documents_round_trip_and_missing_file_is_detected(
    spark, word_pairs, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_token_files(
        make_edge_case_documents(spark, "start", "ids"),
        word_pairs,
        str(tmp_path),
        block_bytes=500,
    )
    expected = reference_token_ids(word_pairs, EDGE_CASE_TEXTS)
    rows = (
        read_token_files(spark, str(tmp_path))
        .select("start", "doc_id", "ids")
        .collect()
    )
    assert sorted(rows) == list(
        zip(starts(expected), (row[1] for row in EDGE_CASE_ROWS), expected, strict=True)
    )

    max(
        (tmp_path / "blocks").glob("part-*"), key=lambda file: file.stat().st_size
    ).unlink()
    with pytest.raises(VerificationError):
        read_token_files(spark, str(tmp_path))


def test_empty_input_writes_valid_output_that_is_not_overwritten(
    spark, word_pairs, tmp_path
):
    with pytest.raises(MissingTableError):
        read_token_files(spark, str(tmp_path))
    write_token_files(make_documents(spark, []), word_pairs, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(make_documents(spark, ["new"]), word_pairs, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_report_matches_reference_on_sample_documents(spark, small_dir, word_pairs):
    expected = reference_token_ids(
        word_pairs, [row["text"] for row in read_sample_rows(small_dir)]
    )
    digests = [
        (start, len(ids) // 4, zlib.crc32(ids))
        for start, ids in zip(starts(expected), expected)
    ]
    assert [
        row[1:]
        for row in collect_sorted_by_id(queries.range_coded_tokens(spark, small_dir))
    ] == digests


def test_block_format_is_backward_compatible():
    ids = (np.arange(100_000) ** 2 // 7 % 1009).astype("<u4")
    block = encode_block(ids)
    assert (
        sha256(block).hexdigest()
        == "827d7955148f840594b3eee23165ec5e299998db348b5079a160e592e6ca5cee"
    )
    assert np.array_equal(decode_block(block), ids)
