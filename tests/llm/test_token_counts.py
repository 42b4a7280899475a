"""Token counts match the Unigram model of the tokenizers library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from cashtide.llm import queries
from cashtide.llm.token_counts import PieceCounter, UnigramVocabulary, count_tokens
from cashtide.llm.tokenizing import tokenizer_path
from tests.compare import physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    collect_and_check_rows,
    make_edge_case_documents,
    read_sample_rows,
)


def reference_token_counts(vocabulary: UnigramVocabulary, texts) -> list[int]:
    special_pieces = [
        ("<?unknown?>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
    ]
    tokenizer = Tokenizer(
        Unigram([*special_pieces, *vocabulary.pieces], 0, vocabulary.byte_fallback)
    )
    if vocabulary.normalizer:
        texts = [text and f" {text}".replace("▁", " ") for text in texts]
    return [len(tokenizer.encode(text or "").ids) for text in texts]


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(
        tokenizer_path(queries.COUNTING_VOCABULARY)
    )


@settings(deadline=None, database=None, max_examples=900)
@given(
    st.sampled_from(
        [[-1.0, -2.0, -3.0], [-0.1, -0.2, -0.3, -0.7, -0.8], [-0.5, -1.0, -(2.0**50)]]
    ).flatmap(
        lambda scores: st.dictionaries(
            st.text("abé ", min_size=1, max_size=4), st.sampled_from(scores), min_size=1
        )
    ),
    st.booleans(),
    st.lists(st.text("aabbé c😀", max_size=20), min_size=1, max_size=5),
)
def test_ties_and_unknown_characters_match_reference(pieces, byte_fallback, texts):
    small_vocabulary = UnigramVocabulary(tuple(pieces.items()), byte_fallback)
    assert PieceCounter(small_vocabulary).count(
        pa.array(texts, pa.binary())
    ).tolist() == reference_token_counts(small_vocabulary, texts)


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    pieces = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0}
    assert PieceCounter(UnigramVocabulary(tuple(pieces.items()))).count(
        pa.array([b"abcd"])
    ).tolist() == [3]


def test_cumulative_score_rounding_breaks_ties_like_reference():
    near_tie_vocabulary = UnigramVocabulary(
        (("a", -0.1), ("b", -0.7), ("ab", -0.8), (" ", -1.3))
    )
    texts = ["ab " * n for n in range(60)]
    counts = (
        PieceCounter(near_tie_vocabulary).count(pa.array(texts, pa.binary())).tolist()
    )
    assert (
        counts == reference_token_counts(near_tie_vocabulary, texts)
        and counts[20] == 45
    )


def test_edge_case_documents(spark, vocabulary):
    rows = collect_and_check_rows(
        count_tokens(make_edge_case_documents(spark, "n_tokens"), vocabulary)
    )
    assert [row.n_tokens for row in rows] == reference_token_counts(
        vocabulary, EDGE_CASE_TEXTS
    )


def test_empty_input(spark, vocabulary):
    assert count_tokens(make_documents(spark, []), vocabulary).collect() == []


def test_report_matches_reference_on_sample_documents_without_shuffle(
    spark, small_dir, vocabulary
):
    report = queries.viterbi_token_counts(spark, small_dir)
    texts = [row["text"] for row in read_sample_rows(small_dir)]
    assert [
        row.n_tokens for row in collect_sorted_by_id(report)
    ] == reference_token_counts(vocabulary, texts)
    assert "Exchange" not in physical_plan(report)
