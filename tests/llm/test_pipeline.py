"""Test the corpus pipeline stages individually and end to end."""

from collections import Counter
from itertools import compress

import pytest

import corpus_pipeline
from cashtide.llm.queries import PACKING_TOKENIZER
from cashtide.llm.tables import stored
from cashtide.session import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.tokens import encoder, reference_token_ids


def collect_stage_outputs(spark, docs) -> list[list]:
    """Return each stage's output rows, asserting that all stages but the last preserve the input schema."""
    outputs, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, ""))
        outputs.append(docs.collect())
    return outputs


def test_removes_low_quality_and_duplicate_text_and_keeps_clean_documents(spark):
    clean_texts = [generate_text(n, 200) for n in range(40)]
    passage = generate_text(50, 60)
    bad_texts = [
        "too short",
        "spam and eggs " * 40,
        clean_texts[0],
        replace_random_words(clean_texts[1], 0, 1),
    ]
    texts = [
        *clean_texts,
        *bad_texts,
        f"{generate_text(51, 150)} {passage}",
        f"{passage} {generate_text(52, 150)}",
        passage,
    ]
    rows = [(n, text, "xx", "ab"[n % 2], len(text)) for n, text in enumerate(texts)]
    docs = create_local_df(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    filtered, doc_deduped, span_deduped, mixed, packed = collect_stage_outputs(
        spark, docs
    )

    assert {row.doc_id for row in filtered} == set(range(47)) - {40, 41}
    assert {row.doc_id for row in doc_deduped} == set(range(47)) - {40, 41, 42, 43}
    assert {row.doc_id: row.text for row in span_deduped} == {
        **dict(enumerate(clean_texts)),
        44: texts[44],
        45: generate_text(52, 150),
    }
    assert all(row.n_chars == len(row.text) for row in span_deduped) and set(
        mixed
    ) <= set(span_deduped)
    word_counts = Counter(
        row.source for row in mixed for _ in brute_force.split_words(row.text)
    )
    assert abs(word_counts["b"] - 2 * word_counts["a"]) < 350
    assert Counter(row.doc_id for row in packed if row.start == 0) == Counter(
        row.doc_id for row in mixed
    )


@pytest.mark.parametrize("copies", [20, 5_000])
def test_keeps_exactly_one_copy_of_duplicated_clean_document(spark, copies):
    clean_texts = [generate_text(n, 200) for n in range(40)]
    filtered_df = stored(
        corpus_pipeline.filter_quality(
            spark, make_documents(spark, clean_texts + clean_texts[7:8] * copies), ""
        )
    )
    assert filtered_df.count() == len(clean_texts) + copies
    assert [
        row.text
        for row in collect_sorted_by_id(
            corpus_pipeline.drop_near_duplicates(spark, filtered_df, "")
        )
    ] == clean_texts


def test_edge_case_rows_preserve_columns_that_collide_with_output_names(spark):
    filtered, _, span_deduped, mixed, packed = collect_stage_outputs(
        spark, make_edge_case_documents(spark, "kept", "n_words", "copies", "copy")
    )
    metrics = [brute_force.compute_quality_metrics(row.text) for row in filtered]
    assert all(
        n_words >= max(50, 2 * n_repeat_words)
        for n_words, *_, n_repeat_words in metrics
    )
    assert Counter(
        row.doc_id for row in filtered if row.text == generate_text(2, 150)
    ) == {5: 2, None: 1}
    assert [row.text for row in filtered if row.lang is None] == [generate_text(8, 80)]
    assert [
        row.doc_id for row in span_deduped if row.text == generate_text(2, 150)
    ] == [5]
    assert {(row.kept, row.n_words, row.copies, row.copy) for row in mixed} == {
        ("extra",) * 4
    }
    assert Counter(row.doc_id for row in packed if row.start == 0) == Counter(
        row.doc_id for row in mixed
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:3]])
def test_deduplication_stages_keep_expected_edge_case_rows(spark, stage):
    if stage is corpus_pipeline.drop_near_duplicates:
        keep_mask = [
            root == n
            for n, root in enumerate(
                brute_force.near_duplicate_roots(EDGE_CASE_TEXTS, "0.8")
            )
        ]
    else:
        duplicate_masks = brute_force.mark_repeated_windows(
            [tuple(brute_force.split_words(text)) for text in EDGE_CASE_TEXTS], 20
        )
        keep_mask = [not mask or not all(mask) for mask in duplicate_masks]
    actual = stage(spark, make_edge_case_documents(spark), "").select("n").collect()
    assert sorted(actual) == [
        row[:1] for row in compress(EDGE_CASE_ROWS, keep_mask)
    ] and not all(keep_mask)


def test_multi_megabyte_text_is_processed_without_truncation(spark):
    short_texts = [generate_text(n, 200) for n in range(30)]
    long_text = generate_text(99, 600_000)
    filtered, doc_deduped, span_deduped, mixed, packed = collect_stage_outputs(
        spark,
        make_documents(
            spark, [*short_texts, f"{long_text} {short_texts[0]}", f"{long_text} end"]
        ),
    )
    assert (len(filtered), len(doc_deduped), max(row.doc_id for row in mixed)) == (
        32,
        31,
        30,
    ) and len(long_text) > 3_500_000
    assert max(span_deduped).text == f"{long_text} "
    pieces = sorted((row.start, row.ids) for row in packed if row.doc_id == 30)
    assert [b"".join(ids for _, ids in pieces)] == reference_token_ids(
        encoder(PACKING_TOKENIZER), [f"{long_text} "]
    )


def test_output_is_empty_when_all_documents_are_filtered_out(spark, tmp_path):
    make_documents(spark, [None, "too short"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
