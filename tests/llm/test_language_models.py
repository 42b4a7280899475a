"""Test the byte-level Kneser-Ney and PPM models against textbook references, and scoring with its unigram baseline."""

import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cashtide.llm import queries
from cashtide.llm.corpus import Corpus
from cashtide.llm.kneser_ney import discounts, train_kneser_ney
from cashtide.llm.lm_scoring import score_documents
from cashtide.llm.ppm import train_ppm
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    collect_and_check_rows,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)

TRAINING_TEXTS = [
    *(generate_text(seed, 60) for seed in range(12)),
    "",
    None,
    "0123456789 9876543210",
]
SCORING_TEXTS = [*TRAINING_TEXTS[-5:], generate_text(99, 60), "unseen 😀 bytes\0"]


@pytest.fixture(scope="module", params=["Kneser-Ney", "partial matching"])
def models(request, spark):
    if request.param == "Kneser-Ney":
        return train_kneser_ney(
            make_documents(spark, TRAINING_TEXTS), order=5
        ), brute_force.KneserNey(TRAINING_TEXTS, 5)
    return train_ppm(
        make_documents(spark, TRAINING_TEXTS), order=4
    ), brute_force.PPMModel(TRAINING_TEXTS, 4)


def assert_baseline(rows, texts) -> None:
    tokens = [
        [*brute_force.split_words(brute_force.lowered(text)), None] for text in texts
    ]
    counts = Counter(
        token
        for row, doc_tokens in zip(rows, tokens, strict=True)
        if not row.held_out
        for token in doc_tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    for row, doc_tokens in zip(rows, tokens):
        n_known = sum(token in counts for token in doc_tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(doc_tokens),
            n_known,
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(log10((counts[token] + 1) / smoothed_total) for token in doc_tokens),
            rel=1e-10,
        )


@pytest.mark.parametrize(
    "shard_entries",
    [10**6, 500, 20],
    ids=["broadcast", "in shards", "with split endings"],
)
def test_scores_match_reference(spark, models, shard_entries):
    model, reference = models
    scores = sorted(
        model.score(
            Corpus.of(make_documents(spark, SCORING_TEXTS)), shard_entries
        ).collect()
    )
    assert [row.score for row in scores] == pytest.approx(
        [brute_force.log_probability(reference, t) for t in SCORING_TEXTS]
    )


def test_probabilities_sum_to_one_for_any_context(models):
    scorer = models[0].load(models[0].entries.toArrow())
    for context in (b"\xfe\xfe\xfe\xfe", b" kal", b"zzre", b"????"):
        assert (
            10 ** scorer(int.from_bytes(context) * 256 + np.arange(256))
        ).sum() == pytest.approx(1)


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts({1: 100, 2: 50, 3: 25, 4: 10}) == pytest.approx([0.5, 1.25, 2.2])
    assert discounts({1: 5}) == discounts({1: 100, 2: 1, 3: 50, 4: 1}) == [0.5, 1, 1.5]


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, "score", "held_out", "n_tokens", "n_words")
    rows = collect_and_check_rows(
        score_documents(docs, col("doc_id") % 2 == 0, block_bytes=20_000)
    )
    assert [row.held_out for row in rows] == [
        doc_id is not None and doc_id % 2 == 0 for _, doc_id, *_ in EDGE_CASE_ROWS
    ]
    assert_baseline(rows, EDGE_CASE_TEXTS)
    texts = [brute_force.lowered(text) for text in EDGE_CASE_TEXTS]
    reference = brute_force.PPMModel(
        [text for row, text in zip(rows, texts) if not row.held_out], 4
    )
    assert [row.score for row in rows] == pytest.approx(
        [brute_force.log_probability(reference, text) for text in texts]
    )


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    rows = collect_sorted_by_id(
        score_documents(make_documents(spark, ["two words", None]), lit(True))
    )
    assert_baseline(rows, ["two words", None])
    assert [row.bits_per_byte for row in rows] == pytest.approx([8, 8])


def test_empty_input(spark):
    assert score_documents(make_documents(spark, []), lit(False)).collect() == []


def test_model_compresses_held_out_sample_documents(spark, small_dir):
    rows = collect_sorted_by_id(queries.ppm_scoring(spark, small_dir))
    docs = read_sample_rows(small_dir)
    held_out = [zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 2 for doc in docs]
    assert [row.held_out for row in rows] == held_out
    texts = [brute_force.lowered(doc["text"]) for doc in docs]
    assert_baseline(rows, texts)
    reference = brute_force.PPMModel(brute_force.drop_marked(texts, held_out), 4)
    assert [row.score for row in rows] == pytest.approx(
        [brute_force.log_probability(reference, text) for text in texts]
    )
    assert 1 < np.median([row.bits_per_byte for row in rows if row.held_out]) < 3
