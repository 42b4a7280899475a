"""Sharded corpus-wide counters return the same totals with direct and relayed exchanges."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from cashtide.llm.blocks import Blocks
from cashtide.llm.corpus import Corpus
from cashtide.llm.lm_scoring import score_documents
from cashtide.llm.shared_counts import DIRECT_SHARDS_OPTION, ShardedCounters
from cashtide.llm.substring_dedup import remove_repeated_windows
from tests.compare import physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_and_check_rows,
    make_edge_case_documents,
)
from tests.llm.test_language_models import assert_baseline
from tests.llm.test_substring_dedup import assert_matches_reference


@pytest.mark.parametrize(("direct_shards", "parcels"), [(30, 30), (29, 6)])
def test_relays_reduce_message_count_without_counter_overflow(
    spark, configure, direct_shards, parcels
):
    configure(DIRECT_SHARDS_OPTION, direct_shards)
    blocks = Blocks.of(Corpus.of(make_documents(spark, [""] * 400)), size=64 * 20)
    counters = ShardedCounters(
        30,
        10,
        "u1",
        lambda cells, counts: np.minimum(np.bincount(cells, counts), 255)[cells],
    )
    counts = np.arange(300) % 130
    replies = counters.exchange(
        blocks, lambda block: (np.arange(300, dtype=np.uint64), counts)
    )
    totals_df = blocks.map_with(
        replies,
        lambda _, block_replies: [
            ([len(block_replies)], [counters.totals(block_replies)])
        ],
        "n int, totals array<int>",
    )
    assert (
        totals_df.collect() == [(parcels, np.minimum(20 * counts, 255).tolist())] * 20
    )


def test_relayed_substring_dedup_is_exact_and_reuses_sketch_exchange(spark, configure):
    configure(DIRECT_SHARDS_OPTION, 1)
    result = remove_repeated_windows(
        make_edge_case_documents(spark), block_bytes=20_000
    )
    assert_matches_reference(collect_and_check_rows(result), EDGE_CASE_TEXTS, 20)
    assert re.search(
        r"ReusedExchange .* hashpartitioning\(relay", physical_plan(result)
    )


def test_relayed_word_counts_are_exact(spark, configure):
    configure(DIRECT_SHARDS_OPTION, 1)
    scored = score_documents(
        make_edge_case_documents(spark), col("doc_id") % 2 == 0, block_bytes=10_000
    )
    assert_baseline(collect_and_check_rows(scored), EDGE_CASE_TEXTS)
