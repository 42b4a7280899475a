"""Exact prefix and positional filters (PPJoin: Xiao et al., 2008) that split oversized candidate groups.

Pages built from one template share most bands and have similar sketches, so MinHash groups them although few match.
Here each document's shingles are sorted rarest first. Every shingle before the first one that two sets share belongs to
only one of them. For the sets to match, that first shared shingle must come early in both, which template shingles do not.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, row_number, size

from cashtide.llm.arrays import sizes_to_offsets, runs
from cashtide.llm.components import deduplicate_groups
from cashtide.llm.corpus import Corpus
from cashtide.llm.minhash import shingle_sets
from cashtide.llm.tables import stored, materialize_with_cleanup
from cashtide.llm.tasks import Columns, map_batches, text_bytes
from cashtide.llm.text import iter_batch_slices
from cashtide.operators.skew import skew_aware_join

_COUNT_BATCH_BYTES = 2 << 20


def build_prefix_groups(
    corpus: Corpus, candidates: DataFrame, shingle: int, threshold: Fraction
) -> DataFrame:
    """Return a materialized table of ``key`` and ``group`` in which every matching pair of candidates shares a group.

    ``candidates`` has one row per ``key``, with ``n_shingles``, its number of distinct shingles of ``shingle`` words.
    """

    def build() -> DataFrame:
        prefixes = stored(_prefix_shingles(corpus, candidates, shingle, threshold))
        # In a matching pair, the document with the earlier position is also within its own slack.
        index_prefixes = prefixes.filter("position <= slack").groupBy("group")
        bounds = index_prefixes.agg(
            F.min("position").alias("earliest"), F.max("slack").alias("most_slack")
        )
        eligible = skew_aware_join(prefixes, bounds, ["group"], "inner").filter(
            "earliest <= slack AND position <= most_slack"
        )
        return deduplicate_groups(stored(eligible.select("key", "group")))

    return materialize_with_cleanup(corpus.spark, build)


def _prefix_shingles(
    corpus: Corpus, candidates: DataFrame, shingle: int, threshold: Fraction
) -> DataFrame:
    """Return each shingle (as ``group``) that could be the first a document shares with a match, and its ``position``.

    The intersection is then at most the rest of the document, and the union includes the whole document plus the other
    document's earlier shingles. ``slack`` is the maximum number of those earlier shingles that the threshold allows.
    """
    texts = corpus.with_texts(candidates).select("key", text_bytes())
    index = stored(
        map_batches(
            texts,
            partial(_build_inverted_index, shingle=shingle),
            "group long, keys array<long>",
        )
    )
    shared = (
        index.groupBy("group")
        .agg(F.sum(size("keys")).alias("holders"))
        .filter("holders > 1")
    )
    postings = skew_aware_join(index, shared, ["group"], "inner").select(
        "group", "holders", explode("keys").alias("key")
    )
    suffix_length = (
        row_number()
        .over(Window.partitionBy("key").orderBy(desc("holders"), "group"))
        .cast("long")
    )
    slack_expr = f"rest * {threshold.denominator} div {threshold.numerator} - n_shingles AS slack"
    ranked = postings.withColumn("rest", suffix_length).join(candidates, "key")
    return ranked.selectExpr(
        "key", "group", "n_shingles - rest AS position", slack_expr
    ).filter("slack >= 0")


def _build_inverted_index(
    batches: Iterator[pa.RecordBatch], shingle: int
) -> Iterator[Columns]:
    """Yield the distinct shingles of each batch slice, each with the keys of the documents that contain it."""
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"], _COUNT_BATCH_BYTES):
            doc_shingles = shingle_sets(batch["text"][batch_slice], shingle)
            keys = np.repeat(
                batch["key"][batch_slice].to_numpy(),
                [len(shingles) for shingles in doc_shingles],
            )
            order = np.argsort(hashes := np.concatenate(doc_shingles), kind="stable")
            shingles, doc_counts = runs(hashes[order])
            yield shingles.view(np.int64), pa.ListArray.from_arrays(
                sizes_to_offsets(doc_counts), keys[order]
            )
