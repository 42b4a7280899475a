"""Select one representative per near-duplicate cluster, so that corpus statistics count a heavily duplicated text once.

Distinct texts are ordered by hash, and each is compared with the first text (the leader) in each of its MinHash bands.
A text that is similar to none of those is a representative. The cost is therefore linear in the cluster size, and a
shared line or passage does not cluster texts that otherwise differ.

Similarity is estimated, with a lower threshold than for deduplication, because two edits change much of a short text.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, xxhash64

from cashtide.llm.arrays import to_binary_array
from cashtide.llm.minhash import MinHash, shingle_sets
from cashtide.llm.tables import stored, materialize_with_cleanup
from cashtide.llm.tasks import Columns, map_batches
from cashtide.operators.skew import skew_aware_join

SIGNATURE_SCHEMA = "bands array<long>, sketch binary"
_SHINGLE_WORDS = 3
_MINHASH = MinHash(bands=24, rows=3)
# The Jaccard similarity of two equal-length texts that share half of their shingles.
_MIN_SIMILARITY = 1 / 3


def sign(texts: pa.Array) -> Columns:
    """Compute the ``SIGNATURE_SCHEMA`` columns for binary texts. Callers can do this in the same pass as other metrics."""
    samples = _MINHASH.samples(shingle_sets(texts, _SHINGLE_WORDS))
    row_offsets = np.arange(len(texts) + 1)
    return (
        pa.ListArray.from_arrays(
            row_offsets * _MINHASH.bands, _MINHASH.band_keys(samples).ravel()
        ),
        to_binary_array(
            _MINHASH.odd_sketches(samples).ravel(),
            row_offsets * (_MINHASH.sketch_bits // 64),
        ),
    )


def replace_text_with_digest(
    signatures: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Replace ``text`` in rows with ``SIGNATURE_SCHEMA`` columns by a ``digest`` shared by exact duplicates in a group."""
    return signatures.withColumn("digest", xxhash64(*group_cols, "text")).drop("text")


def select_representatives(
    signatures: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return a materialized table with the ``key`` of each cluster representative.

    ``signatures`` is the materialized output of :func:`replace_text_with_digest`, with a unique ``key``.
    Clusters never span the groups defined by ``group_cols``, so each group has a representative. Among exact
    duplicates, only the row with the smallest key is eligible.
    """

    def build() -> DataFrame:
        min_keys = stored(signatures.groupBy("digest").agg(F.min("key").alias("key")))
        edges = _find_leader_edges(
            signatures.join(min_keys.hint("merge"), "key", "left_semi"), group_cols
        )
        return min_keys.join(edges, "digest", "left_anti").select("key")

    return materialize_with_cleanup(signatures.sparkSession, build)


def _find_leader_edges(unique_docs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Pair each text's ``digest`` with that of every ``leader``: an earlier, similar text that is first in a shared band."""
    banded = unique_docs.withColumn("band", explode("bands")).select(
        "digest", xxhash64(*group_cols, "band").alias("band")
    )
    shared_bands = (
        banded.groupBy("band")
        .agg(F.min("digest").alias("leader"), count("*").alias("n"))
        .filter("n > 1")
    )
    with_leaders = skew_aware_join(
        banded, stored(shared_bands.drop("n")).hint("merge"), ["band"], "inner"
    )
    pairs = stored(
        with_leaders.filter("leader < digest").select("digest", "leader").distinct()
    )
    sketches = unique_docs.select("digest", "sketch")
    sketch_pairs = skew_aware_join(
        pairs.join(sketches, "digest"),
        sketches.toDF("leader", "leader_sketch"),
        ["leader"],
        "inner",
    )
    return map_batches(sketch_pairs, _filter_similar_pairs, "digest long, leader long")


def _filter_similar_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        sketches, leader_sketches = (
            np.frombuffer(b"".join(batch[name].to_pylist()), np.uint64).reshape(
                -1, _MINHASH.sketch_bits // 64
            )
            for name in ("sketch", "leader_sketch")
        )
        similar_pairs = batch.filter(
            _MINHASH.similarity(sketches, leader_sketches) >= _MIN_SIMILARITY
        )
        yield similar_pairs["digest"], similar_pairs["leader"]
