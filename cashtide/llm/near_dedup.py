"""Near-duplicate detection using MinHash LSH with odd sketches.

1. Deduplicate documents with identical shingle sets, keeping the first as the representative.
2. Treat representatives that share an LSH band as candidates. Their 128-byte odd sketches filter out pairs that are
   clearly below the threshold, and the remaining pairs form candidate components.
3. Fetch the texts in each candidate component and verify matches against the full shingle sets.

Shared boilerplate can produce an oversized band or component in which most documents do not match. To avoid an
all-pairs comparison, these groups are split by exact prefix filtering on their rarest shingles.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from math import inf

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, greatest, length, lit

from cashtide.llm.arrays import to_binary_array, find_in_sorted, runs
from cashtide.llm.components import (
    ComponentResult,
    components_to_groups,
    connect_groups,
    connected_components,
    deduplicate_groups,
    filter_unresolved_groups,
    merge_overlapping_groups,
    with_components,
)
from cashtide.llm.corpus import Corpus
from cashtide.llm.crowds import build_prefix_groups
from cashtide.llm.minhash import MinHash, shingle_sets
from cashtide.llm.tables import stored, materialize_with_cleanup
from cashtide.llm.tasks import Columns, text_bytes, with_text_columns

_TILE_BYTES = 2 << 20
# Above this many tiles of unmatched members, counting a group's shingles is cheaper than pairwise comparison.
_LARGE_GROUP_TILES = 4
_SIGNATURE_SCHEMA = (
    "n_shingles long, fingerprint binary, bands array<long>, sketch binary"
)


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle: int = 5,
    minhash: MinHash = MinHash(),
    tile_rows: int = 1024,
) -> DataFrame:
    """Cluster documents whose sets of ``shingle``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns every row with ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in its connected component) and
    ``kept``, which is true for exactly one row per component: the first in :class:`Corpus` order, even with duplicate
    rows, duplicate ids or null ids. Documents with no words never match. The threshold is inclusive. Candidate groups
    are compared in tiles of ``tile_rows`` rows, which does not affect the result. Very long texts are compared in full,
    so task memory grows linearly with their length.
    """
    if not 0 < threshold <= 1 or shingle < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle positive"
        )
    corpus = Corpus.of(docs)
    exact_matcher = _SimilarSets(
        shingle, Fraction(threshold).limit_denominator(1_000_000)
    )

    def build() -> DataFrame:
        signature_fn = partial(_compute_signatures, shingle=shingle, minhash=minhash)
        signatures = stored(
            with_text_columns(
                corpus.select("doc_id", "text"), signature_fn, _SIGNATURE_SCHEMA
            ).drop("text")
        )
        deduped = stored(
            signatures.filter("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(F.min("key").alias("key"))
        )
        candidates = shared_bands(signatures.join(deduped, "key", "left_semi")).join(
            signatures.select("key", "sketch"), "key"
        )
        sketches = candidates.selectExpr(
            "group", "key", "sketch AS payload"
        ).withColumn("weight", lit(1 / tile_rows))
        sketch_matcher = _SketchMatcher(minhash, minhash.lowest_estimate(threshold))
        sketch_result = connect_groups(
            stored(sketches), sketch_matcher, _LARGE_GROUP_TILES
        )
        components = _verify_components(
            corpus,
            sketch_result,
            signatures.select("key", "n_shingles"),
            exact_matcher,
            tile_rows,
        )
        labelled = signatures.join(
            with_components(deduped, components).drop("key"), "fingerprint", "left"
        )
        labelled = labelled.select(
            "key", "n_shingles", coalesce("component", "key").alias("component")
        )
        with_ids = labelled.join(
            signatures.select("key", "doc_id").toDF("component", "component_id"),
            "component",
        )
        return with_ids.selectExpr(
            "key", "n_shingles", "component_id", "key = component AS kept"
        )

    return corpus.attach(materialize_with_cleanup(corpus.spark, build))


def _compute_signatures(texts: pa.Array, shingle: int, minhash: MinHash) -> Columns:
    sets = shingle_sets(texts, shingle)
    signatures = minhash.samples(sets)
    row_offsets = np.arange(len(sets) + 1)
    return (
        [len(shingles) for shingles in sets],
        [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        pa.ListArray.from_arrays(
            row_offsets * minhash.bands, minhash.band_keys(signatures).ravel()
        ),
        to_binary_array(
            minhash.odd_sketches(signatures).ravel(),
            row_offsets * (minhash.sketch_bits // 64),
        ),
    )


def shared_bands(signatures: DataFrame) -> DataFrame:
    """Return ``key`` and ``group`` for documents that share an LSH band, deduplicating identical groups."""
    return deduplicate_groups(signatures.select("key", explode("bands").alias("group")))


def _verify_components(
    corpus: Corpus,
    candidates: ComponentResult,
    shingle_counts: DataFrame,
    matcher: "_SimilarSets",
    tile_rows: int,
) -> DataFrame:
    """Verify candidate components on the full shingle sets. ``shingle_counts`` holds ``n_shingles`` per ``key``."""

    def verify_groups(
        groups: DataFrame, max_unmatched_tiles: float = _LARGE_GROUP_TILES
    ) -> ComponentResult:
        weight = greatest(lit(1 / tile_rows), length("payload") / _TILE_BYTES)
        members = corpus.with_texts(groups).select(
            "group", "key", text_bytes().alias("payload")
        )
        return connect_groups(
            stored(members.withColumn("weight", weight)), matcher, max_unmatched_tiles
        )

    components, unresolved = verify_groups(components_to_groups(candidates.components))
    if not (
        unresolved_dfs := [
            keys for keys in (candidates.unsettled, unresolved) if keys is not None
        ]
    ):
        return components
    large_group_docs = stored(
        shingle_counts.join(reduce(DataFrame.union, unresolved_dfs), "key", "left_semi")
    )
    groups = build_prefix_groups(
        corpus, large_group_docs, matcher.shingle, matcher.threshold
    )
    # Near-duplicates share many prefix groups. Merge those groups first to avoid shuffling the same texts to each.
    merged_components, unresolved = verify_groups(merge_overlapping_groups(groups))
    components = connected_components(components.union(merged_components))
    if unresolved is None:
        return components
    remaining, _ = verify_groups(
        filter_unresolved_groups(
            groups.join(unresolved, "key", "left_semi"), components
        ),
        inf,
    )
    return connected_components(components.union(remaining))


@dataclass(frozen=True)
class _SketchMatcher:
    """Matches odd sketches whose estimated Jaccard similarity meets the ``least`` threshold."""

    minhash: MinHash
    least: float

    def pairs(
        self, sketches: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return self.within(sketches)(left, right)

    def within(self, sketches: pa.ChunkedArray) -> Callable:
        bits = np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(
            len(sketches), -1
        )
        return (
            lambda member, others: self.minhash.similarity(bits[member], bits[others])
            >= self.least
        )


@dataclass(frozen=True)
class _SimilarSets:
    """Matches texts whose exact Jaccard similarity over their shingle sets meets the threshold."""

    shingle: int
    threshold: Fraction

    def pairs(
        self, texts: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        sets = shingle_sets(texts, self.shingle)
        sizes = np.array([len(shingles) for shingles in sets])
        overlap = np.array(
            [len(find_in_sorted(sets[a], sets[b])[1]) for a, b in zip(left, right)]
        )
        return self._reached(overlap, sizes[left] + sizes[right])

    def within(self, texts: pa.ChunkedArray) -> Callable:
        """Build a match predicate that encodes each set as a bitmap over the shingles found in at least two texts."""
        sets = shingle_sets(texts, self.shingle)
        sizes = np.array([len(shingles) for shingles in sets])
        shingles, doc_frequencies = runs(np.sort(np.concatenate(sets)))
        shared_shingles = shingles[doc_frequencies > 1]
        bitmaps = np.empty((len(sets), len(shared_shingles) // 64 + 1), np.uint64)
        for bitmap, doc_shingles in zip(bitmaps, sets):
            bits = np.zeros(64 * len(bitmap), bool)
            bits[find_in_sorted(shared_shingles, doc_shingles)[1]] = True
            bitmap[:] = np.packbits(bits).view(np.uint64)

        def matches(member: int, others: np.ndarray) -> np.ndarray:
            nonzero = np.flatnonzero(bitmaps[member])
            overlap = np.bitwise_count(
                bitmaps[others[:, None], nonzero] & bitmaps[member, nonzero]
            ).sum(axis=1, dtype=np.int64)
            return self._reached(overlap, sizes[member] + sizes[others])

        return matches

    def _reached(self, overlap: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        return self.threshold.denominator * overlap >= self.threshold.numerator * (
            summed_sizes - overlap
        )
