"""Measure how term distributions differ between the sources of a language.

Each source has a smoothed distribution over its language's vocabulary. Most terms are absent from most sources, so a
distribution is stored as a sorted array of the terms that occur, and two are compared with a sparse merge: a galloping
intersection finds the shared terms, the rest are compared with the other side's unseen-term probability, and the
contribution of terms absent from both is computed from their count alone.

Probabilities are fixed-point integers (billionths), so every metric is exact and independent of partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from cashtide.llm.arrays import run_start_mask, runs
from cashtide.llm.galloping import intersect_sorted
from cashtide.llm.tables import stored
from cashtide.llm.tasks import Columns, map_batches, map_cogroups, text_bytes
from cashtide.llm.text import Texts, Words, iter_batch_slices
from cashtide.operators.skew import skew_aware_join
from cashtide.schema import require_columns

FIXED_POINT_SCALE = 1_000_000_000
TERM_CATEGORIES = ("shared", "own", "other", "absent")
_IS_TERM_BYTE = bytes(byte >= 0x80 or chr(byte).isalpha() for byte in range(256))
_COUNT_BATCH_BYTES = 2 << 20
_GROUP_COLUMNS = ["lang", "source"]
_METRIC_COLUMNS = [
    f"{category}_{metric}"
    for category in TERM_CATEGORIES
    for metric in ("terms", "distance")
]


@dataclass(frozen=True)
class TermCounts:
    """Term frequencies per source over each language's vocabulary, as two materialized tables.

    ``entries`` has ``lang``, ``source``, ``term``, ``term_id``, a positive ``count`` and ``lang_count``.
    ``groups`` has one row per ``lang`` and ``source``, with its ``total`` count, ``lang_total`` and ``vocabulary`` size.
    A term's probability is ``1 + FIXED_POINT_SCALE * (count + smoothing) // (total + smoothing * vocabulary)``.
    """

    entries: DataFrame
    groups: DataFrame
    smoothing: int

    @classmethod
    def of(
        cls, docs: DataFrame, min_documents: int = 30, smoothing: int = 5
    ) -> "TermCounts":
        """Count terms by ``source`` in one pass, keeping those in at least ``min_documents`` rows of a ``lang``.

        A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. A null text, language or
        source is treated as the empty string. A source with no terms still forms a group. Duplicate rows each count,
        and ids and other columns are ignored. A very long text needs task memory proportional to its length.
        """
        require_columns(docs, ["text", *_GROUP_COLUMNS])
        if min_documents < 1 or smoothing < 1:
            raise ValueError("min_documents and smoothing must be positive")
        group_cols = [
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in _GROUP_COLUMNS
        ]
        partial_counts = map_batches(
            docs.select(*group_cols, text_bytes()),
            _count_terms,
            "lang string, source string, term binary, count long, docs long",
        )
        counts = partial_counts.groupBy("term", *_GROUP_COLUMNS).agg(
            F.sum("count").alias("count"), F.sum("docs").alias("docs")
        )
        # After aggregation, even the most frequent term has only one row per source.
        term_window = Window.partitionBy("term", "lang")
        summed = counts.withColumns(
            {
                "lang_count": F.sum("count").over(term_window),
                "docs": F.sum("docs").over(term_window),
            }
        )
        # Partitions are sorted by term, so each term's first row id is stable across task retries.
        frequent_terms = summed.filter(col("docs") >= min_documents).withColumn(
            "row", monotonically_increasing_id()
        )
        with_ids = frequent_terms.withColumn("term_id", F.min("row").over(term_window))
        entries = stored(
            with_ids.select(
                *_GROUP_COLUMNS,
                col("term").cast("string"),
                "term_id",
                "count",
                "lang_count",
            )
        )

        totals = entries.groupBy(*_GROUP_COLUMNS).agg(F.sum("count").alias("total"))
        lang_aggs = F.sum("count").alias("lang_total"), count_distinct("term_id").alias(
            "vocabulary"
        )
        groups = (
            docs.select(*group_cols).distinct().join(totals, _GROUP_COLUMNS, "left")
        )
        return cls(
            entries,
            stored(
                skew_aware_join(
                    groups, entries.groupBy("lang").agg(*lang_aggs), ["lang"]
                ).fillna(0)
            ),
            smoothing,
        )

    def overused_terms(self, top: int = 50) -> DataFrame:
        """Return each source's ``top`` terms by ``excess`` (source minus language probability), with their ``rank``.

        Only terms that occur in the source and have a positive excess are ranked. Ties are broken in UTF-8 order.
        """
        excess = self._share("count", "total") - self._share("lang_count", "lang_total")
        scored = self.entries.join(self.groups, _GROUP_COLUMNS).select(
            *_GROUP_COLUMNS, "term", "count", excess.alias("excess")
        )
        rank = row_number().over(
            Window.partitionBy(*_GROUP_COLUMNS).orderBy(desc("excess"), "term")
        )
        return (
            scored.filter("excess > 0")
            .withColumn("rank", rank)
            .filter(col("rank") <= top)
        )

    def distances(
        self, shard_terms: int = 1 << 15, tile_sources: int = 16
    ) -> DataFrame:
        """Return the L1 ``distance`` between each ``source`` and each ``other`` source of the same language.

        ``rank`` is by descending distance, with ties in UTF-8 order. Each of :data:`TERM_CATEGORIES` (terms in both
        sources, only this one, only the other, or neither) has a ``_terms`` count and a ``_distance`` contribution.

        Each unordered pair is merged once for both directions. A task handles one vocabulary shard of about
        ``shard_terms`` terms for two tiles of ``tile_sources`` sources, so it does not grow with the corpus or any source.
        """
        if shard_terms < 1 or tile_sources < 1:
            raise ValueError("shard_terms and tile_sources must be positive")
        arrays = self._sorted_arrays(shard_terms, tile_sources)
        left = _assign_cells(arrays, "tile", "explode(sequence(tile, last_tile))")
        right = _assign_cells(
            arrays.filter("tile > 0"), "explode(sequence(0, tile - 1))", "tile"
        )
        schema = ", ".join(
            [
                "lang string, source string, other string",
                *(f"{name} long" for name in _METRIC_COLUMNS),
            ]
        )
        merged = map_cogroups(
            left, right, "cell", partial(_merge_cell, smoothing=self.smoothing), schema
        )
        pairs = merged.groupBy(*_GROUP_COLUMNS, "other").agg(
            *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
        )
        distance = sum(col(f"{category}_distance") for category in TERM_CATEGORIES)
        rank = row_number().over(
            Window.partitionBy(*_GROUP_COLUMNS).orderBy(distance.desc(), "other")
        )
        return pairs.select(
            *_GROUP_COLUMNS,
            "other",
            distance.alias("distance"),
            rank.alias("rank"),
            *_METRIC_COLUMNS,
        )

    def _sorted_arrays(self, shard_terms: int, tile_sources: int) -> DataFrame:
        """Materialize one row of sorted ``terms`` per source and vocabulary shard, including empty shards."""
        lang_window = Window.partitionBy("lang")
        layout = {
            "shards": greatest(ceil(col("vocabulary") / shard_terms), lit(1)),
            "tile": floor(
                (row_number().over(lang_window.orderBy("source")) - 1) / tile_sources
            ),
            "last_tile": floor((F.count("*").over(lang_window) - 1) / tile_sources),
        }
        groups = self.groups.withColumns(layout)
        sharded = self.entries.join(groups, _GROUP_COLUMNS).withColumn(
            "shard", pmod(xxhash64("term_id"), "shards")
        )
        terms = sort_array(collect_list(struct("term_id", "count"))).alias("terms")
        non_empty = sharded.groupBy(*_GROUP_COLUMNS, "shard").agg(terms)
        all_shards = groups.withColumn(
            "shard", explode(sequence(lit(0), col("shards") - 1))
        )
        arrays = all_shards.join(
            non_empty, [*_GROUP_COLUMNS, "shard"], "left"
        ).withColumn("terms", coalesce("terms", array()))
        return stored(arrays)

    def _share(self, count: str, total: str) -> Column:
        """Compute the smoothed probability in decimals, as the product overflows 64 bits at about nine billion occurrences."""
        numerator = (
            f"cast({count} + {self.smoothing} AS decimal(20)) * {FIXED_POINT_SCALE}"
        )
        return expr(f"1 + {numerator} div ({total} + {self.smoothing} * vocabulary)")


class Distribution(NamedTuple):
    """A source's sorted term ``ids`` in one shard, their probabilities (``shares``), and that of an ``unseen`` term."""

    ids: np.ndarray
    shares: np.ndarray
    unseen: int

    @classmethod
    def of(
        cls,
        ids: np.ndarray,
        counts: np.ndarray,
        total: int,
        vocab_size: int,
        smoothing: int,
    ) -> "Distribution":
        """Compute probabilities once per distinct count, using Python integers to avoid overflow."""
        denominator = max(1, total + smoothing * vocab_size)
        unique_counts, inverse = np.unique(counts, return_inverse=True)
        unseen, *probs = (
            1 + FIXED_POINT_SCALE * (count + smoothing) // denominator
            for count in [0, *unique_counts.tolist()]
        )
        return cls(ids, np.array(probs, np.int64)[inverse], unseen)

    def against(self, other: "Distribution", vocab_size: int) -> list[tuple[int, int]]:
        """Return the term count and L1 distance for each of :data:`TERM_CATEGORIES`."""
        self_indices, other_indices = intersect_sorted(self.ids, other.ids)
        diffs = (
            self.shares[self_indices] - other.shares[other_indices],
            np.delete(self.shares, self_indices) - other.unseen,
            np.delete(other.shares, other_indices) - self.unseen,
        )
        n_absent = vocab_size - sum(map(len, diffs))
        return [
            *((len(diff), int(abs(diff).sum())) for diff in diffs),
            (n_absent, n_absent * abs(self.unseen - other.unseen)),
        ]


def _assign_cells(arrays: DataFrame, first_tile: str, second_tile: str) -> DataFrame:
    tiled = arrays.selectExpr(
        "*", f"{first_tile} AS first_tile", f"{second_tile} AS second_tile"
    )
    cell = concat_ws("/", "shard", "first_tile", "second_tile", "lang").alias("cell")
    return tiled.select(cell, *_GROUP_COLUMNS, "shard", "total", "vocabulary", "terms")


def _merge_cell(left: pa.Table, right: pa.Table, smoothing: int) -> Iterator[Columns]:
    """Compare all source pairs across two tiles, or within the left tile if the right is empty.

    Only the full vocabulary size is known, so shard 0 counts all of it as absent and each shard subtracts its own terms.
    """
    lang, shard, vocab_size = (
        left[name][0].as_py() for name in ("lang", "shard", "vocabulary")
    )

    def iter_distributions(tile: pa.Table) -> Iterator[tuple[str, Distribution]]:
        for source, total, terms in zip(
            tile["source"].to_pylist(), tile["total"].to_pylist(), tile["terms"]
        ):
            ids, counts = (field.to_numpy() for field in terms.values.flatten())
            yield source, Distribution.of(ids, counts, total, vocab_size, smoothing)

    pairs = (
        product(iter_distributions(left), iter_distributions(right))
        if len(right)
        else combinations(iter_distributions(left), 2)
    )
    rows = []
    for (source, source_dist), (other, other_dist) in pairs:
        shared, source_only, other_only, absent = source_dist.against(
            other_dist, 0 if shard else vocab_size
        )
        rows.append((lang, source, other, *shared, *source_only, *other_only, *absent))
        rows.append((lang, other, source, *shared, *other_only, *source_only, *absent))
    if rows:
        yield list(zip(*rows))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield partial term and document frequencies per source. Each batch is sorted first to reduce the output rows."""
    for batch in batches:
        batch = batch.sort_by([(name, "ascending") for name in _GROUP_COLUMNS])
        for rows in (
            batch[batch_slice]
            for batch_slice in iter_batch_slices(batch["text"], _COUNT_BATCH_BYTES)
        ):
            words = Words.made_of(Texts.of(rows["text"]).lowered(), _IS_TERM_BYTE)
            encoded = words.encoded()
            postings, counts = runs(
                np.sort(
                    encoded.indices.to_numpy().astype(np.int64) << 32 | words.owners
                )
            )
            term_ids, doc_indices = postings >> 32, postings & 0xFFFFFFFF
            group_ids = np.cumsum(
                run_start_mask(
                    *(
                        rows[name].dictionary_encode().indices.to_numpy()
                        for name in _GROUP_COLUMNS
                    )
                )
            )
            run_starts = np.flatnonzero(
                run_start_mask(term_ids, group_ids[doc_indices])
            )
            group_cols = [
                rows[name].take(doc_indices[run_starts]) for name in _GROUP_COLUMNS
            ]
            frequencies = np.add.reduceat(counts, run_starts), np.diff(
                run_starts, append=len(postings)
            )
            yield *group_cols, encoded.dictionary.take(
                term_ids[run_starts]
            ), *frequencies
