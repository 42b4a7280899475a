"""Byte-level interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), trained with Spark."""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, least, lit, shiftright

from cashtide.llm.arrays import find_in_sorted, mix64
from cashtide.llm.byte_grams import (
    ALPHABET,
    NgramModel,
    NgramSpec,
    last_bytes,
    explode_suffixes,
)
from cashtide.llm.tables import stored

# Used when an n-gram order's counts of counts give no valid estimate, e.g. on a very small corpus.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]


def train_kneser_ney(docs: DataFrame, order: int = 5, prune: bool = True) -> NgramModel:
    """Train a Kneser-Ney model on all documents, using n-grams of up to ``order`` bytes.

    Each entry holds the n-gram's discounted probability given its context (``share``) and the context's ``backoff``
    weight for the next lower order. With ``prune``, n-grams of three or more bytes with a count of one are dropped and
    their probability mass goes to the backoff. Without pruning, the model memorises noise and scores it as likely.
    """
    spec = NgramSpec(order)
    counts = stored(_kneser_ney_counts(stored(spec.count(docs)), order))
    histogram = (
        counts.filter("count <= 4")
        .groupBy("length", "count")
        .agg(F.count("*"))
        .collect()
    )
    discount_table = [
        discounts({count: n for size, count, n in histogram if size == length})
        for length in range(1, order + 1)
    ]
    if prune:
        discount_table[2:] = [[1.0, *rest] for _, *rest in discount_table[2:]]
    row_discounts = get(lit(discount_table), col("length") - 1)
    bucket = least("count", lit(3)).cast("int") - 1
    # A context has at most one row per byte value. Summing integers keeps its weight independent of row order.
    context_window = Window.partitionBy("length", shiftright("gram", 8))
    total = F.sum("count").over(context_window)
    backoff = (
        sum(
            row_discounts[n] * count_if(bucket == n).over(context_window)
            for n in range(3)
        )
        / total
    )
    discounted_prob = (col("count") - get(row_discounts, bucket)) / total
    entries = counts.select(
        "length", "gram", discounted_prob.alias("share"), backoff.alias("backoff")
    )
    return NgramModel(
        stored(entries.filter("share > 0")), spec, partial(HashedKneserNey, order=order)
    )


def _kneser_ney_counts(top_order_counts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts (distinct preceding bytes) for lower orders."""
    suffixes = (
        explode_suffixes(top_order_counts, order)
        .filter("length > 1")
        .select("length", "gram")
        .distinct()
    )
    lower_order = suffixes.selectExpr(
        "length - 1 AS length", "gram % shiftleft(1L, 8 * (length - 1)) AS gram"
    )
    return (
        lower_order.groupBy("length", "gram")
        .count()
        .unionByName(top_order_counts.withColumn("length", lit(order)))
    )


def discounts(counts_of_counts: Mapping[int, int]) -> list[float]:
    """Estimate the discounts for n-grams with a count of one, two, and three or more."""
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return _FALLBACK_DISCOUNTS
    ratio = n[1] / (n[1] + 2 * n[2])
    estimates = [
        count - (count + 1) * ratio * n[count + 1] / n[count] for count in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


class HashedKneserNey:
    """Kneser-Ney scorer with sorted hash indexes of each order's n-grams and contexts. The hash is collision-free."""

    def __init__(self, entries: pa.Table, order: int) -> None:
        lengths, ngrams, probs, backoffs = (
            entries[n].to_numpy() for n in ("length", "gram", "share", "backoff")
        )
        order_masks = [lengths == length for length in range(1, order + 1)]
        self._shares = [
            _build_hash_index(ngrams[mask], probs[mask]) for mask in order_masks
        ]
        self._backoffs = [
            _build_hash_index(ngrams[mask] >> 8, backoffs[mask]) for mask in order_masks
        ]

    def __call__(self, ngrams: np.ndarray) -> np.ndarray:
        return np.log10(self._probabilities(ngrams, len(self._shares)))

    def _probabilities(self, ngrams: np.ndarray, length: int) -> np.ndarray:
        if length == 0:
            return np.full(len(ngrams), 1 / ALPHABET)
        suffixes, inverse = np.unique(
            last_bytes(ngrams, length - 1), return_inverse=True
        )
        lower_order_probs = self._probabilities(suffixes, length - 1)[inverse]
        backoff = _lookup(self._backoffs[length - 1], ngrams >> 8, default=1)
        return (
            _lookup(self._shares[length - 1], ngrams, default=0)
            + backoff * lower_order_probs
        )


def _build_hash_index(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes, first_indices = np.unique(mix64(keys.view(np.uint64)), return_index=True)
    return hashes, values[first_indices]


def _lookup(
    index: tuple[np.ndarray, np.ndarray], keys: np.ndarray, default: float
) -> np.ndarray:
    """Return each key's value, or ``default`` if missing. Searches in ascending hash order for CPU cache locality."""
    hashes = mix64(keys.view(np.uint64))
    sort_order = np.argsort(hashes)
    found, positions = find_in_sorted(index[0], hashes[sort_order])
    values = np.full(len(keys), float(default))
    values[sort_order[found]] = index[1][positions]
    return values
