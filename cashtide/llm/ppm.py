"""Byte-level prediction by partial matching (PPM) with escape method C and full exclusion, pretrained with Spark.

A byte is coded in the longest context in which it was observed. Each longer context emits an escape, weighted by the
number of distinct bytes that it could have coded. Those bytes are then excluded from all shorter contexts.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtide.llm.arrays import find_in_sorted
from cashtide.llm.byte_grams import ALPHABET, NgramModel, NgramSpec, explode_suffixes
from cashtide.llm.tables import stored


def train_ppm(docs: DataFrame, order: int = 4, lowercase: bool = False) -> NgramModel:
    """Train an unpruned PPM model on all texts, with contexts of up to ``order`` bytes."""
    spec = NgramSpec(order + 1, lowercase)
    suffixes_df = explode_suffixes(spec.count(docs), spec.length)
    counts_df = suffixes_df.groupBy("length", "gram").agg(F.sum("count").alias("count"))
    return NgramModel(stored(counts_df), spec, partial(ContextTrie, order=order))


@dataclass(frozen=True)
class _TrieLevel:
    """All contexts of a given length. A node's id is its index in ``edges``.

    ``edges`` encodes each node as ``parent * 256 + prepended byte``. ``successors`` encodes each observed continuation
    as ``node * 256 + next byte``, with its frequency in ``counts``. Per node, ``kinds`` is the number of distinct next
    bytes, ``totals`` is the sum of their counts, and ``excluded`` is the sum of the same bytes' counts in the parent.
    """

    edges: np.ndarray
    successors: np.ndarray
    counts: np.ndarray
    kinds: np.ndarray
    totals: np.ndarray
    excluded: np.ndarray


class ContextTrie:
    """Trie of contexts keyed by most recent byte first, so a node's parent is the context an escape backs off to."""

    def __init__(self, entries: pa.Table, order: int) -> None:
        self._levels: list[_TrieLevel] = []
        lengths, ngrams, counts = (
            entries[name].to_numpy() for name in ("length", "gram", "count")
        )
        for depth in range(order + 1):
            self._grow(ngrams[lengths == depth + 1], counts[lengths == depth + 1])

    def __call__(self, ngrams: np.ndarray) -> np.ndarray:
        probabilities = np.ones(len(ngrams))
        is_uncoded = np.ones(len(ngrams), bool)
        # A context's successors include those of any longer context, so the last escape alone determines the exclusions.
        excluded_distinct = np.zeros(len(ngrams))
        excluded_total = np.zeros(len(ngrams))
        for level, (rows, nodes) in reversed(
            list(zip(self._levels, self._descend(ngrams)))
        ):
            rows, nodes = rows[is_uncoded[rows]], nodes[is_uncoded[rows]]
            weights = level.kinds[nodes] - excluded_distinct[rows]
            denominators = level.totals[nodes] - excluded_total[rows] + weights
            found, successor_indices = find_in_sorted(
                level.successors, nodes * ALPHABET + ngrams[rows] % ALPHABET
            )
            weights[found] = level.counts[successor_indices]
            probabilities[rows] *= np.divide(
                weights, denominators, out=np.ones(len(rows)), where=denominators > 0
            )
            is_uncoded[rows[found]] = False
            excluded_distinct[rows], excluded_total[rows] = (
                level.kinds[nodes],
                level.excluded[nodes],
            )
        probabilities[is_uncoded] /= ALPHABET - excluded_distinct[is_uncoded]
        return np.log10(probabilities)

    def _descend(self, ngrams: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return, for each level, the indices of the n-grams with a matching context and their node ids."""
        rows = np.arange(len(ngrams))
        nodes = np.zeros(len(ngrams), np.int64)
        path = []
        for depth, level in enumerate(self._levels):
            found, nodes = find_in_sorted(
                level.edges, _edge_keys(nodes, ngrams[rows], depth)
            )
            rows = rows[found]
            path.append((rows, nodes))
        return path

    def _grow(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        depth = len(self._levels)
        symbols = ngrams % ALPHABET
        parents = parent_counts = np.zeros(len(ngrams), np.int64)
        if depth:
            parent_level = self._levels[-1]
            parents = self._descend(ngrams)[-1][1]
            parent_counts = parent_level.counts[
                np.searchsorted(parent_level.successors, parents * ALPHABET + symbols)
            ]
        edges, nodes = np.unique(
            _edge_keys(parents, ngrams, depth), return_inverse=True
        )
        successors = nodes * ALPHABET + symbols
        order = np.argsort(successors)
        node_stats = (
            np.bincount(nodes, weights) for weights in (None, counts, parent_counts)
        )
        self._levels.append(
            _TrieLevel(edges, successors[order], counts[order], *node_stats)
        )


def _edge_keys(parents: np.ndarray, ngrams: np.ndarray, depth: int) -> np.ndarray:
    return (
        parents * ALPHABET + (ngrams >> 8 * depth & ALPHABET - 1) if depth else parents
    )
