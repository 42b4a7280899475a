"""Detect periodic runs: spans of consecutively repeated words, typical of looping text generators and spam.

Short periods are found by comparing each word with the word at a fixed lag. That would be quadratic for longer periods,
so each scale (periods from ``s`` up to ``2s``) considers only its minimizers (Roberts et al., 2004): the n-grams of
``2s`` words with the lowest hash in a window of ``s`` n-grams.

A run is long enough to contain such a window twice, one period apart, so it has two equal minimizers at that distance.
Because an n-gram is longer than the period, no third occurrence lies between them. Adjacent equal minimizers therefore
seed every run. Seeds are extended by comparing the words directly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, get, when

from cashtide.llm.arrays import merge_spans, mix64, run_start_mask
from cashtide.llm.tasks import Columns, with_text_columns
from cashtide.llm.text import Texts, Words
from cashtide.schema import require_columns

_INITIAL_SCALE = 16
_COMPARISON_BATCH_SIZE = 1 << 20
_HASH_MASK = np.uint64(0xFFFFFFFF00000000)
_RESULT_SCHEMA = "n_words long, runs array<struct<start long, length long, period long>>, n_dropped long, collapsed binary"

# Parallel arrays with the start word index, exclusive end index and period of each span.
PeriodicSpans = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class RunRule:
    """Detection thresholds: a run must span at least ``min_repeats`` periods and ``min_words`` words."""

    min_repeats: int = 4
    min_words: int = 6

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError("min_repeats must be at least 3")

    def least_length(self, periods: np.ndarray | int) -> np.ndarray:
        """Return the minimum run length, in words, for each period."""
        return np.maximum(self.min_words, self.min_repeats * periods)


def find_periodic_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Find each text's maximal periodic word spans, reported with their smallest period. Runs may nest or overlap.

    Adds ``n_words``, ``runs`` (``start`` word, ``length`` and ``period``, sorted by start and then period), and
    ``strongest_run``: the run with the most repetitions, the first on ties, or null if there are none. ``collapsed`` is
    the text with every run reduced to its first period, and ``n_dropped`` is the number of words removed. A word is
    removed along with its preceding whitespace; everything else is preserved.

    A null or empty text has no runs and is unchanged. Rows are processed independently without a shuffle, so duplicate
    rows and null ids need no special handling. Texts are never split, so memory use is proportional to text length.
    """
    require_columns(docs, ["text"])
    runs_df = with_text_columns(docs, partial(_search, rule=rule), _RESULT_SCHEMA)
    collapsed = when(col("n_dropped") > 0, col("collapsed").cast("string")).otherwise(
        col("text")
    )
    strongest_run = aggregate("runs", get("runs", 0), _pick_more_repeated_run)
    return runs_df.withColumns({"collapsed": collapsed, "strongest_run": strongest_run})


def find_maximal_runs(ids: np.ndarray, rule: RunRule) -> PeriodicSpans:
    """Return the runs in an array of word ids, sorted by start and period. Distinct negative ids must enclose each text."""
    short_period_spans = (_scan_lag(ids, lag, rule) for lag in range(1, _INITIAL_SCALE))
    long_period_spans = (
        _extend_seeds(ids, *seeds) for seeds in minimizer_seeds(ids, rule)
    )
    starts, ends, periods = (
        np.concatenate(column)
        for column in zip(*short_period_spans, *long_period_spans)
    )
    order = np.lexsort((periods, ends, starts))
    # Multiples of a run's period yield the same span, so deduplicate and keep the smallest period.
    order = order[
        run_start_mask(starts[order], ends[order])
        & (ends - starts >= rule.least_length(periods))[order]
    ]
    order = order[np.lexsort((periods[order], starts[order]))]
    return starts[order], ends[order], periods[order]


def minimizer_seeds(
    ids: np.ndarray, rule: RunRule
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and periods of recurring n-grams at each scale, with one seed per span.

    Each scale's n-gram hashes are derived from the previous scale's. Texts too short for a run at that scale are pruned.
    """
    sizes = np.diff(np.flatnonzero(ids < 0), prepend=-1)
    hashes = mix64(ids.astype(np.uint64))
    positions = np.arange(len(ids))
    text_lengths = np.repeat(sizes - 1, sizes)
    scale = 1
    while rule.least_length(max(scale, _INITIAL_SCALE)) < sizes.max():
        hashes = mix64(hashes * np.uint64(3) + np.roll(hashes, -scale))
        if scale >= _INITIAL_SCALE:
            is_long_enough = text_lengths >= rule.least_length(scale)
            hashes = hashes[is_long_enough]
            positions = positions[is_long_enough]
            text_lengths = text_lengths[is_long_enough]
            # A run of only three periods limits the window to a single n-gram.
            minimizer_indices = _minimizers(
                hashes, scale if rule.min_repeats > 3 else 1
            )
            yield _find_repeat_seeds(
                hashes[minimizer_indices], positions[minimizer_indices], scale
            )
        scale *= 2


def _minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the indices of each window's minimum hash, leftmost on ties. ``window`` must be a power of two."""
    minima = hashes & _HASH_MASK | np.arange(len(hashes), dtype=np.uint64)
    for bit in range(window.bit_length() - 1):
        minima = np.minimum(minima[: -(1 << bit)], minima[1 << bit :])
    return minima[run_start_mask(minima)].astype(np.uint32)


def _find_repeat_seeds(
    hashes: np.ndarray, positions: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and periods of hashes that repeat at this scale.

    Seeds with the same period and adjacent or overlapping n-grams belong to the same span, so only the first is kept.
    """
    order = np.argsort(hashes, kind="stable")
    positions, periods = positions[order][:-1], np.diff(positions[order])
    pair_indices = np.flatnonzero(
        ~run_start_mask(hashes[order])[1:] & (periods // scale == 1)
    )
    pair_indices = pair_indices[
        np.lexsort((positions[pair_indices], periods[pair_indices]))
    ]
    positions = positions[pair_indices]
    periods = periods[pair_indices]
    is_first = run_start_mask(periods) | (np.diff(positions, prepend=0) > 2 * scale)
    return positions[is_first], periods[is_first]


def _scan_lag(ids: np.ndarray, lag: int, rule: RunRule) -> PeriodicSpans:
    starts, ends = (
        np.flatnonzero(np.diff(ids[lag:] == ids[:-lag], prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    is_long_enough = ends + lag - starts >= rule.least_length(lag)
    return (
        starts[is_long_enough],
        ends[is_long_enough] + lag,
        np.full(is_long_enough.sum(), lag),
    )


def _extend_seeds(
    ids: np.ndarray, positions: np.ndarray, periods: np.ndarray
) -> PeriodicSpans:
    left_lengths = _match_lengths(ids, positions - 1, periods, -1)
    right_lengths = _match_lengths(ids, positions, periods, 1)
    return positions - left_lengths, positions + right_lengths + periods, periods


def _match_lengths(
    ids: np.ndarray, positions: np.ndarray, periods: np.ndarray, direction: int
) -> np.ndarray:
    """Count consecutive words from each position that match the word one period later, stopping at text boundaries."""
    lengths = np.zeros(len(positions), np.int64)
    active = np.arange(len(positions))
    block_size = _INITIAL_SCALE
    while len(active):
        block_size = max(1, min(2 * block_size, _COMPARISON_BATCH_SIZE // len(active)))
        indices = (positions + direction * lengths)[
            active, None
        ] + direction * np.arange(block_size)
        mismatches = ids.take(indices, mode="clip") != ids.take(
            indices + periods[active, None], mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), block_size)
        active = active[~has_mismatch]
    return lengths


def _search(column: pa.Array, rule: RunRule) -> Columns:
    """Find and collapse the runs in a batch of texts. The collapsed text is null unless words were removed."""
    words = Words.of(Texts.of(column))
    sentinel_indices = np.arange(len(column) + 1)
    starts, ends, periods = find_maximal_runs(
        np.insert(words.encoded().indices.to_numpy(), words.offsets, ~sentinel_indices),
        rule,
    )
    sentinels_before = np.searchsorted(words.offsets + sentinel_indices, starts)
    starts = starts - sentinels_before
    ends = ends - sentinels_before
    fields = {
        "start": starts - words.offsets[sentinels_before - 1],
        "length": ends - starts,
        "period": periods,
    }
    runs = pa.ListArray.from_arrays(
        np.searchsorted(starts, words.offsets),
        pa.record_batch(fields).to_struct_array(),
    )

    drop_starts, drop_ends = merge_spans(starts + periods, ends)
    dropped_counts = np.bincount(
        words.texts.owners(words.starts[drop_starts]),
        drop_ends - drop_starts,
        len(column),
    ).astype(np.int64)
    collapsed = words.texts.without(
        words.ends[drop_starts - 1], words.ends[drop_ends - 1]
    )
    return (
        words.counts,
        runs,
        dropped_counts,
        collapsed.take(pa.array(sentinel_indices[:-1], mask=dropped_counts == 0)),
    )


def _pick_more_repeated_run(best: Column, run: Column) -> Column:
    return when(
        run["length"] * best["period"] > best["length"] * run["period"], run
    ).otherwise(best)
