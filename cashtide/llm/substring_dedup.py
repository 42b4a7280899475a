"""Deduplication of word n-grams (windows), using a count-min sketch to prefilter the exact comparison.

1. Each block sketches its windows. The sketches are merged per shard, and each block receives the totals of the
   cells it updated. The sketch width scales with the corpus, and the sketch is never collected to one node.
2. A count-min sketch never underestimates, so a window estimated below two is unique. The remaining candidates are
   grouped by 128-bit fingerprint: first within each block, which reduces even hot keys to one row, then across blocks.
3. Each block removes the windows that are not the first occurrence of their fingerprint.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cashtide.llm.arrays import (
    span_coverage_mask,
    merge_spans,
    mix64,
    sizes_to_offsets,
    run_start_mask,
    runs,
    segment_sums,
)
from cashtide.llm.blocks import BLOCK_BYTES, Blocks
from cashtide.llm.corpus import Corpus
from cashtide.llm.parcels import PAYLOAD_TYPE, group_by_destination, pack, unpack
from cashtide.llm.shared_counts import ShardedCounters
from cashtide.llm.tasks import Columns, map_groups
from cashtide.llm.text import Texts, Words, iter_batch_slices

_MIN_REPEAT_COUNT = 2
# ``word`` is the block-relative index of the window's first word.
_CANDIDATE_DTYPE = np.dtype(
    [("high", "u8"), ("low", "u8"), ("key", "i8"), ("word", "u4")]
)


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 20,
    depth: int = 2,
    cells_per_byte: float = 1.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the same or a preceding document.

    Duplicates are detected on the original input. Returns every row with its deduplicated ``text`` (also as
    ``kept_bytes``), ``n_words`` (before removal) and ``n_removed``. Words are removed with their trailing whitespace;
    everything else is preserved. Null, empty and short texts are unchanged. Among duplicate rows, the first in
    :class:`Corpus` order keeps its words. Long texts are not split, so task memory scales with their length.

    The sketch has ``depth`` rows of ``cells_per_byte`` counters per byte of text. These control how many unique
    windows reach the exact comparison (about 2% for prose by default) and do not affect the result.
    """
    if window < 1 or depth < 1 or cells_per_byte <= 0:
        raise ValueError("window, depth and cells_per_byte must be positive")
    corpus = Corpus.of(docs)
    blocks = Blocks.of(corpus, block_bytes)
    sketch = CountMinSketch(
        blocks.count, depth, max(1, int(cells_per_byte * corpus.n_bytes / blocks.count))
    )
    totals_df = sketch.counters.exchange(
        blocks, lambda block: sketch.tally(_fingerprint_windows(block, window)["high"])
    )
    candidates_df = blocks.map_with(
        totals_df,
        lambda block, replies: _emit_candidates(block, replies, window, sketch),
        f"block long, shard long, suspects {PAYLOAD_TYPE}, repeats {PAYLOAD_TYPE}",
    )
    duplicates_df = map_groups(
        candidates_df,
        "shard",
        _resolve_duplicates,
        f"block long, repeats {PAYLOAD_TYPE}",
    )
    return blocks.rewrite(
        duplicates_df,
        lambda block, matches: _remove_duplicate_words(block, matches, window),
        "n_words long, n_removed long",
    )


@dataclass(frozen=True)
class CountMinSketch:
    """A sharded count-min sketch with ``depth`` rows of ``width`` counters per shard. Counters saturate at two."""

    shards: int
    depth: int
    width: int

    @property
    def counters(self) -> ShardedCounters:
        """The sharded counters used to merge per-block sketches."""
        return ShardedCounters(self.shards, self.depth * self.width, "u1", self._add_up)

    def tally(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a sparse sketch of ``hashes``: the nonzero cells and their counts."""
        cells, counts = runs(np.sort(self._cells(hashes)))
        return cells, np.minimum(counts, _MIN_REPEAT_COUNT)

    def estimates(self, hashes: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Return each hash's minimum counter, given the merged totals of the cells returned by :meth:`tally`."""
        cells = self._cells(hashes)
        order = np.argsort(cells)
        counters = np.empty(len(cells), totals.dtype)
        counters[order] = np.repeat(totals, runs(cells[order])[1])
        return counters.reshape(self.depth, -1).min(axis=0)

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        shard_starts = _hash_to_shard(hashes, self.shards) * (self.depth * self.width)
        return np.concatenate(
            [
                shard_starts + row * self.width + mix64(hashes + row) % self.width
                for row in range(self.depth)
            ]
        )

    def _add_up(self, cells: np.ndarray, counts: np.ndarray) -> np.ndarray:
        counters = np.zeros(self.depth * self.width, np.uint32)
        np.add.at(counters, cells, counts.astype(np.uint32))
        return np.minimum(counters[cells], _MIN_REPEAT_COUNT)


def _hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    return (hashes >> 32) * num_shards >> 32


def _iter_word_batches(block: pa.Table) -> Iterator[tuple[slice, int, Words]]:
    """Yield the row slice, starting word offset and words of each cache-sized batch of documents."""
    word_offset = 0
    for batch_slice in iter_batch_slices(block["text"]):
        words = Words.of(Texts.of(block["text"][batch_slice]))
        yield batch_slice, word_offset, words
        word_offset += len(words)


def _fingerprint_windows(
    block: pa.Table, window: int, whole_fingerprint: bool = False
) -> np.ndarray:
    """Fingerprint every window of a block in text order. The sketch needs only the high 64 bits."""
    keys, chunks = block["key"].to_numpy(), []
    for batch_slice, word_offset, words in _iter_word_batches(block):
        window_starts, hashes = words.windows(window)
        chunk = np.empty(
            len(window_starts),
            _CANDIDATE_DTYPE if whole_fingerprint else [("high", "u8")],
        )
        chunk["high"] = hashes
        if whole_fingerprint:
            chunk["low"] = words.windows(window, seed=1)[1]
            chunk["key"], chunk["word"] = (
                keys[batch_slice][words.owners[window_starts]],
                word_offset + window_starts,
            )
        chunks.append(chunk)
    return np.concatenate(chunks)


def _emit_candidates(
    block: pa.Table, replies: pa.Table, window: int, sketch: CountMinSketch
) -> Iterator[Columns]:
    """Emit, per shard, the block's first occurrence of each candidate window and the start indices of its duplicates."""
    candidates = _fingerprint_windows(block, window, whole_fingerprint=True)
    candidates = candidates[
        sketch.estimates(candidates["high"], sketch.counters.totals(replies))
        >= _MIN_REPEAT_COUNT
    ]
    candidates = candidates[np.lexsort((candidates["low"], candidates["high"]))]
    is_first = run_start_mask(candidates["high"], candidates["low"])
    shard_ids, offsets = group_by_destination(
        _hash_to_shard(candidates["high"], sketch.shards)
    )
    distinct_offsets = sizes_to_offsets(is_first)[offsets]
    payloads = pack(candidates[is_first], distinct_offsets), pack(
        candidates["word"][~is_first], offsets - distinct_offsets
    )
    yield np.full(len(shard_ids), block["block"][0].as_py()), shard_ids, *payloads


def _resolve_duplicates(messages: pa.Table) -> Iterator[Columns]:
    """Emit, per source block, the start indices of windows that are not the first occurrence of their fingerprint."""
    candidates, offsets = unpack(messages["suspects"], _CANDIDATE_DTYPE)
    local_duplicates, local_offsets = unpack(messages["repeats"], "u4")
    order = np.lexsort((candidates["key"], candidates["low"], candidates["high"]))
    duplicate_indices = order[
        ~run_start_mask(candidates["high"][order], candidates["low"][order])
    ]
    sender_prefixes = np.arange(len(messages) + 1) << 32
    cross_block = (
        np.repeat(sender_prefixes[:-1], np.diff(offsets))[duplicate_indices]
        | candidates["word"][duplicate_indices]
    )
    duplicates = np.sort(
        np.concatenate(
            [
                cross_block,
                np.repeat(sender_prefixes[:-1], np.diff(local_offsets))
                | local_duplicates,
            ]
        )
    )
    yield messages["block"], pack(
        duplicates.astype(np.uint32), np.searchsorted(duplicates, sender_prefixes)
    )


def _remove_duplicate_words(block: pa.Table, matches: pa.Table, window: int) -> Columns:
    duplicates = np.sort(unpack(matches["repeats"], "u4")[0]).astype(np.int64)
    deduped_texts, n_words, n_removed = [], [], []
    for _, word_offset, words in _iter_word_batches(block):
        window_starts = (
            duplicates[
                slice(
                    *np.searchsorted(
                        duplicates, [word_offset, word_offset + len(words)]
                    )
                )
            ]
            - word_offset
        )
        text_ends = words.texts.offsets[1:] - 1
        next_starts = np.append(words.starts, text_ends[-1])[window_starts + window]
        ends = np.minimum(next_starts, text_ends[words.owners[window_starts]])
        deduped_texts.append(
            words.texts.without(*merge_spans(words.starts[window_starts], ends))
        )
        n_words.append(words.counts)
        n_removed.append(
            segment_sums(
                span_coverage_mask(len(words), window_starts, window_starts + window),
                words.offsets,
            )
        )
    return (
        pa.concat_arrays(deduped_texts),
        np.concatenate(n_words),
        np.concatenate(n_removed),
    )
