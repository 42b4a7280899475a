"""Sparse suffix array entries and a multikey quicksort to order them.

Every window of ``length`` bytes has an anchor (minimizer): the position in its first ``reach`` bytes with the lowest
8-byte hash. This depends only on the window's content, so equal windows have their anchor at the same offset, and
sorting only the suffixes that start at anchors finds every duplicate. About one byte in ``reach / 2`` is an anchor.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cashtide.llm.arrays import as_byte_matrix, sizes_to_offsets, run_start_mask
from cashtide.llm.text import Texts

_TOKEN_BYTES = 8
_SIGN_BIT = np.uint64(1 << 63)
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class SuffixLayout:
    """Layout of fixed-width entries that sort bytewise by suffix, then preceding bytes, then corpus position.

    An entry represents the windows that start ``nearest`` to ``farthest`` bytes before its ``anchor``. ``ahead`` holds
    the suffix and ``behind`` the preceding bytes in reverse; both are zero-padded beyond those windows.
    """

    length: int

    @property
    def reach(self) -> int:
        """The number of candidate anchor positions. Excludes the window's last fifth so that chance matches are rare."""
        return min(self.length * 4 // 5, self.length - _TOKEN_BYTES + 1)

    @cached_property
    def entry(self) -> np.dtype:
        """The structured dtype of an entry."""
        context_fields = [
            ("ahead", "u1", (_align_to_token(self.length),)),
            ("behind", "u1", (_align_to_token(self.reach),)),
        ]
        return np.dtype(
            [
                *context_fields,
                ("nearest", ">u4"),
                ("farthest", ">u4"),
                ("key", ">u8"),
                ("anchor", ">i8"),
            ]
        )

    def entries(
        self, texts: Texts, keys: np.ndarray, start: int, stop: int
    ) -> np.ndarray:
        """Build the entries whose first window starts in ``texts.data[start:stop]``, in text order."""
        low = max(0, start - 1)
        high = min(stop + self.reach, texts.offsets[-1] - self.length)
        if high <= low:
            return np.empty(0, self.entry)
        anchors = self._anchors(texts, low, high)
        first_windows = np.flatnonzero(run_start_mask(anchors))
        last_windows = np.append(first_windows[1:], len(anchors)) - 1
        is_valid = (
            (anchors[first_windows] >= 0)
            & (first_windows >= start - low)
            & (first_windows < stop - low)
        )
        first_windows = first_windows[is_valid]
        last_windows = last_windows[is_valid]
        anchors = anchors[first_windows]

        ahead_len, behind_len = (
            self.entry[field].shape[0] for field in ("ahead", "behind")
        )
        padded = np.pad(texts.data[low : high + self.length], (behind_len, ahead_len))
        doc_indices = texts.owners(anchors + low)
        entries = np.empty(len(anchors), self.entry)
        entries["nearest"], entries["farthest"] = min_shift, max_shift = (
            anchors - last_windows,
            anchors - first_windows,
        )
        entries["ahead"] = _mask_to_prefix(
            sliding_window_view(padded, ahead_len)[anchors + behind_len],
            self.length - min_shift,
        )
        entries["behind"] = _mask_to_prefix(
            sliding_window_view(padded, behind_len)[anchors, ::-1], max_shift
        )
        entries["key"], entries["anchor"] = (
            keys[doc_indices].view(np.uint64) ^ _SIGN_BIT,
            anchors + low - texts.offsets[doc_indices],
        )
        return entries

    def _anchors(self, texts: Texts, low: int, high: int) -> np.ndarray:
        """Return the anchor of each window in ``[low, high)`` relative to ``low``, or -1 if it overruns its document."""
        hashes = texts.loads()[low : high + self.reach - 1] * _HASH_MULTIPLIER
        hashes &= np.uint64(0xFFFFFFFF00000000)
        hashes |= np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while step := min(span, self.reach - span):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span += step
        anchors = hashes.astype(np.int32)
        first, last = np.searchsorted(texts.offsets, [low, high + self.length], "right")
        for doc_end in texts.offsets[first:last] - low:
            anchors[max(0, doc_end - self.length) : doc_end] = -1
        return anchors


def decode_keys(entries: np.ndarray) -> np.ndarray:
    """Decode document keys, which are stored with the sign bit flipped so that they sort bytewise."""
    return (entries["key"] ^ _SIGN_BIT).view(np.int64)


def adjacent_duplicate_mask(entries: np.ndarray) -> np.ndarray:
    """Return a mask of entries that equal the previous entry, ignoring corpus position."""
    contents = as_byte_matrix(entries).view(np.uint64)[:, :-2]
    is_duplicate = ~run_start_mask(contents[:, 0], contents[:, -1])
    candidates = np.flatnonzero(is_duplicate)
    is_duplicate[candidates] = (contents[candidates] == contents[candidates - 1]).all(
        axis=1
    )
    return is_duplicate


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of adjacent rows in a byte matrix."""
    mismatches = np.ones((max(0, len(rows) - 1), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[:, :-1])
    return mismatches.argmax(axis=1)


def multikey_quicksort(rows: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix, using 8-byte tokens (Bentley and Sedgewick, 1997).

    Each segment is three-way partitioned around a pivot token, and only the equal partition advances to the next
    token. Each iteration is vectorized over all unsorted segments.
    """
    tokens = rows.view(">u8").T.astype(np.uint64, order="C").ravel()
    rng = np.random.default_rng(0)
    order = np.arange(len(rows))
    positions = np.arange(len(rows))
    sizes = np.array([len(rows)])
    depths = np.array([0])
    while len(positions) > 1:
        row_indices = order[positions]
        token = tokens[row_indices + np.repeat(depths * len(rows), sizes)]
        pivot = np.repeat(
            token[sizes_to_offsets(sizes)[:-1] + rng.integers(sizes)], sizes
        )
        partition_ids = (
            np.repeat(np.arange(0, 3 * len(sizes), 3), sizes)
            + (token >= pivot)
            + (token > pivot)
        )
        order[positions] = np.sort(partition_ids << 32 | row_indices) & 0xFFFFFFFF
        sizes = np.bincount(partition_ids, minlength=3 * len(sizes))
        depths = (depths[:, None] + [0, 1, 0]).ravel()
        is_active = (sizes > 1) & (depths < rows.shape[1] // _TOKEN_BYTES)
        positions = positions[np.repeat(is_active, sizes)]
        sizes = sizes[is_active]
        depths = depths[is_active]
    return order


def _align_to_token(size: int) -> int:
    return -(-size // _TOKEN_BYTES) * _TOKEN_BYTES


def _mask_to_prefix(rows: np.ndarray, prefix_lengths: np.ndarray) -> np.ndarray:
    """Return the rows with all bytes beyond each row's prefix length set to zero."""
    return rows * np.tri(rows.shape[1] + 1, rows.shape[1], -1, np.uint8)[prefix_lengths]
