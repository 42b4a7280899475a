"""Text batches stored in a contiguous byte buffer, with vectorized word splitting and hashing."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cashtide.llm.arrays import (
    to_binary_array,
    span_coverage_mask,
    enumerate_ragged,
    mix64,
    sizes_to_offsets,
    run_start_mask,
    window_hashes,
)

# Text batch size at which the intermediate arrays still fit in the CPU cache.
CACHE_BYTES = 1 << 19
_ROW_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def iter_batch_slices(
    texts: pa.Array | pa.ChunkedArray, batch_bytes: int = CACHE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``batch_bytes`` each. A fixed per-row overhead makes empty texts count too."""
    starts = sizes_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    )[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(
            [
                *np.flatnonzero(run_start_mask(starts // batch_bytes)).tolist(),
                len(texts),
            ]
        )
    )


@dataclass(frozen=True)
class Texts:
    """Concatenated, delimited texts. Text ``i``, including its delimiters, is ``data[offsets[i]:offsets[i + 1]]``.

    The buffer ends with eight padding bytes so that a 64-bit load can start at any byte.
    """

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        before: bytes = b"",
        after: bytes = b"\n",
    ) -> "Texts":
        """Build the buffer from a binary column, treating nulls as empty texts."""
        delimited = [before + (text or b"") + after for text in texts.to_pylist()]
        return cls(
            np.frombuffer(b"".join([*delimited, b" " * 8]), np.uint8),
            sizes_to_offsets([len(text) for text in delimited]),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def loads(self, byte_order: str = "<") -> np.ndarray:
        """Return a uint64 view whose element ``i`` holds the eight bytes starting at offset ``i``."""
        return np.ndarray(
            len(self.data) - 7, f"{byte_order}u8", self.data, strides=(1,)
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span. Different seeds give independent hashes."""
        uint64_view, lengths = self.loads(), ends - starts
        salts = mix64(
            np.arange(lengths.max(initial=0) // 8 + 1, dtype=np.uint64)
            + np.uint64(seed << 32)
        )
        sums = mix64(
            uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)] ^ salts[0]
        )
        long_spans = np.flatnonzero(lengths > 8)
        span_indices, block_indices = enumerate_ragged((lengths[long_spans] - 1) // 8)
        positions = starts[long_spans][span_indices] + 8 * (block_indices + 1)
        tail_blocks = (
            uint64_view[positions]
            & _LOW_BYTE_MASKS[np.minimum(ends[long_spans][span_indices] - positions, 8)]
        )
        sums[long_spans] += np.add.reduceat(
            mix64(tail_blocks ^ salts[block_indices + 1]),
            np.flatnonzero(block_indices == 0),
        )
        return mix64(sums + lengths.view(np.uint64))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return each text with its one-byte trailing delimiter and the given spans removed. Spans must not overlap."""
        delimiters = self.offsets[1:] - 1
        drop_mask = span_coverage_mask(
            self.offsets[-1],
            np.concatenate([starts, delimiters]),
            np.concatenate([ends, delimiters + 1]),
        )
        removed_bytes = np.bincount(
            self.owners(starts), ends - starts, len(self)
        ).astype(np.int64)
        return to_binary_array(
            self.data[: len(drop_mask)][~drop_mask],
            sizes_to_offsets(np.diff(self.offsets) - 1 - removed_bytes),
        )


@dataclass(frozen=True)
class Words:
    """Byte spans of all words in a batch. The words of text ``i`` have indices ``offsets[i]:offsets[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        """Split texts into words on ASCII whitespace. Each text must end in whitespace."""
        word_mask = (texts.data != ord(" ")) & (
            texts.data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
        )
        return cls._marked(texts, word_mask)

    @classmethod
    def made_of(cls, texts: Texts, word_byte_table: bytes) -> "Words":
        """Extract runs of the bytes flagged in a 256-entry lookup table. The table must not flag whitespace."""
        return cls._marked(
            texts, np.frombuffer(texts.data.tobytes().translate(word_byte_table), bool)
        )

    @classmethod
    def _marked(cls, texts: Texts, word_mask: np.ndarray) -> "Words":
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    def encoded(self) -> pa.DictionaryArray:
        """Return the words as a dictionary-encoded array."""
        word_bytes = self.texts.data[
            span_coverage_mask(len(self.texts.data), self.starts, self.ends)
        ]
        return to_binary_array(
            word_bytes, sizes_to_offsets(self.ends - self.starts)
        ).dictionary_encode()

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        return self.texts.hashes(self.starts, self.ends, seed)

    def windows(self, width: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the hash of each n-gram of ``width`` words that lies within a single text."""
        window_starts = np.flatnonzero(
            np.arange(width, len(self) + width)
            <= np.repeat(self.offsets[1:], self.counts)
        )
        return window_starts, window_hashes(self.hashes(seed), width)[window_starts]
