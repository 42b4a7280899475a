"""Memoize a computation per distinct text chunk, since most word occurrences are repeats."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cashtide.llm.arrays import to_binary_array
from cashtide.llm.text import Texts

# Each call copies the whole cache, so pass about this much text per call to amortise the cost.
CACHE_BATCH_BYTES = 4 << 20
_MAX_CACHE_BYTES = 40 << 20
_CACHE_SLOTS = 1 << 22


class ChunkCache:
    """Cache of ``compute`` results per text chunk. When full, it evicts the newer half, which holds the rarer chunks.

    Each chunk hashes to one of ``slots`` hash table slots, which stores its index in the cache. Lookups compare the
    cached bytes, so a hash collision only costs a recomputation.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], list],
        kind: pa.DataType,
        size: int = _MAX_CACHE_BYTES,
        slots: int = _CACHE_SLOTS,
    ) -> None:
        self._compute = compute
        self._size = size
        self._places = np.zeros(slots, np.int32)
        self._chunks = pa.array([], pa.binary())
        self._values = pa.array([], kind)

    def apply(
        self, texts: Texts, start_mask: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return each chunk's value and each text's chunk offsets. ``start_mask`` marks each chunk's first byte."""
        start_mask[texts.offsets] = True
        bounds = np.flatnonzero(start_mask[: texts.offsets[-1] + 1])
        chunks = to_binary_array(texts.data, bounds).dictionary_encode()
        representatives = np.empty(len(chunks.dictionary), np.int64)
        representatives[chunks.indices.to_numpy()] = np.arange(len(chunks))
        slots = texts.hashes(
            bounds[representatives], bounds[representatives + 1]
        ) % len(self._places)
        return self._values_of(chunks.dictionary, slots).take(
            chunks.indices
        ), np.searchsorted(bounds, texts.offsets)

    def _values_of(self, distinct_chunks: pa.Array, slots: np.ndarray) -> pa.Array:
        while self._chunks.nbytes + self._values.nbytes > self._size and len(
            self._chunks
        ):
            self._chunks, self._values = (
                self._chunks[: len(self._chunks) // 2],
                self._values[: len(self._chunks) // 2],
            )
        indices = self._places[slots]
        cached_chunks = self._chunks.take(
            pa.array(indices, mask=indices >= len(self._chunks))
        )
        is_miss = (
            pc.not_equal(cached_chunks, distinct_chunks)
            .fill_null(True)
            .to_numpy(zero_copy_only=False)
        )
        misses = distinct_chunks.filter(is_miss)
        indices[is_miss] = self._places[slots[is_miss]] = len(self._chunks) + np.arange(
            len(misses)
        )
        values = self._compute(
            [
                chunk.decode(errors="replace")
                for chunk in misses.to_numpy(zero_copy_only=False)
            ]
        )
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._values = pa.concat_arrays(
            [self._values, pa.array(values, self._values.type)]
        )
        return self._values.take(indices)
