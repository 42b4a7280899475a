"""Shingle sets, MinHash signatures, and the LSH band keys and odd sketches derived from those signatures."""

from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa

from cashtide.llm.arrays import mix64, sizes_to_offsets, run_start_mask, window_hashes
from cashtide.llm.text import Texts, Words, iter_batch_slices

_SHINGLE_BATCH_SIZE = 512


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles. ASCII letters are lowercased.

    A text with fewer than ``width`` words yields a single shingle of all its words. A text with no words yields none.
    """
    sets = []
    for batch_slice in iter_batch_slices(texts):
        words = Words.of(Texts.of(texts[batch_slice]).lowered())
        padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
        hashes = window_hashes(
            np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0), width
        )
        padded_sizes = words.counts + padding
        for start, size in zip(
            sizes_to_offsets(padded_sizes).tolist(),
            np.maximum(padded_sizes - width + 1, 0).tolist(),
        ):
            sorted_hashes = np.sort(hashes[start : start + size])
            sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
    return sets


@dataclass(frozen=True)
class MinHash:
    """MinHash with signatures of ``bands`` times ``rows`` values and odd sketches of ``sketch_bits`` parity bits.

    With the defaults, the probability that two sets share no band is 6e-9 at a similarity of 0.85, and 5e-6 at 0.8.
    """

    bands: int = 40
    rows: int = 6
    sketch_bits: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.bands, self.rows, self.sketch_bits) < 1 or self.sketch_bits % 64:
            raise ValueError(
                "bands and rows must be positive, and sketch_bits a positive multiple of 64"
            )

    @property
    def size(self) -> int:
        """The number of values in a signature."""
        return self.bands * self.rows

    def samples(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's signature: its minimum under each permutation, hashed with the permutation's index."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=(self.size, 1), dtype=np.uint32
            )
            | 1
        )
        min_hashes = np.full((len(sets), self.size), 0xFFFFFFFF, np.uint32)
        for row, shingles in zip(min_hashes, sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * shingles[
                    start : start + _SHINGLE_BATCH_SIZE
                ].astype(np.uint32)
                np.minimum(row, permuted.min(axis=1), out=row)
        return mix64(min_hashes | np.arange(self.size, dtype=np.uint64) << 32)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH key per signature and band. Keys match when all values in the band match."""
        return signatures.reshape(-1, self.bands, self.rows).sum(axis=2).view(np.int64)

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Build a bit-packed odd sketch of each signature (Mitzenmacher, Pagh and Pham, 2014).

        A bit is set when an odd number of signature values hash to it.
        """
        bits = (signatures % self.sketch_bits).astype(
            np.int64
        ) + self.sketch_bits * np.arange(len(signatures))[:, None]
        parities = (
            np.bincount(bits.ravel(), minlength=len(signatures) * self.sketch_bits) & 1
        )
        return np.packbits(parities).view(np.uint64).reshape(-1, self.sketch_bits // 64)

    def similarity(self, sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities. Shared values cancel in the XOR, so its set bits reflect the mismatches."""
        hamming_distance = np.bitwise_count(others ^ sketch).sum(axis=1)
        unsaturated = np.maximum(1 - 2 * hamming_distance / self.sketch_bits, 1e-9)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.size) * np.log(unsaturated), 0
        )

    def lowest_estimate(
        self, similarity: float, false_negative_rate: float = 1e-10
    ) -> float:
        """Return a lower bound on the fraction of matching signature values for sets with the given similarity.

        The observed fraction falls below this bound with probability at most ``false_negative_rate``.
        """
        cdf = 0.0
        for n_matches in range(self.size):
            cdf += (
                comb(self.size, n_matches)
                * similarity**n_matches
                * (1 - similarity) ** (self.size - n_matches)
            )
            if cdf > false_negative_rate:
                return n_matches / self.size
        return 1.0
