"""An adaptive, context-mixing range coder for one block of token ids.

A block is split into lanes, each with its own coder state. Lanes advance in lockstep so that every step is vectorized
with NumPy. They share one model, which is reset for each block.

Binary layout, little-endian: the header (magic, number of ids, alphabet size, CRC-32 of the ids), each lane's number of
32-bit digits as a uint16, the digits lane by lane, and a CRC-32 of all preceding bytes.
"""

import struct
import zlib

import numpy as np

from cashtide.errors import VerificationError
from cashtide.llm.arrays import sizes_to_offsets

MAX_ALPHABET = 1 << 19
_MAGIC = b"CMR1"
_HEADER = struct.Struct("<4sQII")
_IDS_PER_LANE = 512

_FREQUENCY_BITS, _WEIGHT_BITS = 20, 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
# The range uses 62 bits to leave room for a carry. The coder emits a digit and renormalizes when 30 or fewer remain.
_DIGIT_BITS, _KEPT_BITS = 32, 30
_SPARE_BITS = _DIGIT_BITS - _KEPT_BITS

_PAIR_SLOT_BITS = 18
_CONFIDENCE_BITS = 4
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
# Confidence increment for a correct prediction. A miss decrements it by 1.
_CONFIDENCE_GAIN = 4
_REFRESH_STEPS = 64
_STRIP_ROWS = 64


class _ContextMixingModel:
    """Models each lane's next-id distribution as a weighted sum of three predictors.

    Order 0 uses the id frequencies seen so far. Orders 1 and 2 each predict a single id from the previous one or two,
    with a confidence that rises on hits and falls on misses. Their weights are their hit rates in the same mixer
    context: both confidences and whether the predictions agree. Integer arithmetic keeps it deterministic across machines.
    """

    def __init__(self, alphabet_size: int, num_lanes: int) -> None:
        self._counts = np.zeros(alphabet_size, np.int64)
        self._outcomes = np.zeros((2 << 2 * _CONFIDENCE_BITS, 4), np.int64)
        self._table = np.zeros(alphabet_size + (1 << _PAIR_SLOT_BITS), np.int32)
        self._slots = np.zeros((2, num_lanes), np.int64)
        # NumPy clamps faster against an array than against a scalar.
        self._zeros = np.zeros((2, num_lanes), np.int32)
        self._full_trusts = np.full((2, num_lanes), _MAX_CONFIDENCE, np.int32)
        self._unlearnt: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._refresh()
        self._predict()

    def code(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's interval, and update the model for the next step."""
        hits = (self._guesses == ids).astype(np.int32)
        ids_int64 = ids.astype(np.int64)
        mass_below = (self._guesses < ids) * self._peaks
        hit_mass = hits * self._peaks
        start = (
            self._weight * _gather(self._starts, ids_int64)
            + mass_below[0]
            + mass_below[1]
        )
        width = (
            self._weight * _gather(self._frequencies, ids_int64)
            + hit_mass[0]
            + hit_mass[1]
        )
        self._learn(ids, hits)
        self._advance(ids_int64)
        self._predict()
        return start, width

    def locate(self, targets: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each target, using an order-0 lookup after subtracting higher-order mass."""
        if self._owners is None:
            ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._owners = np.repeat(ids, self._frequencies)
        first_is_lower = self._guesses[0] <= self._guesses[1]
        mass_below = targets - self._weight * _gather(self._starts, self._guesses)
        mass_below[0] -= self._peaks[1] * ~first_is_lower
        mass_below[1] -= self._peaks[0] * first_is_lower
        mass_below = np.minimum(np.maximum(mass_below, self._zeros), self._peaks)
        # Float64 division is faster than integer division and truncates to the same result for 28-bit values.
        order0_targets = (targets - mass_below[0] - mass_below[1]) / self._weight
        return _gather(self._owners, order0_targets.astype(np.int64)).astype(np.int32)

    def _predict(self) -> None:
        entries = _gather(self._table, self._slots)
        self._guesses, self._trusts = (
            entries >> _CONFIDENCE_BITS,
            entries & _MAX_CONFIDENCE,
        )
        agree = self._guesses[0] == self._guesses[1]
        self._situations = (
            self._trusts[0] << _CONFIDENCE_BITS | self._trusts[1]
        ) << 1 | agree
        weights = _gather(self._weights, self._situations)
        self._weight, self._peaks = (1 << _WEIGHT_BITS) - weights[0] - weights[
            1
        ], weights << _FREQUENCY_BITS

    def _learn(self, ids: np.ndarray, hits: np.ndarray) -> None:
        """Update predictions without branching. A miss at zero confidence stores the observed id with confidence 1."""
        confidences = np.minimum(
            abs(self._trusts - 1 + hits * (_CONFIDENCE_GAIN + 1)), self._full_trusts
        )
        predictions = self._guesses + (ids - self._guesses) * (self._trusts == 0)
        self._table.put(
            self._slots, predictions << _CONFIDENCE_BITS | confidences, mode="wrap"
        )
        self._unlearnt.append((ids, self._situations << 2 | hits[1] << 1 | hits[0]))
        self._steps += 1
        if self._steps.bit_count() == 1 or self._steps % _REFRESH_STEPS == 0:
            self._refresh()

    def _advance(self, ids: np.ndarray) -> None:
        """Update each lane's context slots: its last id for order 1, and a hash of its last two for order 2."""
        last_ids, pair_slots = self._slots
        np.multiply(last_ids, 0x2F0B4C47, out=pair_slots)
        pair_slots += ids
        pair_slots *= 0x61C88647
        pair_slots >>= 16
        pair_slots &= (1 << _PAIR_SLOT_BITS) - 1
        pair_slots += len(self._counts)
        last_ids[:] = ids

    def _refresh(self) -> None:
        """Recompute frequencies and mixing weights. Every frequency and the order-0 weight stay positive."""
        if self._unlearnt:
            ids, outcomes = (np.concatenate(column) for column in zip(*self._unlearnt))
            self._counts += np.bincount(ids, minlength=len(self._counts))
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 4)
            self._unlearnt.clear()
        smoothed = 64 * self._counts + 1
        self._frequencies = (
            1 + smoothed * ((1 << _FREQUENCY_BITS) - len(smoothed)) // smoothed.sum()
        ).astype(np.int32)
        self._starts, self._owners = (
            sizes_to_offsets(self._frequencies).astype(np.int32),
            None,
        )
        _, order1_only, order2_only, both = self._outcomes.T
        hit_counts = np.array([order1_only, order2_only + both])
        self._weights = (
            (hit_counts << _WEIGHT_BITS) // (self._outcomes.sum(axis=1) + 1)
        ).astype(np.int32)


def encode_block(ids: np.ndarray) -> bytes:
    """Encode token ids as a self-contained block. Ids must be non-negative and below ``MAX_ALPHABET``."""
    alphabet_size = int(ids.max(initial=0)) + 1
    if alphabet_size > MAX_ALPHABET or ids.min(initial=0) < 0:
        raise ValueError(f"ids must be from 0 to {MAX_ALPHABET - 1}")
    num_lanes, num_steps = _lane_shape(len(ids))
    model = _ContextMixingModel(alphabet_size, num_lanes)
    low = np.zeros(num_lanes, np.int64)
    range_size = np.full(num_lanes, 1 << _DIGIT_BITS + _KEPT_BITS)
    # Lanes emit digits at similar rates, so one column per lane keeps writes within a few adjacent rows.
    digits = np.empty((num_steps + 2) * num_lanes, np.int64)
    write_offsets = np.arange(num_lanes)
    for step_ids in _blocked_transpose(
        np.pad(ids, (0, num_lanes * num_steps - len(ids))).reshape(
            num_lanes, num_steps
        ),
        np.int32,
    ):
        start, width = model.code(step_ids)
        range_size >>= _TOTAL_BITS
        low += range_size * start
        range_size *= width
        (renorm_lanes,) = (range_size < 1 << _KEPT_BITS).nonzero()
        renorm_low = low[renorm_lanes]
        offsets = write_offsets[renorm_lanes]
        digits[offsets] = renorm_low >> _KEPT_BITS
        low[renorm_lanes], write_offsets[renorm_lanes] = (
            renorm_low & (1 << _KEPT_BITS) - 1
        ) << _DIGIT_BITS, offsets + num_lanes
        range_size[renorm_lanes] <<= _DIGIT_BITS
    digits[write_offsets], digits[write_offsets + num_lanes] = (
        low >> _KEPT_BITS,
        (low & (1 << _KEPT_BITS) - 1) << _SPARE_BITS,
    )

    lengths = write_offsets // num_lanes + 2
    stream = digits.reshape(-1, num_lanes)[: lengths.max()].T[
        np.arange(lengths.max()) < lengths[:, None]
    ]
    while (carries := stream >> _DIGIT_BITS).any():
        stream &= (1 << _DIGIT_BITS) - 1
        stream[:-1] += carries[1:]
    header = _HEADER.pack(
        _MAGIC, len(ids), alphabet_size, zlib.crc32(np.ascontiguousarray(ids, "<u4"))
    )
    body = header + lengths.astype("<u2").tobytes() + stream.astype("<u4").tobytes()
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into little-endian uint32 ids. Raises :class:`VerificationError` if it is corrupt."""
    if not block.startswith(_MAGIC) or zlib.crc32(block[:-4]) != int.from_bytes(
        block[-4:], "little"
    ):
        raise VerificationError("a block of token ids is damaged")
    _, count, alphabet_size, checksum = _HEADER.unpack_from(block)
    num_lanes, num_steps = _lane_shape(count)
    read_offsets = sizes_to_offsets(
        np.frombuffer(block, "<u2", num_lanes, _HEADER.size)
    )[:-1]
    stream = np.frombuffer(block[_HEADER.size + 2 * num_lanes : -4], "<u4").astype(
        np.int64
    )
    code = stream[read_offsets] << _KEPT_BITS | stream[read_offsets + 1] >> _SPARE_BITS
    # The initial 62-bit read is not digit-aligned, so each refill spans two digits.
    refills = (stream[1:-1] & (1 << _SPARE_BITS) - 1) << _KEPT_BITS | stream[
        2:
    ] >> _SPARE_BITS

    model = _ContextMixingModel(alphabet_size, num_lanes)
    range_size = np.full(num_lanes, 1 << _DIGIT_BITS + _KEPT_BITS)
    decoded = np.empty((num_steps, num_lanes), np.int32)
    for step_ids in decoded:
        range_size >>= _TOTAL_BITS
        step_ids[:] = model.locate((code // range_size).astype(np.int32))
        start, width = model.code(step_ids)
        code -= range_size * start
        range_size *= width
        (renorm_lanes,) = (range_size < 1 << _KEPT_BITS).nonzero()
        offsets = read_offsets[renorm_lanes]
        code[renorm_lanes], read_offsets[renorm_lanes] = (
            code[renorm_lanes] << _DIGIT_BITS | refills[offsets],
            offsets + 1,
        )
        range_size[renorm_lanes] <<= _DIGIT_BITS
    ids = _blocked_transpose(decoded, "<u4").ravel()[:count]
    if zlib.crc32(ids) != checksum:
        raise VerificationError("a block did not decode to the ids that were written")
    return ids


def _gather(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Look up indices that are known to be in bounds. Uses ``wrap``, NumPy's cheapest bounds-handling mode."""
    return table.take(indices, -1, None, "wrap")


def _blocked_transpose(matrix: np.ndarray, dtype: type | str) -> np.ndarray:
    """Return a transposed copy, built in chunks of rows that fit in the CPU cache."""
    transposed = np.empty(matrix.shape[::-1], dtype)
    for row in range(0, len(matrix), _STRIP_ROWS):
        transposed[:, row : row + _STRIP_ROWS] = matrix[row : row + _STRIP_ROWS].T
    return transposed


def _lane_shape(count: int) -> tuple[int, int]:
    """Return the number of lanes and the lane length for ``count`` ids."""
    num_lanes = max(1, -(-count // _IDS_PER_LANE))
    return num_lanes, -(-count // num_lanes)
