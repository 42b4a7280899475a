"""Blocks of binned training examples and the per-partition aggregations over them.

A block holds complete order sequences. Its examples form a grid with one row per horizon and one column per base order,
and each target is ``horizon`` columns ahead. Each feature depends on a single key (sequence, order, day or horizon), so
bin indices are stored once per key, and sums are aggregated by key before being added to the feature histograms.

This module is pickled by value for the executors, so it must not import the rest of the package.
"""

import pickle
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_EXAMPLES = 400_000
# Examples with the same target date are bucketed so that the train/validation split can fall within a day.
NUM_SPLIT_BUCKETS = 40
# An order's split buckets ("lots") are packed into 64-bit words, as Spark's row transfer cost grows with the value count.
LOT_BITS, LOTS_PER_WORD = 6, 10
# Features are accumulated in pairs as long as their joint histogram has at most this many cells.
_MAX_JOINT_HISTOGRAM_CELLS = 40_000


class Node(NamedTuple):
    """A tree node with its examples' mean ``value`` and ``weight``. Examples with ``feature <= threshold`` go left."""

    value: float
    weight: float
    feature: int | None = None
    threshold: float = 0.0
    gain: float = 0.0


# Nodes keyed by ID. The root is 1, and the children of n are 2n and 2n + 1.
Tree = dict[int, Node]
# A grid of `residuals` with `train` and `validate` masks, per-order `sizes` and `days`, sequence
# `lengths`, and the `bins` of both orders and sequences.
Block = dict
# Arrays keyed by column name, with one value per order.
ColumnArrays = dict[str, np.ndarray]


class HorizonGrid(NamedTuple):
    """Forecast ``horizons`` in ascending order and their ``terms``: 0 for short-term, 1 for long-term."""

    horizons: np.ndarray
    terms: np.ndarray

    def later(self, values: np.ndarray) -> np.ndarray:
        """Return the lead of the per-order ``values`` at each horizon, zero-padded past the last order."""
        padded = np.concatenate([values, np.zeros(self.horizons[-1], values.dtype)])
        return np.lib.stride_tricks.sliding_window_view(padded, len(values))[self.horizons]

    def pairs(self, rows: ColumnArrays) -> np.ndarray:
        """Return a mask of valid examples: base and target share a sequence, and the base order is not ``borrowed``."""
        positions = rows["place"]
        return (self.later(positions) == positions + self.horizons[:, None].astype(positions.dtype)) & ~rows["borrowed"]

    def lots(self, rows: ColumnArrays) -> np.ndarray:
        """Unpack each example's split bucket."""
        offsets = (divmod(n, LOTS_PER_WORD) for n in range(len(self.horizons)))
        buckets = [(rows[f"lots_{word}"] >> LOT_BITS * offset).astype(np.uint8) for word, offset in offsets]
        return np.stack(buckets) & (2**LOT_BITS - 1)


class LabelConfig(NamedTuple):
    """Label settings: the ``typical`` correction per horizon and the ``fleet_size`` that corresponds to a weight of 1.

    Examples after the ``last_training`` (day, bucket) are used for validation. The constant baseline is ``training_mean``.
    """

    typical: np.ndarray
    fleet_size: float
    last_training: tuple[int, int]
    training_mean: float


class FeatureScaling(NamedTuple):
    """Normalization of the short-term features listed in ``names``.

    The ``levels`` are centered on the ``anchor``. Both ``levels`` and ``amounts`` are divided by ATM size.
    """

    names: Sequence[str]
    anchor: str
    levels: Sequence[str]
    amounts: Sequence[str]

    def of(self, name: str, known: ColumnArrays, sizes: np.ndarray) -> np.ndarray:
        """Return the scaled value of feature ``name`` for each order."""
        if name in self.levels:
            return (known[name] - known[self.anchor]) / sizes
        return known[name] / sizes if name in self.amounts else known[name]


class Binning(NamedTuple):
    """Each feature's sorted bin edges (``cuts``) and the feature indices in each of six ``groups``.

    Features are grouped by what they depend on: ``atm``, ``base`` order, ``term`` (base order in the short term, ATM in
    the long term), ``target`` order, target ``day`` or ``horizon``. For the last two, ``shared`` holds each feature's
    bin indices for the sorted ``days`` or horizons.
    """

    cuts: Sequence[np.ndarray]
    groups: dict[str, list[int]]
    shared: dict[str, np.ndarray]
    days: np.ndarray
    grid: HorizonGrid


def bin_features(bin_edges: Sequence[np.ndarray], features: Sequence[int], columns: Iterable[np.ndarray]) -> np.ndarray:
    """Bin one column of values per feature and return one row of bin indices per feature."""
    return np.stack([_digitize(bin_edges[n], column) for n, column in zip(features, columns, strict=True)])


def profile(
    batches: Iterable[pa.RecordBatch], grid: HorizonGrid, anchors: Sequence[str], size: int, steady: Sequence[str] = ()
) -> list[pa.RecordBatch]:
    """Aggregate a partition into ``sums`` by ``horizon``, and by ``day`` and split bucket (``lot``).

    Horizon sums hold the example count, then each anchor's absolute error, both raw and normalized by ATM size. Bucket
    sums hold the example count and the target total.
    """
    by_horizon, by_bucket = np.zeros((1 + 2 * len(anchors), len(grid.horizons))), defaultdict(float)
    for rows in (_to_column_arrays(table, steady) for table in _rebatch_by_sequence(batches, size)):
        example_mask, targets, short_features = grid.pairs(rows), grid.later(rows["target"]), compute_short_term_features(rows)
        by_term = [short_features, {anchor: rows[f"long_{anchor}"] for anchor in anchors}]
        for row, term in enumerate(grid.terms):
            order_indices = np.flatnonzero(example_mask[row])
            actuals, sizes = targets[row].take(order_indices), rows["size"].take(order_indices)
            errors = (np.abs(actuals - by_term[term][anchor].take(order_indices)) for anchor in anchors)
            by_horizon[:, row] += len(order_indices), *(metric.sum() for error in errors for metric in (error, error / sizes))
        days, day_indices = np.unique(rows["day"], return_inverse=True)
        buckets = (grid.later(day_indices * NUM_SPLIT_BUCKETS) + grid.lots(rows))[example_mask]
        sums = [np.bincount(buckets, weights, len(days) * NUM_SPLIT_BUCKETS) for weights in (None, targets[example_mask])]
        for day, day_sums in zip(days.tolist(), np.column_stack(sums).reshape(-1, NUM_SPLIT_BUCKETS, 2)):
            by_bucket[day] += day_sums
    records = [(horizon, None, None, sums) for horizon, sums in zip(grid.horizons.tolist(), by_horizon.T.tolist())]
    records += [(None, day, bucket, sums) for day, day_sums in by_bucket.items() for bucket, sums in enumerate(day_sums.tolist()) if sums[0]]
    field_types = {"horizon": pa.int32(), "day": pa.int32(), "lot": pa.int32(), "sums": pa.list_(pa.float64())}
    return [pa.record_batch([list(column) for column in zip(*records)], schema=pa.schema(field_types))]


def pack(
    batches: Iterable[pa.RecordBatch],
    binning: Binning,
    labelling: LabelConfig,
    size: int,
    steady: Sequence[str] = (),
    scaling: FeatureScaling | None = None,
) -> list[pa.RecordBatch]:
    """Serialize a partition's sequences into pickled blocks of about ``size`` orders.

    All input is read before any output is written, so that the worker's socket is never full in both directions.
    """
    tables = _rebatch_by_sequence(batches, size)
    blocks = (pickle.dumps(_block(_to_column_arrays(table, steady), binning, labelling, scaling)) for table in tables)
    return [pa.record_batch({"block": pa.array([block], pa.binary())}) for block in blocks]


def compute_short_term_features(rows: ColumnArrays) -> ColumnArrays:
    """Return each order's lag and rolling features along with its ATM's median. Requires complete sequences.

    Sums run from the oldest order to the newest to match the floating-point rounding of Spark's window functions.
    """
    positions, values, days = rows["place"], rows["target"], rows["day"]
    lagged = [np.where(positions > lag, np.roll(values, lag), 0.0) for lag in range(10)]
    mean_5, mean_10 = (sum(reversed(lagged[:count])) / np.minimum(positions, count) for count in (5, 10))
    count, mean, sum_sq_dev = np.minimum(positions, 5), 0.0, 0.0
    for lag in reversed(range(5)):
        delta = lagged[lag] - mean
        mean_update = delta / np.maximum(count - lag, 1)
        mean, sum_sq_dev = mean + mean_update, sum_sq_dev + delta * (delta - mean_update)
    return {
        "atm_median": rows["atm_median"],
        "last_amount": values,
        "prev_amount": np.where(positions > 1, lagged[1], rows["atm_mean"]),
        "rolling_mean_5cmd": mean_5,
        "rolling_mean_10cmd": mean_10,
        "rolling_std_5cmd": np.where(positions > 1, np.sqrt(sum_sq_dev / np.maximum(count - 1, 1)), 0.0),
        "recent_trend": mean_5 - mean_10,
        "days_since_last": np.where(positions > 1, days - np.roll(days, 1), 0.0),
    }


def get_seasonal_means(rows: ColumnArrays) -> list[np.ndarray]:
    """Look up the ATM's weekday mean and monthly mean for each order."""
    days, sequence_ids = rows["day"].astype(np.int64), np.cumsum(rows["place"] == 1) - 1
    # Day 0 is the Unix epoch: Thursday, 1 January 1970.
    weekdays, months = (days + 3) % 7, days.view("datetime64[D]").astype("datetime64[M]").view(np.int64) % 12
    return [rows["seasons"][sequence_ids, column] for column in (weekdays, 7 + months)]


def unpack(rows: Iterable[Sequence[bytes]]) -> list[Block]:
    """Deserialize the blocks produced by :func:`pack`."""
    return [pickle.loads(block) for (block,) in rows]


def subtract(blocks: Iterable[Block], binning: Binning, tree: Tree, rate: float) -> list[Block]:
    """Return the blocks with the tree's predictions, scaled by the learning ``rate``, subtracted from the residuals."""
    leaves = [node_id for node_id, node in tree.items() if node.feature is None]
    leaf_updates = np.array([0.0, *(rate * tree[leaf].value for leaf in leaves)], np.float32)

    def update_residuals(block: Block) -> Block:
        leaf_assignments = _slots(block, binning, tree, leaves, np.ones(block["residuals"].shape, bool))
        residuals = block["residuals"] - np.stack([leaf_updates.take(row) for row in leaf_assignments])
        return {**block, "residuals": residuals, "replayed": None}

    return [update_residuals(block) for block in blocks]


def replay(blocks: Iterable[Block], binning: Binning, trees: Sequence[tuple[Tree, float]]) -> list[Block]:
    """Apply ``trees`` to each block in order, storing the :func:`validation_sums` after each tree in ``replayed``."""

    def apply_trees(block: Block) -> Block:
        sums = []
        for tree, rate in trees:
            (block,) = subtract([block], binning, tree, rate)
            sums.append(validation_sums(block))
        return {**block, "replayed": np.array(sums)}

    return [apply_trees(block) for block in blocks]


def replayed_sums(blocks: Iterable[Block]) -> list[np.ndarray | int]:
    """Total the validation sums that :func:`replay` stored in a partition's blocks."""
    return [sum(block["replayed"] for block in blocks)]


def validation_sums(block: Block) -> np.ndarray:
    """Return the validation example count and the total absolute errors of the model, anchor and constant baseline."""
    count, anchor_error, constant_error = block["rivals"]
    model_error = 0.0
    for residuals, mask, scale in zip(block["residuals"], _unpack_flags(block, "validate"), block["typical"]):
        order_indices = np.flatnonzero(mask)
        model_error += scale * (np.abs(residuals.take(order_indices)) * block["sizes"].take(order_indices).astype(float)).sum()
    return np.array([count, model_error * block["fleet_size"], anchor_error, constant_error])


def histograms(
    blocks: Iterable[Block],
    binning: Binning,
    tree: Tree,
    leaves: list[int],
    by_sign: bool,
    fraction: float,
    seed: Sequence[int],
) -> list[np.ndarray]:
    """Sum training weights and weighted residuals (or their signs, if ``by_sign``) by leaf, feature and bin.

    The tree trains on a ``fraction`` of the examples, sampled with ``seed``. The two sums are held as the real and
    imaginary parts of a complex number so that both accumulate in a single pass.
    """
    groups, width = binning.groups, max(map(len, binning.cuts)) + 1
    accumulator, by_day = _HistogramAccumulator(len(leaves), width), np.zeros(len(leaves) * len(binning.days), complex)
    by_horizon = np.zeros((len(binning.grid.horizons), len(leaves)), complex)
    for block in blocks:
        leaf_assignments = _slots(block, binning, tree, leaves, _sample_training_examples(block, fraction, seed))
        short_term, long_term, by_base, by_target = _aggregate_by_order(block, binning.grid, leaf_assignments, by_sign, by_horizon)
        bins, sequence_ids = block["bins"], np.repeat(np.arange(len(block["lengths"])), block["lengths"])
        accumulator.add(groups["base"], bins["base"], by_base)
        accumulator.add(groups["atm"], bins["atm"], by_base.merged(sequence_ids))
        accumulator.add(groups["term"], bins["short"], short_term)
        accumulator.add(groups["term"], bins["long"], long_term.merged(sequence_ids))
        accumulator.add(groups["target"], bins["target"], by_target)
        day_cells = by_target.leaves * len(binning.days) + block["days"].take(by_target.keys)
        np.add.at(by_day, day_cells, by_target.amounts)
    accumulator.add(groups["day"], binning.shared["day"], _Amounts.of(by_day, len(binning.days)))
    accumulator.add(groups["horizon"], binning.shared["horizon"], _Amounts.of(by_horizon.T.ravel(), len(by_horizon)))
    by_feature = accumulator.by_feature(len(binning.cuts))
    return [np.stack([by_feature.real, by_feature.imag]).transpose(2, 0, 1, 3)]


def round_sums(blocks: Iterable[Block], **histogram_kwargs) -> list[tuple[np.ndarray, np.ndarray | float]]:
    """Compute :func:`validation_sums` and, optionally, the next tree's root :func:`histograms` in a single pass."""
    validation_totals = np.zeros(4)

    def accumulate_validation(block: Block) -> Block:
        validation_totals[:] += validation_sums(block)
        return block

    if not histogram_kwargs:
        return [(sum(map(validation_sums, blocks), validation_totals), 0.0)]
    (root_histograms,) = histograms(map(accumulate_validation, blocks), tree={1: Node(0.0, 0.0)}, leaves=[1], **histogram_kwargs)
    return [(validation_totals, root_histograms)]


def _sample_training_examples(block: Block, fraction: float, seed: Sequence[int]) -> np.ndarray:
    """Return a mask of sampled training examples. Drawing 16 bits each is several times faster than drawing floats."""
    train_mask = _unpack_flags(block, "train")
    draws = np.random.PCG64([*seed, block["seed"]]).random_raw(train_mask.size // 4 + 1).view(np.uint16)
    return train_mask & (draws[: train_mask.size].reshape(train_mask.shape) <= round(fraction * (2**16 - 1)))


class _Amounts(NamedTuple):
    """Sparse sums (``amounts``) for the (leaf, key) pairs that have examples, sorted by leaf and key."""

    leaves: np.ndarray
    keys: np.ndarray
    amounts: np.ndarray

    @classmethod
    def of(cls, table: np.ndarray, n_keys: int, cells: np.ndarray | None = None) -> "_Amounts":
        """Build from a flattened (leaf, key) table, or from a compacted table that holds only the given ``cells``."""
        nonempty = np.flatnonzero(table.real > 0)
        cells = nonempty if cells is None else cells.take(nonempty)
        leaves = cells // n_keys
        return cls(leaves, cells - leaves * n_keys, table.take(nonempty))

    def merged(self, key_mapping: np.ndarray) -> "_Amounts":
        """Roll up the sums to the coarser keys in ``key_mapping``, which must be non-decreasing."""
        keys = key_mapping.take(self.keys)
        is_group_start = np.ones(len(keys), bool)
        is_group_start[1:] = (keys[1:] != keys[:-1]) | (self.leaves[1:] != self.leaves[:-1])
        starts = np.flatnonzero(is_group_start)
        return _Amounts(self.leaves.take(starts), keys.take(starts), np.add.reduceat(self.amounts, starts))


class _HistogramAccumulator:
    """Accumulate sums by feature, leaf and bin. Pairing features in joint histograms halves the scattered writes."""

    def __init__(self, n_leaves: int, width: int):
        self.n_leaves, self.width, self.tables = n_leaves, width, {}
        self.together = 2 if n_leaves * width**2 <= _MAX_JOINT_HISTOGRAM_CELLS else 1

    def add(self, features: Sequence[int], bins: np.ndarray, by_key: _Amounts) -> None:
        """Add (leaf, key) sums to the histograms, using ``bins`` to look up each feature's bin by key."""
        cells_per_leaf = self.width**self.together
        offsets = by_key.leaves * cells_per_leaf
        for feature_ids, (first_bins, *other_bins) in zip(batched(features, self.together), batched(bins, self.together)):
            joint_bins = first_bins * np.uint16(self.width) + other_bins[0] if other_bins else first_bins
            if feature_ids not in self.tables:
                self.tables[feature_ids] = np.zeros(self.n_leaves * cells_per_leaf, complex)
            np.add.at(self.tables[feature_ids], offsets + joint_bins.take(by_key.keys), by_key.amounts)

    def by_feature(self, n_features: int) -> np.ndarray:
        """Marginalize the joint histograms into sums indexed by feature, leaf and bin."""
        sums = np.zeros((n_features, self.n_leaves, self.width), complex)
        for feature_ids, table in self.tables.items():
            joint_histogram = table.reshape(self.n_leaves, -1, self.width)
            for feature, other_axis in zip(reversed(feature_ids), (1, 2)):
                sums[feature] += joint_histogram.sum(axis=other_axis)
        return sums


def _aggregate_by_order(
    block: Block, grid: HorizonGrid, leaf_assignments: np.ndarray, by_sign: bool, by_horizon: np.ndarray
) -> tuple[_Amounts, _Amounts, _Amounts, _Amounts]:
    """Return sums by base order (short-term, long-term, combined) and target order. Updates ``by_horizon`` in place."""
    n_leaves, n_orders = by_horizon.shape[1], leaf_assignments.shape[1]
    order_indices = [np.flatnonzero(row) for row in leaf_assignments > 0]
    leaves = [row.take(indices).astype(np.intp) - 1 for row, indices in zip(leaf_assignments, order_indices)] if n_leaves > 1 else None
    cells = [indices + leaf * n_orders for indices, leaf in zip(order_indices, leaves)] if leaves else order_indices
    base_cells, base_positions = _compact_cells(cells, n_leaves, n_orders)
    target_cells, target_positions = _compact_cells([indices + horizon for indices, horizon in zip(cells, grid.horizons)], n_leaves, n_orders)
    by_term, by_target = np.zeros((2, len(base_cells)), complex), np.zeros(len(target_cells), complex)
    sizes = block["sizes"].astype(float)
    for row, (indices, term) in enumerate(zip(order_indices, grid.terms)):
        weights, residuals = sizes.take(indices) * block["typical"][row], block["residuals"][row].take(indices)
        stats = np.empty(len(indices), complex)
        stats.real, stats.imag = weights, np.copysign(weights, residuals) if by_sign else weights * residuals
        if leaves:
            np.add.at(by_horizon[row], leaves[row], stats)
        else:
            by_horizon[row] += stats.sum()
        np.add.at(by_term[term], base_positions[row], stats)
        np.add.at(by_target, target_positions[row], stats)
    by_base = (_Amounts.of(table, n_orders, base_cells) for table in (*by_term, by_term[0] + by_term[1]))
    return *by_base, _Amounts.of(by_target, n_orders, target_cells)


def _compact_cells(cells: list[np.ndarray], n_leaves: int, n_orders: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the cells to retain from a (leaf, order) table and the positions of the given ``cells`` among them.

    An order's examples reach only a few leaves of a deep tree, so a dense table would be nearly empty.
    """
    if n_leaves <= 2:
        return np.arange(n_leaves * n_orders), cells
    is_used, positions = np.zeros(n_leaves * n_orders, bool), np.empty(n_leaves * n_orders, np.int32)
    for indices in cells:
        is_used[indices] = True
    used_cells = np.flatnonzero(is_used)
    positions[used_cells] = np.arange(len(used_cells))
    return used_cells, [positions.take(indices).astype(np.intp) for indices in cells]


def _slots(block: Block, binning: Binning, tree: Tree, leaves: list[int], example_mask: np.ndarray) -> np.ndarray:
    """Return each example's 1-based index into ``leaves``, or 0 if it is masked out or reaches another leaf."""
    leaf_assignments = np.zeros(example_mask.shape, np.min_scalar_type(len(leaves)))
    path_nodes = {leaf >> shift for leaf in leaves for shift in range(leaf.bit_length())}
    stack = [(1, example_mask)]
    while stack:
        node_id, node_mask = stack.pop()
        if tree[node_id].feature is None:
            leaf_assignments += node_mask.view(np.uint8) * leaf_assignments.dtype.type(leaves.index(node_id) + 1)
        else:
            right_mask = node_mask & _right_split_mask(block, binning, tree[node_id])
            children = (2 * node_id, node_mask ^ right_mask), (2 * node_id + 1, right_mask)
            stack += [child for child in children if child[0] in path_nodes]
    return leaf_assignments


def _right_split_mask(block: Block, binning: Binning, node: Node) -> np.ndarray:
    group, features = next(item for item in binning.groups.items() if node.feature in item[1])
    bins, feature_index = {**block["bins"], **binning.shared}, features.index(node.feature)
    split_bin = int(np.searchsorted(binning.cuts[node.feature], node.threshold))
    if group == "term":
        by_term = bins["short"][feature_index] > split_bin, np.repeat(bins["long"][feature_index] > split_bin, block["lengths"])
        return np.stack(by_term)[binning.grid.terms]
    above_threshold = bins[group][feature_index] > split_bin
    if group == "atm":
        return np.repeat(above_threshold, block["lengths"])
    if group == "base":
        return above_threshold
    if group == "horizon":
        return np.tile([[False], [True]], len(block["days"]))[above_threshold.astype(np.intp)]
    return binning.grid.later(above_threshold.take(block["days"]) if group == "day" else above_threshold)


def _unpack_flags(block: Block, name: str) -> np.ndarray:
    return np.unpackbits(block[name], axis=1, count=len(block["days"])).view(bool)


def _rebatch_by_sequence(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Yield tables of about ``size`` rows, splitting only at sequence boundaries."""
    buffered, last_position = [], 0
    for batch in batches:
        positions = np.concatenate([[last_position], batch["place"].to_numpy()])
        starts, last_position = np.flatnonzero(positions[1:] == 1), positions[-1]
        if ((positions[1:] != 1) & (np.diff(positions) != 1)).any():
            raise ValueError("a sequence of orders did not reach its task whole, so examples would be lost")
        while len(split_points := starts[starts >= size - sum(map(len, buffered))]):
            yield pa.Table.from_batches([*buffered, batch[: split_points[0]]])
            buffered, batch, starts = [], batch[split_points[0] :], split_points - split_points[0]
        buffered.append(batch)
    if any(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def _to_column_arrays(table: pa.Table, steady: Sequence[str]) -> ColumnArrays:
    """Convert a table of complete sequences to NumPy arrays.

    The ``steady`` columns are constant per sequence and arrive in one array on its first order. The rest of that array,
    the ATM's ``seasons``, stays one row per sequence. The ``base`` order features are transposed to one row per feature.
    """
    rows = {name: table[name].to_numpy() for name in table.column_names if name not in ("steady", "base")}
    if "base" in table.column_names:
        rows["base"] = _list_array_to_matrix(table["base"], len(table)).T.copy()
    lengths = np.diff(np.flatnonzero(rows["place"] == 1), append=len(table))
    static_values = _list_array_to_matrix(table["steady"], len(lengths))
    static_columns = {name: np.repeat(column, lengths) for name, column in zip(steady, static_values.T)}
    return {**rows, **static_columns, "seasons": static_values[:, len(steady) :]}


def _list_array_to_matrix(arrays: pa.ChunkedArray, count: int) -> np.ndarray:
    """Convert a list column to a matrix with one row for each of its ``count`` non-null arrays."""
    return arrays.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(count, -1)


def _block(rows: ColumnArrays, binning: Binning, labelling: LabelConfig, scaling: FeatureScaling) -> Block:
    def bin_sequence_features(group: str, prefix: str = "") -> np.ndarray:
        features = binning.groups[group]
        return bin_features(binning.cuts, features, (rows[f"{prefix}feature_{n}"][starts] for n in features))

    short_features, base_bins = compute_short_term_features(rows), bin_features(binning.cuts, binning.groups["base"], rows["base"])
    short_bins = bin_features(binning.cuts, binning.groups["term"], (scaling.of(n, short_features, rows["size"]) for n in scaling.names))
    target_bins = bin_features(binning.cuts, binning.groups["target"], get_seasonal_means(rows))
    grid, (last_day, last_bucket) = binning.grid, labelling.last_training
    days, sizes, starts = rows["day"], rows["size"], np.flatnonzero(rows["place"] == 1)
    example_mask, targets = grid.pairs(rows), grid.later(rows["target"])
    after_cutoff = grid.later(days > last_day) | grid.later(days == last_day) & (grid.lots(rows) > last_bucket)
    validation_mask = example_mask & (after_cutoff | rows["validates"])
    anchor_residuals = targets - np.stack([short_features[scaling.anchor], rows["long_anchor"]])[grid.terms]
    constant_residuals = targets[validation_mask] - labelling.training_mean
    sequence_bins = {"atm": bin_sequence_features("atm"), "long": bin_sequence_features("term", "long_")}
    return {
        "residuals": (anchor_residuals / (sizes * labelling.typical[:, None])).astype(np.float32),
        "train": np.packbits(example_mask & ~validation_mask, axis=1),
        "validate": np.packbits(validation_mask, axis=1),
        "sizes": (sizes / labelling.fleet_size).astype(np.float32),
        "typical": labelling.typical,
        "fleet_size": labelling.fleet_size,
        "days": _downcast_counts(np.searchsorted(binning.days, days).clip(max=len(binning.days) - 1)),
        "lengths": np.diff(starts, append=len(days)).astype(np.int32),
        "bins": {"base": base_bins, "short": short_bins, "target": target_bins, **sequence_bins},
        "rivals": (len(constant_residuals), np.abs(anchor_residuals[validation_mask]).sum(), np.abs(constant_residuals).sum()),
        "seed": abs(int(rows["order_id"][0])),
    }


def _digitize(bin_edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Count the bin edges below each value. With few edges, comparing against all of them is faster than binary search."""
    if len(bin_edges) > 64 or not np.isfinite(bin_edges).all():
        return _downcast_counts(np.searchsorted(bin_edges, values))
    bins = np.full(len(values), len(bin_edges), np.uint8)
    for edge in bin_edges:
        bins -= (values <= edge).view(np.uint8)
    return bins


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))
