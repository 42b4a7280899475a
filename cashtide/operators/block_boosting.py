"""Block-based gradient boosting for histories too large to store one feature vector per example.

The algorithm follows MLlib: 32 bins per feature, an initial least-squares tree with weight 1, then trees fitted to the
loss gradient. However, Spark processes one row per order rather than per example, and an example takes about 7 bytes.
Tasks aggregate their :mod:`example_blocks` locally, and only the aggregates are sent to the driver.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from cashtide.config import BoostingSettings
from cashtide.functions.dates import Calendar
from cashtide.functions.sql import to_aliased_columns, with_columns
from cashtide.operators import example_blocks
from cashtide.operators.example_blocks import (
    LOT_BITS,
    NUM_SPLIT_BUCKETS,
    LOTS_PER_WORD,
    Binning,
    HorizonGrid,
    LabelConfig,
    Node,
    FeatureScaling,
    Tree,
)
from cashtide.operators.examples import (
    ATM_STATISTICS,
    FEATURES,
    HORIZON_FEATURES,
    LAG_FALLBACKS,
    MAX_SHORT_TERM_HORIZON,
    UNPACKED_STATISTICS,
    date_feature_exprs,
    lag_feature_exprs,
)
from cashtide.operators.statistics import SEASONAL_MEANS
from cashtide.session import create_local_df
from cashtide.sources.store import Store

MAX_BINS = 32
MIN_LEAF_WEIGHT_FRACTION = 0.001
# Approximate sample size for computing quantile bin edges. All examples are then binned and used for training.
QUANTILE_SAMPLE_SIZE = 40_000
# Tasks are relaunched for every level of every tree, so smaller tasks are not worth the scheduling overhead.
_MIN_EXAMPLES_PER_TASK = 3_000_000
# Checkpoint interval in rounds. Limits how much Spark has to recompute after losing an executor.
_ROUNDS_PER_COPY = 20
_EPOCH_DAY_EXPR = "unix_date(target_date) AS day"
_USE_RESIDUAL_SIGN = {"absolute": True, "squared": False}


class ValidationMetrics(NamedTuple):
    """Validation example count and, if nonzero, the mean absolute errors of the model, anchor and flat forecast."""

    examples: int
    mae: float | None = None
    anchor_mae: float | None = None
    flat_mae: float | None = None


def split_bucket_sql(horizon: int | str = "horizon") -> str:
    """Return the SQL expression that hashes an example's base order and horizon to a split bucket."""
    return f"pmod(xxhash64(order_id, {horizon}), {NUM_SPLIT_BUCKETS})"


def profile_sequences(
    sequences: DataFrame, horizons: Sequence[int], anchors: Sequence[str], size: str
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Aggregate the examples of materialized :func:`order_sequences` by horizon, and by date and split bucket.

    All long-term horizons are grouped together. Corrections are the anchor errors divided by ``size``.
    """
    rows, layout = _for_tasks(
        sequences, horizons, {"size": size}, {}, {anchor: anchor for anchor in anchors}
    )
    profile_partition = partial(
        example_blocks.profile,
        grid=_build_horizon_grid(horizons),
        anchors=anchors,
        **layout,
    )
    partial_sums = rows.mapInArrow(
        profile_partition, "horizon int, day int, lot int, sums array<double>"
    )
    error_columns = [
        f"{kind}_{anchor}" for anchor in anchors for kind in ("error", "correction")
    ]
    agg_exprs = {
        name: f"sum(get(sums, {n}))"
        for n, name in enumerate(["examples", *error_columns])
    }
    capped_horizon = (
        f"IF(horizon > {MAX_SHORT_TERM_HORIZON}, {MAX_SHORT_TERM_HORIZON + 1}, horizon)"
    )
    group_keys = {"reach": capped_horizon, "target_date": "date_from_unix_date(day)"}
    totals = partial_sums.groupBy(*to_aliased_columns(group_keys), "lot").agg(
        *to_aliased_columns({**agg_exprs, "targets": "sum(get(sums, 1))"})
    )
    sums = totals.filter("examples > 0").toArrow().to_pandas()
    return sums.dropna(subset="reach").sort_values("reach"), sums.dropna(subset="lot")


def fit_binning(
    sample: DataFrame,
    feature_exprs: Mapping[str, str],
    days: DataFrame,
    horizons: Sequence[int],
    calendar: Calendar,
    earlier: Sequence[Tree] = (),
) -> Binning:
    """Fit quantile bins to a ``sample`` of examples, adding an edge at each split threshold of the ``earlier`` trees.

    The sample must have a ``weight`` column, ``feature_exprs`` maps each feature to the SQL for its encoded value, and
    ``days`` has one row per ``target_date``.
    """
    sample_matrix = _collect_matrix(
        sample.selectExpr(*(feature_exprs[name] for name in FEATURES), "weight")
    )
    nodes = [node for tree in earlier for node in tree.values()]
    bin_edges = [
        np.union1d(
            _compute_bin_edges(sample_matrix[:, n], sample_matrix[:, -1]),
            [node.threshold for node in nodes if node.feature == n],
        )
        for n in range(len(FEATURES))
    ]
    date_features = date_feature_exprs(calendar)
    features_by_group = {
        "day": date_features,
        "horizon": HORIZON_FEATURES,
        "target": SEASONAL_MEANS,
    }
    features_by_group["term"] = [
        name
        for name in FEATURES
        if any(lag in feature_exprs[name] for lag in LAG_FALLBACKS)
    ]
    features_by_group["atm"] = [
        name
        for name in ("atm_id", *ATM_STATISTICS)
        if name not in features_by_group["term"]
    ]
    features_by_group["base"] = [
        name
        for name in FEATURES
        if not any(name in group for group in features_by_group.values())
    ]
    indices_by_group = {
        group: list(map(FEATURES.index, members))
        for group, members in features_by_group.items()
    }

    def build_bin_lookup(
        group: str, keys_df: DataFrame, key_expr: str
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = _collect_matrix(
            with_columns(keys_df, features_by_group[group]).selectExpr(
                key_expr, *(feature_exprs[name] for name in features_by_group[group])
            )
        )
        keys, *columns = rows[rows[:, 0].argsort()].T
        return keys, example_blocks.bin_features(
            bin_edges, indices_by_group[group], columns
        )

    epoch_days, day_bins = build_bin_lookup("day", days, _EPOCH_DAY_EXPR)
    _, horizon_bins = build_bin_lookup(
        "horizon",
        create_local_df(days.sparkSession, zip(horizons), "horizon int"),
        "horizon",
    )
    return Binning(
        bin_edges,
        indices_by_group,
        {"day": day_bins, "horizon": horizon_bins},
        epoch_days,
        _build_horizon_grid(horizons),
    )


def build_example_blocks(
    sequences: DataFrame,
    feature_exprs: Mapping[str, str],
    scaling: FeatureScaling,
    size: str,
    binning: Binning,
    labelling: LabelConfig,
    n_examples: int,
) -> RDD:
    """Pack the examples of materialized :func:`order_sequences` into blocks.

    If an order is flagged ``validates``, all of its examples go to the validation set.
    """

    def get_group_exprs(*groups: str) -> dict[str, str]:
        return {
            f"feature_{n}": feature_exprs[FEATURES[n]]
            for group in groups
            for n in binning.groups[group]
        }

    horizons = binning.grid.horizons.tolist()
    # Spark transfers a single array column faster than the same values in separate columns.
    base_array_expr = f"array({', '.join(get_group_exprs('base').values())})"
    per_order_exprs = {
        "order_id": "coalesce(order_id, 0)",
        "validates": "validates",
        "base": base_array_expr,
    }
    per_atm_exprs = {"size": size, **get_group_exprs("atm")}
    long_term_exprs = {"anchor": scaling.anchor, **get_group_exprs("term")}
    rows, layout = _for_tasks(
        sequences, horizons, per_atm_exprs, per_order_exprs, long_term_exprs
    )
    pack = partial(
        example_blocks.pack,
        binning=binning,
        labelling=labelling,
        scaling=scaling,
        **layout,
    )
    packed = rows.coalesce(math.ceil(n_examples / _MIN_EXAMPLES_PER_TASK)).mapInArrow(
        pack, "block binary"
    )
    return packed.rdd.mapPartitions(example_blocks.unpack)


def boost(
    blocks: RDD,
    binning: Binning,
    settings: BoostingSettings,
    store: Store,
    earlier: Sequence[tuple[Tree, float]] = (),
) -> Iterator[tuple[Tree, float, ValidationMetrics]]:
    """Yield each boosting round's tree, its weight, and the validation metrics of the ensemble so far.

    The ``earlier`` trees are replayed as the first rounds in a single pass. ``store`` is scratch space for checkpoints.
    Closing the iterator unpersists the blocks.
    """
    if settings.loss not in _USE_RESIDUAL_SIGN:
        raise ValueError(
            f"unknown loss {settings.loss!r}; choose from {', '.join(_USE_RESIDUAL_SIGN)}"
        )
    if not all(
        0 < fraction <= 1
        for fraction in (
            settings.learning_rate,
            settings.row_fraction,
            settings.feature_fraction,
        )
    ):
        raise ValueError(
            "the learning rate and the row and feature fractions must be above 0 and at most 1"
        )

    def aggregate_round_sums(blocks: RDD, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the validation sums before round ``number`` and, if that round fits a tree, its root histogram."""
        sampling_params = (
            _get_sampling_params(binning, settings, number)
            if number < settings.trees
            else {}
        )
        sums = blocks.mapPartitions(
            partial(example_blocks.round_sums, **sampling_params)
        )
        return sums.treeReduce(
            lambda acc, x: (acc[0] + x[0], acc[1] + x[1]), _get_reduce_depth(blocks)
        )

    num_rounds = settings.trees
    if earlier:
        blocks = blocks.mapPartitions(
            partial(example_blocks.replay, binning=binning, trees=earlier)
        )
    previous_blocks = blocks = _cached(blocks)
    try:
        if earlier:
            replayed = blocks.mapPartitions(example_blocks.replayed_sums).treeReduce(
                np.add, _get_reduce_depth(blocks)
            )
            yield from (
                (tree, rate, _build_validation_metrics(*sums))
                for (tree, rate), sums in zip(earlier, replayed, strict=True)
            )
        _, root_histogram = (
            aggregate_round_sums(blocks, len(earlier))
            if len(earlier) < num_rounds
            else (None, None)
        )
        for round_index in range(len(earlier), num_rounds):
            tree, rate = _fit_next_tree(
                blocks, binning, settings, round_index, root_histogram
            )
            residual_blocks = blocks.mapPartitions(
                partial(example_blocks.subtract, binning=binning, tree=tree, rate=rate)
            )
            checkpoint_index, rounds_since_checkpoint = divmod(
                round_index + 1, _ROUNDS_PER_COPY
            )
            if not rounds_since_checkpoint and round_index + 1 < num_rounds:
                residual_blocks = _checkpoint_blocks(
                    residual_blocks, store, f"blocks_{checkpoint_index % 2}"
                )
            previous_blocks, blocks = blocks, (
                _cached(residual_blocks)
                if round_index + 1 < num_rounds
                else residual_blocks
            )
            sums, root_histogram = aggregate_round_sums(blocks, round_index + 1)
            previous_blocks.unpersist()
            yield tree, rate, _build_validation_metrics(*sums)
    finally:
        previous_blocks.unpersist()
        blocks.unpersist()


def _build_validation_metrics(count: float, *errors: float) -> ValidationMetrics:
    return ValidationMetrics(
        int(count), *(float(total / count) for total in errors if count)
    )


def _get_sampling_params(
    binning: Binning, settings: BoostingSettings, number: int
) -> dict:
    """Return the binning, gradient and row sampling arguments for the histograms of round ``number``."""
    by_sign = bool(number) and _USE_RESIDUAL_SIGN[settings.loss]
    seed = (settings.seed % 2**64, number)
    return {
        "binning": binning,
        "by_sign": by_sign,
        "fraction": settings.row_fraction,
        "seed": seed,
    }


def _get_reduce_depth(blocks: RDD) -> int:
    return 1 if blocks.getNumPartitions() <= 64 else 2


def _fit_next_tree(
    blocks: RDD,
    binning: Binning,
    settings: BoostingSettings,
    number: int,
    root_histogram: np.ndarray,
) -> tuple[Tree, float]:
    sampling_params = _get_sampling_params(binning, settings, number)

    def compute_histograms(tree: Tree, leaves: list[int]) -> np.ndarray:
        aggregate_partition = partial(
            example_blocks.histograms, tree=tree, leaves=leaves, **sampling_params
        )
        return blocks.mapPartitions(aggregate_partition).treeReduce(
            np.add, _get_reduce_depth(blocks)
        )

    tree = _grow(
        root_histogram[0],
        compute_histograms,
        binning.cuts,
        settings,
        np.random.default_rng(sampling_params["seed"]),
    )
    # The gradient of the squared loss is twice the residual.
    return tree, (
        settings.learning_rate * (1.0 if sampling_params["by_sign"] else 2.0)
        if number
        else 1.0
    )


def _grow(
    root_histogram: np.ndarray,
    compute_histograms: Callable[[Tree, list[int]], np.ndarray],
    bin_edges: Sequence[np.ndarray],
    settings: BoostingSettings,
    rng: np.random.Generator,
) -> Tree:
    """Grow a tree level by level, running one Spark job per level below the root.

    Only the lower-weight child of each split is aggregated. Its sibling is derived by histogram subtraction.
    """
    tree, level_histograms = {1: _make_leaf(root_histogram[:, 0])}, {1: root_histogram}
    for remaining_levels in reversed(range(settings.depth)):
        smaller_children = []
        for node_id, histogram in level_histograms.items():
            feature_mask = rng.permutation(
                len(bin_edges)
            ) < settings.feature_fraction * len(bin_edges)
            if split := _find_best_split(
                histogram, feature_mask, MIN_LEAF_WEIGHT_FRACTION * tree[1].weight
            ):
                feature, split_bin, gain = split
                tree[node_id] = tree[node_id]._replace(
                    feature=feature,
                    threshold=float(bin_edges[feature][split_bin]),
                    gain=gain,
                )
                tree[2 * node_id], tree[2 * node_id + 1] = map(
                    _make_leaf, np.split(histogram[:, feature], [split_bin + 1], axis=1)
                )
                smaller_children.append(
                    min(
                        2 * node_id,
                        2 * node_id + 1,
                        key=lambda child: tree[child].weight,
                    )
                )
        if not smaller_children or not remaining_levels:
            break
        child_histograms = dict(
            zip(
                smaller_children,
                compute_histograms(tree, smaller_children),
                strict=True,
            )
        )
        level_histograms = {
            **child_histograms,
            **{
                child ^ 1: level_histograms[child // 2] - histogram
                for child, histogram in child_histograms.items()
            },
        }
    return tree


def _make_leaf(histogram: np.ndarray) -> Node:
    weight, total = histogram.sum(axis=1).tolist()
    return Node(total / weight if weight else 0.0, weight)


def _find_best_split(
    sums: np.ndarray, feature_mask: np.ndarray, min_leaf_weight: float
) -> tuple[int, int, float] | None:
    """Return the feature, bin and gain of the eligible split with the largest variance reduction, if any."""
    left = sums.cumsum(axis=2)
    right = left[:, :, -1:] - left
    features, split_bins = np.nonzero(
        feature_mask[:, None] & (np.minimum(left[0], right[0]) > min_leaf_weight)
    )
    (left_weight, left_total), (right_weight, right_total) = (
        left[:, features, split_bins],
        right[:, features, split_bins],
    )
    left_fraction = left_weight / (left_weight + right_weight)
    gains = (
        left_fraction
        * (1 - left_fraction)
        * (left_total / left_weight - right_total / right_weight) ** 2
    )
    # Use tolerances so that floating-point error neither creates a split nor breaks a tie.
    if gains.max(initial=0.0) < 1e-18:
        return None
    best = np.argmax(gains >= gains.max() * (1 - 1e-9))
    return int(features[best]), int(split_bins[best]), float(gains[best])


def _compute_bin_edges(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values: all for low cardinality, else those at weighted quantiles."""
    distinct, inverse_indices = np.unique(values, return_inverse=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= MAX_BINS:
        return midpoints
    cumulative_weights = np.bincount(inverse_indices, weights).cumsum()
    return midpoints.take(
        np.searchsorted(
            cumulative_weights,
            cumulative_weights[-1] * np.arange(1, MAX_BINS) / MAX_BINS,
        ),
        mode="clip",
    )


def _collect_matrix(rows: DataFrame) -> np.ndarray:
    table = rows.toDF(*(f"column_{n}" for n in range(len(rows.columns)))).toArrow()
    return np.column_stack([column.to_numpy() for column in table.columns])


def _build_horizon_grid(horizons: Sequence[int]) -> HorizonGrid:
    return HorizonGrid(
        np.array(horizons),
        (np.array(horizons) > MAX_SHORT_TERM_HORIZON).astype(np.intp),
    )


def _orders_per_block(horizons: Sequence[int]) -> int:
    return math.ceil(example_blocks.BLOCK_EXAMPLES / len(horizons))


def _for_tasks(
    sequences: DataFrame,
    horizons: Sequence[int],
    per_atm_exprs: Mapping[str, str],
    once: Mapping[str, str],
    long_term_exprs: Mapping[str, str],
) -> tuple[DataFrame, dict]:
    """Select the task input columns, plus the per-order expressions in ``once``. Lags are computed in the tasks.

    Per-ATM values, long-term values and seasonal means are constant within a sequence, so they are only set on its
    first row. Also returns the layout for the tasks: the names of the constants and the block size.
    """
    shifted_buckets = (
        f"shiftleft({split_bucket_sql(horizon)}, {n % LOTS_PER_WORD * LOT_BITS})"
        for n, horizon in enumerate(horizons)
    )
    packed_buckets = [
        f"{' | '.join(word)} AS lots_{n}"
        for n, word in enumerate(batched(shifted_buckets, LOTS_PER_WORD))
    ]
    constant_exprs = {name: name for name in ("atm_mean", "atm_median")} | dict(
        per_atm_exprs
    )
    constant_exprs |= {f"long_{name}": expr for name, expr in long_term_exprs.items()}
    constants_array = f"concat(array({', '.join(f'double({expr})' for expr in constant_exprs.values())}), weekday_means, month_means)"
    # Few rows need these values, so the identity lambda keeps them out of the code that Spark generates for every row.
    first_row_expr = (
        f"IF(place = 1, transform({constants_array}, entry -> entry), NULL) AS steady"
    )
    rows = with_columns(
        sequences,
        dict.fromkeys(LAG_FALLBACKS, "double(NULL)"),
        UNPACKED_STATISTICS,
        lag_feature_exprs("false"),
    )
    per_order_columns = (f"{expr} AS {name}" for name, expr in once.items())
    columns = [
        "place",
        "borrowed",
        "target",
        _EPOCH_DAY_EXPR,
        first_row_expr,
        *packed_buckets,
        *per_order_columns,
    ]
    return rows.selectExpr(*columns), {
        "steady": list(constant_exprs),
        "size": _orders_per_block(horizons),
    }


def _cached(blocks: RDD) -> RDD:
    """Persist blocks deserialized to avoid compressing them every round and decompressing them at every tree level."""
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _checkpoint_blocks(blocks: RDD, store: Store, name: str) -> RDD:
    """Write the blocks to this training run's scratch store, overwriting checkpoint ``name``, and read them back."""
    file_system, checkpoint_dir = store.locate(store.path(name))
    file_system.delete(checkpoint_dir, True)
    blocks.saveAsPickleFile(store.path(name), batchSize=1)
    return store.spark.sparkContext.pickleFile(store.path(name))
