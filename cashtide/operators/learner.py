"""Train gradient-boosted trees with Spark MLlib, or with block-based boosting for large training sets."""

import math
import re
from collections.abc import Container, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
from py4j.java_gateway import JavaObject
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from cashtide.config import BoostingSettings
from cashtide.errors import ShortHistoryError
from cashtide.functions.dates import Calendar
from cashtide.functions.metrics import mean_absolute_error
from cashtide.functions.sql import (
    literal,
    to_aliased_columns,
    with_columns,
    with_feature_vector,
)
from cashtide.operators import block_boosting
from cashtide.operators.block_boosting import (
    MAX_BINS,
    MIN_LEAF_WEIGHT_FRACTION,
    QUANTILE_SAMPLE_SIZE,
    ValidationMetrics,
    split_bucket_sql,
)
from cashtide.operators.example_blocks import LabelConfig, Node, FeatureScaling, Tree
from cashtide.operators.examples import (
    FEATURES,
    MAX_SHORT_TERM_HORIZON,
    build_examples_from_sequences,
)
from cashtide.session import create_local_df
from cashtide.sources.store import Store, materialize

# Candidate baseline forecasts. The one with the lowest error one order ahead is selected as the anchor.
ANCHOR_FEATURES = ("atm_median", "rolling_mean_10cmd", "last_amount")
# Features in the same unit as the target. All are scaled by ATM size, and level features are centered on the anchor.
LEVEL_FEATURES = (
    "atm_median",
    "last_amount",
    "prev_amount",
    "rolling_mean_5cmd",
    "rolling_mean_10cmd",
)
SPREAD_FEATURES = ("atm_std", "rolling_std_5cmd", "recent_trend")

# Target encoding smoothing: the order count at which an ATM's mean and the fleet mean have equal weight.
ENCODING_PRIOR_ORDERS = 10
# Session option: the maximum number of training examples passed to MLlib as vectors. Larger sets use block boosting.
VECTOR_EXAMPLES_OPTION = "spark.cashtide.vectorExamples"
DEFAULT_VECTOR_EXAMPLES = 500_000
# A power of two, so scaling introduces no rounding error.
_RESIDUAL_SCALE_FACTOR = 2.0**-40
_COUNTERWEIGHTS = 2_000
_COUNTERWEIGHT_SHARE = 1e-9


@dataclass(frozen=True)
class Encoding:
    """Feature, label and sample weight transformations for the model.

    Targets vary far more across ATMs than across days, and under absolute loss each tree changes a forecast by at most
    the learning rate. The model therefore learns a correction to a baseline (``anchor``) forecast, scaled by the ATM's
    size times the ``typical`` relative correction for the horizon; the last entry applies to all longer horizons.
    Weighting examples by that scale keeps the loss equivalent to the unscaled absolute error.
    """

    fleet_mean: float
    anchor: str
    typical: Sequence[float] = (1.0,)

    @property
    def correction(self) -> str:
        """SQL expression for the label: the scaled difference between the target and the anchor."""
        return f"(target - {self.anchor}) / {self._unit}"

    @property
    def weight(self) -> str:
        """SQL expression for the sample weight."""
        return f"{self._unit} / {literal(self.fleet_size)}"

    @property
    def forecast(self) -> str:
        """SQL expression that converts the predicted ``correction`` to a non-negative forecast."""
        return f"greatest({self.anchor} + correction * {self._unit}, 0)"

    def with_vectors(
        self, examples: DataFrame, selected_features: Container[str] = FEATURES
    ) -> DataFrame:
        """Add the ``features`` vector. Features not in ``selected_features`` are set to 0 to avoid computing them."""
        return with_feature_vector(
            examples,
            [
                expr if name in selected_features else "0D"
                for name, expr in self.values().items()
            ],
        )

    def labelled(self, examples: DataFrame) -> DataFrame:
        """Add the ``features``, ``label`` and ``weight`` columns."""
        return with_columns(
            self.with_vectors(examples),
            {"label": self.correction, "weight": self.weight},
        )

    def values(self) -> dict[str, str]:
        """Return the SQL expression for each encoded feature, keyed by name."""
        # The ATM ID is a categorical feature whose cardinality is too high for trees to split on directly.
        # Use target encoding, smoothed towards the fleet mean.
        prior = literal(ENCODING_PRIOR_ORDERS * self.fleet_mean)
        return {
            **{name: f"double({name})" for name in FEATURES},
            "atm_id": f"(order_count * atm_mean + {prior}) / (order_count + {ENCODING_PRIOR_ORDERS})",
            **{
                name: f"({name} - {self.anchor}) / {self.size}"
                for name in LEVEL_FEATURES
            },
            **{
                name: f"{name} / {self.size}"
                for name in (self.anchor, *SPREAD_FEATURES)
            },
        }

    def scaling(self, names: Sequence[str]) -> FeatureScaling:
        """Return the equivalent of :meth:`values` for tasks that hold lag features and the ATM median as arrays."""
        return FeatureScaling(
            names,
            self.anchor,
            [name for name in LEVEL_FEATURES if name != self.anchor],
            (self.anchor, *SPREAD_FEATURES),
        )

    @property
    def fleet_size(self) -> float:
        """The scale, in target units, that corresponds to a sample weight of 1."""
        return abs(self.fleet_mean) or 1.0

    @property
    def size(self) -> str:
        """SQL expression for the ATM's size, offset to keep it away from zero."""
        return f"(abs(atm_mean) + {literal(0.05 * self.fleet_size)})"

    @property
    def _unit(self) -> str:
        horizon_scale = f"array({', '.join(map(literal, self.typical))})[least(horizon, {len(self.typical)}) - 1]"
        return f"({self.size} * {horizon_scale})"


class TrainingReport(NamedTuple):
    """Dataset and model sizes for a training run, plus mean absolute errors (MAE) on the validation set, if any.

    ``round_maes`` holds the MAE after each round until training stopped. ``anchor_mae`` is the MAE of the baseline
    forecast that the model corrects, and ``flat_mae`` is the MAE of always predicting the mean training target.
    """

    n_examples: int
    n_validation: int
    n_features: int
    trees_kept: int
    round_maes: Sequence[float]
    anchor_mae: float | None = None
    flat_mae: float | None = None

    @property
    def validation_mae(self) -> float | None:
        """The validation MAE of the final model, which is truncated to the best round."""
        return min(self.round_maes, default=None)


def train(
    examples: DataFrame,
    validation_df: DataFrame | None,
    fleet_mean: float,
    settings: BoostingSettings,
    warm_start: tuple[GBTRegressionModel, Encoding] | None = None,
) -> tuple[GBTRegressionModel | None, Encoding, TrainingReport]:
    """Train until early stopping or the tree limit, then truncate the model to the best validation round.

    If ``validation_df`` is None, the examples with the latest target dates are held out for validation. If the
    validation set is empty, all trees are kept. With no examples, the model is None and the anchor is the forecast.
    Trees from a ``warm_start`` model form the first rounds and count towards the tree limit.

    Both DataFrames must come from :func:`build_training_examples` with no intervening shuffle.
    """
    horizon_stats, bucket_stats = _profile_examples(examples, fleet_mean)
    if bucket_stats.empty and warm_start:
        raise ShortHistoryError("the history has no pair of orders to train on")
    if bucket_stats.empty:
        return (
            None,
            Encoding(fleet_mean, ANCHOR_FEATURES[0]),
            TrainingReport(0, 0, 0, 0, []),
        )
    train_buckets = bucket_stats
    if validation_df is None:
        validation_filter, train_buckets = _split_validation_by_time(
            bucket_stats, settings.validation_share
        )
        examples, validation_df = examples.filter(
            f"NOT ({validation_filter})"
        ), examples.filter(validation_filter)
    model, encoding = warm_start or (
        None,
        _select_best_encoding(horizon_stats, fleet_mean),
    )
    examples = encoding.labelled(examples)
    validation_df = encoding.labelled(validation_df)

    n_training = int(train_buckets.examples.sum())
    baselines = (
        encoding.anchor,
        literal(float(train_buckets.targets.sum()) / n_training),
    )
    metrics = validation_df.selectExpr(
        "count(*)",
        "avg(weight)",
        *(mean_absolute_error("target", baseline) for baseline in baselines),
    )
    n_validation, mean_weight, *baseline_maes = metrics.first()
    model, losses = _fit_with_early_stopping(
        examples, validation_df if n_validation else None, settings, model
    )
    maes = [loss * mean_weight * encoding.fleet_size for loss in losses]
    sizes = (
        n_training + n_validation,
        n_validation,
        model.numFeatures,
        model.getNumTrees,
    )
    return model, encoding, TrainingReport(*sizes, maes, *baseline_maes)


def get_max_mllib_examples(spark: SparkSession) -> int:
    """Return the maximum number of training examples to fit with MLlib."""
    return int(spark.conf.get(VECTOR_EXAMPLES_OPTION, str(DEFAULT_VECTOR_EXAMPLES)))


def train_in_blocks(
    sequences: DataFrame,
    validation_df: DataFrame | None,
    horizons: Sequence[int],
    fleet_mean: float,
    settings: BoostingSettings,
    warm_start: tuple[GBTRegressionModel, Encoding] | None = None,
    calendar: Calendar = Calendar(),
) -> tuple[GBTRegressionModel, Encoding, TrainingReport] | None:
    """Train like :func:`train`, using block boosting on all examples from persisted :func:`order_sequences`.

    Return None if the training set is small enough for MLlib.
    """
    spark = sequences.sparkSession
    size_expr = Encoding(fleet_mean, ANCHOR_FEATURES[0]).size
    horizon_stats, bucket_stats = block_boosting.profile_sequences(
        sequences, horizons, ANCHOR_FEATURES, size_expr
    )
    validation_filter = "false"
    train_buckets = bucket_stats
    if validation_df is None and not bucket_stats.empty:
        validation_filter, train_buckets = _split_validation_by_time(
            bucket_stats, settings.validation_share
        )
    n_training = int(train_buckets.examples.sum())
    if n_training <= max(get_max_mllib_examples(spark), 0):
        return None
    model, encoding = warm_start or (
        None,
        _select_best_encoding(horizon_stats, fleet_mean),
    )
    initial_trees = (
        [
            (_from_mllib_node(tree.rootNode()), weight)
            for tree, weight in _get_weighted_trees(model)
        ]
        if model
        else []
    )

    target_dates = create_local_df(
        spark, zip(bucket_stats.target_date.unique()), "target_date date"
    )
    combined = with_columns(sequences, {"validates": "false"})
    if validation_df is not None:
        target_dates = target_dates.union(
            validation_df.select("target_date")
        ).distinct()
        combined = combined.unionByName(
            with_columns(validation_df, {"validates": "true"})
        )
    sample_filter = (
        f"pmod(xxhash64(order_id), {max(1, n_training // QUANTILE_SAMPLE_SIZE)}) = 0"
    )
    sample = build_examples_from_sequences(
        sequences, sample_filter, horizons, calendar
    ).filter(f"NOT ({validation_filter})")
    sample = with_columns(sample, {"weight": encoding.weight})
    feature_exprs = encoding.values()
    binning = block_boosting.fit_binning(
        sample,
        feature_exprs,
        target_dates,
        horizons,
        calendar,
        [tree for tree, _ in initial_trees],
    )

    cutoff_date, cutoff_bucket = max(zip(train_buckets.target_date, train_buckets.lot))
    label_config = LabelConfig(
        np.take(encoding.typical, np.array(horizons) - 1, mode="clip"),
        encoding.fleet_size,
        ((cutoff_date - date(1970, 1, 1)).days, int(cutoff_bucket)),
        float(train_buckets.targets.sum()) / n_training,
    )
    n_examples = int(bucket_stats.examples.sum())
    scaling = encoding.scaling([FEATURES[index] for index in binning.groups["term"]])
    blocks = block_boosting.build_example_blocks(
        combined, feature_exprs, scaling, size_expr, binning, label_config, n_examples
    )
    rounds = block_boosting.boost(
        blocks, binning, settings, Store.scratch(spark), initial_trees
    )
    model, maes, metrics = _truncate_to_best_round(spark, rounds, settings.patience)
    sizes = (
        n_training + metrics.examples,
        metrics.examples,
        model.numFeatures,
        model.getNumTrees,
    )
    return (
        model,
        encoding,
        TrainingReport(*sizes, maes, metrics.anchor_mae, metrics.flat_mae),
    )


def get_split_features(trees: GBTRegressionModel) -> set[str]:
    """Return the features used in at least one split. No other feature affects a forecast."""
    return {
        FEATURES[int(index)]
        for index in re.findall(r"If \(feature (\d+) ", trees.toDebugString)
    }


def running_best_rounds(errors: Sequence[float]) -> list[int]:
    """For each round, return the 1-based round with the lowest error so far, preferring the earliest on ties."""
    return [
        best_round
        for _, best_round in accumulate(
            ((error, n) for n, error in enumerate(errors, start=1)), min
        )
    ]


def find_early_stopping_round(errors: Sequence[float], patience: int) -> int | None:
    """Return the first round at which the error has not improved for ``patience`` rounds, or None."""
    return next(
        (
            n
            for n, best_round in enumerate(running_best_rounds(errors), start=1)
            if n - best_round >= patience
        ),
        None,
    )


def _truncate_to_best_round(
    spark: SparkSession,
    rounds: Iterator[tuple[Tree, float, ValidationMetrics]],
    patience: int,
) -> tuple[GBTRegressionModel, list[float], ValidationMetrics]:
    """Return the model truncated to the best round, the validation MAE of every round run, and the last metrics."""
    trees, maes = [], []
    with closing(rounds):
        for tree, weight, metrics in rounds:
            trees.append((tree, weight))
            maes += [metrics.mae] if metrics.examples else []
            if find_early_stopping_round(maes, patience):
                break
    best_trees = trees[: running_best_rounds(maes)[-1]] if maes else trees
    return (
        _build_gbt_model(
            spark,
            [(_to_mllib_tree(spark, tree), weight) for tree, weight in best_trees],
        ),
        maes,
        metrics,
    )


def _fit_with_early_stopping(
    examples: DataFrame,
    validation_df: DataFrame | None,
    settings: BoostingSettings,
    initial_model: GBTRegressionModel | None,
) -> tuple[GBTRegressionModel, list[float]]:
    """Return the model truncated to the best round, and the weighted validation loss per round until stopping.

    MLlib stops at the first tree that brings no improvement and has no warm start. Trees are therefore trained in
    batches, each fitted to the residuals of the previous ones. Residuals are persisted so no tree is applied twice.
    """
    store = Store.scratch(examples.sparkSession)
    batches = []
    losses = []
    batch = initial_model or _fit_tree_batch(examples, settings, 0)
    while True:
        batches.append(batch)
        n_trees = sum(model.getNumTrees for model in batches)
        losses += (
            []
            if validation_df is None
            else batch.evaluateEachIteration(validation_df, "absolute")
        )
        if (
            stop_round := find_early_stopping_round(losses, settings.patience)
        ) or n_trees >= settings.trees:
            best_round = (
                running_best_rounds(losses[:stop_round])[-1] if losses else n_trees
            )
            return (
                _build_gbt_model(
                    store.spark, _get_weighted_trees(*batches)[:best_round]
                ),
                losses[:stop_round],
            )
        examples = store.write(
            f"training_{len(batches) % 2}", _compute_residuals(batch, examples)
        )
        validation_df = (
            None
            if validation_df is None
            else store.write(
                f"validation_{len(batches) % 2}",
                _compute_residuals(batch, validation_df),
            )
        )
        batch = _fit_tree_batch(examples, settings, n_trees)


def _fit_tree_batch(
    examples: DataFrame, settings: BoostingSettings, completed_rounds: int
) -> GBTRegressionModel:
    """Fit the next ``2 * patience`` trees, or all remaining trees if fewer than ``3 * patience`` are left.

    MLlib starts every fit with a least-squares tree at full weight, which would undo earlier progress under absolute
    loss. That tree is therefore forced to predict zero and then dropped. Subsequent trees depend only on the signs of
    the residuals, so they match those from a single uninterrupted fit.
    """
    remaining = settings.trees - completed_rounds
    rounds = remaining if remaining < 3 * settings.patience else 2 * settings.patience
    if not completed_rounds or settings.loss != "absolute":
        return _build_regressor(settings, rounds, completed_rounds).fit(examples)
    regressor = (
        _build_regressor(settings, 1 + rounds, completed_rounds)
        .setStepSize(settings.learning_rate * _RESIDUAL_SCALE_FACTOR)
        .setMinInfoGain(_RESIDUAL_SCALE_FACTOR)
    )
    model = regressor.fit(
        _neutralize_initial_tree(examples, reach=settings.learning_rate * rounds)
    )
    return _build_gbt_model(
        examples.sparkSession,
        [
            (tree, weight / _RESIDUAL_SCALE_FACTOR)
            for tree, weight in _get_weighted_trees(model)[1:]
        ],
    )


def _neutralize_initial_tree(residuals: DataFrame, reach: float) -> DataFrame:
    """Transform the residuals so that a least-squares tree fitted to them predicts zero.

    Residuals are scaled down until no split meets the minimum gain, leaving a single leaf that predicts their mean.
    Extra rows with negligible weight shift that mean to 0; there are many of them so that row sampling does not bias
    it. Outliers are clipped to ``reach``, the batch's maximum total step, beyond which their magnitude has no effect.
    """
    clipped = with_columns(
        residuals,
        {
            "label": f"greatest(-{reach}D, least(label, {reach}D)) * {_RESIDUAL_SCALE_FACTOR}D"
        },
    )
    offset_row = clipped.selectExpr(
        "first(features) AS features",
        f"-sum(weight * label) / sum(weight) / {_COUNTERWEIGHT_SHARE}D AS label",
        f"sum(weight) * {_COUNTERWEIGHT_SHARE}D / {_COUNTERWEIGHTS} AS weight",
    )
    replicated = with_columns(
        offset_row, {"copy": f"explode(sequence(1, {_COUNTERWEIGHTS}))"}
    ).drop("copy")
    return clipped.unionByName(materialize(replicated))


def _compute_residuals(trees: GBTRegressionModel, examples: DataFrame) -> DataFrame:
    return trees.transform(examples).selectExpr(
        "features", "label - correction AS label", "weight"
    )


def _build_regressor(
    settings: BoostingSettings, rounds: int, completed_rounds: int
) -> GBTRegressor:
    return GBTRegressor(
        maxIter=rounds,
        stepSize=settings.learning_rate,
        maxDepth=settings.depth,
        maxBins=MAX_BINS,
        subsamplingRate=settings.row_fraction,
        featureSubsetStrategy=str(float(settings.feature_fraction)),
        lossType=settings.loss,
        seed=settings.seed + completed_rounds,
        minWeightFractionPerNode=MIN_LEAF_WEIGHT_FRACTION,
        weightCol="weight",
        predictionCol="correction",
    )


def _get_weighted_trees(*models: GBTRegressionModel) -> list[tuple[JavaObject, float]]:
    return [
        pair
        for model in models
        for pair in zip(model._java_obj.trees(), model.treeWeights, strict=True)
    ]


def _from_mllib_node(node: JavaObject, node_id: int = 1) -> Tree:
    """Convert an MLlib subtree to a ``Tree``, keeping only the fields needed for prediction."""
    if not node.numDescendants():
        return {node_id: Node(node.prediction(), 0.0)}
    split_node = Node(
        node.prediction(), 0.0, node.split().featureIndex(), node.split().threshold()
    )
    return {
        node_id: split_node,
        **_from_mllib_node(node.leftChild(), 2 * node_id),
        **_from_mllib_node(node.rightChild(), 2 * node_id + 1),
    }


def _to_mllib_tree(spark: SparkSession, tree: Tree) -> JavaObject:
    """Convert a ``Tree`` to an MLlib tree that supports persistence, prediction and feature importances.

    Weights and gains are populated, but impurities are not.
    """
    package = spark._jvm.org.apache.spark
    leaf_cls = package.ml.tree.LeafNode
    internal_cls = package.ml.tree.InternalNode
    split_cls = package.ml.tree.ContinuousSplit
    calculator_cls = package.mllib.tree.impurity.VarianceCalculator

    def build_node(node_id: int) -> JavaObject:
        node = tree[node_id]
        stats = spark.sparkContext._gateway.new_array(spark._jvm.double, 3)
        stats[0], stats[1], stats[2] = node.weight, node.weight * node.value, math.nan
        if node.feature is None:
            return leaf_cls(node.value, math.nan, calculator_cls(stats, 0))
        children = build_node(2 * node_id), build_node(2 * node_id + 1)
        return internal_cls(
            node.value,
            math.nan,
            node.gain,
            *children,
            split_cls(node.feature, node.threshold),
            calculator_cls(stats, 0),
        )

    return package.ml.regression.DecisionTreeRegressionModel(
        build_node(1), len(FEATURES)
    )


def _build_gbt_model(
    spark: SparkSession, weighted_trees: Sequence[tuple[JavaObject, float]]
) -> GBTRegressionModel:
    """Build a GBT model from weighted trees. MLlib exposes this constructor only on the JVM."""
    regression = spark._jvm.org.apache.spark.ml.regression
    new_array = spark.sparkContext._gateway.new_array
    java_types = regression.DecisionTreeRegressionModel, spark._jvm.double
    trees, weights = (
        new_array(java_type, len(weighted_trees)) for java_type in java_types
    )
    for index, (tree, weight) in enumerate(weighted_trees):
        trees[index], weights[index] = tree, weight
    model = regression.GBTRegressionModel(
        "boosted_trees", trees, weights, len(FEATURES)
    )
    return GBTRegressionModel(model.set(model.weightCol(), "weight")).setPredictionCol(
        "correction"
    )


def _profile_examples(
    examples: DataFrame, fleet_mean: float
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Aggregate example statistics by horizon and by (target date, split bucket) in a single pass."""
    aggregates = {
        "examples": "count(*)",
        "targets": "sum(target)",
        **{
            f"error_{anchor}": f"sum(abs(target - {anchor}))"
            for anchor in ANCHOR_FEATURES
        },
        **{
            f"correction_{anchor}": f"sum(abs({Encoding(fleet_mean, anchor).correction}))"
            for anchor in ANCHOR_FEATURES
        },
    }
    bucketed = with_columns(
        examples,
        {
            "reach": f"least(horizon, {MAX_SHORT_TERM_HORIZON + 1})",
            "lot": split_bucket_sql(),
        },
    )
    grouped = bucketed.groupingSets(
        [["reach"], ["target_date", "lot"]], "reach", "target_date", "lot"
    )
    stats = grouped.agg(*to_aliased_columns(aggregates)).toArrow().to_pandas()
    return stats.dropna(subset="reach").sort_values("reach"), stats.dropna(subset="lot")


def _select_best_encoding(horizon_stats: pd.DataFrame, fleet_mean: float) -> Encoding:
    anchor = min(
        ANCHOR_FEATURES, key=lambda name: horizon_stats[f"error_{name}"].iloc[0]
    )
    mean_corrections = horizon_stats[f"correction_{anchor}"] / horizon_stats.examples
    # Three significant digits are enough for a scale factor and make the model independent of summation order.
    return Encoding(
        fleet_mean,
        anchor,
        [max(float(f"{value:.3g}"), 1e-6) for value in mean_corrections],
    )


def _split_validation_by_time(
    bucket_stats: pd.DataFrame, fraction: float
) -> tuple[str, pd.DataFrame]:
    """Return a SQL filter for the latest ``fraction`` of examples, and the earlier training buckets (at least one)."""
    buckets = bucket_stats.sort_values(["target_date", "lot"])
    train_buckets = buckets[
        buckets.examples.cumsum() - buckets.examples
        < (1 - fraction) * buckets.examples.sum()
    ]
    cutoff_date = literal(train_buckets.target_date.iloc[-1])
    cutoff_bucket = int(train_buckets.lot.iloc[-1])
    return (
        f"target_date > {cutoff_date} OR target_date = {cutoff_date} AND {split_bucket_sql()} > {cutoff_bucket}",
        train_buckets,
    )
