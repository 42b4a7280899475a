"""Gradient-boosted forecasters: one model for the whole fleet and all horizons."""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import date
from functools import partial
from threading import BoundedSemaphore
from typing import NamedTuple

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cashtide.config import BoostingSettings
from cashtide.errors import NotFittedError, SchemaError
from cashtide.functions.dates import Calendar
from cashtide.functions.sql import literal, with_columns
from cashtide.operators.examples import (
    FEATURES,
    HORIZONS,
    find_non_null_targets,
    horizons_up_to,
    get_latest_base_rows,
    order_sequences,
    build_bases_with_leads,
    recent_history,
    build_scoring_examples,
    select_target_sequences,
    build_training_examples,
)
from cashtide.operators.learner import (
    Encoding,
    TrainingReport,
    running_best_rounds,
    get_split_features,
    train,
    train_in_blocks,
    get_max_mllib_examples,
)
from cashtide.operators.skew import LargeGroups, repartition_for_fan_out
from cashtide.operators.statistics import FleetStatistics, TargetStatistics
from cashtide.session import MAX_CONCURRENT_ACTIONS, run_concurrently, create_local_df
from cashtide.sources.store import (
    Store,
    materialize,
    materialize_partitions,
    scratch_scope,
)

# Target minimum and maximum number of examples per training task.
EXAMPLES_PER_TASK = (50_000, 2_000_000)
# Each training run caches its examples, so limit concurrent runs across all groups of models being fitted.
_TRAINING_SEMAPHORE = BoundedSemaphore(MAX_CONCURRENT_ACTIONS)


class _Model(NamedTuple):
    trees: GBTRegressionModel | None
    encoding: Encoding
    report: TrainingReport
    statistics: TargetStatistics
    bases: DataFrame


class BoostedForecaster:
    """Forecasts one target, by default the order amount, from the :data:`FEATURES` of an ATM and a date.

    The ``calendar`` is stored with the model, so training and scoring use the same holidays.
    """

    def __init__(
        self,
        settings: BoostingSettings = BoostingSettings(),
        target: str = "amount",
        calendar: Calendar = Calendar(),
    ):
        self.settings = settings
        self.target = target
        self.calendar = calendar
        self._fitted: _Model | None = None

    @property
    def fleet(self) -> FleetStatistics:
        """Fleet-wide target statistics from the training orders."""
        return self._model.statistics.fleet

    @property
    def atm_statistics(self) -> DataFrame:
        """Per-ATM target statistics from the training orders."""
        return self._model.statistics.per_atm

    def fit(
        self,
        history: DataFrame,
        validation: DataFrame | None = None,
        statistics: TargetStatistics | None = None,
    ) -> "BoostedForecaster":
        """Train on all order pairs in a materialized, enriched history. With no pairs, fall back to the ATM's median.

        Validation uses the ``validation`` orders if given, and otherwise the examples with the latest target dates.
        Pass ``statistics`` to reuse precomputed statistics for the history.
        """
        return self._train(
            history,
            validation,
            statistics or TargetStatistics.of(history, self.target),
            self.settings,
        )

    @staticmethod
    def fit_together(
        models: Sequence["BoostedForecaster"], history: DataFrame
    ) -> DataFrame:
        """:meth:`fit` several models concurrently, sharing the scans and the sort of the history across targets.

        Returns at least each ATM's latest orders with their carried-forward state, so callers need not rescan for them.
        """
        if not models:
            return history
        spark = history.sparkSession
        targets = list(dict.fromkeys(model.target for model in models))
        non_null_targets = find_non_null_targets(history, targets)
        statistics, recent_orders = run_concurrently(
            spark,
            [
                partial(TargetStatistics.of_each, history, targets),
                partial(recent_history, history, non_null_targets),
            ],
        )
        horizons = horizons_up_to(max(model.settings.max_horizon for model in models))

        def fit_model(
            model: BoostedForecaster, shared_sequences: DataFrame | None
        ) -> None:
            target_sequences = (
                select_target_sequences(shared_sequences, model.target)
                if shared_sequences is not None and model.target in non_null_targets
                else None
            )
            with _TRAINING_SEMAPHORE:
                model._train(
                    history,
                    None,
                    statistics[model.target],
                    model.settings,
                    stored=target_sequences,
                )
            if model.target in non_null_targets:
                model._fitted = model._model._replace(
                    bases=get_latest_base_rows(recent_orders, model.target)
                )

        with scratch_scope():
            shared_sequences = None
            if non_null_targets and _may_need_blocks(history, horizons):
                first_statistics, *extra_statistics = (
                    statistics[target] for target in non_null_targets
                )
                shared_sequences = _materialize_sequences(
                    history,
                    first_statistics,
                    horizons,
                    first_statistics.long_histories,
                    extra_statistics,
                )
            run_concurrently(
                spark, [partial(fit_model, model, shared_sequences) for model in models]
            )
        return recent_orders

    def resume(
        self, history: DataFrame, trees: int, validation: DataFrame | None = None
    ) -> "BoostedForecaster":
        """Resume training a fitted or loaded model, up to ``trees`` trees in total. Existing trees are not refitted.

        The statistics are reused because the trees depend on them. Existing rounds are revalidated as in :meth:`fit`.
        """
        model = self._model
        # Materialize a copy so that saving can overwrite the path that the model was loaded from.
        statistics = TargetStatistics(
            self.target, materialize(model.statistics.per_atm), self.fleet
        )
        warm_start = (model.trees, model.encoding) if model.trees else None
        return self._train(
            history,
            validation,
            statistics,
            replace(self.settings, trees=trees),
            warm_start,
        )

    def predict(
        self, requests: DataFrame, context: DataFrame | None = None
    ) -> DataFrame:
        """Add ``known_atm`` and ``prediction`` to requests (``atm_id``, ``target_date``, optionally ``horizon``).

        Each prediction is based on the ATM's latest order in ``context``, which defaults to the training history.
        ``horizon`` is set to the horizon actually used. Unknown ATMs are also scored by the model.
        """
        model = self._model
        bases = (
            model.bases
            if context is None
            else get_latest_base_rows(context, self.target)
        )
        examples = build_scoring_examples(
            requests, bases, model.statistics, self.settings.max_horizon, self.calendar
        )
        return self._scored(examples).select(
            *dict.fromkeys([*requests.columns, "horizon", "known_atm", "prediction"])
        )

    def predict_at(
        self, requests: DataFrame, horizon: int = 1, context: DataFrame | None = None
    ) -> DataFrame:
        """:meth:`predict` at a fixed horizon, falling back to the mean training target for unknown ATMs."""
        forecasts = self.predict(requests.withColumn("horizon", lit(horizon)), context)
        fleet_mean = literal(max(self.fleet.mean, 0.0))
        return with_columns(
            forecasts, {"prediction": f"IF(known_atm, prediction, {fleet_mean})"}
        )

    def predict_path(
        self,
        atms: DataFrame,
        first_day: date,
        days: int,
        context: DataFrame | None = None,
    ) -> DataFrame:
        """Forecast each distinct ATM daily for ``days`` days from ``first_day``, capped at the maximum horizon."""
        if days < 1:
            raise ValueError("a path needs at least one day")
        requests = with_columns(
            repartition_for_fan_out(atms.select("atm_id").distinct(), ["atm_id"]),
            {
                "horizon": f"explode(sequence(1, {min(days, self.settings.max_horizon)}))"
            },
            {"target_date": f"date_add({literal(first_day)}, horizon - 1)"},
        )
        return self.predict(requests, context)

    def predict_pairs(self, history: DataFrame, horizons: Sequence[int]) -> DataFrame:
        """Predict each order of another history from the order ``horizon`` rows earlier, keeping the actual ``target``.

        The ATM statistics still come from the training history.
        """
        supported_horizons = horizons_up_to(self.settings.max_horizon, horizons)
        examples = build_training_examples(
            build_bases_with_leads(history, self._model.statistics, supported_horizons),
            self.calendar,
            history,
        )
        return self._scored(examples).select(
            "order_id", "atm_id", "horizon", "target_date", "target", "prediction"
        )

    def report(self) -> TrainingReport:
        """Return the training report."""
        return self._model.report

    def rounds(self) -> DataFrame:
        """Return one row per boosting round: validation error, best round so far, and whether its tree is kept."""
        report = self.report()
        round_metrics = enumerate(
            zip(report.round_maes, running_best_rounds(report.round_maes), strict=True),
            start=1,
        )
        rows = [
            (round_no, mae, best_round, round_no <= report.trees_kept)
            for round_no, (mae, best_round) in round_metrics
        ]
        schema = "round_no int, validation_mae double, best_round int, kept boolean"
        return create_local_df(self._model.bases.sparkSession, rows, schema)

    def feature_importance(self) -> DataFrame:
        """Return each feature's importance, as a percentage of the total impurity reduction, and its rank.

        If the model has no splits, all importance is assigned to the anchor feature.
        """
        model = self._model
        importances = (
            model.trees.featureImportances.toArray().tolist() if model.trees else []
        )
        gains = (
            dict(zip(FEATURES, importances, strict=True))
            if any(importances)
            else {model.encoding.anchor: 1.0}
        )
        ranked = sorted(FEATURES, key=lambda name: (-gains.get(name, 0.0), name))
        rows = [
            (name, 100 * gains.get(name, 0.0), rank)
            for rank, name in enumerate(ranked, start=1)
        ]
        return create_local_df(
            model.bases.sparkSession,
            rows,
            "feature string, importance double, importance_rank int",
        )

    def save(self, store: Store, name: str) -> None:
        """Save the trees and everything needed for scoring: features, statistics, latest orders and settings."""
        # Finding the latest orders requires a full history scan, so materialize them for later forecasts.
        model = self._fitted = self._model._replace(
            bases=materialize(self._model.bases)
        )
        writes = [
            partial(store.write, f"{name}/statistics", model.statistics.per_atm),
            partial(store.write, f"{name}/last_orders", model.bases),
        ]
        if model.trees:
            writes.append(
                partial(
                    model.trees.write().overwrite().save, store.path(f"{name}/trees")
                )
            )
        run_concurrently(store.spark, writes)
        metadata = {
            "target": self.target,
            "features": FEATURES,
            "settings": asdict(self.settings),
            "holidays": self.calendar.listed,
            "fleet": self.fleet._asdict(),
            "encoding": asdict(model.encoding),
            "training": self.report()._asdict(),
        }
        store.write(
            f"{name}/description",
            create_local_df(store.spark, [[json.dumps(metadata)]], "json string"),
        )

    @classmethod
    def load(cls, store: Store, name: str) -> "BoostedForecaster":
        """Load a model written by :meth:`save`."""
        metadata = json.loads(store.read(f"{name}/description").first().json)
        if metadata["features"] != FEATURES:
            raise SchemaError(
                f"model {name!r} was trained on other features; train it again"
            )
        calendar = Calendar.of(metadata.get("holidays"))
        forecaster = cls(
            BoostingSettings(**metadata["settings"]), metadata["target"], calendar
        )
        fleet = FleetStatistics(**metadata["fleet"])
        report = TrainingReport(**metadata["training"])
        forecaster._fitted = _Model(
            (
                GBTRegressionModel.load(store.path(f"{name}/trees"))
                if report.trees_kept
                else None
            ),
            Encoding(**metadata["encoding"]),
            report,
            TargetStatistics(
                forecaster.target, store.read(f"{name}/statistics"), fleet
            ),
            store.read(f"{name}/last_orders"),
        )
        return forecaster

    @property
    def _model(self) -> _Model:
        if self._fitted is None:
            raise NotFittedError("fit or load the model first")
        return self._fitted

    def _train(
        self,
        history: DataFrame,
        validation: DataFrame | None,
        statistics: TargetStatistics,
        settings: BoostingSettings,
        earlier: tuple[GBTRegressionModel, Encoding] | None = None,
        stored: DataFrame | None = None,
    ) -> "BoostedForecaster":
        horizons = horizons_up_to(settings.max_horizon)
        result = None
        train_args = (statistics.fleet.mean, settings, earlier)
        with scratch_scope():
            if stored is not None or _may_need_blocks(history, horizons):
                build_sequences = partial(
                    _materialize_sequences, statistics=statistics, horizons=horizons
                )
                train_df = (
                    build_sequences(history, long_histories=statistics.long_histories)
                    if stored is None
                    else stored
                )
                validation_sequences = (
                    None if validation is None else build_sequences(validation)
                )
                result = train_in_blocks(
                    train_df, validation_sequences, horizons, *train_args, self.calendar
                )
            if result is None:
                build_examples = partial(
                    _prepare_examples,
                    statistics=statistics,
                    horizons=horizons,
                    calendar=self.calendar,
                )
                train_df = build_examples(
                    history, long_histories=statistics.long_histories
                )
                result = train(
                    train_df,
                    None if validation is None else build_examples(validation),
                    *train_args,
                )
        self.settings, self._fitted = settings, _Model(
            *result, statistics, get_latest_base_rows(history, self.target)
        )
        return self

    def _scored(self, examples: DataFrame) -> DataFrame:
        trees = self._model.trees
        encoding = self._model.encoding
        if trees is None:
            return with_columns(
                examples, {"correction": "0D"}, {"prediction": encoding.forecast}
            )
        vectors = encoding.with_vectors(examples, get_split_features(trees))
        return with_columns(trees.transform(vectors), {"prediction": encoding.forecast})


def _prepare_examples(
    history: DataFrame,
    statistics: TargetStatistics,
    horizons: Sequence[int],
    calendar: Calendar,
    long_histories: LargeGroups | None = None,
) -> DataFrame:
    """Build training examples from base orders materialized in evenly sized partitions.

    The learner makes many passes over the examples and aligns residuals with them by position. Reading from files
    ensures that a partition has the same rows in the same order when it is recomputed after executor loss.
    """
    bases = build_bases_with_leads(history, statistics, horizons, long_histories)
    partitioned_bases = bases.repartition(
        _choose_num_partitions(history, horizons), "order_id"
    ).sortWithinPartitions("atm_id", "order_id")
    return build_training_examples(materialize(partitioned_bases), calendar, history)


def _may_need_blocks(history: DataFrame, horizons: Sequence[int]) -> bool:
    return history.count() * len(horizons) > get_max_mllib_examples(
        history.sparkSession
    )


def _materialize_sequences(
    history: DataFrame,
    statistics: TargetStatistics,
    horizons: Sequence[int],
    long_histories: LargeGroups | None = None,
    extra_statistics: Sequence[TargetStatistics] = (),
) -> DataFrame:
    """Materialize order sequences in partitions of at most about 100,000 orders, regardless of the horizon count."""
    num_partitions = _choose_num_partitions(history, HORIZONS)
    return materialize_partitions(
        order_sequences(
            history,
            statistics,
            max(horizons),
            num_partitions,
            long_histories,
            extra_statistics,
        )
    )


def _choose_num_partitions(history: DataFrame, horizons: Sequence[int]) -> int:
    """Choose one partition per core, within the size limits of ``EXAMPLES_PER_TASK``."""
    num_examples = history.count() * len(horizons)
    max_partitions, min_partitions = (
        math.ceil(num_examples / size) for size in EXAMPLES_PER_TASK
    )
    return max(
        1,
        min_partitions,
        min(max_partitions, history.sparkSession.sparkContext.defaultParallelism),
    )
