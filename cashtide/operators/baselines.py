"""Baseline forecasters.

A baseline is a formula over a few statistics of a series, such as its mean or last value. :func:`fit` aggregates the
statistics of all given baselines together, so seven models cost about as much as one, and forecasting is a join. By
default there is one series per ATM; additional keys give each fold or denomination its own series.

Every baseline forecasts 0 for an unseen series.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_add

from cashtide.errors import NotFittedError
from cashtide.functions.numbers import slope, snap_to_zero
from cashtide.functions.sql import literal, to_aliased_columns, with_columns
from cashtide.operators.history import RECENCY, get_recent_orders
from cashtide.operators.skew import repartition_for_fan_out, skew_aware_join
from cashtide.schema import HISTORY_SORT_KEYS
from cashtide.sources.store import materialize

# Inclusive lookback window for weekly seasonality, in days before the target date.
LAST_WEEK = (4, 10)


class Baseline(ABC):
    """Base class for baselines. Statistics are named SQL aggregates of ``value``.

    Models share statistics by name, so the same name must always refer to the same aggregate.
    """

    name: str
    # Number of most recent orders that `recent_figures` uses.
    depth = 0

    def history_figures(self) -> dict[str, str]:
        """Return the aggregate expressions over the whole series."""
        return {}

    def recent_figures(self) -> dict[str, str]:
        """Return the aggregate expressions over the latest orders, which are ranked by ``recency`` starting at 1."""
        return {}

    def last_week_figures(self) -> dict[str, str]:
        """Return the aggregate expressions over orders 4 to 10 days (``days_before``) before the target date."""
        return {}

    @abstractmethod
    def forecast(self) -> str:
        """Return the SQL that forecasts ``target_date`` from the statistics, which are null for an unseen series."""


_LAST_VALUE = {"last_value": f"max(IF({RECENCY} = 1, value, NULL))"}


class Naive(Baseline):
    """Forecasts the last observed value."""

    name = "Naive"
    depth = 1

    def recent_figures(self) -> dict[str, str]:
        return _LAST_VALUE

    def forecast(self) -> str:
        return "coalesce(last_value, 0)"


class HistoricalMean(Baseline):
    """Forecasts the mean of all observed values."""

    name = "Historical_Mean"

    def history_figures(self) -> dict[str, str]:
        return {"mean_value": "avg(value)"}

    def forecast(self) -> str:
        return "coalesce(mean_value, 0)"


class MovingAverage(Baseline):
    """Forecasts the mean of the last ``orders`` values."""

    def __init__(self, orders: int = 7):
        if orders < 1:
            raise ValueError("a moving average needs at least one order")
        self.name = f"Moving_Average_{orders}cmd"
        self.depth = orders

    def recent_figures(self) -> dict[str, str]:
        return {
            f"mean_of_{self.depth}": f"avg(IF({RECENCY} <= {self.depth}, value, NULL))"
        }

    def forecast(self) -> str:
        return f"coalesce(mean_of_{self.depth}, 0)"


class WeekdayMean(Baseline):
    """Forecasts the mean for the same weekday or, if it has no orders, the unweighted mean of the weekday means."""

    name = "Weekday_Mean"
    basis = (
        "CASE WHEN weekday_means[weekday(target_date)] IS NOT NULL THEN 'weekday' "
        "WHEN weekday_means IS NOT NULL THEN 'other_weekdays' ELSE 'unknown_atm' END"
    )

    def history_figures(self) -> dict[str, str]:
        means = [
            f"avg(IF(weekday(order_date) = {day}, value, NULL))" for day in range(7)
        ]
        total = " + ".join(f"coalesce({mean}, 0)" for mean in means)
        weekday_count = " + ".join(f"int({mean} IS NOT NULL)" for mean in means)
        return {
            "weekday_means": f"array({', '.join(means)})",
            "mean_weekday": f"try_divide({total}, {weekday_count})",
        }

    def forecast(self) -> str:
        return "coalesce(weekday_means[weekday(target_date)], mean_weekday, 0)"


class SeasonalNaive(Baseline):
    """Forecasts the value of the first order placed exactly one week earlier.

    Falls back to the mean of the orders within three days of that date, and then to 0.
    """

    name = "Seasonal_Naive"
    basis = (
        "CASE WHEN week_ago IS NOT NULL THEN 'same_day' "
        "WHEN about_a_week_ago IS NOT NULL THEN 'nearby_days' ELSE 'none' END"
    )

    def last_week_figures(self) -> dict[str, str]:
        return {
            "week_ago": "min_by(value, IF(days_before = 7, order_id, NULL))",
            "about_a_week_ago": "avg(value)",
        }

    def forecast(self) -> str:
        return "coalesce(week_ago, about_a_week_ago, 0)"


class Trend(Baseline):
    """Forecasts the last value plus elapsed days times the per-order slope of the last ``orders`` values.

    Negative forecasts are clipped to 0.
    """

    TOLERANCE = 1e-6

    def __init__(self, orders: int = 30):
        if orders < 1:
            raise ValueError("a trend needs at least one order")
        self.name = f"Trend_{orders}cmd"
        self.depth = orders
        self.slope = snap_to_zero(f"coalesce(slope_of_{orders}, 0)", self.TOLERANCE)

    def recent_figures(self) -> dict[str, str]:
        value = f"IF({RECENCY} <= {self.depth}, value, NULL)"
        count = f"count({value})"
        slope_expr = slope(
            count, f"sum({value})", f"-sum({value} * {RECENCY})", f"-({count} + 1) / 2"
        )
        return {
            **_LAST_VALUE,
            "last_date": "max(order_date)",
            f"slope_of_{self.depth}": slope_expr,
        }

    def forecast(self) -> str:
        extrapolated = (
            f"last_value + slope_of_{self.depth} * datediff(target_date, last_date)"
        )
        return snap_to_zero(f"greatest({extrapolated}, 0)", self.TOLERANCE)


class Ensemble(Baseline):
    """Forecasts the weighted mean of other baselines, with equal weights by default."""

    name = "Ensemble_Baseline"

    def __init__(
        self, members: Sequence[Baseline], weights: Sequence[float] | None = None
    ):
        weights = (
            [1.0] * len(members)
            if weights is None
            else [float(weight) for weight in weights]
        )
        if len(weights) != len(members):
            raise ValueError(
                f"{len(weights)} weights were given for {len(members)} members"
            )
        if sum(weights) <= 0 or min(weights) < 0:
            raise ValueError(
                "weights cannot be negative, and at least one must be positive"
            )
        self.members = list(members)
        self.weights = weights
        self.depth = max(member.depth for member in members)

    def history_figures(self) -> dict[str, str]:
        return {
            name: expr
            for member in self.members
            for name, expr in member.history_figures().items()
        }

    def recent_figures(self) -> dict[str, str]:
        return {
            name: expr
            for member in self.members
            for name, expr in member.recent_figures().items()
        }

    def last_week_figures(self) -> dict[str, str]:
        return {
            name: expr
            for member in self.members
            for name, expr in member.last_week_figures().items()
        }

    def forecast(self) -> str:
        terms = [
            f"{literal(w)} * {member.forecast()}"
            for member, w in zip(self.members, self.weights, strict=True)
        ]
        return f"(({' + '.join(terms)}) / {literal(sum(self.weights))})"


# Models compared in backtests.
DEFAULT_BASELINES = (
    Naive(),
    HistoricalMean(),
    MovingAverage(5),
    MovingAverage(10),
    WeekdayMean(),
    SeasonalNaive(),
    Trend(30),
)


@dataclass(frozen=True)
class FittedBaselines:
    """Baselines and their statistics: one table per series, one per series and target date, each None if unused."""

    models: Sequence[Baseline]
    keys: Sequence[str]
    by_series: DataFrame | None
    by_day: DataFrame | None

    def stored(self) -> "FittedBaselines":
        """Return a copy with the statistics materialized, for reuse across many batches of requests."""
        tables = [
            table if table is None else materialize(table)
            for table in (self.by_series, self.by_day)
        ]
        return FittedBaselines(self.models, self.keys, *tables)

    def with_figures(self, requests: DataFrame) -> DataFrame:
        """Join the fitted statistics onto requests, which must contain the series keys and ``target_date``."""
        if self.by_series is not None:
            requests = skew_aware_join(requests, self.by_series, self.keys)
        return self._with_day_figures(requests)

    def daily_figures(self, start: date, end: date) -> DataFrame:
        """Return the :meth:`with_figures` output for every series in ``by_series`` and every date in a range."""
        date_exprs = {
            "target_date": f"explode(sequence({literal(start)}, {literal(end)}))"
        }
        return self._with_day_figures(
            with_columns(repartition_for_fan_out(self.by_series, self.keys), date_exprs)
        )

    def forecast(self, requests: DataFrame) -> DataFrame:
        """Add one forecast column per model to the requests, named after the model."""
        forecasts = {model.name: model.forecast() for model in self.models}
        return self.with_figures(requests).select(
            *requests.columns, *to_aliased_columns(forecasts)
        )

    def forecast_by_model(self, requests: DataFrame) -> DataFrame:
        """Return forecasts in long format: one row per request and ``model``, with its ``prediction``."""
        return self.with_figures(requests).selectExpr(
            *requests.columns, unpivot_predictions_sql(self.models)
        )

    def _with_day_figures(self, requests: DataFrame) -> DataFrame:
        return (
            requests
            if self.by_day is None
            else skew_aware_join(requests, self.by_day, [*self.keys, "target_date"])
        )


def unpivot_predictions_sql(models: Sequence[Baseline]) -> str:
    """Build a ``stack`` expression that turns a row of statistics into one (``model``, ``prediction``) row per model."""
    forecasts = ", ".join(
        f"{literal(model.name)}, double({model.forecast()})" for model in models
    )
    return f"stack({len(models)}, {forecasts}) AS (model, prediction)"


def fit(
    models: Sequence[Baseline],
    history: DataFrame,
    target: str = "amount",
    keys: Sequence[str] = ("atm_id",),
    first_day: Column | None = None,
) -> FittedBaselines:
    """Fit baselines to the ``target`` of every series. Evaluation is deferred until forecasts are needed.

    ``first_day`` is an optional expression over the keys that gives the earliest target date. It lets the seasonal
    baseline skip orders that only affect earlier dates.
    """
    ensemble = Ensemble(models)
    values = history.selectExpr(*keys, *HISTORY_SORT_KEYS, f"{target} AS value")
    by_series = by_day = None
    if agg_exprs := ensemble.history_figures():
        by_series = values.groupBy(*keys).agg(*to_aliased_columns(agg_exprs))
    if agg_exprs := ensemble.recent_figures():
        recent_stats = (
            get_recent_orders(values, ensemble.depth, keys)
            .groupBy(*keys)
            .agg(*to_aliased_columns(agg_exprs))
        )
        by_series = (
            recent_stats
            if by_series is None
            else by_series.join(recent_stats, list(keys))
        )
    if agg_exprs := ensemble.last_week_figures():
        # Explode each order into the seven target dates it contributes to, turning a range join into an equi-join.
        min_lag, max_lag = LAST_WEEK
        relevant_values = (
            values
            if first_day is None
            else values.filter(date_add("order_date", max_lag) >= first_day)
        )
        lagged_values = with_columns(
            relevant_values,
            {"days_before": f"explode(sequence({min_lag}, {max_lag}))"},
            {"target_date": "order_date + days_before"},
        )
        by_day = lagged_values.groupBy(*keys, "target_date").agg(
            *to_aliased_columns(agg_exprs)
        )
    return FittedBaselines(models, keys, by_series, by_day)


class BaselineForecaster:
    """Adapts one baseline and target to the common ``fit``/``predict`` interface. No forecast horizon is used."""

    def __init__(self, model: Baseline, target: str = "amount"):
        self.model, self.target = model, target
        self._fitted: FittedBaselines | None = None

    def fit(self, history: DataFrame) -> "BaselineForecaster":
        """Fit the baseline to every ATM in the order history."""
        self._fitted = fit([self.model], history, self.target)
        return self

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to the requests (``atm_id``, ``target_date``)."""
        if self._fitted is None:
            raise NotFittedError("fit the baseline first")
        return self._fitted.forecast(requests).withColumnRenamed(
            self.model.name, "prediction"
        )
