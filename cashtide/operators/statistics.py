"""Per-ATM and fleet-wide target statistics, used as features by the boosted models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, coalesce

from cashtide.functions.numbers import sample_stddev
from cashtide.functions.sql import literal, to_aliased_columns, with_columns
from cashtide.operators.history import count_long_histories
from cashtide.operators.medians import with_exact_median, with_sorted_median
from cashtide.operators.skew import LargeGroups, skew_aware_join
from cashtide.session import run_concurrently
from cashtide.sources.store import materialize

_ATM_AGGREGATES = {
    "order_count": "count(*)",
    "atm_mean": "avg(value)",
    "atm_std": sample_stddev("value"),
    "atm_min": "min(value)",
    "atm_max": "max(value)",
    "atm_avg_frequency": "coalesce(try_divide(datediff(max(order_date), min(order_date)), count(*) - 1), 0)",
}
_WEEKDAY_MEANS = {
    f"weekday_mean_{day}": f"avg(IF(weekday = {day}, value, NULL))" for day in range(7)
}
_MONTH_MEANS = {
    f"month_mean_{month}": f"avg(IF(month = {month}, value, NULL))"
    for month in range(1, 13)
}
_SEASON_ARRAYS = {
    "weekday_means": f"array({', '.join(_WEEKDAY_MEANS)})",
    "month_means": f"array({', '.join(_MONTH_MEANS)})",
}

# The ATM's means for the weekday and month of `target_date`, falling back to its overall mean.
SEASONAL_MEANS = {
    "atm_weekday_mean": "coalesce(weekday_means[weekday(target_date)], atm_mean)",
    "atm_month_mean": "coalesce(month_means[month(target_date) - 1], atm_mean)",
}


class FleetStatistics(NamedTuple):
    """A target's mean, sample standard deviation and median over all orders."""

    mean: float = 0.0
    std: float = 0.0
    median: float = 0.0


@dataclass(frozen=True)
class TargetStatistics:
    """Per-ATM statistics for one target, with fleet-wide statistics as a fallback for unseen ATMs.

    ``long_histories`` is an intermediate result, retained for reuse by later operations on the same history.
    """

    target: str
    per_atm: DataFrame
    fleet: FleetStatistics
    long_histories: LargeGroups | None = None

    @classmethod
    def of(cls, history: DataFrame, target: str = "amount") -> "TargetStatistics":
        """Compute and materialize statistics for one target from a stored history."""
        return cls.of_each(history, [target])[target]

    @classmethod
    def of_each(
        cls, history: DataFrame, targets: Sequence[str]
    ) -> dict[str, "TargetStatistics"]:
        """Compute and materialize statistics for multiple targets using shared scans."""
        large_groups = count_long_histories(history)
        atm_stats = _compute_atm_statistics(
            history,
            large_groups,
            targets,
            {**_ATM_AGGREGATES, **_WEEKDAY_MEANS, **_MONTH_MEANS},
        )
        per_atm = with_columns(atm_stats, _SEASON_ARRAYS).drop(
            *_WEEKDAY_MEANS, *_MONTH_MEANS
        )
        materialized, fleet_rows = run_concurrently(
            history.sparkSession,
            [
                partial(materialize, per_atm),
                _compute_fleet_statistics(history, targets).collect,
            ],
        )
        fleet_stats = {
            target: FleetStatistics(*values) for target, *values in fleet_rows
        }
        tables = {
            target: materialized.filter(f"target = {literal(target)}").drop("target")
            for target in targets
        }
        return {
            target: cls(
                target,
                tables[target],
                fleet_stats.get(target, FleetStatistics()),
                large_groups,
            )
            for target in targets
        }

    def fallbacks(self) -> dict[str, str]:
        """Return SQL expressions for the model features, filling nulls after a left join with fleet values or 0."""
        fleet_std = literal(self.fleet.std)
        return {
            "atm_mean": f"coalesce(atm_mean, {literal(self.fleet.mean)})",
            "atm_std": f"IF(atm_mean IS NULL, {fleet_std}, {_std_or_default(literal(self.target), fleet_std)})",
            "atm_median": f"coalesce(atm_median, {literal(self.fleet.median)})",
            "atm_avg_frequency": "coalesce(atm_avg_frequency, 0)",
            "order_count": "coalesce(order_count, 0)",
        }


def describe_targets(history: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return ATM and fleet statistics for a stored history, with one row per ATM and ``target``."""
    per_atm = _compute_atm_statistics(
        history, count_long_histories(history), targets, _ATM_AGGREGATES
    )
    joined = per_atm.join(
        broadcast(_compute_fleet_statistics(history, targets)), "target"
    )
    return joined.selectExpr(
        "atm_id",
        "target",
        "order_count",
        "atm_mean",
        f"{_std_or_default('target', 'fleet_std')} AS atm_std",
        "atm_median",
        "atm_min",
        "atm_max",
        "atm_avg_frequency",
        "fleet_mean",
        "fleet_std",
        "fleet_median",
    )


def with_seasonal_means(
    requests: DataFrame, history: DataFrame, target: str = "amount"
) -> DataFrame:
    """Add :data:`SEASONAL_MEANS` to rows with ``atm_id`` and ``target_date``. Unseen ATMs use the fleet mean."""
    aggregates = {"atm_mean": "avg(value)", **_WEEKDAY_MEANS, **_MONTH_MEANS}
    per_atm = (
        _values(history, [target])
        .groupBy("atm_id")
        .agg(*to_aliased_columns(aggregates))
    )
    joined = skew_aware_join(
        requests,
        per_atm.select("atm_id", "atm_mean", *to_aliased_columns(_SEASON_ARRAYS)),
        ["atm_id"],
    )
    imputed = joined.withColumn(
        "atm_mean", coalesce("atm_mean", history.agg(avg(target)).scalar())
    )
    return imputed.select(*requests.columns, *to_aliased_columns(SEASONAL_MEANS))


def detect_constant_targets(history: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return one row per ``target`` with a ``needs_model`` flag and, if it is false, the ``constant`` to forecast.

    The constant is the target's only distinct value, or 0 if the column is missing or all null.
    """
    value_exprs = {
        target: f"double({target if target in history.columns else 'NULL'})"
        for target in targets
    }
    ranges = ", ".join(
        f"({literal(target)}, min({expr}), max({expr}))"
        for target, expr in value_exprs.items()
    )
    return (
        history.selectExpr(f"array({ranges}) AS spans")
        .selectExpr("inline(spans) AS (target, low, high)")
        .selectExpr(
            "target", "(low < high) IS TRUE AS needs_model", "coalesce(low, 0) AS low"
        )
        .selectExpr("target", "needs_model", "IF(needs_model, NULL, low) AS constant")
    )


def _std_or_default(target_expr: str, fleet_std_expr: str) -> str:
    """Return SQL that fills the null ``atm_std`` of single-order ATMs: the fleet value for amounts, 0 for consumption."""
    return f"coalesce(atm_std, IF({target_expr} = 'amount', {fleet_std_expr}, 0))"


def _values(history: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Unpivot to one row per order and ``target``, dropping rows with a null ``value``."""
    stack_args = ", ".join(f"{literal(target)}, double({target})" for target in targets)
    return history.selectExpr(
        "atm_id",
        "order_date",
        "weekday(order_date) AS weekday",
        "month(order_date) AS month",
        f"stack({len(targets)}, {stack_args}) AS (target, value)",
    ).filter("value IS NOT NULL")


def _compute_fleet_statistics(history: DataFrame, targets: Sequence[str]) -> DataFrame:
    aggregates = {
        "fleet_mean": "avg(value)",
        "fleet_std": f"coalesce({sample_stddev('value')}, 0)",
    }
    stats = with_exact_median(
        _values(history, targets), ["target"], "value", aggregates
    )
    return stats.withColumnRenamed("median", "fleet_median")


def _compute_atm_statistics(
    history: DataFrame,
    large_groups: LargeGroups,
    targets: Sequence[str],
    aggregates: Mapping[str, str],
) -> DataFrame:
    keys = ["atm_id", "target"]
    # Repartition before unpivoting to shuffle one row per order instead of one per order and target.
    partitioned = large_groups.other_rows(history).repartition("atm_id")
    result = with_sorted_median(
        _values(partitioned, targets), keys, "value", aggregates
    )
    if large_groups:
        result = result.unionByName(
            with_exact_median(
                _values(large_groups.rows_of(history), targets),
                keys,
                "value",
                aggregates,
            )
        )
    return result.withColumnRenamed("median", "atm_median")
