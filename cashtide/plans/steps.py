"""Pipeline step registry and runner. Steps exchange data only through the store, so a run can resume from any step."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from cashtide.config import Settings
from cashtide.plans import (
    analysis,
    boosting,
    enrichment,
    forecasting,
    ingestion,
    replenishment,
    updates,
)
from cashtide.sources.store import Store, scratch_scope

log = logging.getLogger(__name__)


def _ingest(store: Store, settings: Settings) -> DataFrame:
    raw = ingestion.load_source(store, settings)
    return ingestion.ingest(
        store, raw, settings.cleaning, settings.keep_snapshots, settings.csv_copies
    )


def _enrich(store: Store, settings: Settings) -> DataFrame:
    calendar = enrichment.configured_calendar(store, settings)
    return enrichment.enrich(
        store, settings.keep_snapshots, settings.csv_copies, calendar
    )


# Each step writes its outputs and returns the primary one.
STEPS: dict[str, Callable[[Store, Settings], DataFrame]] = {
    "ingestion": _ingest,
    "enrichment": _enrich,
    "analysis": lambda store, _: analysis.analyse_fleet(store),
    "baselines": lambda store, _: forecasting.rank_baselines(store),
    "boosting": lambda store, s: boosting.backtest_amount_model(store, s.boosting),
    "update": lambda store, s: updates.apply_new_exports(
        store, ingestion.load_source(store, s), s.cleaning
    ),
    "atm-analysis": lambda store, _: analysis.analyse_atms(store),
    "baseline-folds": lambda store, s: forecasting.cross_validate_baselines(
        store, s.folds
    ),
    "boosting-folds": lambda store, s: boosting.cross_validate_amount_model(
        store, s.boosting, s.folds
    ),
    "consumption": lambda store, s: boosting.backtest_consumption_models(
        store, s.boosting
    ),
    "consumption-folds": lambda store, s: boosting.cross_validate_consumption(
        store, s.boosting, folds=s.folds
    ),
    "consumption-benchmark": lambda store, s: boosting.benchmark_consumption_models(
        store, s.boosting
    ),
    "planning": replenishment.plan,
}
PIPELINE_STEPS = ("ingestion", "enrichment", "analysis", "baselines", "boosting")


class StepResult(NamedTuple):
    """The outcome of a step: the row count of its primary output, or the exception it raised."""

    step: str
    output_rows: int | None = None
    error: Exception | None = None

    @property
    def succeeded(self) -> bool:
        """Whether the step completed without error."""
        return self.error is None


def select_steps(
    first: str = PIPELINE_STEPS[0], last: str = PIPELINE_STEPS[-1]
) -> Sequence[str]:
    """Return the steps from ``first`` to ``last`` inclusive. Defaults to the full pipeline."""
    selected_steps = PIPELINE_STEPS[
        PIPELINE_STEPS.index(first) : PIPELINE_STEPS.index(last) + 1
    ]
    if not selected_steps:
        raise ValueError(f"step {first} comes after {last}")
    return selected_steps


def run_steps(
    store: Store, settings: Settings, steps: Sequence[str] = PIPELINE_STEPS
) -> list[StepResult]:
    """Run steps in order, stopping at the first failure, which is returned as the last result."""
    if unknown := [step for step in steps if step not in STEPS]:
        raise ValueError(
            f"unknown steps {', '.join(unknown)}; choose from {', '.join(STEPS)}"
        )
    results = []
    for step in steps:
        try:
            with scratch_scope():
                row_count = STEPS[step](store, settings).count()
        except Exception as error:
            log.exception("step %s failed", step)
            return [*results, StepResult(step, error=error)]
        log.info("step %s stored %d rows", step, row_count)
        results.append(StepResult(step, row_count))
    return results
