"""Business parameters and job settings, with their defaults."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Any

from cashtide.schema import ARRIVAL_ORDER_COLUMN, DENOMINATIONS

SOURCE_KINDS = ("export", "workbooks", "csv", "database")
CONSUMPTION_SOURCES = ("historical", "learned", "stored")


@dataclass(frozen=True)
class CleaningRules:
    """Date and amount ranges for valid orders. All bounds are inclusive; amounts are in EUR."""

    period_start: date = date(2026, 1, 1)
    period_end: date = date(2026, 12, 31)
    min_amount: float = 0.0
    max_amount: float = 500_000.0


@dataclass(frozen=True)
class PlanningRules:
    """Capacities, consumption factors and limits for replenishment planning. Amounts are in whole EUR."""

    notes_per_cassette: Mapping[int, int] = field(
        default_factory=lambda: dict.fromkeys(DENOMINATIONS, 2_500)
    )
    # Cassette count assumed for each denomination that an unconfigured ATM has ever held.
    inferred_cassettes: Mapping[int, int] = field(
        default_factory=lambda: dict.fromkeys(DENOMINATIONS, 1)
    )
    lead_days: int = 3
    # Consumption multipliers that estimate withdrawals until loading time, and until the evening of the loading day.
    loading_factor: float = 2.5
    evening_factor: float = 3.0
    # Number of most recent orders averaged to estimate consumption.
    consumption_orders: int = 28
    # A cassette is stuck when the last `stuck_changes` changes within its last `stuck_window` orders are all zero.
    stuck_window: int = 15
    stuck_changes: int = 3
    stuck_tolerance: float = 1e-6
    # Whether stuck detection includes a separately supplied current balance as the latest observation.
    stuck_counts_current: bool = False
    minimum_order: int = 2_000
    carrier_max_value: int = 75_000
    carrier_notes_per_container: int = 2_600
    global_cap: int = 300_000
    # The delivery mode that has carrier limits, and the loading mode that swaps in full cassettes.
    capped_delivery_mode: str = "axytrans"
    swap_loading_mode: str = "clic-clac"

    def __post_init__(self) -> None:
        if min(self.consumption_orders, self.stuck_window, self.stuck_changes) < 1:
            raise ValueError(
                "consumption_orders, stuck_window and stuck_changes must be at least 1"
            )
        if (
            not set(self.notes_per_cassette)
            == set(self.inferred_cassettes)
            == set(DENOMINATIONS)
        ):
            raise ValueError(
                f"cassette settings need one value for each of {DENOMINATIONS}"
            )


# Hyperparameters for each training preset. "light" lowers the early stopping patience to suit its small tree count.
PRESETS = {
    "light": {"trees": 10, "learning_rate": 0.6, "depth": 3, "patience": 5},
    "fast": {"trees": 1_500, "learning_rate": 0.05, "depth": 6},
    "default": {"trees": 4_000, "learning_rate": 0.03, "depth": 6},
    "deep": {"trees": 6_000, "learning_rate": 0.02, "depth": 8},
}
PRODUCTION_PRESETS = ("fast", "default", "deep")
# Default preset for the batch steps. It is cheap enough to train on a history of any size.
STARTING_PRESET = "light"
MIN_TRIAL_TREES = 10


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. ``max_horizon`` counts orders in training and days in forecasting."""

    trees: int = 4_000
    learning_rate: float = 0.04
    depth: int = 6
    max_horizon: int = 90
    row_fraction: float = 0.85
    feature_fraction: float = 0.85
    # Stop early after this many rounds without an improvement in validation error.
    patience: int = 100
    validation_share: float = 0.2
    loss: str = "absolute"
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.validation_share < 1:
            raise ValueError("the validation share must lie between 0 and 1")
        if min(self.trees, self.patience) < 1:
            raise ValueError("the tree budget and the patience must be at least 1")

    @classmethod
    def preset(cls, name: str, **overrides: Any) -> "BoostingSettings":
        """Create settings from a named preset, with optional field overrides."""
        return replace(cls().with_preset(name), **overrides)

    def with_preset(self, name: str) -> "BoostingSettings":
        """Return a copy with the hyperparameters of a named preset applied."""
        if name not in PRESETS:
            raise ValueError(
                f"unknown preset {name!r}; choose from {', '.join(PRESETS)}"
            )
        return replace(self, **{"patience": BoostingSettings.patience, **PRESETS[name]})

    def shortened(self, factor: float) -> "BoostingSettings":
        """Return cheaper trial settings with ``factor`` times fewer trees and a higher learning rate to compensate."""
        trees = min(self.trees, max(MIN_TRIAL_TREES, round(self.trees / factor)))
        rate = min(1.0, self.learning_rate * (self.trees / trees) ** 0.5)
        return replace(
            self,
            trees=trees,
            learning_rate=rate,
            patience=min(self.patience, max(1, trees // 2)),
        )


@dataclass(frozen=True)
class Database:
    """JDBC source settings. ``options``, including credentials, are passed unchanged to Spark's JDBC reader."""

    url: str = field(repr=False)
    table: str = "cash_orders"
    # Integer column that records arrival order; also used to partition JDBC reads.
    position_column: str = ARRIVAL_ORDER_COLUMN
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class Settings:
    """Configuration for a batch pipeline run."""

    source: str = "export"
    source_path: str | None = None
    database: Database | None = None
    # Parquet table of holiday dates that replaces the French public holidays during enrichment.
    holidays_path: str | None = None
    # Optional Parquet inputs for planning.
    atm_settings_path: str | None = None
    pending_orders_path: str | None = None
    delivery_rounds_path: str | None = None
    current_balances_path: str | None = None
    keep_snapshots: bool = False
    csv_copies: bool = False
    folds: int = 3
    consumption: str = "historical"
    order_day: date | None = None
    delivery_day: date | None = None
    cleaning: CleaningRules = field(default_factory=CleaningRules)
    planning: PlanningRules = field(default_factory=PlanningRules)
    boosting: BoostingSettings = field(
        default_factory=lambda: BoostingSettings.preset(STARTING_PRESET)
    )

    def __post_init__(self) -> None:
        if self.source not in SOURCE_KINDS:
            raise ValueError(
                f"unknown source {self.source!r}; choose from {', '.join(SOURCE_KINDS)}"
            )
        if self.consumption not in CONSUMPTION_SOURCES:
            raise ValueError(
                f"unknown consumption {self.consumption!r}; choose from {', '.join(CONSUMPTION_SOURCES)}"
            )


def load_settings(path: str) -> Settings:
    """Load :class:`Settings` from a TOML file, with one section per nested settings object."""
    with open(path, "rb") as file:
        config = tomllib.load(file)
    builders = {
        "database": Database,
        "cleaning": CleaningRules,
        "planning": _build_planning_rules,
        "boosting": _build_boosting_settings,
    }
    return Settings(
        **{
            key: builders[key](**value) if key in builders else value
            for key, value in config.items()
        }
    )


def _build_planning_rules(**values: Any) -> PlanningRules:
    for name in ("notes_per_cassette", "inferred_cassettes"):
        overrides = {
            int(denomination): count
            for denomination, count in values.get(name, {}).items()
        }
        values[name] = {**getattr(PlanningRules(), name), **overrides}
    return PlanningRules(**values)


def _build_boosting_settings(
    preset: str = STARTING_PRESET, **overrides: Any
) -> BoostingSettings:
    return BoostingSettings.preset(preset, **overrides)
