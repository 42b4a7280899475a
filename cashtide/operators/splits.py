"""Chronological train/test splits of the order history.

Splits are based on distinct order dates, so orders from the same day always end up in the same set.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtide.errors import ShortHistoryError
from cashtide.functions.sql import literal
from cashtide.session import create_local_df

MIN_TAIL_DATES = 7
TEST_FRACTION = 0.2

SPLIT_SCHEMA = (
    "train_end date, test_start date, test_end date, n_train bigint, n_test bigint"
)


class Split(NamedTuple):
    """A split with training orders before ``test_start`` and test orders from ``test_start`` through ``test_end``."""

    train_end: date | None
    test_start: date
    test_end: date
    n_train: int
    n_test: int

    @property
    def is_training(self) -> str:
        """SQL predicate that selects the training set."""
        return f"order_date < {literal(self.test_start)}"

    @property
    def is_test(self) -> str:
        """SQL predicate that selects the test set."""
        return f"order_date >= {literal(self.test_start)} AND order_date <= {literal(self.test_end)}"

    def sides(self, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the training and test sets."""
        return orders.filter(self.is_training), orders.filter(self.is_test)


@dataclass(frozen=True)
class OrderDays:
    """Distinct order dates in ascending order, with the order count for each."""

    dates: Sequence[date]
    counts: Sequence[int]

    @classmethod
    def of(cls, orders: DataFrame) -> "OrderDays":
        """Count orders per day. Collects only one row per date, regardless of order volume."""
        daily_counts = sorted(orders.groupBy("order_date").count().collect())
        return cls(
            [day for day, _ in daily_counts], [count for _, count in daily_counts]
        )

    def tail(self) -> Split:
        """Hold out the last 10% of dates for testing, with a minimum of seven dates."""
        n = len(self.dates)
        if n < MIN_TAIL_DATES:
            raise ShortHistoryError(
                f"a backtest needs {MIN_TAIL_DATES} order dates, but there are {n}"
            )
        return self._split(n - max(MIN_TAIL_DATES, n // 10), n)

    def ratio(self, test_fraction: float = TEST_FRACTION) -> Split:
        """Hold out the last ``test_fraction`` of dates for testing. Raises if either set would be empty."""
        n = len(self.dates)
        start = int(n * (1 - Fraction(str(test_fraction))))
        if not 0 < start < n:
            raise ShortHistoryError(
                f"testing on {test_fraction:.0%} of {n} order dates leaves one side empty"
            )
        return self._split(start, n)

    def folds(self, count: int = 3) -> dict[int, Split]:
        """Return expanding-window folds numbered from 1. Each fold's test dates are added to the next training set.

        The result is empty unless every fold can have at least one training date and one test date.
        """
        if count < 1:
            raise ValueError("the number of folds must be at least 1")
        n = len(self.dates)
        if n <= count:
            return {}
        bounds = [i * n // (count + 1) for i in range(count + 2)]
        return {
            fold: self._split(bounds[fold], bounds[fold + 1])
            for fold in range(1, count + 1)
        }

    def _split(self, start: int, stop: int) -> Split:
        train_end = self.dates[start - 1] if start else None
        n_train = sum(self.counts[:start])
        n_test = sum(self.counts[start:stop])
        return Split(
            train_end, self.dates[start], self.dates[stop - 1], n_train, n_test
        )


def describe_splits(orders: DataFrame, folds: int = 3) -> DataFrame:
    """Summarize each split with non-empty training and test sets, counting the test ATMs unseen in training."""
    order_days = OrderDays.of(orders)
    splits = {
        **(
            {"tail": order_days.tail()}
            if len(order_days.dates) > MIN_TAIL_DATES
            else {}
        ),
        **({"ratio": order_days.ratio()} if len(order_days.dates) > 1 else {}),
        **{f"fold_{fold}": split for fold, split in order_days.folds(folds).items()},
    }
    # An ATM is unseen if and only if its first order is in the test set.
    new_atm_counts = (
        orders.groupBy("atm_id")
        .agg(F.min("order_date").alias("day"))
        .groupBy("day")
        .count()
        .collect()
    )
    rows = [
        (
            name,
            *split,
            sum(
                n_atms
                for day, n_atms in new_atm_counts
                if split.test_start <= day <= split.test_end
            ),
        )
        for name, split in splits.items()
    ]
    return create_local_df(
        orders.sparkSession,
        rows,
        f"split_name string, {SPLIT_SCHEMA}, unseen_atms bigint",
    )
