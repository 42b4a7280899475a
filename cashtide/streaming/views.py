"""Incremental views over the order stream. Each micro-batch writes only the rows for the affected ATMs or days.

There is no watermark: late orders are merged into the history by order date, however late they arrive.
"""

from pyspark.sql import DataFrame

from cashtide.config import PlanningRules
from cashtide.errors import CashtideError
from cashtide.functions.notes import per_denomination_columns, explode_denominations
from cashtide.functions.sql import to_aliased_columns, with_columns
from cashtide.operators import cassettes
from cashtide.operators.history import RECENCY, get_latest_orders, get_recent_orders
from cashtide.operators.replenishment import PlanDays, plan_orders
from cashtide.schema import BALANCE_COLUMNS, ORDER_KEYS
from cashtide.sources.store import Store
from cashtide.streaming.tables import KeyedTable


class KeyedView:
    """A view backed by a keyed result table and optional state tables."""

    def __init__(self, table: KeyedTable, *state_tables: KeyedTable):
        self._table, self._others = table, state_tables

    def last_batch(self, before: int) -> int | None:
        last_batch_id = self._table.last_batch(before)
        if any(
            state_table.last_batch(before) != last_batch_id
            for state_table in self._others
        ):
            raise CashtideError(
                f"{type(self).__name__} was left out after it had half written a batch; rebuild it"
            )
        return last_batch_id

    def read(self) -> DataFrame:
        return self._table.read()


class LatestStates(KeyedView):
    """The latest order and balances per ATM, with its cumulative order count and total amount."""

    def __init__(self, store: Store):
        super().__init__(KeyedTable(store, "live/latest_states", "atm_id"))

    def update(self, batch_id: int, orders: DataFrame) -> None:
        order_columns = ["atm_id", "order_id", "order_date", "amount", *BALANCE_COLUMNS]
        agg_exprs = {
            "order_count": "sum(order_count)",
            "total_amount": "sum(total_amount)",
        }
        incoming_df = orders.selectExpr(
            *order_columns, "1L AS order_count", "amount AS total_amount"
        )
        combined_df = self._table.with_stored_rows(batch_id, incoming_df)
        states_df = get_latest_orders(combined_df.drop(*agg_exprs)).join(
            combined_df.groupBy("atm_id").agg(*to_aliased_columns(agg_exprs)), "atm_id"
        )
        self._table.upsert(batch_id, states_df)


class DailyTotals(KeyedView):
    """Daily aggregates: order count, distinct ATM count, amounts and number of orders exported over a day late."""

    def __init__(self, store: Store):
        self._atm_days = KeyedTable(store, "live/atm_days", "order_date", "atm_id")
        super().__init__(
            KeyedTable(store, "live/daily_totals", "order_date"), self._atm_days
        )

    def update(self, batch_id: int, orders: DataFrame) -> None:
        order_counts_df = orders.selectExpr(
            "order_date",
            "1L AS order_count",
            "amount AS total_amount",
            "bigint(datediff(exported_at, order_date) > 1) AS late_count",
        )
        atm_counts_df = self._new_atm_days(batch_id, orders).selectExpr(
            "order_date", "1L AS atm_count"
        )
        combined_df = self._table.with_stored_rows(
            batch_id,
            order_counts_df.unionByName(atm_counts_df, allowMissingColumns=True),
        )
        agg_exprs = {
            name: f"sum({name})" for name in combined_df.columns if name != "order_date"
        }
        self._table.upsert(
            batch_id,
            combined_df.groupBy("order_date").agg(*to_aliased_columns(agg_exprs)),
        )

    def read(self) -> DataFrame:
        totals_df = with_columns(
            self._table.read(), {"mean_amount": "total_amount / order_count"}
        )
        return totals_df.select(
            "order_date",
            "order_count",
            "atm_count",
            "total_amount",
            "mean_amount",
            "late_count",
        )

    def _new_atm_days(self, batch_id: int, orders: DataFrame) -> DataFrame:
        """Upsert and return the (order_date, atm_id) pairs not seen in any earlier batch."""
        pairs_df = orders.select("order_date", "atm_id").distinct()
        existing_df = self._atm_days.stored_rows(batch_id, pairs_df)
        return self._atm_days.upsert(
            batch_id, pairs_df.join(existing_df, pairs_df.columns, "left_anti")
        )


class StuckAlerts(KeyedView):
    """Open stuck-cassette alerts: one row per ATM and denomination whose balance has stopped changing."""

    def __init__(self, store: Store, rules: PlanningRules = PlanningRules()):
        self._recent = KeyedTable(store, "live/stuck_alerts/recent_orders", "atm_id")
        super().__init__(
            KeyedTable(store, "live/stuck_alerts/flags", "atm_id"), self._recent
        )
        self._rules = rules

    def update(self, batch_id: int, orders: DataFrame) -> None:
        combined_df = self._recent.with_stored_rows(
            batch_id, orders.select(*ORDER_KEYS, *BALANCE_COLUMNS)
        )
        recent_df = self._recent.upsert(
            batch_id,
            get_recent_orders(combined_df, self._rules.stuck_changes + 1).drop(RECENCY),
        )
        self._table.upsert(
            batch_id, cassettes.detect_stuck_cassettes(recent_df, self._rules)
        )

    def read(self) -> DataFrame:
        flags_df = self._table.read().selectExpr(
            "*", explode_denominations(last_balance="soldes_{c}", stuck="stuck_{c}")
        )
        return flags_df.filter("stuck").select(
            "atm_id", "denomination", "last_balance", "last_order_date"
        )


class Decisions(KeyedView):
    """The decision table based on order history alone. State retains only the orders that can affect an ATM's plan."""

    def __init__(self, store: Store, rules: PlanningRules = PlanningRules()):
        self._recent = KeyedTable(store, "live/decisions/recent_orders", "atm_id")
        super().__init__(
            KeyedTable(store, "live/decisions/plan", "atm_id"), self._recent
        )
        self._rules = rules

    def update(self, batch_id: int, orders: DataFrame) -> None:
        rules = self._rules
        incoming_df = with_columns(
            orders.select(*ORDER_KEYS, *BALANCE_COLUMNS),
            per_denomination_columns(stocked="soldes_{c} > 0"),
        )
        combined_df = self._recent.with_stored_rows(batch_id, incoming_df)
        # Each retained order carries the stocked flags for the ATM's full history, including orders evicted from state.
        stocked_df = combined_df.groupBy("atm_id").agg(
            *to_aliased_columns(per_denomination_columns(stocked="any(stocked_{c})"))
        )
        retained_df = get_recent_orders(
            combined_df.drop(*cassettes.STOCKED_COLUMNS),
            cassettes.required_order_count(rules),
        ).drop(RECENCY)
        recent_df = self._recent.upsert(
            batch_id, retained_df.join(stocked_df, "atm_id")
        )
        states_df = cassettes.compute_states_from_recent_orders(
            cassettes.compute_recent_consumption(recent_df, rules),
            rules,
            cassettes.STOCKED_COLUMNS,
        )
        self._table.upsert(
            batch_id, plan_orders(states_df, PlanDays.of(orders, rules), rules)
        )
