"""Running totals that are emitted while messages arrive, with one number of state per day and area."""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

# The processor runs in Python workers, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOTALS = "msg_offset BIGINT, area_key STRING, amount INT, running_total BIGINT"
STORE = "spark.sql.streaming.stateStore.providerClass"


class RunningTotal(StatefulProcessor):
    """Adds each order to the total of its ``area_key`` (``yyyy-MM-dd_area``), which starts from the
    opening amount. A timer drops the total once no order of its day can come any more."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.total = handle.getValueState("total", "amount long")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.total.update((initialState["opening_amount"] or 0,))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        total = self.total.get()[0] if self.total.exists() else 0
        for order in sorted(rows, key=lambda r: (r["arrival_ts"], r["msg_offset"])):
            total += order["amount"]
            yield Row(msg_offset=order["msg_offset"], area_key=key[0], amount=order["amount"], running_total=total)
        self.total.update((total,))
        day_end = dt.datetime.fromisoformat(key[0][:10]).replace(tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
        self.handle.registerTimer(int(day_end.timestamp() * 1000))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.total.clear()
        return iter(())

    def close(self) -> None:
        pass


def live_area_totals(orders: DataFrame, openings: DataFrame) -> DataFrame:
    """One row per order as it arrives. ``orders`` carries ``area_key``, ``msg_offset``, ``amount``,
    ``arrival_ts`` and a watermark on the order's own time."""
    return orders.groupBy("area_key").transformWithState(
        RunningTotal(), TOTALS, outputMode="Append", timeMode="EventTime", initialState=openings.groupBy("area_key")
    )


@contextmanager
def timer_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in the store that timers need."""
    before = spark.conf.get(STORE)
    spark.conf.set(STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STORE, before)
