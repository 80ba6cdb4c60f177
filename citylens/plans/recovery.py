"""Recovery drill: use fault injection on real data to verify that the daily job recovers from a mid-write failure."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.plans.refresh import DailyInputs, daily_refresh
from citylens.sources.warehouse import Table, Warehouse
from citylens.tables import HISTORICAL_GLOBAL

_INJECTED_FAILURE_MESSAGE = "stopped by the recovery drill"


class InjectedFailure(Exception):
    """Raised when the recovery drill deliberately fails the job."""


class FaultInjectingWarehouse(Warehouse):
    """A warehouse that fails the last task of one table's write, while the other tasks write their files."""

    def __init__(self, warehouse: Warehouse, table: Table):
        super().__init__(warehouse.spark, warehouse.root, warehouse.buckets)
        self._table = table

    def arrange(self, table: Table, df: DataFrame) -> DataFrame:
        """Apply the normal write layout and, for the target table, append a partition that raises an error."""
        arranged = super().arrange(table, df)
        if table.name != self._table.name:
            return arranged
        error_cols = [
            F.raise_error(_INJECTED_FAILURE_MESSAGE).cast(field.dataType)
            for field in arranged.schema
        ]
        return arranged.union(
            df.sparkSession.range(0, 1, numPartitions=1).select(error_cols)
        )

    def write_folder(self, table: Table, df: DataFrame, path: str) -> None:
        """Write ``df``, re-raising the injected error as ``InjectedFailure``. Other errors propagate unchanged."""
        try:
            super().write_folder(table, df, path)
        except Exception as error:
            if _INJECTED_FAILURE_MESSAGE in str(error):
                raise InjectedFailure(f"while writing {table.name}") from error
            raise


def run_recovery_drill(
    warehouse: Warehouse, inputs: DailyInputs, run_time: dt.datetime
) -> None:
    """Fail a daily run during its history write, verify that the published history is unchanged, and retry."""
    original_paths = warehouse.latest().locations(HISTORICAL_GLOBAL.name)
    try:
        daily_refresh(
            FaultInjectingWarehouse(warehouse, HISTORICAL_GLOBAL), inputs, run_time
        )
    except InjectedFailure:
        pass
    else:
        raise RuntimeError("the first attempt was not stopped")
    if warehouse.latest().locations(HISTORICAL_GLOBAL.name) != original_paths:
        raise RuntimeError("the stopped run changed the history that readers see")
    daily_refresh(warehouse, inputs, run_time)
