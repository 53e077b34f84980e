"""A fault-injecting warehouse for testing job recovery after a restart."""

from __future__ import annotations

from pyspark.sql import SparkSession

from streetdues.sources.editions import TableVersion
from streetdues.sources.warehouse import Table, Warehouse


class InjectedFailure(RuntimeError):
    """Raised to simulate a job failure."""


class FailingWarehouse(Warehouse):
    """Warehouse that fails after the given table's files are written but before they are published."""

    def __init__(self, spark: SparkSession, root: str, failing_table: Table) -> None:
        super().__init__(spark, root, namespace_prefix=None)
        self.failing = failing_table

    def publish(self, table: Table, version: TableVersion) -> None:
        if table == self.failing:
            raise InjectedFailure(f"stopped before publishing {table.name}")
        super().publish(table, version)
