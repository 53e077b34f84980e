"""Backfill business compensation into a table partitioned by year, computing each year independently."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame

from streetdues.plans.gold import business_compensation
from streetdues.plans.silver import SilverTables
from streetdues.policy import STANDARD, Period, Policy
from streetdues.sources.warehouse import Table, Warehouse

YEARLY_COMPENSATION = Table("gold", "annual_business_compensation", partition_by="Year")


def backfill_years(
    warehouse: Warehouse,
    silver: SilverTables,
    years: Iterable[int],
    policy: Policy = STANDARD,
) -> DataFrame:
    """Overwrite only the partitions for ``years`` and return the full table.

    Each year is computed using ``policy`` with that year as its period, so a closure that spans a year
    boundary is compensated in both years.
    """
    policies = {year: replace(policy, period=Period.year(year)) for year in years}
    totals = {
        year: business_compensation(silver, year_policy)
        for year, year_policy in policies.items()
    }
    warehouse.overwrite_parts(totals, YEARLY_COMPENSATION)
    return warehouse.read_table(YEARLY_COMPENSATION)
