"""Incremental payout updates that recompute only the streets affected by new rows.

Each payouts table has two narrow state tables bucketed by street: payable periods and business
premises. An update reads and overwrites only the buckets of the affected streets.
The first update has no stored periods, so it derives them from silver and compares each street's closed
days with the baseline used for the existing payouts, which is kept in a third small table.

Payouts are written first and their upstream tables last. This makes updates safe to retry: rerunning
an interrupted update detects the same changes, and rerunning a completed one detects none.
"""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import equal_null

from streetdues.operators.joins import lookup, salted_join
from streetdues.plans import calendars, gold, silver, tables
from streetdues.plans.merges import filter_newer_businesses
from streetdues.policy import STANDARD, Policy
from streetdues.session import run_concurrently
from streetdues.sources.scratch import materialize
from streetdues.sources.warehouse import Buckets, Table, Warehouse

log = logging.getLogger(__name__)

PREMISES_COLUMNS = ("BusinessId", "StreetName", "Area")


class Baseline(NamedTuple):
    """Initial state for the first update: the ``run`` ID for its periods and each street's prior closed days."""

    run: str
    closed_days: DataFrame


def periods_table(payouts_table: Table) -> Table:
    return Table(
        payouts_table.layer,
        f"{payouts_table.name}_periods",
        bucket_by="ClosedStreetName",
        listed=False,
    )


def premises_table(payouts_table: Table) -> Table:
    return Table(
        payouts_table.layer,
        f"{payouts_table.name}_premises",
        bucket_by="StreetName",
        listed=False,
    )


def get_baseline_days(
    warehouse: Warehouse, policy: Policy, gold_run_id: str
) -> DataFrame:
    """Return each street's ``ClosedDays`` before any update to the payouts of ``gold_run_id``. Computed only once."""
    payouts_table = tables.gold_businesses(policy.period)
    table = Table(
        payouts_table.layer, f"{payouts_table.name}_opening_days", listed=False
    )
    street_calendars = calendars.build_street_calendars(
        warehouse.read_table(tables.SILVER_CLOSURES), policy
    )
    run_id = f"{_silver_run_id(warehouse, policy)} {gold_run_id}"
    return warehouse.replace_table(
        street_calendars.select("StreetName", "ClosedDays"), table, run_id
    )


def apply_update(
    warehouse: Warehouse,
    raw_closures: DataFrame,
    pages: DataFrame,
    update_id: str,
    policy: Policy = STANDARD,
) -> DataFrame:
    """Apply new closure rows and register pages to silver and gold, and return the recomputed streets.

    ``policy`` must be the one used to build the gold tables. Afterwards, all four tables match the result
    of a full refresh. Closure rows are stored under ``update_id``, so the update can be rerun, even with
    additional rows. The first update after a refresh rewrites the tables into buckets.
    """
    payouts_table = tables.gold_businesses(policy.period)
    street_totals_table = tables.gold_streets(policy.period)
    baseline = _ensure_premises_table(warehouse, payouts_table, policy)
    closures, incoming = run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite_parts(
            {f"update-{update_id}": silver.clean_closures(raw_closures)},
            tables.SILVER_CLOSURES,
        ),
        lambda: materialize(silver.clean_businesses(pages)),
    )
    business_buckets = warehouse.open_buckets(tables.SILVER_BUSINESSES, incoming)
    changed = materialize(filter_newer_businesses(incoming, business_buckets.rows))
    if baseline:
        periods = calendars.select_payable_periods(
            warehouse.read_table(tables.SILVER_CLOSURES), policy
        )
    else:
        periods = calendars.candidate_periods(closures, policy)
    streets = reprice(
        warehouse,
        periods,
        changed,
        business_buckets,
        policy,
        payouts_table,
        street_totals_table,
        baseline,
    )
    log.info("update %s: %d streets recomputed", update_id, streets.count())
    return streets


def reprice(
    warehouse: Warehouse,
    periods: DataFrame,
    changed: DataFrame,
    business_buckets: Buckets,
    policy: Policy,
    payouts_table: Table,
    street_totals_table: Table | None = None,
    baseline: Baseline | None = None,
) -> DataFrame:
    """Merge candidate ``periods`` and ``changed`` businesses, update payouts, and return the recomputed streets.

    A street is recomputed if its closed-day count changes or it is a changed business's old or new street.
    Main roads often get new closures that add no closed days; these do not trigger a recomputation.
    With a ``baseline``, ``periods`` must contain all payable periods, and replaces any stored ones.
    """
    incoming_premises = _select_premises(changed)
    old_addresses = materialize(
        business_buckets.matching(changed).select("BusinessId", "StreetName")
    )
    business_streets = incoming_premises.select("StreetName").union(
        old_addresses.select("StreetName").dropna()
    )
    stored_periods = warehouse.open_buckets(
        periods_table(payouts_table),
        business_streets.toDF("ClosedStreetName"),
        like=periods,
        more_keys=periods,
        new_run=baseline.run if baseline else None,
    )
    payable_periods, closed_days = recount_streets(
        stored_periods.rows, periods, policy, baseline
    )
    streets = materialize(
        closed_days.filter("Changed")
        .select("StreetName")
        .union(business_streets)
        .distinct()
    )

    premises = warehouse.open_buckets(
        premises_table(payouts_table), streets, like=incoming_premises
    )
    unchanged_premises = lookup(
        premises.rows,
        changed.select("BusinessId"),
        ["BusinessId"],
        "left_anti",
        null_safe=True,
    )
    merged_premises = materialize(unchanged_premises.unionByName(incoming_premises))
    paid_df = gold.price_businesses(
        merged_premises, closed_days.join(streets, "StreetName", "left_semi"), policy
    )
    updates = {payouts_table: materialize(gold.to_business_table(paid_df))}
    if street_totals_table:
        updates[street_totals_table] = gold.aggregate_by_street(updates[payouts_table])

    run_concurrently(
        warehouse.spark,
        *(
            partial(_replace_streets, warehouse, streets, *item)
            for item in updates.items()
        ),
    )
    run_concurrently(
        warehouse.spark,
        partial(stored_periods.replace, payable_periods),
        partial(premises.replace, merged_premises),
    )
    business_buckets.upsert(changed, matched=old_addresses)
    return streets


def recount_streets(
    stored_periods: DataFrame,
    candidates: DataFrame,
    policy: Policy,
    baseline: Baseline | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the merged payable periods, and each street's ``ClosedDays`` with a ``Changed`` flag.

    With a ``baseline``, nothing is stored yet: all ``candidates`` are payable, and counts are compared to the baseline.
    """
    if baseline:
        merged_periods = candidates
        previous_days = baseline.closed_days
    else:
        merged_periods = calendars.distinct_closure_streets(
            stored_periods.unionByName(candidates), policy
        )
        previous_days = calendars.build_calendars_from_periods(stored_periods, policy)
    payable_periods = materialize(merged_periods)
    before = previous_days.selectExpr("StreetName", "ClosedDays AS Before")
    after = calendars.build_calendars_from_periods(payable_periods, policy).join(
        before, "StreetName", "left"
    )
    has_changed = ~equal_null("ClosedDays", "Before")
    return payable_periods, materialize(
        after.select("StreetName", "ClosedDays", has_changed.alias("Changed"))
    )


def _ensure_premises_table(
    warehouse: Warehouse, payouts_table: Table, policy: Policy
) -> Baseline | None:
    """Build the premises table from silver, unless it was already built since silver was last overwritten.

    Return the baseline if no update has stored its periods since then, otherwise ``None``.
    """
    silver_tables = silver.read_silver(warehouse)
    run_id = _silver_run_id(warehouse, policy)
    warehouse.replace_buckets(
        _select_premises(silver_tables.businesses),
        premises_table(payouts_table),
        run_id,
    )
    periods_version = warehouse.last_edition(periods_table(payouts_table))
    payouts_version = warehouse.last_edition(payouts_table)
    if periods_version and periods_version.run == run_id:
        return None
    return Baseline(
        run_id,
        get_baseline_days(
            warehouse, policy, payouts_version.run if payouts_version else ""
        ),
    )


def _silver_run_id(warehouse: Warehouse, policy: Policy) -> str:
    """Return a run ID for data derived from silver under ``policy``, stable until a silver table is overwritten."""
    run_ids = (
        warehouse.last_edition(table).run
        for table in (tables.SILVER_CLOSURES, tables.SILVER_BUSINESSES)
    )
    return " ".join((*run_ids, policy.digest))


def _select_premises(businesses: DataFrame) -> DataFrame:
    return businesses.select(*PREMISES_COLUMNS).filter("StreetName IS NOT NULL")


def _replace_streets(
    warehouse: Warehouse, streets: DataFrame, table: Table, fresh: DataFrame
) -> None:
    buckets = warehouse.open_buckets(table, streets, like=fresh)
    unchanged_rows = salted_join(
        buckets.rows, streets, ["StreetName"], fresh.columns, "left_anti"
    )
    buckets.replace(fresh.unionByName(unchanged_rows))
