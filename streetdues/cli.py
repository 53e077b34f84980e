"""The command line: ``python -m streetdues <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from typing import Any

from streetdues.jobs import all_jobs
from streetdues.plans import stages, tables
from streetdues.plans.backfill import backfill_years
from streetdues.plans.incremental import apply_update
from streetdues.plans.inputs import load_businesses
from streetdues.plans.refresh import run_refresh
from streetdues.plans.silver import read_silver
from streetdues.policy import STANDARD, Period, Policy
from streetdues.session import build_session
from streetdues.sources.export import export_csv
from streetdues.sources.feeds import read_feeds
from streetdues.sources.scratch import releasing_work
from streetdues.sources.warehouse import Warehouse
from streetdues.streaming import announcements, ingest, payouts
from streetdues.streaming.runtime import Pace, await_streams

STREAMS = {
    "closure_files": ingest.start_closure_files,
    "latest_businesses": ingest.start_latest_businesses,
    "late_closure_monitor": ingest.start_late_closure_monitor,
    "closed_street_days": announcements.start_closed_street_days,
    "street_compensation": payouts.start_street_compensation,
    "business_compensation": payouts.start_business_compensation,
}
STAGES = {
    "closures": (stages.closure_stage, 1),
    "businesses": (stages.business_stage, 1),
    "gold": (stages.gold_stage, 2),
}

_POLICY_FLAGS = [
    field.name for field in fields(Policy) if isinstance(field.default, bool)
]


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("streetdues").setLevel(logging.INFO)
    with releasing_work():
        arguments.command(arguments)


def _list(_: argparse.Namespace) -> None:
    """List the jobs that 'run' knows."""
    for name, job in all_jobs().items():
        print(f"{name:33}{inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run one job, and show or write its result."""
    job = all_jobs()[arguments.job]
    given = {
        name: getattr(arguments, name)
        for name in ("target", "namespace_prefix", "cutoff", "refit")
    }
    given["csv_options"] = _parse_csv_options(arguments)
    result = job(
        build_session(), arguments.data, **_resolve_options(job, arguments, **given)
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _refresh(arguments: argparse.Namespace) -> None:
    """Rebuild the bronze, silver and gold tables from landed files."""
    warehouse = _build_warehouse(arguments)
    policy = _build_policy(arguments)
    locations = (arguments.closures, arguments.businesses)
    run_refresh(
        warehouse,
        *locations,
        policy,
        arguments.resume,
        arguments.strict,
        _parse_csv_options(arguments),
    )
    if arguments.export:
        for table in (
            tables.gold_businesses(policy.period),
            tables.gold_streets(policy.period),
        ):
            export_csv(warehouse.read_table(table), f"{arguments.export}/{table.name}")


def _stage(arguments: argparse.Namespace) -> None:
    """Run one stage from catalog tables to catalog tables."""
    stage, n_tables = STAGES[arguments.stage]
    if not len(arguments.read) == len(arguments.write) == n_tables:
        raise SystemExit(
            f"the {arguments.stage} stage reads {n_tables} and writes {n_tables} of the tables"
        )
    stage(
        build_session(),
        *arguments.read,
        *arguments.write,
        arguments.format,
        **_resolve_options(stage, arguments),
    )


def _update(arguments: argparse.Namespace) -> None:
    """Apply a folder of new feed rows to the stored silver and gold tables."""
    warehouse = _build_warehouse(arguments)
    feeds = read_feeds(warehouse.spark, arguments.data)
    apply_update(warehouse, *feeds, arguments.name, _build_policy(arguments))


def _backfill(arguments: argparse.Namespace) -> None:
    """Price whole years from the stored silver tables, leaving the other years as they are."""
    warehouse = _build_warehouse(arguments)
    policy = _build_policy(arguments)
    if policy.period != STANDARD.period:
        raise SystemExit("backfill takes years, not a first or last day")
    backfill_years(warehouse, read_silver(warehouse), arguments.years, policy)


def _superseded(arguments: argparse.Namespace) -> None:
    """List the folders of a warehouse that no table needs any more. Nothing is deleted."""
    for folder in _build_warehouse(arguments).superseded_folders():
        print(folder)


def _stream(arguments: argparse.Namespace) -> None:
    """Start or resume a stream."""
    start = STREAMS[arguments.stream]
    options = _resolve_options(
        start, arguments, pace=Pace(arguments.every, arguments.max_files)
    )
    warehouse = _build_warehouse(arguments)
    if start is payouts.start_street_compensation:
        options["businesses"] = load_businesses(warehouse.spark, arguments.data)
    await_streams(start(warehouse, arguments.data, **options))


def _build_warehouse(arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(
        build_session(),
        arguments.target,
        arguments.namespace_prefix,
        buckets=arguments.buckets,
    )


def _parse_csv_options(arguments: argparse.Namespace) -> dict[str, str] | None:
    return dict(option.partition("=")[::2] for option in arguments.csv_option) or None


def _build_policy(arguments: argparse.Namespace) -> Policy:
    switches = {name: getattr(arguments, name) for name in _POLICY_FLAGS}
    period = Period(arguments.first_day, arguments.last_day)
    return Policy(period, arguments.rate, arguments.cap, **switches)


def _resolve_options(
    function: Callable, arguments: argparse.Namespace, **given: Any
) -> dict[str, Any]:
    """The options that were set. One that ``function`` cannot use is an error, not ignored."""
    policy = _build_policy(arguments)
    given["policy"] = None if policy == STANDARD else policy
    options = {name: value for name, value in given.items() if value is not None}
    if unusable := sorted(
        options.keys() - inspect.signature(function).parameters.keys()
    ):
        raise SystemExit(f"{function.__name__} takes no {' and no '.join(unusable)}")
    return options


def _build_parser() -> argparse.ArgumentParser:
    rules = argparse.ArgumentParser(add_help=False)
    group = rules.add_argument_group("payment rules")
    group.add_argument(
        "--first-day", type=date.fromisoformat, default=STANDARD.period.first_day
    )
    group.add_argument(
        "--last-day", type=date.fromisoformat, default=STANDARD.period.last_day
    )
    group.add_argument(
        "--rate", type=float, default=STANDARD.rate, help="per square metre and day"
    )
    group.add_argument(
        "--cap", type=float, default=STANDARD.cap, help="most per business and day"
    )
    for name in _POLICY_FLAGS:
        flag = f"--{name.replace('_', '-')}"
        default = getattr(STANDARD, name)
        group.add_argument(flag, action=argparse.BooleanOptionalAction, default=default)

    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument("--target", required=True, help="the warehouse's folder")
    stored.add_argument(
        "--namespace-prefix", default="", help="put before bronze, silver and gold"
    )
    stored.add_argument(
        "--buckets", type=int, help="deal updated tables into this many buckets"
    )

    csv = argparse.ArgumentParser(add_help=False)
    csv.add_argument(
        "--csv-option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="for closure files",
    )

    parser = argparse.ArgumentParser(prog="streetdues")
    commands = parser.add_subparsers(required=True)

    def command(
        action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__[1:], help=action.__doc__, parents=parents
        )
        added.set_defaults(command=action)
        return added

    command(_list)

    run = command(_run, csv, rules)
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument(
        "--data",
        required=True,
        help="a folder of feed tables, a warehouse, or catalog:[prefix]",
    )
    run.add_argument("--target", help="where the job keeps its tables, export or model")
    run.add_argument("--namespace-prefix", help="put before bronze, silver and gold")
    run.add_argument("--output", help="a new folder for the result, as Parquet")
    run.add_argument(
        "--cutoff", type=date.fromisoformat, help="the day that divides early from late"
    )
    run.add_argument(
        "--refit", action=argparse.BooleanOptionalAction, help="or use the saved model"
    )

    refresh = command(_refresh, stored, csv, rules)
    refresh.add_argument(
        "--closures", required=True, help="CSV file, folder or .parquet archive"
    )
    refresh.add_argument(
        "--businesses", required=True, help="JSON file, folder or .parquet archive"
    )
    refresh.add_argument(
        "--resume", action="store_true", help="skip what the last run finished"
    )
    refresh.add_argument(
        "--strict", action="store_true", help="fail on unreadable values"
    )
    refresh.add_argument(
        "--export", help="also export both gold tables as CSV under this folder"
    )

    stage = command(_stage, rules)
    stage.add_argument("stage", choices=STAGES)
    stage.add_argument(
        "--read",
        nargs="+",
        required=True,
        help="a table; for gold: closures, businesses",
    )
    stage.add_argument(
        "--write",
        nargs="+",
        required=True,
        help="a table; for gold: businesses, streets",
    )
    stage.add_argument(
        "--format", default="parquet", help="the format of the written tables"
    )

    update = command(_update, stored, rules)
    update.add_argument(
        "--data", required=True, help="a folder of feed tables with the new rows"
    )
    update.add_argument(
        "--name", required=True, help="names the update, so that it is safe to repeat"
    )

    backfill = command(_backfill, stored, rules)
    backfill.add_argument("years", type=int, nargs="+")

    command(_superseded, stored)

    stream = command(_stream, stored, rules)
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "--data", required=True, help="growing feed tables, or arriving CSV files"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument("--max-files", type=int, help="the most files per batch")
    return parser
