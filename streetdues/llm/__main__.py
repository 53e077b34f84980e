"""Run one corpus query: ``python -m streetdues.llm <query> --data <folder> --output <folder>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from streetdues.llm import queries
from streetdues.session import build_session
from streetdues.sources.scratch import releasing_work

QUERIES = dict(
    inspect.getmembers(queries, lambda member: inspect.getmodule(member) is queries)
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="streetdues.llm")
    subparsers = parser.add_subparsers(required=True, dest="query")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(name, help=query.__doc__)
        subparser.add_argument(
            "--data", required=True, help="the folder of the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result, as Parquet"
        )
        if "target" in inspect.signature(query).parameters:
            subparser.add_argument(
                "--target", help="a new folder for the files that the query writes"
            )
    args = vars(parser.parse_args(argv))
    query = QUERIES[args.pop("query")]
    data_dir = args.pop("data")
    output_dir = args.pop("output")
    with releasing_work():
        query(build_session(), data_dir, **args).write.parquet(output_dir)


if __name__ == "__main__":
    main()
