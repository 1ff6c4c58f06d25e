"""Command-line interface to list jobs, import input tables, or run a job and show or save its result."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from typing import Any

from askalike.jobs import JOBS
from askalike.session import build_session
from askalike.sources.dataset import SCHEMAS, Dataset
from askalike.sources.importing import import_table
from askalike.sources.store import Output


def main(argv: Sequence[str] | None = None) -> None:
    command = _build_parser().parse_args(argv)
    command.perform(command)


def _list_jobs(_: argparse.Namespace) -> None:
    print(
        "".join(
            f"{name:28}{inspect.getdoc(job).splitlines()[0]}\n"
            for name, job in JOBS.items()
        ),
        end="",
    )


def _import_table(command: argparse.Namespace) -> None:
    dataset = Dataset(build_session(command.master), command.data)
    if rejected_count := import_table(dataset, command.table, command.source):
        print(
            f"{rejected_count} records do not fit and are in {dataset.path(f'{command.table}_rejected')}"
        )
    print(
        f"{dataset.table(command.table).count()} rows in {dataset.path(command.table)}"
    )


def _run_job(command: argparse.Namespace) -> None:
    job = JOBS[command.job]
    parameters = dict(command.set)
    signature = inspect.signature(job)
    if command.output and "output_dir" in signature.parameters:
        parameters["output_dir"] = command.output
    try:
        signature.bind(None, command.data, **parameters)
    except TypeError as error:
        raise SystemExit(f"{command.job}: {error}") from None

    spark = build_session(command.master)
    result_df = job(spark, command.data, **parameters)
    if command.output:
        table = Output(spark, command.output).within("results").table(command.job)
        print(f"{table.replace(result_df).count()} rows in {table.folders()[0]}")
    else:
        result_df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="askalike", description="Duplicate-question detection on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="say what each job does").set_defaults(
        perform=_list_jobs
    )

    import_parser = subparsers.add_parser(
        "import", help="make an input table from files"
    )
    import_parser.add_argument("table", choices=SCHEMAS)
    import_parser.add_argument("source", help="a file or a folder of files")

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from the list"
    )
    run_parser.add_argument(
        "--output", help="the folder for the result and all else that the job writes"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_parameter,
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    for subparser, handler in ((import_parser, _import_table), (run_parser, _run_job)):
        subparser.add_argument("data", help="the folder of input tables")
        subparser.add_argument(
            "--master", help="a Spark master URL; leave it out under spark-submit"
        )
        subparser.set_defaults(perform=handler)
    return parser


def _parse_parameter(assignment: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``. The value is read as JSON if valid, so numbers and lists need no quoting, else as text."""
    name, value = assignment.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


if __name__ == "__main__":
    main()
