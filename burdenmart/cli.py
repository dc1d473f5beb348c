"""The command line: list the jobs, or run one and show or save its result."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields
from pathlib import Path
from typing import Any

from burdenmart.jobs import JOBS, JOBS_BY_AREA
from burdenmart.session import build_session
from burdenmart.sources.landing import Selection
from burdenmart.study import Study


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(_format_job_list())
        return
    job = JOBS[args.job]
    options = _parse_job_options(args)
    if unknown_options := options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown_options))}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("burdenmart").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    result_df = job(spark, args.data_dir, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="burdenmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run = subparsers.add_parser("run", help="run a job")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("data_dir", help="folder with the job's input tables")
    run.add_argument(
        "--store-dir", help="folder for the tables it writes; a trial one if unset"
    )
    run.add_argument("--output", help="new folder to save the result in, as Parquet")
    run.add_argument(
        "--show", type=int, default=20, help="rows to print if there is no --output"
    )
    run.add_argument(
        "--study", type=Path, help="JSON file with other rules, years or lowest age"
    )
    kv_opts = {
        "type": _pair,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    run.add_argument(
        "--set", help="another argument of the job, as JSON or text", **kv_opts
    )
    run.add_argument("--conf", help="a Spark setting", **kv_opts)
    run.add_argument("--master", help="Spark master, unless spark-submit names one")
    file_filters = run.add_argument_group("delivered files to read")
    file_filters.add_argument("--group")
    file_filters.add_argument("--states", nargs="+")
    file_filters.add_argument("--years", nargs="+", type=int)
    file_filters.add_argument("--months", nargs="+", type=int)
    return parser


def _parse_job_options(args: argparse.Namespace) -> dict[str, Any]:
    options = {name: _parse_json_or_string(value) for name, value in args.set}
    filters = {field.name: getattr(args, field.name) for field in fields(Selection)}
    if active_filters := {name: value for name, value in filters.items() if value}:
        options["selection"] = Selection(**active_filters)
    if args.store_dir:
        options["store_dir"] = args.store_dir
    if args.study:
        options["study"] = Study.from_json(args.study.read_text(encoding="utf-8"))
    return options


def _format_job_list() -> str:
    lines = []
    for area, jobs in JOBS_BY_AREA.items():
        lines.append(area)
        lines += (
            f"  {job.__name__:<33}{inspect.getdoc(job).splitlines()[0]}" for job in jobs
        )
    return "\n".join(lines)


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_json_or_string(value: str) -> Any:
    try:
        return json.loads(value)
    except json.JSONDecodeError:
        return value
