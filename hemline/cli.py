"""Command-line interface for running the weekly pipeline or a single job and inspecting outputs."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from hemline.jobs import find_jobs
from hemline.plans.outputs import Outputs
from hemline.plans.publishing import sku_history
from hemline.plans.weekly import run_weekly
from hemline.rules import DEFAULT_RULES, Rules
from hemline.schemas import SchemaError
from hemline.session import build_session
from hemline.settings import (
    SettingsError,
    load_database,
    load_rules,
    parse_settings,
    apply_settings,
)
from hemline.sources.database import read_lookups
from hemline.sources.datasets import FILE_FORMATS
from hemline.sources.releases import ReleaseError
from hemline.sources.tables import Tables
from hemline.streaming.runner import Pace


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 2 if the settings or inputs are invalid."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hemline").setLevel(logging.INFO)
    try:
        options.command(options)
    except (FileNotFoundError, ReleaseError, SchemaError, SettingsError) as error:
        print(f"hemline: {error}", file=sys.stderr)
        return 2
    return 0


def _run_pricing(options: argparse.Namespace) -> None:
    rules = _load_rules(options)
    tables = _load_tables(options)
    outputs = Outputs.at(tables.spark, options.output, options.format)
    result = run_weekly(tables, outputs, rules, options.restart)
    if options.preview:
        for name, df in result.previews().items():
            print(name)
            df.show(truncate=False)
    row_counts = result.row_counts(tables.spark).orderBy("bundle", "dataset")
    row_counts.show(len(result.datasets), truncate=False)


def _run_job(options: argparse.Namespace) -> None:
    job = find_jobs()[options.name]
    parameters = inspect.signature(job).parameters
    job_kwargs = parse_settings(options.set)
    if unknown := job_kwargs.keys() - parameters.keys():
        raise SettingsError(
            f"{options.name} has no parameter {', '.join(sorted(unknown))}"
        )
    common_kwargs = {
        "rules": _load_rules(options),
        "output_dir": options.output,
        "pace": Pace(options.every),
    }
    job_kwargs |= {
        name: value for name, value in common_kwargs.items() if name in parameters
    }
    tables = _load_tables(options)
    df = job(tables.spark, tables, **job_kwargs)
    if options.output is None:
        df.show(truncate=False)
    else:
        Outputs.at(tables.spark, options.output, options.format).result(
            options.name
        ).replace(df)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in find_jobs().items():
        print(f"{name:<31}{inspect.getdoc(job).splitlines()[0]}")


def _run_upload(options: argparse.Namespace) -> None:
    upload = Outputs.at(build_session(options.master), options.output).upload
    release = upload.roll_back() if options.roll_back else upload.live()
    for name, df in upload.read(release).items():
        folder = upload.location / release.side / name
        print(
            f"release {release.number} of {release.label}: {df.count()} rows in {folder.path}"
        )


def _print_sku_history(options: argparse.Namespace) -> None:
    outputs = Outputs.at(build_session(options.master), options.output)
    for row in (
        sku_history(outputs, options.sku).orderBy("sku", "calc_date").toLocalIterator()
    ):
        print(*row, sep="\t")


def _load_tables(options: argparse.Namespace) -> Tables:
    """Load tables from the input directory, applying any JDBC or Parquet overrides."""
    database = load_database(options.database) if options.database else None
    spark = build_session(options.master)
    overrides = read_lookups(spark, database) if database else {}
    overrides |= {name: spark.read.parquet(path) for name, path in options.table}
    return Tables(spark, options.input, options.multiline_csv, **overrides)


def _load_rules(options: argparse.Namespace) -> Rules:
    """Load the rules file or the defaults, then apply calendar overrides from the command line."""
    rules = load_rules(options.rules) if options.rules else DEFAULT_RULES
    calendar_options = {name: getattr(options, name) for name in vars(rules.calendar)}
    overrides = {name: value for name, value in calendar_options.items() if value}
    return apply_settings(rules, {"calendar": overrides})


def _parse_season(text: str) -> dict[str, object]:
    code, _, end_date = text.partition(":")
    return {"code": code, "ends": date.fromisoformat(end_date)}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hemline", description="Weekly markdown pricing."
    )
    subparsers = parser.add_subparsers(required=True)

    run = subparsers.add_parser(
        "run", help="reprice the stock and publish every dataset"
    )
    _add_common_options(run, publishes=True)
    run.add_argument(
        "--restart", action="store_true", help="do not resume a stopped run"
    )
    run.add_argument(
        "--preview", action="store_true", help="show the top of each summary"
    )
    run.set_defaults(command=_run_pricing)

    job = subparsers.add_parser(
        "job", help="run one job; store its result, or show the first rows"
    )
    job.add_argument("name", choices=find_jobs(), metavar="name")
    _add_common_options(job, publishes=False)
    job.add_argument(
        "--every", help="keep a stream running at this interval, such as '1 minute'"
    )
    job.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a further parameter of the job, in TOML, such as size=20 or dates=[2026-01-13]",
    )
    job.set_defaults(command=_run_job)

    upload = subparsers.add_parser("upload", help="show which upload is live")
    upload.add_argument(
        "--roll-back", action="store_true", help="switch to the one before first"
    )
    upload.set_defaults(command=_run_upload)
    history = subparsers.add_parser(
        "history", help="show the archived prices of some SKUs"
    )
    history.add_argument("sku", nargs="+")
    history.set_defaults(command=_print_sku_history)
    for subparser in (upload, history):
        subparser.add_argument(
            "--output", required=True, help="folder that the runs publish to"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _add_common_options(parser: argparse.ArgumentParser, publishes: bool) -> None:
    parser.add_argument("--input", required=True, help="folder of the input tables")
    parser.add_argument(
        "--table",
        action="append",
        default=[],
        nargs=2,
        metavar=("NAME", "PATH"),
        help="read one input table from Parquet at another path",
    )
    parser.add_argument(
        "--multiline-csv",
        action="store_true",
        help="quoted fields of CSV inputs hold line breaks",
    )
    parser.add_argument(
        "--database", help="TOML file that says which lookups to read over JDBC"
    )
    parser.add_argument("--output", required=publishes, help="folder to write to")
    parser.add_argument(
        "--format", choices=FILE_FORMATS, default="parquet", help="of the reports"
    )
    parser.add_argument(
        "--rules", help="TOML file of the rules that differ from the defaults"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    calendar = parser.add_argument_group("season calendar")
    calendar.add_argument("--run-date", type=date.fromisoformat, required=publishes)
    calendar.add_argument(
        "--new-season", dest="new", type=_parse_season, metavar="CODE:END"
    )
    calendar.add_argument(
        "--current-season", dest="current", type=_parse_season, metavar="CODE:END"
    )
    calendar.add_argument("--last-season", dest="last", metavar="CODE")
    calendar.add_argument("--future-season", dest="future", metavar="CODE")
