"""Command-line interface. Run ``python -m ipatlas``, or pass this package's ``__main__.py`` to ``spark-submit``."""

from __future__ import annotations

import argparse
import ast
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import closing

from pyspark.sql import SparkSession

from ipatlas import plans, streaming
from ipatlas.errors import MissingInput
from ipatlas.plans.lookups.csv_folder import locate_csv_folder
from ipatlas.plans.refresh.loading import load_table
from ipatlas.plans.refresh.release import refresh
from ipatlas.plans.serving.patching import patch_table
from ipatlas.session import build_session
from ipatlas.sources.archives import archive_files
from ipatlas.sources.database import Database
from ipatlas.sources.datasets import BLOCKS, PLACES
from ipatlas.sources.landing import FILE_FORMATS, read_files, write_files
from ipatlas.sources.releases import ReleaseStore
from ipatlas.sources.served import ServedTables
from ipatlas.sources.tables import Tables
from ipatlas.storage import temporary_storage

log = logging.getLogger("ipatlas")

_DATASETS = {"blocks": BLOCKS, "places": PLACES}
_LOCATING_STREAMS = {
    "answers": streaming.AnswerRequests,
    "country-windows": streaming.CountryWindows,
    "sessions": streaming.VisitorSessions,
    "last-locations": streaming.LastLocations,
    "new-country-alerts": streaming.NewCountryAlerts,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if the input is missing or unusable."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if args.command is _list_jobs:
        return _list_jobs()
    try:
        args.command(build_session(settings=dict(args.conf)), args)
    except MissingInput as exc:
        log.error("%s", exc)
        return 1
    return 0


def _list_jobs() -> int:
    for name in plans.__all__:
        summary = inspect.getdoc(getattr(plans, name)).splitlines()[0].replace("``", "")
        print(f"{name}: {summary}")
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = getattr(plans, args.job)
    params = {name: _parse_literal(value) for name, value in args.set}
    valid_params = list(inspect.signature(job).parameters)[2:]
    if unknown := params.keys() - valid_params:
        raise SystemExit(
            f"{args.job} has no parameter {min(unknown)!r}; it takes {', '.join(valid_params) or 'none'}"
        )
    result = job(spark, args.data_dir, **params)
    if args.result:
        write_files(result, args.result, args.format)
    else:
        result.show(truncate=False)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    if not refresh(
        archive_files(spark, args.archives, args.date),
        args.date,
        args.root,
        _get_served_tables(spark),
    ):
        raise MissingInput(f"none of the archives at {args.archives} is usable")


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    dataset = _DATASETS[args.dataset]
    database = _get_served_tables(spark).database
    load_table(
        spark,
        dataset,
        args.year,
        args.month,
        args.day,
        args.source_dir,
        args.format,
        database,
    )


def _locate(spark: SparkSession, args: argparse.Namespace) -> None:
    with temporary_storage(spark), closing(
        _create_live_locator(spark, args)
    ) as live_locator:
        df = read_files(
            spark,
            args.input,
            args.format,
            infer_types=False,
            line_breaks=args.line_breaks,
        )
        write_files(
            live_locator.current().locate(df, args.ip_column), args.output, args.format
        )


def _locate_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    with closing(_create_live_locator(spark, args)) as live_locator:
        locator = live_locator.current()
        locate_csv_folder(
            spark,
            args.input,
            args.ip_column,
            args.output,
            locator,
            args.format,
            args.text_column,
        )


def _patch(spark: SparkSession, args: argparse.Namespace) -> None:
    snapshots = getattr(Tables(spark, args.data_dir), args.dataset)
    if args.date not in snapshots.dates:
        raise MissingInput(f"there are no {args.dataset} for {args.date}")
    patch_table(
        snapshots.on(args.date),
        _DATASETS[args.dataset],
        args.date,
        _get_served_tables(spark).database,
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = Tables(spark, args.data_dir)
    ReleaseStore(spark, args.releases).publish(
        args.date, tables.blocks.rows, tables.places.rows
    )


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    if not ReleaseStore(spark, args.releases).withdraw(args.date):
        log.info("no release of %s stands, so nothing changes", args.date)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.job == "refresh":
        job = streaming.ContinuousRefresh(spark, args.folder, _get_served_tables(spark))
    elif args.job == "request-log":
        job = streaming.RequestLog(spark, args.folder)
    elif args.job == "answers-when-logged":
        if not args.data_dir:
            raise MissingInput("answers-when-logged needs the snapshots in --data-dir")
        job = streaming.AnswerWhenLogged(spark, args.folder, args.data_dir)
    else:
        job = _LOCATING_STREAMS[args.job](
            spark, args.folder, _create_live_locator(spark, args)
        )
    table = "release_archives" if args.job == "refresh" else "lookup_requests"
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    with closing(job):
        job.start(
            streaming.file_stream(spark, args.input, table), **trigger
        ).awaitTermination()


def _create_live_locator(
    spark: SparkSession, args: argparse.Namespace
) -> streaming.LiveLocator:
    if args.releases:
        return streaming.LiveLocator.of_releases(ReleaseStore(spark, args.releases))
    if args.data_dir:
        return streaming.LiveLocator.of_snapshots(spark, args.data_dir)
    return streaming.LiveLocator.of_database(_get_served_tables(spark))


def _get_served_tables(spark: SparkSession) -> ServedTables:
    database = Database.configured(spark)
    if database is None:
        raise MissingInput("this command needs a database: set spark.ipatlas.jdbc.url")
    return ServedTables(spark, database)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _parse_literal(text: str) -> object:
    """Parse a Python literal such as a number or list, falling back to the raw string."""
    try:
        return ast.literal_eval(text)
    except (SyntaxError, ValueError):
        return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ipatlas", description="Find where IPv4 addresses are, on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    key_value_opts = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        subparser.add_argument("--conf", **key_value_opts, help="a Spark setting")
        return subparser

    def add_lookup_source_args(subparser: argparse.ArgumentParser) -> None:
        source = subparser.add_mutually_exclusive_group()
        source.add_argument(
            "--data-dir",
            help="look up in the snapshots of this folder and not in the database",
        )
        source.add_argument(
            "--releases",
            help="look up in the live release of this store and not in the database",
        )

    add_command("jobs", _list_jobs, "List the batch jobs.")

    run = add_command("run", _run, "Run a batch job on the Parquet tables of a folder.")
    run.add_argument("job", choices=plans.__all__, metavar="JOB")
    run.add_argument("--data-dir", required=True)
    run.add_argument("--set", **key_value_opts, help="a parameter of the job")
    run.add_argument(
        "--result",
        help="a new folder for the result; without it the first rows are shown",
    )
    run.add_argument("--format", choices=FILE_FORMATS, default="parquet")

    refresh_cmd = add_command(
        "refresh",
        _refresh,
        "Land one day's ZIP files and rebuild both served tables from them.",
    )
    refresh_cmd.add_argument("--date", type=dt.date.fromisoformat, required=True)
    refresh_cmd.add_argument(
        "--archives", required=True, help="a ZIP file, a folder of them or a glob"
    )
    refresh_cmd.add_argument(
        "--root", required=True, help="the folder that holds raw/ and downloads/"
    )

    load = add_command(
        "load", _load, "Rebuild one served table from a day that has already landed."
    )
    load.add_argument("dataset", choices=_DATASETS)
    for flag in ("--year", "--month", "--day"):
        load.add_argument(flag, type=int, required=True)
    load.add_argument(
        "--source-dir", required=True, help="the folder that holds ipv4/ and data/"
    )
    load.add_argument("--format", choices=FILE_FORMATS, default="csv")

    patch = add_command(
        "patch",
        _patch,
        "Bring one served table to a snapshot by writing only the rows that differ.",
    )
    patch.add_argument("dataset", choices=_DATASETS)
    publish = add_command(
        "publish",
        _publish,
        "Store one day's blocks and places, and make them live together.",
    )
    withdraw = add_command(
        "withdraw",
        _withdraw,
        "Take back a published day, so that the release before it is live again.",
    )
    for subparser in (patch, publish, withdraw):
        subparser.add_argument("--date", type=dt.date.fromisoformat, required=True)
    for subparser in (patch, publish):
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the snapshots"
        )
    for subparser in (publish, withdraw):
        subparser.add_argument(
            "--releases", required=True, help="the root folder of the release store"
        )

    locate = add_command(
        "locate", _locate, "Add continent, country, subdivision and city to any table."
    )
    locate.add_argument("--input", required=True)
    locate.add_argument("--output", required=True, help="a new folder")
    locate.add_argument("--ip-column", default="ip")
    locate.add_argument("--format", choices=FILE_FORMATS, default="parquet")
    locate.add_argument(
        "--line-breaks",
        action="store_true",
        help="CSV values may span lines, so files are not split",
    )
    add_lookup_source_args(locate)

    locate_csv = add_command(
        "locate-csv",
        _locate_csv,
        "Locate a folder of CSV files whose layouts and line ends may differ.",
    )
    locate_csv.add_argument(
        "--input", required=True, help="the folder of the .csv files"
    )
    locate_csv.add_argument("--output", required=True, help="a new folder")
    locate_csv.add_argument("--ip-column", default="ip")
    locate_csv.add_argument(
        "--text-column",
        action="append",
        default=[],
        help="a further column to keep as written",
    )
    locate_csv.add_argument(
        "--format",
        choices=FILE_FORMATS,
        default="parquet",
        help="the format of the output",
    )
    add_lookup_source_args(locate_csv)

    stream = add_command(
        "stream", _stream, "Run a streaming job on from its saved progress."
    )
    stream.add_argument(
        "job",
        choices=[*_LOCATING_STREAMS, "answers-when-logged", "request-log", "refresh"],
    )
    stream.add_argument(
        "--input", required=True, help="the folder in which Parquet files appear"
    )
    stream.add_argument(
        "--folder",
        required=True,
        help="where the job keeps its progress and its tables",
    )
    add_lookup_source_args(stream)
    stream.add_argument(
        "--every",
        help="keep running with this interval, such as '1 minute'; else catch up and stop",
    )
    return parser
