"""The command line: `run` loads a dump and prints the city report, `query` and `stream` run any one job."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from starloom.filesystem import Location
from starloom.plans.full_run import run
from starloom.quality.scans import ORIGIN, fault_counts, scan_delivery
from starloom.scratch import release_scratch
from starloom.session import build_session
from starloom.settings import Settings, read_settings
from starloom.sources.dataset import open_dataset, open_storage
from starloom.sources.delivery import Delivery
from starloom.sources.dump import Dump, LoadedDump
from starloom.sources.folders import write_once
from starloom.streaming.archives import ArchiveIngest
from starloom.streaming.launch import STREAMS

DELIVERY_CHECK_QUERIES = ("reports", "quality", "models", "plans")
DELIVERY_CHECKS = (
    "archive_inventory",
    "parse_staged_reviews",
    "quarantine_staged_lines",
    "infer_staged_schema",
)
STRING_OPTIONS = {
    "storage": "table, json or file",
    "archives": "file, folder or pattern of gzip tar archives",
    "staging": "folder of the expanded JSON-lines files",
    "target": "folder of the database or of the JSON copy",
    "database": "name of the database",
    "file_prefix": "what the dump puts in front of business.json and the other names",
}
BOOLEAN_OPTIONS = {
    "expand": "expand the archives, or load what is staged already",
    "any_type": "store booleans, structs and other types too",
    "collapse_keys": "read JSON files as keyed tables would hold them",
    "strict_keys": "fail on records without a key",
    "allow_missing": "let a table whose file was not delivered read as empty until it is",
    "account": "count the broken and the keyless lines of a run",
    "through_spark": "read archives with Spark's file systems and credentials",
}


def discover_queries() -> dict[str, Callable]:
    """Find all public functions that take `(spark, source)` and return a DataFrame, keyed by name."""
    queries = {}
    for package in (
        import_module(f"starloom.{name}") for name in DELIVERY_CHECK_QUERIES
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                takes_dump = list(signature.parameters)[:2] == ["spark", "source"]
                if (
                    takes_dump
                    and signature.return_annotation == "DataFrame"
                    and not name.startswith("_")
                ):
                    queries[name] = function
    return dict(sorted(queries.items()))


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        settings = read_settings(
            args.settings,
            **{name: getattr(args, name) for name in STRING_OPTIONS | BOOLEAN_OPTIONS},
        )
    except (OSError, ValueError) as error:
        parser.error(str(error))
    spark = build_session(args.master, settings.spark_conf)
    try:
        if args.command == "run":
            _run_pipeline(spark, settings)
        elif args.command == "scan":
            _run_scan(spark, settings, args)
        elif args.command == "query":
            _run_query(spark, settings, args)
        else:
            _run_stream(spark, settings, args)
    finally:
        release_scratch(spark)


def _run_pipeline(spark: SparkSession, settings: Settings) -> None:
    report = run(spark, settings)
    _show_tables(
        {
            "Lines": report.lines,
            "Largest cities": report.census,
            "Leading city": report.leader,
        }
    )
    _show_tables({"Top fans": report.fans})


def _run_scan(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    scanned_df = scan_delivery(Delivery(spark, settings), args.quarantine)
    corrupt_df = scanned_df.dropna(subset="corrupt_record").select(
        *ORIGIN, "corrupt_record"
    )
    _show_tables({"Lines": fault_counts(scanned_df), "Broken lines": corrupt_df})


def _show_tables(tables: Mapping[str, DataFrame | None]) -> None:
    for title, df in tables.items():
        if df is not None:
            print(title)
            df.show(truncate=False)


def _open_dump(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> Dump:
    if args.dump:
        return Dump(spark, args.dump)
    if args.name in DELIVERY_CHECKS:
        return Delivery(spark, settings)
    if args.ingested:
        return ArchiveIngest(spark, args.ingested).dataset()
    return LoadedDump(open_dataset(spark, settings))


def _run_stream(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    spec = STREAMS[args.name]
    job = spec.job(
        spark, args.state, _open_dump(spark, settings, args) if spec.static else None
    )
    job.run(spec.stream(spark, args.watch), args.every, args.state_partitions)
    job.result().show(args.show, truncate=False)


def _run_query(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    query = discover_queries()[args.name]
    sink_kwargs = {}
    if args.dump and settings.target:
        candidates = {"store": open_storage(spark, settings), "target": settings.target}
        sink_kwargs = {
            name: value
            for name, value in candidates.items()
            if name in inspect.signature(query).parameters
        }
    result_df = query(spark, _open_dump(spark, settings, args), **sink_kwargs)
    if args.output:
        write_once(
            Location(spark, args.output),
            lambda output_dir: result_df.write.parquet(output_dir.path),
        )
    else:
        result_df.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--master", help="Spark master; spark-submit's by default")
    common.add_argument(
        "--settings",
        help="file of name = value lines, which the options below override",
    )
    for name, help_text in STRING_OPTIONS.items():
        common.add_argument(f"--{name.replace('_', '-')}", help=help_text)
    for name, help_text in BOOLEAN_OPTIONS.items():
        common.add_argument(
            f"--{name.replace('_', '-')}",
            action=argparse.BooleanOptionalAction,
            help=help_text,
        )

    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe all queries")
    commands.add_parser(
        "run",
        parents=[common],
        help="load a dump and print the census and the fan report",
    )
    scan = commands.add_parser(
        "scan", parents=[common], help="read a delivery and show its broken lines"
    )
    scan.add_argument(
        "--quarantine", help="folder to write all broken lines to, with their origin"
    )
    query = commands.add_parser(
        "query",
        parents=[common],
        help="run one query; jobs on a dump write to the target",
    )
    query.add_argument(
        "name",
        choices=discover_queries(),
        metavar="NAME",
        help="as given by the list command",
    )
    query.add_argument(
        "--output", help="folder to write the whole result to, as Parquet"
    )
    stream = commands.add_parser(
        "stream", parents=[common], help="start or resume a streaming job"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--watch", required=True, help="folder in which the job's input files arrive"
    )
    stream.add_argument(
        "--state", required=True, help="folder for the job's progress and tables"
    )
    stream.add_argument(
        "--every",
        help="interval between batches, such as '1 minute'; without it, catch up and stop",
    )
    stream.add_argument(
        "--state-partitions",
        type=int,
        help="partitions of the state store, fixed at the first start",
    )
    for command in (query, stream):
        command.add_argument(
            "--dump",
            help="folder of Parquet tables; without it, the stored dataset is read",
        )
        command.add_argument(
            "--ingested",
            help="state folder of an archive_ingest stream, whose tables are read",
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
    return parser
