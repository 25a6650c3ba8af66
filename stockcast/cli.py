"""Command-line interface: list and run jobs, query or refresh the warehouse, or watch the export folders."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stockcast.catalog import discover_jobs
from stockcast.config import ForecastConfig
from stockcast.operators.parsing import LEDGER_LAYOUT, STOCK_LAYOUT
from stockcast.plans.working_copy import LEDGER_EXPORTS, STOCK_EXPORTS
from stockcast.refresh import refresh
from stockcast.session import build_session
from stockcast.sources.exports import ExportFolder
from stockcast.sources.outputs import FILE_FORMATS, resolve_report_path, write_folder
from stockcast.sources.paths import StorePath
from stockcast.sources.warehouse import Warehouse
from stockcast.streaming.exports import watch_ledger_exports, watch_stock_exports


def _parse_setting(text: str) -> tuple[str, Any]:
    """Parse ``name=value``, trying the value as JSON, then as an ISO date, and falling back to a string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    for parse in (json.loads, date.fromisoformat):
        try:
            return name, parse(value)
        except ValueError:
            continue
    return name, value


def _output_result(df: DataFrame, options: argparse.Namespace) -> int:
    if options.out:
        write_folder(
            df, StorePath(df.sparkSession, options.out), file_format=options.format
        )
    else:
        df.show(options.rows, truncate=40)
    return 0


def _list_command(_: argparse.Namespace) -> int:
    for name, job in discover_jobs().items():
        print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run_command(options: argparse.Namespace) -> int:
    job_kwargs = dict(options.arg)
    if options.config:
        job_kwargs["cfg"] = ForecastConfig(**dict(options.config))
    job = discover_jobs()[options.job]
    job_params = list(inspect.signature(job).parameters)[2:]
    if unknown_args := sorted(set(job_kwargs) - set(job_params)):
        raise SystemExit(
            f"{options.job} doesn't take {unknown_args}; its arguments are {job_params}"
        )
    return _output_result(
        job(build_session(options.master), options.warehouse, **job_kwargs), options
    )


def _sql(options: argparse.Namespace) -> int:
    warehouse = Warehouse(build_session(options.master), options.warehouse)
    return _output_result(warehouse.sql(options.statement, dict(options.arg)), options)


def _refresh_command(options: argparse.Namespace) -> int:
    paths = (
        options.ledger_exports,
        options.stock_exports,
        options.warehouse,
        options.out,
    )
    cfg = ForecastConfig(**dict(options.config))
    spark = build_session(options.master)
    if (
        refresh(
            spark, *paths, options.run_date, cfg, options.format, options.encoding
        ).report
        is None
    ):
        print("report withheld")
        return 1
    print(
        f"report published in {resolve_report_path(StorePath(spark, options.out), options.run_date)}"
    )
    return 0


def _build_export_folders(
    spark: SparkSession, options: argparse.Namespace
) -> list[ExportFolder]:
    return [
        ExportFolder(spark, path, options.encoding)
        for path in (options.ledger_exports, options.stock_exports)
    ]


def _watch_command(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    warehouse = Warehouse(spark, options.warehouse)
    checkpoint_dir = warehouse.changes / "checkpoints"
    ledger_source, stock_source = _build_export_folders(spark, options)
    queries = [
        watch_ledger_exports(
            warehouse, ledger_source, checkpoint_dir / "ledgers", options.every
        ),
        watch_stock_exports(
            warehouse, stock_source, checkpoint_dir / "stock", options.every
        ),
    ]
    if options.every:
        # Long-running queries only terminate on failure, and a failure in either one should end the command.
        spark.streams.awaitAnyTermination()
    for query in queries:
        query.awaitTermination()
    return 0


def _pack_command(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    warehouse_path = StorePath(spark, options.warehouse)
    ledger_source, stock_source = _build_export_folders(spark, options)
    ledger_source.pack(warehouse_path / f"{LEDGER_EXPORTS}.parquet", LEDGER_LAYOUT)
    stock_source.pack(warehouse_path / f"{STOCK_EXPORTS}.parquet", STOCK_LAYOUT)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    warehouse_args, config_args, result_args, format_args, export_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    setting_kwargs = {
        "type": _parse_setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    warehouse_args.add_argument(
        "--master", help="Spark master, if not set by spark-submit"
    )
    config_args.add_argument(
        "--config",
        help="a field of ForecastConfig, such as first_year=2018",
        **setting_kwargs,
    )
    result_args.add_argument(
        "--arg",
        help="an argument of the job, or a parameter of the statement",
        **setting_kwargs,
    )
    result_args.add_argument(
        "--out", help="new folder to write the result to, instead of showing it"
    )
    result_args.add_argument(
        "--rows", type=int, default=20, help="number of rows to show"
    )
    format_args.add_argument("--format", choices=FILE_FORMATS, default="parquet")
    export_args.add_argument(
        "--ledger-exports", required=True, help="folder of the ledgers' CSV exports"
    )
    export_args.add_argument(
        "--stock-exports", required=True, help="folder of the stock CSV exports"
    )
    export_args.add_argument(
        "--encoding",
        default="utf-8",
        help="encoding of the exports, such as windows-1252",
    )

    parser = argparse.ArgumentParser(prog="stockcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, parents=parents)
        subparser.set_defaults(handler=handler)
        return subparser

    add_command("list", _list_command, "list the jobs")
    run_parser = add_command(
        "run",
        _run_command,
        "run a job",
        warehouse_args,
        config_args,
        result_args,
        format_args,
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    add_command(
        "sql",
        _sql,
        "run a SQL query over the tables",
        warehouse_args,
        result_args,
        format_args,
    ).add_argument("statement")
    refresh_parser = add_command(
        "refresh",
        _refresh_command,
        "load the newest exports and publish",
        warehouse_args,
        export_args,
        config_args,
        format_args,
    )
    refresh_parser.add_argument(
        "--out", required=True, help="folder of the published reports"
    )
    refresh_parser.add_argument(
        "--run-date", type=date.fromisoformat, default=date.today()
    )
    watch_parser = add_command(
        "watch",
        _watch_command,
        "load every export once as it arrives",
        warehouse_args,
        export_args,
    )
    watch_parser.add_argument(
        "--every", help="keep running and look this often, such as '5 minutes'"
    )
    add_command(
        "pack",
        _pack_command,
        "copy the export folders into the warehouse, to check or rehearse loads",
        warehouse_args,
        export_args,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 1 if a refresh did not publish its report."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stockcast").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    return options.handler(options)
