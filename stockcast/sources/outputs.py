"""Outputs for downstream tools: plain partitioned folders of Parquet or CSV."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stockcast.operators.parsing import CSV_DIALECT
from stockcast.sources.paths import StorePath
from stockcast.sources.tables import Table

# In CSV, null is written as an empty field and an empty string as "". The reader distinguishes the two
# only if nullValue is set to some other string.
_CSV_OPTIONS = {**CSV_DIALECT, "header": True}
_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS}
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\0"},
}

FILE_FORMATS = tuple(_WRITE_OPTIONS)


def write_folder(
    df: DataFrame,
    path: StorePath,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Write a DataFrame to a folder that must not already exist."""
    df.write.format(file_format).options(**_WRITE_OPTIONS[file_format]).partitionBy(
        *partition_by
    ).save(str(path))


def publish_folder(
    df: DataFrame,
    target: StorePath,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> StorePath:
    """Write a DataFrame as a new version under ``target``, commit it as the current one, and return its folder.

    Publishing is atomic and moves no data: after an interrupted run, ``resolve_published_path`` returns a complete
    version, either the old one or the new one.
    """
    table = Table(target, df.schema)
    table.replace_with(
        lambda folder: write_folder(df, folder, partition_by, file_format)
    )
    return table.folders[0]


def resolve_published_path(target: StorePath) -> StorePath:
    """Return the folder of the current version under ``target``, or ``target`` itself for an unversioned dataset."""
    return next(iter(Table(target, StructType()).folders), target)


def publish_report(
    report_df: DataFrame,
    folder: StorePath,
    run_date: date,
    file_format: str = "parquet",
) -> None:
    """Publish a report under ``run_date=<date>``, partitioned by ``section``, overwriting only that date."""
    publish_folder(
        report_df, _run_date_path(folder, run_date), ["section"], file_format
    )


def resolve_report_path(folder: StorePath, run_date: date) -> StorePath:
    """Return the folder containing the section partitions of the current report for ``run_date``."""
    return resolve_published_path(_run_date_path(folder, run_date))


def read_report(
    folder: StorePath,
    run_date: date,
    file_format: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read the report for ``run_date``. Filters on ``section`` benefit from partition pruning."""
    reader = folder.spark.read.options(**_READ_OPTIONS[file_format])
    report_df = reader.load(
        resolve_report_path(folder, run_date).pattern, format=file_format, schema=schema
    )
    return report_df.select(
        lit(run_date).alias("run_date"), "section", *report_df.drop("section").columns
    )


def _run_date_path(folder: StorePath, run_date: date) -> StorePath:
    return folder / f"run_date={run_date.isoformat()}"
