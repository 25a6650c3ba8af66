"""A sandbox for running loads without modifying the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from stockcast.schemas import LEDGERS, POSTING_SCHEMA
from stockcast.sources.exports import FILE_NAME_KEYWORDS, ExportFolder, PackedExports
from stockcast.sources.paths import StorePath, resolve_work_folder
from stockcast.sources.warehouse import Warehouse, union_ledgers

LEDGER_EXPORTS = "ledger_exports"
STOCK_EXPORTS = "stock_exports"


def open_packed_exports(spark: SparkSession, data_dir: str, name: str) -> PackedExports:
    """Open the packed export folder stored as ``<name>.parquet`` in ``data_dir``."""
    return PackedExports(spark, StorePath(spark, data_dir) / f"{name}.parquet")


class WorkingCopy:
    """A view of the tables and exports in ``data_dir`` that redirects all writes to ``work_dir``.

    Without a ``work_dir``, the copy lasts only as long as the application. With one, later runs resume from it.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, work_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.path = resolve_work_folder(spark, work_dir, "working-copy")
        self.books = Warehouse(spark, data_dir, changes=self.path / "tables")

    def export_folder(self, name: str, include_archived: bool = False) -> ExportFolder:
        """Unpack the pending CSV files (all files if ``include_archived``) into a folder that loads may archive from."""
        packed_exports = open_packed_exports(self.spark, self.data_dir, name)
        return packed_exports.unpack(
            self.path / name, packed_exports.names(include_archived)
        )

    def newest_exports(self, name: str) -> ExportFolder:
        """Like ``export_folder``, but unpack only the latest file per table, since a sync reads no others."""
        packed_exports = open_packed_exports(self.spark, self.data_dir, name)
        latest_files = {
            packed_exports.newest(keyword) for keyword in FILE_NAME_KEYWORDS.values()
        } - {None}
        return packed_exports.unpack(self.path / f"newest_{name}", sorted(latest_files))

    def loaded_postings(self) -> DataFrame:
        """Return the rows appended by loads, numbered from 1 per ledger using their consecutive ``seq`` values."""
        appended_df = union_ledgers(
            {name: self.books.table(name).written() for name in LEDGERS}
        )
        first_seq_df = appended_df.groupBy("ledger").agg(
            F.min("seq").alias("first_seq")
        )
        joined_df = appended_df.join(broadcast(first_seq_df), "ledger")
        return joined_df.selectExpr(
            "ledger",
            "seq - first_seq + 1 AS append_no",
            "file_name",
            *POSTING_SCHEMA.names,
        )
