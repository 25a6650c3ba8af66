"""Access to the inventory warehouse: three ledgers, the stock snapshot, the item master and the invoices.

A warehouse is a directory with one Parquet dataset per table, named ``<table>.parquet``. These base datasets are
immutable. Loads are committed alongside them under ``<table>.changes`` and are included in all subsequent reads.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stockcast.operators.series import union_demand_postings, filter_by_years
from stockcast.schemas import LEDGERS, TABLE_SCHEMAS, TEXT, build_schema
from stockcast.sources.database import DatabaseTable, JdbcWarehouseTable
from stockcast.sources.paths import StorePath
from stockcast.sources.tables import Table, YearPartitionedTable


class Warehouse:
    """The warehouse tables stored under ``location``.

    Passing a separate ``changes`` directory creates a zero-copy clone: it reads the base datasets in ``location``,
    and its loads leave ``location`` unmodified.

    ``external`` supplies tables stored outside the warehouse, with the standard schemas. Jobs read them like any
    other table. Exports can be loaded into a ``DatabaseTable``, but not into a DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | StorePath,
        changes: str | StorePath | None = None,
        external: Mapping[str, DataFrame | DatabaseTable] | None = None,
    ) -> None:
        self.spark = spark
        self.location = StorePath(spark, location)
        self.changes = StorePath(spark, changes or location)
        self._external = external or {}

    def table(self, name: str) -> Table:
        """Return a writable handle to a table. Loaded rows include the ``file_name`` of their source export."""
        path = self.changes / f"{name}.changes"
        external_table = self._external.get(name)
        if isinstance(external_table, DatabaseTable):
            return JdbcWarehouseTable(path, TABLE_SCHEMAS[name], external_table)
        if external_table is not None:
            raise ValueError(
                f"{name} is kept outside the warehouse and cannot be changed through it"
            )
        schema = StructType([*TABLE_SCHEMAS[name], *build_schema(file_name=TEXT)])
        return (YearPartitionedTable if name in LEDGERS else Table)(
            path, schema, base=self.location / f"{name}.parquet"
        )

    def scan(
        self,
        name: str,
        columns: Sequence[str] | None = None,
        years: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read the current rows of a table, optionally selecting only ``columns``.

        Given consecutive ``years``, a ledger scan prunes the files of other years, and ``txn_year`` can be selected.
        """
        external_table = self._external.get(name)
        df = (
            external_table
            if isinstance(external_table, DataFrame)
            else self.table(name).read()
        )
        return (filter_by_years(df, years) if years else df).selectExpr(
            *(columns or TABLE_SCHEMAS[name].names)
        )

    @property
    def issues(self) -> DataFrame:
        """Outbound stock movements; a negative quantity is a return."""
        return self.scan("issues")

    @property
    def receipts(self) -> DataFrame:
        """Inbound stock movements; a negative quantity is a return."""
        return self.scan("receipts")

    @property
    def adjustments(self) -> DataFrame:
        """Stock corrections; a positive quantity reduces stock."""
        return self.scan("adjustments")

    @property
    def stock(self) -> DataFrame:
        """The stock snapshot, one row per item."""
        return self.scan("stock")

    @property
    def item_master(self) -> DataFrame:
        """Description and vendor, one row per item."""
        return self.scan("item_master")

    @property
    def invoices(self) -> DataFrame:
        """Customers by invoice number. Invoice numbers are not unique."""
        return self.scan("invoices")

    @property
    def postings(self) -> DataFrame:
        """The union of all three ledgers, with a ``ledger`` column identifying the source."""
        return union_ledgers({name: self.scan(name) for name in LEDGERS})

    def postings_of(
        self, years: Sequence[int], ledgers: Sequence[str] = LEDGERS
    ) -> DataFrame:
        """Return the ``postings`` for consecutive ``years``, pruning the files of all other years."""
        return union_ledgers({name: self.scan(name, years=years) for name in ledgers})

    def demand(self, years: Sequence[int]) -> DataFrame:
        """Return the issues and adjustments for consecutive ``years``, deduplicated on all columns except ``seq``."""
        return union_demand_postings(
            self.scan("issues", years=years), self.scan("adjustments", years=years)
        )

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run a SQL query against the six warehouse tables, using ``:name`` for named parameters.

        The tables are registered as temporary views in the session. Parameter values are bound, never interpolated.
        """
        for name in TABLE_SCHEMAS:
            self.scan(name).createOrReplaceTempView(name)
        return self.spark.sql(statement, args=dict(parameters or {}))


WarehouseLike = str | Warehouse


def open_warehouse(spark: SparkSession, data_dir: WarehouseLike) -> Warehouse:
    """Open the warehouse in a directory. A ``Warehouse`` is returned unchanged, so jobs can also read a clone."""
    return data_dir if isinstance(data_dir, Warehouse) else Warehouse(spark, data_dir)


def union_ledgers(dfs_by_ledger: Mapping[str, DataFrame]) -> DataFrame:
    """Union one DataFrame per ledger, adding the ledger name as the first column."""
    labelled_dfs = [
        df.select(lit(name).alias("ledger"), "*") for name, df in dfs_by_ledger.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)
