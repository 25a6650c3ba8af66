"""Parquet tables with atomic commits.

An interrupted plain Parquet append or overwrite leaves partial data behind. Here Spark writes each change
to its own folder, and a small commit file then lists the folders that make up the table. Readers use the
latest commit, so they always see a consistent snapshot from before or after a change.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import BooleanType, IntegerType, StructType

from stockcast.functions.formulas import ColumnExpr, as_column
from stockcast.schemas import INTEGER, TEXT, build_schema
from stockcast.sources.paths import StorePath

CommitMetadata = Mapping[str, Any]

# Maximum number of merges that a keyed table keeps as separate change sets before compacting them into one folder.
MAX_PENDING_MERGES = 8


@dataclass(frozen=True)
class Commit:
    """A table snapshot. ``notes`` holds metadata that lets a job commit its progress atomically with its data.

    ``rewrites`` counts the commits so far that overwrote data instead of only appending.
    """

    number: int = 0
    on_base: bool = True
    folders: Sequence[str] = ()
    notes: CommitMetadata = field(default_factory=dict)
    rewrites: int = 0


class Table:
    """A handle on a table as of its latest commit.

    ``base`` is an existing, read-only Parquet dataset that supplies the initial rows. A table supports
    one writer at a time: committing from a stale handle raises ``FileExistsError``.
    """

    def __init__(
        self, path: StorePath, schema: StructType, base: StorePath | None = None
    ) -> None:
        self.spark = path.spark
        self.path = path
        self.schema = schema
        self._base = base
        latest_commit_file = max((path / "commits").entries(), default=None)
        self.commit = (
            Commit(**json.loads((path / "commits" / latest_commit_file).read_text()))
            if latest_commit_file
            else Commit()
        )

    @property
    def notes(self) -> CommitMetadata:
        """The accumulated commit metadata, with the latest value for each key."""
        return self.commit.notes

    @property
    def base(self) -> StorePath | None:
        """The base dataset, or ``None`` if there is none or the table has been fully overwritten."""
        return self._base if self.commit.on_base else None

    @property
    def folders(self) -> list[StorePath]:
        """The data folders of the current commit, excluding the base dataset."""
        return [self.path / "data" / name for name in self.commit.folders]

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        if self.base is None:
            return self.written()
        base_df = self.still_current(
            self.spark.read.schema(self.schema).parquet(self.base.pattern)
        )
        return base_df.unionByName(self.written()) if self.commit.folders else base_df

    def latest(self) -> DataFrame:
        """Return a DataFrame that includes the most recently stored row, and possibly others."""
        return self.read()

    def written(self) -> DataFrame:
        """Read the committed rows, excluding the base dataset."""
        return self._scan(self.commit.folders, self.schema)

    def still_current(self, base_df: DataFrame) -> DataFrame:
        """Return the base rows that have not been overwritten."""
        return base_df.selectExpr(*self.schema.names)

    def append(self, rows: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append rows to the table."""
        self._publish(notes, folders=[*self.commit.folders, *self._write(rows)])

    def replace(self, rows: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._publish(
            notes,
            on_base=False,
            folders=self._write(rows),
            rewrites=self.commit.rewrites + 1,
        )

    def replace_with(self, write_fn: Callable[[StorePath], None]) -> None:
        """Overwrite the table with the files, in any format, that ``write_fn`` writes to a new folder."""
        write_fn(folder := self._new_folder())
        self._publish(
            None,
            on_base=False,
            folders=[folder.name],
            rewrites=self.commit.rewrites + 1,
        )

    def annotate(self, notes: CommitMetadata) -> None:
        """Commit metadata without changing any data."""
        self._publish(notes)

    def superseded_folders(self) -> list[str]:
        """List data folders that the current commit doesn't reference. They stay until a retention policy deletes them."""
        unreferenced_folders = set((self.path / "data").entries()) - {
            name.partition("/")[0] for name in self.commit.folders
        }
        return [str(self.path / "data" / name) for name in sorted(unreferenced_folders)]

    def _new_folder(self) -> StorePath:
        return self.path / "data" / f"change={uuid.uuid4().hex}"

    def _write(self, rows: DataFrame) -> list[str]:
        rows.write.parquet(str(folder := self._new_folder()))
        return [folder.name]

    def _publish(self, notes: CommitMetadata | None, **changes: Any) -> None:
        commit = replace(
            self.commit,
            number=self.commit.number + 1,
            notes={**self.notes, **(notes or {})},
            **changes,
        )
        (self.path / "commits" / f"{commit.number:010d}.json").create(
            json.dumps(asdict(commit))
        )
        self.commit = commit

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        data_path = self.path / "data"
        reader = self.spark.read.schema(
            StructType([*schema, *build_schema(change=TEXT)])
        )
        if folders:
            reader = reader.option("basePath", str(data_path))
        return reader.parquet(*[(data_path / name).pattern for name in folders]).select(
            *schema.names
        )


class YearPartitionedTable(Table):
    """A table of transactions partitioned by ``txn_year``, the year of ``txn_date``.

    Reads include the partition column, and filters on it benefit from partition pruning.
    """

    def written(self) -> DataFrame:
        return self._scan(
            self.commit.folders,
            StructType([*self.schema, *build_schema(txn_year=IntegerType())]),
        )

    def still_current(self, base_df: DataFrame) -> DataFrame:
        with_year_df = base_df.selectExpr(
            *self.schema.names, "year(txn_date) AS txn_year"
        )
        rewritten_years = self.notes.get("rewritten_years")
        return (
            with_year_df.filter(
                col("txn_year").isNull() | ~col("txn_year").isin(rewritten_years)
            )
            if rewritten_years
            else with_year_df
        )

    def replace_years(self, rows: DataFrame, years: Collection[int]) -> None:
        """Overwrite the partitions for ``years`` with ``rows``, leaving other partitions unchanged."""
        replaced_suffixes = tuple(f"/txn_year={year}" for year in years)
        folders = [
            name for name in self.commit.folders if not name.endswith(replaced_suffixes)
        ] + self._write(rows)
        notes = {
            "rewritten_years": sorted({*self.notes.get("rewritten_years", ()), *years})
        }
        self._publish(notes, folders=folders, rewrites=self.commit.rewrites + 1)

    def _write(self, rows: DataFrame) -> list[str]:
        with_year_df = rows.withColumn("txn_year", F.year("txn_date")).hint(
            "rebalance", "txn_year"
        )
        with_year_df.write.partitionBy("txn_year").parquet(
            str(folder := self._new_folder())
        )
        return [f"{folder.name}/{partition}" for partition in sorted(folder.entries())]


class KeyedTable(Table):
    """A merge-on-read table with one row per non-null key. A merge writes only the changed rows."""

    def __init__(
        self, path: StorePath, schema: StructType, keys: Sequence[str]
    ) -> None:
        super().__init__(path, schema)
        self.keys = list(keys)

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        compacted_folders = self.commit.folders[:1]
        pending_folders = self.commit.folders[1:]
        compacted_df = self._scan(compacted_folders, self.schema)
        if not pending_folders:
            return compacted_df
        changes_df = self._scan(
            pending_folders,
            StructType(
                [*self.schema, *build_schema(_commit=INTEGER, _gone=BooleanType())]
            ),
        )
        latest_changes_df = changes_df.groupBy(*self.keys).agg(
            max_by(struct(*changes_df.columns), "_commit").alias("row")
        )
        upserts_df = (
            latest_changes_df.filter("NOT row._gone")
            .select("row.*")
            .drop("_commit", "_gone")
        )
        return (
            compacted_df.join(changes_df, self.keys, "left_anti")
            .select(*self.schema.names)
            .unionByName(upserts_df)
        )

    def merge(
        self,
        rows: DataFrame,
        delete_where: ColumnExpr = "false",
        notes: CommitMetadata | None = None,
    ) -> None:
        """Upsert rows by key, deleting the keys of rows that match ``delete_where``."""
        is_deleted = as_column(delete_where)
        if not self.commit.folders:
            self.replace(rows.filter(~is_deleted), notes)
            return
        self.append(
            rows.withColumns(
                {"_commit": lit(self.commit.number).cast(INTEGER), "_gone": is_deleted}
            ),
            notes,
        )
        if len(self.commit.folders) > 1 + MAX_PENDING_MERGES:
            self.replace(self.read())
