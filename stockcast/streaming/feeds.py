"""Read a warehouse table as a stream: its base rows, followed by each committed load.

Spark's file source would also pick up files from loads that never commit. To avoid this, each committed load is
published atomically to a per-consumer directory, and the stream reads from that directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockcast.schemas import TABLE_SCHEMAS
from stockcast.sources.database import JdbcWarehouseTable
from stockcast.sources.paths import StorePath
from stockcast.sources.tables import Table
from stockcast.sources.warehouse import Warehouse
from stockcast.streaming.runner import read_parquet_stream, start_stream


class TableFeed:
    """A feed of one table for one consumer. ``path`` must be retained as long as that consumer's checkpoint."""

    def __init__(self, warehouse: Warehouse, name: str, path: StorePath) -> None:
        if isinstance(warehouse.table(name), JdbcWarehouseTable):
            raise ValueError(
                f"{name} is kept in a database, which cannot be read as a stream"
            )
        self.books = warehouse
        self.name = name
        self.path = path

    def stream(self, max_batch_bytes: int | None = None) -> DataFrame:
        """Return a stream of all existing rows, plus later loads once ``catch_up`` or ``follow`` publishes them."""
        table = self.catch_up()
        schema = TABLE_SCHEMAS[self.name]
        loads_df = read_parquet_stream(
            self._loads(table), schema, max_batch_bytes, in_subfolders=True
        )
        if table.base is None:
            return loads_df
        return (
            table.still_current(
                read_parquet_stream(table.base, table.schema, max_batch_bytes)
            )
            .to(schema)
            .union(loads_df)
        )

    def catch_up(self) -> Table:
        """Publish the loads committed since the last call, oldest first, and return the table at that version."""
        table = self.books.table(self.name)
        schema = TABLE_SCHEMAS[self.name]
        loads_dir = self._loads(table)
        if set((self.path / "loads").entries()) - {loads_dir.name}:
            raise RuntimeError(
                f"{self.name} was rewritten since this stream began; start it again in a new folder"
            )
        loads_dir.make_folder()
        published_loads = loads_dir.entries()
        pending_loads = {}
        for name, folder in zip(table.commit.folders, table.folders):
            if (
                load_name := name.partition("/")[0].replace("=", "-")
            ) not in published_loads:
                pending_loads.setdefault(load_name, []).append(folder.pattern)
        for load_name, source_paths in pending_loads.items():
            staging_path = (self.path / load_name).draft()
            self.books.spark.read.schema(schema).parquet(*source_paths).write.parquet(
                str(staging_path)
            )
            staging_path.move_to(loads_dir / load_name)
        return table

    def follow(self, every: str) -> StreamingQuery:
        """Start a query that calls ``catch_up`` whenever the table commits, for long-running consumers."""
        commits_dir = self.books.table(self.name).path / "commits"
        commits_df = self.books.spark.readStream.text(f"{commits_dir.pattern}/*.json")
        return start_stream(
            commits_df,
            lambda *_: self.catch_up(),
            self.path / "commits_seen",
            every=every,
        )

    def _loads(self, table: Table) -> StorePath:
        return self.path / "loads" / str(table.commit.rewrites)
