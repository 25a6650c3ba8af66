"""Sources for the accounting system's CSV exports, stored in a folder or packed into a table.

An export is a CSV file with one header row, or a folder of the same name that contains its part files (see
:mod:`stockcast.sources.csv_files`).
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from stockcast.functions.formulas import with_columns, to_aliased_columns
from stockcast.operators.parsing import ExportLayout, parse_records, split_fields
from stockcast.operators.running import add_running_totals
from stockcast.schemas import (
    INTEGER,
    LEDGERS,
    PACKED_EXPORTS_SCHEMA,
    TEXT,
    build_schema,
)
from stockcast.session import create_local_df
from stockcast.sources.csv_files import read_csv_text, with_file_name, write_part_files
from stockcast.sources.outputs import publish_folder
from stockcast.sources.paths import StorePath, materialize
from stockcast.sources.tables import Table

# An export is routed to every table whose keyword appears in its file name.
FILE_NAME_KEYWORDS = {**{name: name for name in LEDGERS}, "stock": "on_hand"}


@dataclass(frozen=True)
class ExportBatch:
    """Records from a batch of exports, with ``file_name`` and ``record_no``, and each export's record count.

    ``record_no`` is 1-based and excludes the header. The records are materialized, so validation and loading
    see the same data and the source files can be archived in the meantime. Exports that could not be read
    have no records; ``unreadable`` maps them to an error message.
    """

    records: DataFrame
    sizes: Mapping[str, int]
    unreadable: Mapping[str, str] = field(default_factory=dict)


class ExportSource(ABC):
    """A source of exports to load. A name containing ``/`` refers to an archived export."""

    @abstractmethod
    def names(self, archived: bool = False) -> list[str]:
        """Return the sorted names of pending exports, including archived ones if ``archived`` is set."""

    @abstractmethod
    def read(self, file_names: Sequence[str], layout: ExportLayout) -> ExportBatch:
        """Read the named exports as typed records, with any parse error in ``fault``."""

    @abstractmethod
    def archive(self, file_name: str) -> None:
        """Archive a loaded export."""

    def newest(self, keyword: str) -> str | None:
        """Return the lexicographically last pending export name that contains the keyword, if any."""
        return max((name for name in self.names() if keyword in name), default=None)


class ExportFolder(ExportSource):
    """A landing folder to which the accounting system delivers complete exports. Empty files are ignored.

    ``encoding`` is UTF-8 or a single-byte code page such as Windows-1252.
    """

    def __init__(
        self, spark: SparkSession, location: str | StorePath, encoding: str = "utf-8"
    ) -> None:
        self.spark = spark
        self.path = StorePath(spark, location)
        self.encoding = encoding

    def names(self, archived: bool = False) -> list[str]:
        return sorted(_list_exports(self.path, archived))

    def read(self, file_names: Sequence[str], layout: ExportLayout) -> ExportBatch:
        return self.scan(
            file_names, lambda df: parse_lines(df, layout).drop("csv_line")
        )

    def archive(self, file_name: str) -> None:
        """Move an export under ``archive`` if it still exists. Archived files are never overwritten."""
        export_path = self.path / file_name
        archive_path = self.path / "archive"
        if export_path.exists():
            export_path.move_to(
                archive_path / uuid.uuid4().hex / file_name
                if (archive_path / file_name).exists()
                else archive_path / file_name
            )

    def scan(
        self,
        file_names: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> ExportBatch:
        """Read the named exports as raw ``csv_line`` records and apply ``transform`` to them.

        Rows are numbered within each chunk, and a per-chunk offset converts those to per-file record numbers.
        """
        csv_text = read_csv_text(self.path, file_names, self.encoding)
        materialized_df = materialize(transform(csv_text.records), "exports")
        line_counts: Counter[str] = Counter()
        chunk_offsets = []
        for chunk_id, row_count in sorted(
            materialized_df.groupBy("_piece").count().collect()
        ):
            name = csv_text.pieces[chunk_id]
            chunk_offsets.append((chunk_id, name, line_counts[name] - 1))
            line_counts[name] += row_count
        offsets_df = create_local_df(
            self.spark,
            chunk_offsets,
            build_schema(_piece=INTEGER, file_name=TEXT, _offset=INTEGER),
        )
        columns = [
            "file_name",
            "_offset + _row AS record_no",
            *materialized_df.drop("_piece", "_row").columns,
        ]
        records_df = (
            materialized_df.join(broadcast(offsets_df), "_piece")
            .selectExpr(*columns)
            .filter("record_no > 0")
        )
        header_errors = {
            name: "the file has no header row"
            for name in file_names
            if not line_counts[name]
        }
        return ExportBatch(
            records_df,
            {name: max(line_counts[name] - 1, 0) for name in file_names},
            header_errors | csv_text.undecodable,
        )

    def pack(self, target: StorePath, layout: ExportLayout) -> None:
        """Publish all exports as the table that ``PackedExports`` reads at ``target``, for the export checks."""
        batch = self.scan(self.names(archived=True))
        if batch.unreadable:
            raise ValueError(f"some exports cannot be read: {batch.unreadable}")
        header_rows = [(name, 0, ",".join(layout.schema.names)) for name in batch.sizes]
        publish_folder(
            create_local_df(self.spark, header_rows, PACKED_EXPORTS_SCHEMA).union(
                batch.records
            ),
            _packed_versions_path(target),
        )

    def watch(self, keywords: Iterable[str]) -> DataFrame:
        """Stream the ``name`` of each new export whose name contains a keyword, without opening any files."""
        reader = self.spark.readStream.format("binaryFile").option(
            "maxFileAge", "36500d"
        )
        reader = reader.schema(
            "path string, modificationTime timestamp, length long, content binary"
        )
        files_df = reader.load(
            f"{self.path.pattern}/*{{{','.join(keywords)}}}*"
        ).selectExpr("_metadata.file_path AS path")
        return (
            with_file_name(files_df, self.path)
            .select("name")
            .filter("NOT contains(name, '/')")
        )


def _list_exports(folder: StorePath, recursive: bool) -> Iterator[str]:
    for name, is_folder in folder.entries().items():
        entry = folder / name
        if _has_part_files(entry) if is_folder else entry.file_size() > 0:
            yield name
        elif is_folder and recursive:
            yield from (
                f"{name}/{child_name}" for child_name in _list_exports(entry, recursive)
            )


def _has_part_files(folder: StorePath) -> bool:
    return any(name.startswith("part-") for name in folder.entries())


def _packed_versions_path(dataset_path: StorePath) -> StorePath:
    """Return the path where new versions of packed exports are committed, since the base dataset is immutable."""
    return dataset_path.sibling(f"{dataset_path.name.removesuffix('.parquet')}.changes")


class PackedExports(ExportSource):
    """A read-only copy of an export folder, stored as a Parquet table of ``(file_name, line_pos, csv_line)``."""

    def __init__(self, spark: SparkSession, location: str | StorePath) -> None:
        self.spark = spark
        base_path = StorePath(spark, location)
        self.lines = Table(
            _packed_versions_path(base_path), PACKED_EXPORTS_SCHEMA, base_path
        ).read()

    @property
    def records(self) -> DataFrame:
        """The data lines, excluding headers."""
        return self.lines.filter("line_pos != 0")

    @property
    def waiting(self) -> DataFrame:
        """The lines of pending (not archived) exports, including headers."""
        return self.lines.filter("NOT contains(file_name, '/')")

    @cached_property
    def _files(self) -> dict[str, Row]:
        agg_exprs = to_aliased_columns(
            size="count_if(line_pos != 0)",
            headers="collect_set(IF(line_pos = 0, csv_line, NULL))",
        )
        return {
            row.file_name: row
            for row in self.lines.groupBy("file_name").agg(*agg_exprs).collect()
        }

    def names(self, archived: bool = False) -> list[str]:
        return sorted(name for name in self._files if archived or "/" not in name)

    def read(self, file_names: Sequence[str], layout: ExportLayout) -> ExportBatch:
        numbered_df = add_record_numbers(
            self.records.filter(col("file_name").isin(list(file_names))), ["file_name"]
        )
        records_df = parse_lines(numbered_df, layout).drop("line_pos", "csv_line")
        return ExportBatch(
            materialize(records_df, "exports"),
            {name: self._files[name].size for name in file_names},
        )

    def archive(self, file_name: str) -> None:
        """Do nothing: the packed table is already an archive."""

    def unpack(
        self, location: StorePath, file_names: Sequence[str] | None = None
    ) -> ExportFolder:
        """Write the named exports (default: all) in parallel as CSV part files in a new folder, and return it.

        An existing folder is assumed to be the output of an earlier call and is left unchanged.
        """
        file_names = self.names(archived=True) if file_names is None else file_names
        if file_names and not location.exists():
            write_part_files(self.file_lines(file_names), file_names, location)
        return ExportFolder(self.spark, location)

    def file_lines(self, file_names: Sequence[str]) -> DataFrame:
        """Return the header and records of each named file, tagged with ``file_no``.

        Empty records are quoted because the reader skips blank lines.
        """
        header_rows = [
            (file_no, name, 0, "".join(self._files[name].headers))
            for file_no, name in enumerate(file_names)
        ]
        headers_df = create_local_df(
            self.spark,
            header_rows,
            StructType([*build_schema(file_no=INTEGER), *PACKED_EXPORTS_SCHEMA]),
        )
        selected_df = self.records.filter(col("file_name").isin(list(file_names)))
        records_df = selected_df.join(
            broadcast(headers_df.select("file_no", "file_name")), "file_name"
        )
        return with_columns(
            records_df.unionByName(headers_df),
            csv_line="""IF(csv_line IN ('', char(13)), '""', csv_line)""",
        )


def parse_lines(lines_df: DataFrame, layout: ExportLayout) -> DataFrame:
    """Parse each ``csv_line`` into typed columns, with any parse error in ``fault``."""
    return parse_records(split_fields(lines_df, layout), layout)


def add_record_numbers(lines_df: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Add ``record_no`` to packed lines. Large files are numbered in parallel across tasks."""
    return add_running_totals(
        lines_df, file_keys, ["line_pos"], sums={"record_no": "1"}
    )
