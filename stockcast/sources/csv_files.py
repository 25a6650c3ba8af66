"""Parallel reader for CSV files of any size that preserves the raw text of every record.

A quoted field may contain line breaks. Spark's CSV reader supports those only by reading a whole file in one task,
and it normalizes them. Files are therefore read as plain text, in blocks, and the lines are merged into records.
Whether a block starts inside a quoted field depends on all the preceding text, but each block's effect on that
quote state can be computed independently.

A file can also be a folder of sequentially named ``part-*`` files, split on record boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    last,
    lit,
    regexp_replace,
    substring_index,
)

from stockcast.functions.encodings import decode_column, is_valid_encoding
from stockcast.functions.fields import has_unclosed_quote
from stockcast.functions.formulas import with_columns, to_aliased_columns
from stockcast.schemas import INTEGER, TEXT, build_schema
from stockcast.session import create_local_df
from stockcast.sources.paths import StorePath

PART_FILE_PATTERN = "/part-[^/]*$"


@dataclass(frozen=True)
class CsvText:
    """Raw CSV records, including headers, grouped into chunks of roughly one block.

    Attributes:
        records: Each ``csv_line`` without its line terminator, with its chunk index (``_piece``) and its
            1-based row number in that chunk (``_row``).
        pieces: The source file name of each chunk. A file's chunks are numbered in order.
        undecodable: The error message for each file that was skipped because of invalid encoding.
    """

    records: DataFrame
    pieces: Sequence[str]
    undecodable: Mapping[str, str]


def read_csv_text(
    folder: StorePath, file_names: Sequence[str], encoding: str
) -> CsvText:
    """Read raw records from the named files in a folder. Records end in LF or CRLF, and blank lines are skipped."""
    text_df = folder.spark.read.text(
        [(folder / name).pattern for name in file_names], lineSep="\n"
    )
    position_cols = to_aliased_columns(
        path="_metadata.file_path",
        block="_metadata.file_block_start",
        id="monotonically_increasing_id()",
    )
    lines_df = with_columns(
        text_df.select(*position_cols, "value"),
        opens=f"""contains(value, '"') AND {has_unclosed_quote("value")}""",
        stays=f"""NOT contains(value, '"') OR {has_unclosed_quote('''concat('"', value)''')}""",
    )
    blocks = sorted(
        _summarize_blocks(lines_df, folder, encoding).collect(), key=_block_sort_key
    )
    encoding_errors = {
        block.name: f"the file is not valid {encoding}"
        for block in blocks
        if not block.is_valid
    }

    chunk_files = []
    block_chunks = []
    in_quotes = False
    for block in blocks:
        in_quotes = in_quotes and block.block > 0
        if not in_quotes:
            chunk_files.append(block.name)
        block_chunks.append(
            (
                block.path,
                block.block,
                -1 if block.name in encoding_errors else len(chunk_files) - 1,
            )
        )
        in_quotes = (in_quotes if block.settled is None else block.settled) != bool(
            block.flips % 2
        )
    chunk_lookup_df = create_local_df(
        folder.spark,
        block_chunks,
        build_schema(path=TEXT, block=INTEGER, _piece=INTEGER),
    )
    chunked_df = with_columns(
        lines_df.join(broadcast(chunk_lookup_df), ["path", "block"], "left"),
        _piece="coalesce(_piece, raise_error(concat(path, ' changed or was split anew while it was read')))",
        value=decode_column("value", encoding),
    )
    return CsvText(
        _merge_multiline_records(chunked_df.filter("_piece >= 0")),
        chunk_files,
        encoding_errors,
    )


def write_part_files(
    lines_df: DataFrame, file_names: Sequence[str], folder: StorePath
) -> None:
    """Write each file as part files under a new folder, which becomes visible only once all are complete.

    ``lines_df`` must have the columns ``file_no`` (an index into ``file_names``), ``line_pos`` and ``csv_line``.
    """
    sorted_df = lines_df.repartitionByRange("file_no", "line_pos").sortWithinPartitions(
        "file_no", "line_pos"
    )
    staging_path = folder.draft()
    sorted_df.select("file_no", "csv_line").write.partitionBy("file_no").text(
        str(staging_path)
    )
    for file_no, name in enumerate(file_names):
        (staging_path / f"file_no={file_no}").move_to(staging_path / name)
    staging_path.move_to(folder)


def with_file_name(files_df: DataFrame, folder: StorePath) -> DataFrame:
    """Add ``name``, the ``path`` URI relative to ``folder``. Part files take the name of their parent folder."""
    relative_path = substring_index(
        expr("url_decode(replace(path, '+', '%2B'))"), f"{folder.absolute}/", -1
    )
    return files_df.withColumn(
        "name", regexp_replace(relative_path, PART_FILE_PATTERN, "")
    )


def _summarize_blocks(
    lines_df: DataFrame, folder: StorePath, encoding: str
) -> DataFrame:
    """Compute each block's effect on the quote state: reset to ``settled`` if not null, then toggle ``flips`` times."""
    agg_exprs = to_aliased_columns(
        is_valid=bool_and(is_valid_encoding("value", encoding)),
        last_settling="max(IF(opens = stays, 2 * id + int(opens), NULL))",
        toggling="collect_list(IF(opens AND NOT stays, 2 * id, NULL))",
    )
    toggle_count_expr = (
        "size(filter(toggling, place -> place > coalesce(last_settling, -1))) AS flips"
    )
    blocks_df = with_file_name(
        lines_df.groupBy("path", "block").agg(*agg_exprs), folder
    )
    return blocks_df.selectExpr(
        "name",
        "path",
        "block",
        "is_valid",
        "last_settling % 2 = 1 AS settled",
        toggle_count_expr,
    )


def _block_sort_key(block: Row) -> tuple:
    return (
        block.name,
        [int(number) for number in re.findall("[0-9]+", block.path)],
        block.path,
        block.block,
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge each line that starts inside a quoted field into the previous one. Chunks always start outside quotes."""
    running_window = (
        Window.partitionBy("_piece")
        .orderBy("block", "id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    lines_df = with_columns(
        lines_df, flips=expr("count_if(opens AND NOT stays)").over(preceding_window)
    )
    reset_offset = last(
        expr("IF(opens = stays, int(opens) - flips, NULL)"), ignorenulls=True
    ).over(preceding_window)
    lines_df = with_columns(
        lines_df, outside=(coalesce(reset_offset, lit(0)) + col("flips")) % 2 == 0
    )
    record_lines_df = lines_df.filter("NOT outside OR value NOT IN ('', char(13))")
    lines_by_record = with_columns(
        record_lines_df, _row=count_if("outside").over(running_window)
    ).groupBy("_piece", "_row")
    merged_df = lines_by_record.agg(
        *to_aliased_columns(
            text="array_join(sort_array(collect_list(struct(block, id, value))).value, char(10))"
        )
    )
    strip_cr_expr = (
        "IF(endswith(text, char(13)), left(text, length(text) - 1), text) AS csv_line"
    )
    return merged_df.selectExpr("_piece", "_row", strip_cr_expr)
