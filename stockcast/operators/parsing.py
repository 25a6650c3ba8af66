"""Parse CSV export records into typed columns and label malformed records with the failure reason."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, from_csv, inline
from pyspark.sql.types import StructField, StructType

from stockcast.functions import fields
from stockcast.functions.formulas import ColumnExpr, with_columns
from stockcast.schemas import (
    DAY,
    INTEGER,
    NUMBER,
    POSTING_SCHEMA,
    STOCK_SCHEMA,
    TEXT,
    build_schema,
)

# Quotes inside a quoted field are escaped by doubling, so backslashes are literal. Whitespace is preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

TOO_FEW_FIELDS = "too_few_fields"


@dataclass(frozen=True)
class ExportLayout:
    """The positional schema of an export. Integer fields listed in ``rounded`` accept fractional values."""

    schema: StructType
    rounded: tuple[str, ...] = ()
    date_format: str = "M/d/yyyy"

    @property
    def text_schema(self) -> StructType:
        """The schema with every field as a string."""
        return build_schema(**dict.fromkeys(self.schema.names, TEXT))

    def reader(self, field: StructField) -> ColumnExpr:
        """Return the expression that parses a field into its data type."""
        if field.name in self.rounded:
            return fields.parse_rounded_int(field.name)
        if field.dataType == DAY:
            return fields.parse_date(field.name, self.date_format)
        parsers = {
            TEXT: fields.text_field,
            INTEGER: fields.integer_field,
            NUMBER: fields.number_field,
        }
        return parsers[field.dataType](field.name)


LEDGER_LAYOUT = ExportLayout(POSTING_SCHEMA)
STOCK_LAYOUT = ExportLayout(STOCK_SCHEMA, rounded=("on_hand",))


def split_fields(lines: DataFrame, layout: ExportLayout) -> DataFrame:
    """Split each ``csv_line`` into string columns and add a ``complete`` flag. Extra fields are ignored."""
    # A generator parses the line only once; a plain struct would be parsed again for every filtered field.
    csv_fields = inline(
        array(from_csv("csv_line", layout.text_schema.toDDL(), CSV_DIALECT))
    )
    is_complete = f"{layout.schema.names[-1]} IS NOT NULL OR {fields.has_min_fields('csv_line', len(layout.schema))}"
    return with_columns(lines.select("*", csv_fields), complete=is_complete)


def parse_records(raw_df: DataFrame, layout: ExportLayout) -> DataFrame:
    """Parse the string columns into their data types and add ``fault``, which is null for a valid record.

    For a malformed record it is ``too_few_fields``, or the name of the first field that fails to parse.
    """
    parsed_df = with_columns(
        raw_df, **{field.name: layout.reader(field) for field in layout.schema}
    )
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN '{name}'" for name in layout.schema.names
    )
    return with_columns(
        parsed_df,
        fault=f"CASE WHEN NOT complete THEN '{TOO_FEW_FIELDS}' {null_checks} END",
    ).drop("complete")
