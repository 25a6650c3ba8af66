"""DuckDB SQL reference queries for :mod:`stockcast.plans.exports`."""

from pyspark.sql.types import StructField, StructType

from stockcast.plans.shared_sql import POSTING_FIELDS
from stockcast.schemas import (
    DAY,
    INTEGER,
    LEDGERS,
    NUMBER,
    POSTING_SCHEMA,
    STOCK_SCHEMA,
    TEXT,
)

STOCK_FIELDS = ", ".join(STOCK_SCHEMA.names)
LEDGER_NAMES = "(VALUES ('issues'), ('receipts'), ('adjustments')) ledgers(ledger)"


def _split_csv_sql(table: str) -> str:
    return f"""
    SELECT file_name, line_pos, csv_line, row_number() OVER (PARTITION BY file_name ORDER BY line_pos) AS record_no,
        list_transform(
            regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda cell: IF(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)) AS cells
    FROM {table} WHERE line_pos <> 0
    """


def _cast_field_sql(field: StructField, cell: str) -> str:
    number_expr = f"""CASE WHEN regexp_full_match({cell}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(trim({cell}) AS DOUBLE)) THEN try_cast(trim({cell}) AS DOUBLE) END"""
    if field.name == "on_hand":
        return f"try_cast(round_even({number_expr}, 0) AS BIGINT)"
    return {
        TEXT: cell,
        NUMBER: number_expr,
        INTEGER: f"CASE WHEN regexp_full_match({cell}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({cell}) AS BIGINT) END",
        DAY: f"""CASE WHEN regexp_full_match({cell}, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}')
            THEN try_strptime({cell}, '%m/%d/%Y')::DATE END""",
    }[field.dataType]


def _parse_records_sql(table: str, schema: StructType) -> str:
    cast_exprs = ", ".join(
        f"{_cast_field_sql(field, f'cells[{position}]')} AS {field.name}"
        for position, field in enumerate(schema, 1)
    )
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN '{name}'" for name in schema.names
    )
    return f"""
    SELECT *, CASE WHEN len(cells) < {len(schema)} THEN 'too_few_fields' {null_checks} END AS fault
    FROM (SELECT *, {cast_exprs} FROM ({_split_csv_sql(table)}))
    """


LEDGER_RECORDS = _parse_records_sql("ledger_exports", POSTING_SCHEMA)
STOCK_RECORDS = _parse_records_sql("stock_exports", STOCK_SCHEMA)

LEDGER_TAILS = " UNION ALL ".join(
    f"(SELECT '{name}' AS ledger, * FROM {name} ORDER BY seq DESC LIMIT 1)"
    for name in LEDGERS
)

LEDGER_FILES = f"""
SELECT ledger, file_name, contains(file_name, '/') AS archived
FROM (SELECT DISTINCT file_name FROM ledger_exports) JOIN {LEDGER_NAMES} ON contains(file_name, ledger)
"""

EXPORT_MANIFEST = f"""
WITH listed AS (
    SELECT ledger AS target_table, file_name, record_no, fault
    FROM ({LEDGER_FILES}) LEFT JOIN ({LEDGER_RECORDS}) USING (file_name)
    UNION ALL
    SELECT 'stock', file_name, record_no, fault
    FROM (SELECT DISTINCT file_name FROM stock_exports) LEFT JOIN ({STOCK_RECORDS}) USING (file_name)
    WHERE contains(file_name, 'on_hand')
), files AS (
    SELECT target_table, file_name, contains(file_name, '/') AS archived,
        count(record_no) AS record_count, count(fault) AS malformed_count
    FROM listed GROUP BY target_table, file_name
)
SELECT *,
    NOT archived AND row_number() OVER (PARTITION BY target_table, archived ORDER BY file_name DESC) = 1 AS selected
FROM files
"""

SELECTED_EXPORTS = (
    f"SELECT target_table, file_name FROM ({EXPORT_MANIFEST}) WHERE selected"
)

LEDGER_EXPORT_FIELDS = f"""
SELECT file_name, record_no, {", ".join(f"cells[{position}] AS {name}" for position, name in enumerate(POSTING_SCHEMA.names, 1))}
FROM ({_split_csv_sql("ledger_exports")}) WHERE len(cells) >= 12
"""

EXPORTED_POSTINGS = f"SELECT file_name, line_pos, {POSTING_FIELDS} FROM ({LEDGER_RECORDS}) WHERE fault IS NULL"

EXPORTED_STOCK = f"SELECT file_name, line_pos, {STOCK_FIELDS} FROM ({STOCK_RECORDS}) WHERE fault IS NULL"

LEDGER_EXPORT_PARSE = f"SELECT file_name, record_no, {POSTING_FIELDS} FROM ({LEDGER_RECORDS}) WHERE fault IS NULL"

EXPORT_REJECTS = f"""
SELECT 'ledger_exports' AS export_table, file_name, record_no, fault AS reason, csv_line
FROM ({LEDGER_RECORDS}) WHERE fault IS NOT NULL
UNION ALL SELECT 'stock_exports', file_name, record_no, fault, csv_line FROM ({STOCK_RECORDS}) WHERE fault IS NOT NULL
"""

_WITH_ANCHORS = f"""
WITH records AS ({LEDGER_RECORDS}), anchors AS (
    SELECT file_name, ledger, count(*) AS match_count, min(record_no) AS top_no, max(record_no) AS bottom_no,
        min(line_pos) AS top_match, max(line_pos) AS bottom_match
    FROM records JOIN ({LEDGER_TAILS}) USING (item_id, txn_date, qty, txn_comment)
    WHERE fault IS NULL AND contains(file_name, ledger) AND NOT contains(file_name, '/')
    GROUP BY file_name, ledger
)
"""

EXPORT_ANCHORS = f"{_WITH_ANCHORS} SELECT file_name, ledger, match_count, top_match, bottom_match FROM anchors"

PENDING_POSTINGS = f"""
{_WITH_ANCHORS}
SELECT file_name, top_no - record_no AS append_no, {POSTING_FIELDS}
FROM records JOIN anchors USING (file_name) WHERE fault IS NULL AND record_no < top_no
"""

ANCHOR_AUDIT = f"""
{_WITH_ANCHORS}, malformed AS (
    SELECT ledger, file_name, count(fault) FILTER (record_no < top_no) AS malformed_new
    FROM anchors JOIN records USING (file_name) GROUP BY ledger, file_name
)
SELECT ledger, file_name, coalesce(match_count, 0) AS match_count, top_no - 1 AS new_records, malformed_new,
    bottom_no - top_no AS doubtful_records
FROM ({LEDGER_FILES}) LEFT JOIN anchors USING (ledger, file_name) LEFT JOIN malformed USING (ledger, file_name)
WHERE NOT archived
"""
