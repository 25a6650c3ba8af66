"""Tests for lossless CSV reading, with and without file splitting. All adversarial inputs are synthetic."""

import random

import pytest

from stockcast.operators.parsing import LEDGER_LAYOUT, ExportLayout
from stockcast.schemas import POSTING_SCHEMA
from stockcast.sources.csv_files import read_csv_text
from stockcast.sources.exports import ExportFolder, PackedExports
from stockcast.sources.paths import StorePath
from tests.support import csv_record, packed, make_posting, write_export, write_rows


def make_adversarial_postings(count: int, fragments: list[str]) -> list[dict]:
    rng = random.Random(5)

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    return [
        make_posting(random_text(), qty=i, comment=random_text()) for i in range(count)
    ]


def read_exported_postings(exports) -> list[dict]:
    records = exports.records.orderBy("record_no").collect()
    assert [(row.record_no, row.fault) for row in records] == [
        (n + 1, None) for n in range(len(records))
    ]
    return [{name: row[name] for name in POSTING_SCHEMA.names} for row in records]


@pytest.fixture
def small_tasks(spark):
    """Return a session in which each task reads a few kilobytes and writes several files."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "20")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    session.conf.set("spark.sql.shuffle.partitions", "60")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_file_is_split_on_record_boundaries(
    spark, small_tasks, tmp_path, line_end
):
    rows = make_adversarial_postings(
        1500,
        [
            '"',
            ",",
            "\n",
            "\n",
            "\r\n",
            "\r",
            "é",
            "\\",
            " ",
            csv_record(make_posting()),
        ],
    )
    records: list = list(rows)
    for i in range(0, len(rows), 7):
        rows[i], records[i] = (
            make_posting(comment='5" pipe'),
            csv_record(make_posting()) + '5" pipe',
        )
    rows[700] = records[700] = make_posting(comment="longer than a block\n" * 400)
    write_export(tmp_path, "issues.csv", records, line_end)
    assert (
        len(
            read_csv_text(
                StorePath(small_tasks, tmp_path), ["issues.csv"], "utf-8"
            ).pieces
        )
        > 20
    )
    for session in (small_tasks, spark):
        assert (
            read_exported_postings(
                ExportFolder(session, tmp_path).read(["issues.csv"], LEDGER_LAYOUT)
            )
            == rows
        )


def test_unpack_and_pack_round_trip_preserves_rows(small_tasks, tmp_path):
    rows = make_adversarial_postings(
        1500, ['"', ",", "\n", "\r", "\r\n", "é", "\\", " ", "#", "\t"]
    )
    write_rows(
        tmp_path / "packed.parquet", "ledger_exports", packed({"old/issues.csv": rows})
    )
    packed_exports = PackedExports(small_tasks, tmp_path / "packed.parquet")
    export_folder = packed_exports.unpack(StorePath(small_tasks, tmp_path / "files"))
    assert len(list(tmp_path.glob("files/old/issues.csv/part-*"))) > 20
    assert (export_folder.names(), export_folder.names(archived=True)) == (
        [],
        ["old/issues.csv"],
    )
    export_folder.pack(StorePath(small_tasks, tmp_path / "repacked"), LEDGER_LAYOUT)
    for exports in (
        packed_exports,
        export_folder,
        PackedExports(small_tasks, tmp_path / "repacked"),
    ):
        assert (
            read_exported_postings(exports.read(["old/issues.csv"], LEDGER_LAYOUT))
            == rows
        )


def test_distinguishes_missing_from_extra_fields_throughout_large_file(spark, tmp_path):
    valid_record = csv_record(make_posting("x" * 700 + ",\n"))
    write_export(
        tmp_path,
        "issues.csv",
        [valid_record + ",extra", valid_record.removesuffix(",")] * 4000,
    )
    records_df = (
        ExportFolder(spark, tmp_path).read(["issues.csv"], LEDGER_LAYOUT).records
    )
    fault_counts = (
        records_df.selectExpr("record_no % 2 AS odd", "fault")
        .groupBy("odd", "fault")
        .count()
        .collect()
    )
    assert set(map(tuple, fault_counts)) == {
        (1, None, 4000),
        (0, "too_few_fields", 4000),
    }


def test_custom_date_format(spark, tmp_path):
    write_export(
        tmp_path,
        "issues.csv",
        ["A,2,1,0,31.1.2022,1,0,1,1,1,1,", "A,2,1,0,1/31/2022,1,0,1,1,1,1,"],
    )
    records_df = (
        ExportFolder(spark, tmp_path)
        .read(["issues.csv"], ExportLayout(POSTING_SCHEMA, date_format="d.M.yyyy"))
        .records
    )
    assert [
        (str(row.txn_date), row.fault)
        for row in records_df.orderBy("record_no").collect()
    ] == [
        ("2022-01-31", None),
        ("None", "txn_date"),
    ]


def test_blank_lines_are_skipped_and_trailing_newline_is_optional(spark, tmp_path):
    rows = [make_posting(comment="a\n\n\r\nb"), make_posting(comment="last")]
    (tmp_path / "issues.csv").write_bytes(
        ("\ufeffheader\r\n\r\n" + "\n\n".join(map(csv_record, rows))).encode()
    )
    assert (
        read_exported_postings(
            ExportFolder(spark, tmp_path).read(["issues.csv"], LEDGER_LAYOUT)
        )
        == rows
    )


@pytest.mark.parametrize(
    "encoding, text",
    [("windows-1252", "geprüft – 5 €"), ("cp1251", "счёт"), ("latin-1", "ñ")],
)
def test_reads_single_byte_encodings(spark, tmp_path, encoding, text):
    rows = [make_posting(text, comment=f"{text},\r\n{text}")]
    write_export(tmp_path, "issues.csv", rows, "\r\n", encoding)
    assert (
        read_exported_postings(
            ExportFolder(spark, tmp_path, encoding).read(["issues.csv"], LEDGER_LAYOUT)
        )
        == rows
    )


@pytest.mark.parametrize("encoding", ["utf-16", "shift_jis", "cp037"])
def test_rejects_encodings_that_cannot_be_split_into_lines(spark, tmp_path, encoding):
    with pytest.raises(ValueError, match="single-byte"):
        ExportFolder(spark, tmp_path, encoding).read([], LEDGER_LAYOUT)
