"""Tests for JDBC-backed ledger and stock tables, using an embedded database."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from stockcast.plans.reports import vendor_report
from stockcast.sources.database import DatabaseTable, create_embedded_database
from tests.support import get_physical_plan


def test_append_deduplicates_retried_writes_and_scan_avoids_shuffle(spark):
    table = DatabaseTable(create_embedded_database(spark), "numbers", key="id")
    original_jdbc = DataFrameWriter.jdbc
    write_counts = iter([2])

    def jdbc_with_duplicate_write(writer, url, table_name, mode=None, **options):
        for _ in range(next(write_counts, 1) if mode == "append" else 1):
            original_jdbc(writer, url, table_name, mode, **options)

    with mock.patch.object(DataFrameWriter, "jdbc", jdbc_with_duplicate_write):
        table.append(spark.range(50))
    assert sorted(row.id for row in table.scan(spark).collect()) == list(range(50))
    assert "Exchange" not in get_physical_plan(table.scan(spark))


def test_failed_replace_preserves_existing_rows(spark):
    table = DatabaseTable(create_embedded_database(spark), "numbers", key="id")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="duplicate key"):
        table.replace(spark.range(9).selectExpr("id % 8 AS id"))
    assert table.scan(spark).count() == 3
