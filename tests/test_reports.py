"""Tests for item profiles, vendor filtering, report publishing and ad hoc SQL."""

from datetime import date

import pytest

from stockcast.plans.customers import issue_customers
from stockcast.plans.reports import (
    adhoc_sql,
    inventory_detail,
    issue_size_profile,
    report_publish,
    vendor_report,
)
from stockcast.sources.outputs import read_report, resolve_report_path
from stockcast.sources.paths import StorePath
from tests.support import (
    Stopped,
    index_by_key,
    make_invoice,
    item,
    make_posting,
    fail_after_file_moves,
)


def test_parses_invoice_numbers_from_comments(spark, make_books):
    expected = {
        "Invoice # 123": 123,
        "Invoice # 123 rush": 123,
        "Reçu n° :   +45/2": 45,
        "Invoice # -123": 0,
        "Invoice # 1234567890123456789": 123456789012345,
        "manual entry": 0,
        "": 0,
        None: None,
    }
    data_dir = make_books(
        issues=[make_posting(comment=comment) for comment in expected]
    )
    assert [
        row.invoice_no
        for row in issue_customers(spark, data_dir).orderBy("seq").collect()
    ] == list(expected.values())


def test_duplicate_invoice_counts_matching_issue_twice(spark, make_books):
    issues = [make_posting(qty=qty, comment=f"Invoice # {qty}") for qty in (1, 2, 6)]
    single_invoice_df = issue_size_profile(
        spark, make_books(issues=issues, invoices=[make_invoice(6, "C")])
    )
    duplicate_invoice_df = issue_size_profile(
        spark, make_books(issues=issues, invoices=[make_invoice(6, "C")] * 2)
    )
    assert tuple(single_invoice_df.first()) == ("A", 3, 3.0, 4.67, 6, 1)
    assert tuple(duplicate_invoice_df.first()) == ("A", 4, 3.75, 5.19, 6, 1)


def test_mean_size_rounds_ties_away_from_zero(spark, make_books):
    issues = [
        make_posting(item_id, qty=qty)
        for item_id, first_qty in (("up", 1), ("down", -1))
        for qty in [first_qty] + [0] * 31
    ]
    rows = index_by_key(
        issue_size_profile(
            spark, make_books(issues=[*issues, make_posting("none", qty=None)])
        ),
        "item_id",
    )
    assert (rows["up"].issue_avg, rows["down"].issue_avg) == (0.0313, -0.0313)
    assert tuple(rows["none"]) == ("none", 1, None, None, None, None)


def test_net_zero_receipts_yield_null_metrics_but_keep_vendor(spark, make_books):
    data_dir = make_books(
        issues=[make_posting()],
        receipts=[make_posting(qty=5), make_posting(qty=-5)],
        item_master=[item("A")],
    )
    row = inventory_detail(spark, data_dir).first()
    assert row.vendor_id == "V1"
    assert row[-12:] == (None,) * 12


@pytest.fixture
def vendor_books(make_books):
    vendors = {
        "1": "RFD1",
        "2": "rfd2",
        "3": "LSA0",
        "4": None,
        "5": " LSA9",
        "6": "R.D'",
    }
    return make_books(
        issues=[make_posting(item_id) for item_id in vendors],
        item_master=[item(*pair) for pair in vendors.items()],
    )


@pytest.mark.parametrize(
    "prefix, items",
    [
        ("", "123456"),
        ("rFd", "12"),
        ("r_d", "126"),
        ("%lsa", "35"),
        ("%", "12356"),
        ("R.D'", "6"),
    ],
)
def test_vendor_report_filters_by_prefix(spark, vendor_books, prefix, items):
    assert set(
        index_by_key(vendor_report(spark, vendor_books, vendor=prefix), "item_id")
    ) == set(items)


@pytest.mark.parametrize("prefix, items", [("öst", "1"), ("a\\", "2")])
def test_vendor_prefix_supports_non_ascii_and_backslash(
    spark, make_books, prefix, items
):
    data_dir = make_books(
        issues=[make_posting("1"), make_posting("2")],
        item_master=[item("1", "ÖST1"), item("2", "A\\B")],
    )
    assert set(
        index_by_key(vendor_report(spark, data_dir, vendor=prefix), "item_id")
    ) == set(items)


def test_republish_overwrites_only_the_same_run_date(
    spark, vendor_books, make_books, tmp_path
):
    out_dir = str(tmp_path / "reports")
    monday = date(2022, 3, 7)
    tuesday = date(2022, 3, 8)
    for run_date in (monday, tuesday):
        report_publish(spark, vendor_books, out_dir=out_dir, run_date=run_date)
    report_publish(
        spark,
        make_books(issues=[make_posting()], item_master=[item("A")]),
        out_dir=out_dir,
        run_date=tuesday,
    )
    monday_df, tuesday_df = (
        read_report(StorePath(spark, out_dir), run_date)
        for run_date in (monday, tuesday)
    )
    counts = (
        monday_df.union(tuesday_df).groupBy("run_date", "section").count().collect()
    )
    assert {tuple(row) for row in counts} == {
        (monday, "Inv_All", 6),
        (monday, "Inv_RFD", 2),
        (monday, "Inv_LSA", 1),
        (tuesday, "Inv_All", 1),
    }
    assert (
        spark.read.parquet(
            f"{resolve_report_path(StorePath(spark, out_dir), monday)}/section=Inv_LSA"
        )
        .first()
        .item_id
        == "3"
    )


def test_interrupted_republish_preserves_previous_report(
    spark, vendor_books, make_books, tmp_path
):
    out_dir = str(tmp_path / "reports")
    run_date = date(2022, 3, 7)
    new_data_dir = make_books(issues=[make_posting()], item_master=[item("A")])
    report_publish(spark, vendor_books, out_dir=out_dir, run_date=run_date)
    with fail_after_file_moves(0), pytest.raises(Stopped):
        report_publish(spark, new_data_dir, out_dir=out_dir, run_date=run_date)
    assert read_report(StorePath(spark, out_dir), run_date).count() == 9
    with fail_after_file_moves(1):
        assert (
            report_publish(
                spark, new_data_dir, out_dir=out_dir, run_date=run_date
            ).count()
            == 1
        )


def test_adhoc_sql_binds_parameters(spark, vendor_books):
    statement = "SELECT item_id FROM item_master WHERE vendor_id = :vendor"
    assert (
        adhoc_sql(
            spark, vendor_books, statement=statement, parameters={"vendor": "R.D'"}
        )
        .first()
        .item_id
        == "6"
    )
