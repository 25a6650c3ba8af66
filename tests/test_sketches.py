"""Test that approximate jobs stay within their documented error bounds."""

import pytest

from stockcast.plans.shared_sql import IN_HISTORY, ISSUES_WITH_INVOICE_NO
from stockcast.plans.sketches import (
    approx_busiest_items,
    approx_issue_size_quantiles,
    approx_item_customers,
)
from tests.awkward_books import make_edge_case_tables
from tests.support import (
    index_by_key,
    make_invoice,
    make_posting,
    run_sql,
    write_warehouse,
)


@pytest.fixture(scope="module", params=["sample", "crowded"])
def books(request, samples, tmp_path_factory):
    """Return the path to the sample data, or to edge-case data whose cardinality exceeds every sketch's capacity."""
    if request.param == "sample":
        return str(samples / "sf0.01")
    tables = make_edge_case_tables()
    for n in range(1000, 41_000):
        frequent_item_posting = make_posting(
            f"busy {n % 400 * (n % 3)}", qty=n, comment=f"Invoice # {n}"
        )
        tables["issues"] += [frequent_item_posting, make_posting(f"rare {n}")]
        tables["invoices"].append(make_invoice(n, f"C{n}"))
    return write_warehouse(tmp_path_factory.mktemp("crowded"), **tables)


def run_exact_query(statement: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist()]


def test_approx_quantiles_are_observed_values_within_rank_error(spark, books):
    statement = "SELECT item_id, list(qty ORDER BY qty) FROM issues WHERE item_id IS NOT NULL AND qty > 0 GROUP BY 1"
    sizes = dict(run_exact_query(statement, books))
    rows = index_by_key(approx_issue_size_quantiles(spark, books), "item_id")
    assert {item_id: row.issue_rows for item_id, row in rows.items()} == {
        item_id: len(values) for item_id, values in sizes.items()
    }
    for item_id, (_, n, *estimates) in rows.items():
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, qty in enumerate(sizes[item_id], start=1)
                if qty == estimate
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.005 * n + 1


def test_approx_distinct_customer_counts_are_within_tolerance(spark, books, tmp_path):
    statement = f"""
        SELECT item_id, coalesce(txn_year::VARCHAR, 'all'), count(DISTINCT customer_id)
        FROM (SELECT *, year(txn_date) AS txn_year FROM ({ISSUES_WITH_INVOICE_NO})) JOIN invoices USING (invoice_no)
        WHERE invoice_no > 0 AND customer_id IS NOT NULL AND item_id IS NOT NULL AND qty > 0 AND {IN_HISTORY}
        GROUP BY item_id, ROLLUP (txn_year)"""
    exact_counts = {
        (item_id, period): n for item_id, period, n in run_exact_query(statement, books)
    }
    rows = index_by_key(
        approx_item_customers(spark, books, out_dir=str(tmp_path)),
        "item_id",
        "period_name",
    )
    assert set(rows) == set(exact_counts) and any(
        tmp_path.glob("item_customers/data/*/txn_year=2021")
    )
    for key, n in exact_counts.items():
        assert rows[key].customers >= 1 and abs(rows[key].customers - n) <= max(
            2, 0.05 * n
        )


def test_approx_busiest_items_includes_all_heavy_hitters_and_no_rare_items(
    spark, books
):
    statement = """
        SELECT year(txn_date), item_id, count(*), sum(count(*)) OVER (PARTITION BY year(txn_date))::BIGINT
        FROM issues WHERE item_id IS NOT NULL AND txn_date IS NOT NULL GROUP BY 1, 2"""
    rows = index_by_key(approx_busiest_items(spark, books), "txn_year", "item_id")
    for year, item_id, n, year_rows in run_exact_query(statement, books):
        row = rows.pop((year, item_id), None)
        if row is None:
            assert n < 0.002 * year_rows
        else:
            assert row.year_rows == year_rows and n >= 0.001 * year_rows >= abs(
                row.estimated_rows - n
            )
    assert not rows
