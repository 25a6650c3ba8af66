"""Brute-force DuckDB SQL reference queries for :mod:`stockcast.plans.baskets`."""

from stockcast.plans.shared_sql import ISSUES_WITH_INVOICE_NO

ITEMS_ISSUED_TOGETHER = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS baskets
    FROM (SELECT DISTINCT invoice_no, item_id FROM ({ISSUES_WITH_INVOICE_NO}) WHERE invoice_no > 0 AND qty > 0)
    WHERE item_id IS NOT NULL
), pairs AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS baskets_both,
        a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM members a JOIN members b ON a.invoice_no = b.invoice_no AND a.item_id < b.item_id
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT *, baskets_both * (SELECT count(DISTINCT invoice_no) FROM members) / (baskets_a * baskets_b) AS lift FROM pairs
"""

ITEM_KITS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([item_a, item_b]) AS item_id, unnest([item_b, item_a]) AS neighbour
    FROM ({ITEMS_ISSUED_TOGETHER}) WHERE 5 * baskets_both >= baskets_a + baskets_b - baskets_both
), reach AS (
    SELECT item_id, neighbour FROM links
    UNION SELECT reach.item_id, links.neighbour FROM reach JOIN links ON links.item_id = reach.neighbour
)
SELECT * FROM (SELECT item_id, min(neighbour) AS kit_id, count(*) AS kit_size FROM reach GROUP BY item_id)
JOIN (SELECT item_id, count(*) AS link_count FROM links GROUP BY item_id) USING (item_id)
"""
