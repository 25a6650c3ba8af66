"""A small warehouse that combines many data quality edge cases. All data, including corrupt records, is synthetic.

The issues are skewed towards one item, one invoice number and one group of duplicates. Every nullable
column has nulls, quantities reach the billions, and dates fall both before and after the history window.
"""

import random
from datetime import date, timedelta

from stockcast.schemas import LEDGERS
from tests.support import (
    csv_record,
    make_invoice,
    item,
    packed,
    make_posting,
    make_stock_row,
)

KNOWN_ITEM_IDS = [
    "HOT",
    "",
    "a",
    "A",
    "A ",
    "Ø-1",
    "𝔸",
    "￮",
    "TST-1",
    "cyl-2",
    "XTST-3",
    *(f"P{n}" for n in range(90)),
]
UNKNOWN_ITEM_IDS = ["hot", " P1", "p2 ", "ø-1", "stray"]
VENDORS = ["RFD1", "rfd2", "LSA0", " LSA9", "XRFD1", "acr_1", "AC%R", "", None]
CUSTOMERS = ["C1", "c1", "C2", "C3", "C4", "HOUSE", "house", "HOUSE ", "", None]
EDGE_CASE_TEXTS = [
    "",
    " ",
    'a "q", b',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    '"',
    "geprüft ✓ 至急",
    "x" * 5000,
    "\\N",
    "null",
]
BOUNDARY_DATES = [
    "2016-12-31",
    "2017-01-01",
    "2020-02-29",
    "2021-01-01",
    "2021-12-31",
    "2022-02-15",
    "2022-02-16",
]

MALFORMED_RECORDS = [
    "",
    "A,2,1,0,1/5/2022,1,0,1,1,1,1",
    'A,2,1,0,1/5/2022,1,0,1,1,1,"1,x"',
    "A,2,1,0,2/30/2022,1,0,1,1,1,1,c",
    "A,2,1,0,1/5/22,1,0,1,1,1,1,c",
    "A,2,1,0, 1/5/2022,1,0,1,1,1,1,c",
    "A,2,1,0,1/5/2022,3.0,0,1,1,1,1,c",
    "A,2,1,0,1/5/2022,9223372036854775808,0,1,1,1,1,c",
    "A,2,1,0,1/5/2022,٣,0,1,1,1,1,c",
    'A,2,1,"0\n",1/5/2022,1,0,1,1,1,1,c',
    "A,2,1,0,1/5/2022,1,0,NaN,1,1,1,c",
    "A,2,1,0,1/5/2022,1,0,1,1e999,1,1,c",
    "A,2,1,0,1/5/2022,1,0,1,1,1d,1,c",
    "A,,1,0,1/5/2022,1,0,1,1,1,x,c",
]
EDGE_CASE_RECORDS = [
    "A,2,1,0,01/05/2021,+1,0,1,1,1,1,",
    "A,2,1,0,1/5/2021, -2 ,0, .5 ,1.,1E+2,-0.0,,extra",
    '"A","2",1,0,"1/5/2021",1,0,1,1,1,1,"",,',
    ",2,1,0,12/31/2021,1,0,1,1,1,1, kept as written ",
    '#A,2,1,0,12/31/2021,1,0,1,1,1,1,5" pipe',
]


def _make_posting(rng: random.Random, nulls: bool = True) -> dict:
    txn_date = date(2015, 1, 1) + timedelta(rng.randrange(2650))
    invoice_no = rng.choice([7, 7, 7, 8, 9, 10, 11, *rng.choices(range(12, 300), k=3)])
    comments = [f"Invoice # {invoice_no}"] * 12 + [
        f"Reçu n° :  +{invoice_no}/2",
        f"Invoice # -{invoice_no}",
        rng.choice(EDGE_CASE_TEXTS),
    ]
    row = make_posting(
        rng.choice(
            [
                "HOT",
                rng.choice(KNOWN_ITEM_IDS + UNKNOWN_ITEM_IDS),
                rng.choice(KNOWN_ITEM_IDS),
            ]
        ),
        rng.choice([txn_date] * 9 + [rng.choice(BOUNDARY_DATES)]),
        rng.choice([rng.randint(1, 9)] * 20 + [0, -3, -5, 400]),
        rng.choice(comments),
        actual_cost=rng.randint(0, 900) / 100,
        unit_price=rng.choice([0.0, -0.0, 2.5]),
        cumulative_cost=rng.choice([0.125, -0.375, 1.005, 20.0]),
    )
    return {
        name: None if nulls and rng.random() < 0.02 else value
        for name, value in row.items()
    }


def _make_ledger(rng: random.Random, size: int) -> list[dict]:
    rows = [_make_posting(rng) for _ in range(size)]
    rows += rng.choices(rows, k=size // 10) + [
        make_posting("HOT", "2021-03-03", 2, "Invoice # 7")
    ] * (size // 3)
    for year in range(2016, 2023):
        rows.append(
            make_posting(
                "P89", f"{year}-05-05", 3_000_000_000 + year**2 % 7, actual_cost=0.0
            )
        )
    rng.shuffle(rows)
    return [*rows, _make_posting(rng, nulls=False)]


def _make_exports(rng: random.Random, ledger: str, last_row: dict) -> dict[str, list]:
    batch_1, batch_2, batch_3 = (
        [_make_posting(rng, nulls=False) for _ in range(25)] for _ in range(3)
    )
    updated_row = {**last_row, "status": 9, "remaining_qty": 4}
    return {
        f"old/{ledger} 0.csv": [last_row, _make_posting(rng, nulls=False)],
        f"{ledger} 1.csv": [*batch_1, updated_row],
        f"{ledger} 2.csv": [*batch_1[:3], *MALFORMED_RECORDS],
        f"{ledger} 3.csv": [*batch_2, *MALFORMED_RECORDS, *batch_1, last_row],
        f"{ledger} 4 100%+[x].csv": [*batch_2, *batch_1[:2]],
        f"{ledger} 5.csv": batch_3[:4],
        f"{ledger} 6.csv": [],
        f"{ledger} 7.csv": [
            *batch_3,
            *EDGE_CASE_RECORDS,
            *batch_2,
            batch_2[3],
            *batch_1,
            updated_row,
            MALFORMED_RECORDS[3],
            last_row,
        ],
    }


def _make_stock_row(rng: random.Random, item_id: str) -> dict:
    on_hand = rng.choice([-4, 0, 3, 3, 40, 900])
    return make_stock_row(
        item_id, on_hand, on_order=rng.choice([0, 0, 5]), ytd_issues=rng.randint(0, 3)
    )


def _make_invoice(rng: random.Random) -> dict:
    return make_invoice(
        rng.choice([0, 7, 7, None, *rng.choices(range(400), k=26)]),
        rng.choice(CUSTOMERS),
    )


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    ledgers = {
        name: _make_ledger(rng, size) for name, size in zip(LEDGERS, (3000, 900, 200))
    }
    ledgers["adjustments"][:0] = rng.choices(ledgers["issues"], k=60)
    snapshots = {
        f"on_hand {n}.csv": [
            _make_stock_row(rng, item_id) for item_id in rng.sample(KNOWN_ITEM_IDS, 90)
        ]
        for n in (1, 2, 4, 7, 8)
    }
    snapshots["on_hand 3.csv"] = [
        make_stock_row("A"),
        make_stock_row("a"),
        make_stock_row("A"),
    ]
    snapshots["on_hand 5.csv"] = [
        make_stock_row("A", on_order=2.5),
        csv_record(make_stock_row("a"))[:9],
        make_stock_row("P1", "1e30"),
    ]
    snapshots["on_hand 6.csv"] = []
    snapshots["on_hand 8.csv"] += [
        make_stock_row(f"half {n}", n + 0.5) for n in (-3, 2, 3)
    ]
    snapshots["old/on_hand 9.csv"] = [make_stock_row("A")]
    exports = {"rota.csv": ["A1,early"]}
    for name, rows in ledgers.items():
        exports |= _make_exports(rng, name, rows[-1])
    return {
        **ledgers,
        "item_master": [
            item(item_id, rng.choice(VENDORS), rng.choice([*EDGE_CASE_TEXTS, None]))
            for item_id in [*KNOWN_ITEM_IDS, "idle"]
        ],
        "stock": [
            _make_stock_row(rng, item_id)
            for item_id in [
                *KNOWN_ITEM_IDS[:30],
                *KNOWN_ITEM_IDS[36:],
                "stray",
                "idle",
                "unlisted",
            ]
        ],
        "invoices": [_make_invoice(rng) for _ in range(400)],
        "ledger_exports": packed(exports),
        "stock_exports": packed(snapshots),
    }
