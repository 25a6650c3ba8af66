"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
# Each synthetic language has its own set of syllables for generating words.
SYLLABLES = {
    "xa": "ka ri to mu ne sa ko hi ya".split(),
    "xb": "brö schl ung ätz ich ver pf er st".split(),
    "xc": "жи ло ва ну ст ре ко ми да".split(),
}


def generate_text(seed, n_words, lang="xa"):
    """Generate deterministic text in a synthetic language."""
    rng = random.Random(f"{seed}/{lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(spark, rows, num_partitions=3):
    """Create a documents DataFrame from a list of texts, or of tuples that start with ``(doc_id, text)``."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).coalesce(num_partitions)


def make_edge_case_documents(spark):
    """Create documents with nulls in every column, empty, blank and very long texts, and duplicate rows and IDs."""
    return documents(spark, EDGE_CASE_ROWS)


EDGE_CASE_ROWS = [
    *(
        (doc_id, generate_text(doc_id, 60, lang), lang, f"s{doc_id % 3}")
        for doc_id, lang in enumerate(["xa", "xb", "xc"] * 4)
    ),
    (20, None, "xa", "s0"),
    (21, "", None, None),
    (22, " \t\n ", "xb", "s1"),
    (23, "12 34 !!", "xb", ""),
    (24, generate_text("long", 150_000), "xa", "s2"),
    (25, "z" * 20_000, None, "s2"),
    (26, "\x00 😀 \u2028 ka", "xa", None),
    (27, generate_text("twice", 60), "xa", "s0"),
    (27, generate_text("twice", 60), "xa", "s0"),
    (28, generate_text("one", 60), "xa", "s1"),
    (28, generate_text("other", 60), "xa", "s1"),
    (None, generate_text("nameless", 60), "xa", "s1"),
    (None, None, None, None),
]


def collect_by_id(df, column, key="doc_id"):
    """Collect one column of a DataFrame into a dict keyed by ``key``."""
    return {
        row[key]: row[column] for row in df.select(key, column).toArrow().to_pylist()
    }
