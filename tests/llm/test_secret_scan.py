"""Tests for secret scanning and guess cost estimation. All credentials in this file are fake."""

import hashlib
import math
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockcast.llm.guess_cost import (
    SEGMENT_BITS,
    find_min_cost_segments,
    match_open_ended_patterns,
    match_words_and_dates,
)
from stockcast.llm.queries import secret_spans
from stockcast.llm.secret_scan import (
    build_corpus_dictionary,
    mask_secrets,
    scan_secrets,
)
from tests.llm.support import EDGE_CASE_ROWS, collect_by_id, documents, generate_text

WORD_RANKS = {"password": 1, "summer": 20, "horse": 900}
# Fake key, concatenated from two parts so that secret scanners do not flag it.
ACCESS_KEY = "AKIA" + "MADEUP0123456789"


def spans(spark, texts, *args):
    secrets_by_id = collect_by_id(
        scan_secrets(documents(spark, texts), *args), "secrets"
    )
    return [
        [(span["kind"], text[span["start"] : span["end"]]) for span in secrets_by_id[i]]
        for i, text in enumerate(texts)
    ]


def find_pattern_matches(text):
    assign_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    matches = [
        (kind, *m.span())
        for kind, pattern, min_length in rules
        for m in re.finditer(pattern, text)
        if len(m[1]) >= min_length
    ]
    return sorted(matches, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ("P@ssw0rd", ["word"]),
        ("Summer2021", ["word", "date"]),
        ("horse1999-12-31", ["word", "date"]),
        ("horsehorsehorse", ["word", "repeat"]),
        ("asdfghjkl", ["keyboard"]),
        ("x7Qm2Lp9summer", ["brute force", "word"]),
        ("", []),
    ],
)
def test_segments_value_into_expected_patterns(value, expected):
    assert [
        segment.pattern for segment in find_min_cost_segments(value, WORD_RANKS)
    ] == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("horse Summer 2021 0102 qwe rt a Z é !".split()),
        min_size=1,
        max_size=6,
    )
)
def test_segmentation_has_minimum_cost(parts):
    value = "".join(parts)
    step_costs = [
        {pattern: costs for pattern, *costs in match_open_ended_patterns(value, pos)}
        for pos in range(len(value))
    ]

    @cache
    def min_cost(start):
        candidates = [
            (end, bits)
            for _, end, bits in match_words_and_dates(value, start, WORD_RANKS)
        ]
        for end in range(start + 1, len(value) + 1):
            for pattern, (start_cost, _) in step_costs[start].items():
                candidates.append(
                    (
                        end,
                        start_cost
                        + sum(
                            step.get(pattern, (0, math.inf))[1]
                            for step in step_costs[start + 1 : end]
                        ),
                    )
                )
        return SEGMENT_BITS + min(
            bits + (min_cost(end) if end < len(value) else 0)
            for end, bits in candidates
        )

    segments = find_min_cost_segments(value, WORD_RANKS)
    assert "".join(value[segment.start : segment.end] for segment in segments) == value
    assert segments[-1].bits == pytest.approx(min_cost(0))


def test_detects_assignments_access_keys_and_hex_strings(spark):
    expected_by_text = {
        "😀 API_KEY': 'changeme'": [("assign", "changeme")],
        "token=short toKen\t=changeme ſecret=changeme": [],
        f"x{ACCESS_KEY}. {ACCESS_KEY[:-1]}": [("access", ACCESS_KEY)],
        f"{'ab' * 12} {'c' * 23} {'AB' * 12}": [("hex", "ab" * 12)],
        f"secret={'0' * 24}": [("assign", "0" * 24), ("hex", "0" * 24)],
    }
    assert spans(spark, list(expected_by_text)) == list(expected_by_text.values())


def test_flags_only_hard_to_guess_values_as_credentials(spark):
    expected_by_text = {
        "The passphrase is v9#Tq2!mZx7.": [("credential", "v9#Tq2!mZx7")],
        "db://app:Xk29fjP0qLm4@db.example.com/main": [("credential", "Xk29fjP0qLm4")],
        "run --pwd 'h8 Gw3 zP1 mc5' now": [("credential", "h8 Gw3 zP1 mc5")],
        "password=Xk29fjP0qLm4": [
            ("assign", "Xk29fjP0qLm4"),
            ("credential", "Xk29fjP0qLm4"),
        ],
        "A password is required. The pwd: Summer2021! or pwd = qwertyuiop123456 or pwd=xxxxxxxxxxxxxxxxxxxx": [],
        "Xk29fjP0qLm4 stands alone": [],
    }
    assert spans(spark, list(expected_by_text)) == list(expected_by_text.values())


def test_corpus_dictionary_words_are_not_flagged(spark):
    texts = [
        "Zugangsberechtigung, bitte. " * 6 + "Bitte 12345 " * 5,
        "the passcode is zugangsberechtigung",
    ]
    dictionary = build_corpus_dictionary(documents(spark, texts))
    assert dictionary == ["bitte", "zugangsberechtigung"]
    assert spans(spark, texts)[1] and not spans(spark, texts, dictionary)[1]


def test_handles_edge_case_rows(spark):
    text = f"{generate_text('long', 150_000)} token: {'f' * 20_000}"
    docs = documents(spark, [*EDGE_CASE_ROWS, (50, text)])
    rows = (
        scan_secrets(docs, build_corpus_dictionary(docs))
        .select("doc_id", "secrets")
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    findings = [(row.doc_id, *span[:3]) for row in rows for span in row.secrets]
    assert findings == [
        (50, kind, len(text) - 20_000, len(text)) for kind in ("assign", "hex")
    ]


def test_masks_all_secrets_and_preserves_other_text(spark):
    expected_by_text = {
        f"é😀 token={ACCESS_KEY} and {'0a' * 12}": "é😀 token=<secret> and <secret>",
        f"the passphrase is 'qZ7#w {'1b' * 12} Lk9&vT', keep it": "the passphrase is '<secret>', keep it",
        "the password is required": "the password is required",
        "": "",
        None: None,
    }
    assert collect_by_id(
        mask_secrets(documents(spark, list(expected_by_text))), "text"
    ) == dict(enumerate(expected_by_text.values()))


def test_query_reports_full_match_spans_sorted_by_start_offset(spark, tmp_path):
    expected_by_text = {
        "😀 API_KEY': 'changeme'": "assign:2:21",
        f"secret={'0' * 24}": "assign:0:31,hex:7:31",
        f"{ACCESS_KEY}TOKEN = changeme": "access:0:25,assign:20:36",
        "token=short": "",
        None: "",
    }
    documents(spark, list(expected_by_text)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.spans for row in rows] == list(expected_by_text.values())
    assert [row.base_sha256 for row in rows] == [
        hashlib.sha256(value.encode()).hexdigest()
        for value in expected_by_text.values()
    ]


def test_query_matches_reference_regexes(spark, corpus, stored):
    rows_by_id = {row.doc_id: row for row in secret_spans(spark, corpus).collect()}
    for document in stored(corpus, "documents"):
        row, expected = rows_by_id[document["doc_id"]], find_pattern_matches(
            document["text"] or ""
        )
        formatted_spans = [":".join(map(str, span)) for span in expected]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in expected)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("credential")
        ] == formatted_spans
    assert any("credential" in row.spans for row in rows_by_id.values())
