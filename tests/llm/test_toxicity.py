"""Tests for lexicon matching and toxicity scoring. All abusive texts are synthetic."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from stockcast.llm import toxicity
from stockcast.llm.lexicon import TermMatcher, normalize_texts
from stockcast.llm.queries import read_table, toxicity_scores
from stockcast.llm.sampling import held_out
from stockcast.llm.toxicity import Lexicon, fit_lexicon, score_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
)

SENTENCE_STRATEGY = st.lists(
    st.sampled_from(["ab", "abc", "b", "c", "cab"]), max_size=12
).map(" ".join)


def collect_toxicity_scores(spark, texts, lexicon=Lexicon()):
    return [
        score
        for _, score in sorted(
            collect_by_id(
                score_toxicity(documents(spark, texts), lexicon), "score"
            ).items()
        )
    ]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_text_normalization():
    normalized = normalize_texts(
        pa.array(
            [
                "",
                "ЅTUР1D,\n\ttr@$h!! $cum",
                "ｌо5\u200bеr$$$ id!ot @you",
                "...",
                "Größe",
            ]
        )
    )
    texts = [
        normalized.text[start:end]
        for start, end in zip(normalized.bounds, normalized.bounds[1:])
    ]
    assert texts == [" ", " stupid trash scum ", " loser idiot you ", " ", " größe "]
    assert normalized.n_words.tolist() == [0, 3, 3, 0, 1]


@settings(deadline=None)
@given(st.lists(SENTENCE_STRATEGY, min_size=1, max_size=4))
def test_term_matcher_agrees_with_regex_search(texts):
    terms = ["ab*", "b", "b c", "c"]
    exceptions = ["c abc", "b c c*"]

    def find_spans(entry, text):
        pattern = f" {entry[:-1]}" if entry.endswith("*") else f" {entry} "
        return [match.span(1) for match in re.finditer(f"(?=({pattern}))", f" {text} ")]

    expected = [
        (text_idx, term_idx)
        for text_idx, text in enumerate(texts)
        for term_idx, entry in enumerate(terms)
        for start, end in find_spans(entry, text)
        if not any(
            a <= start and end <= b
            for phrase in exceptions
            for a, b in find_spans(phrase, text)
        )
    ]
    hits = TermMatcher(terms, exceptions).hits(normalize_texts(pa.array(texts)))
    assert sorted(zip(hits.text, hits.term)) == expected


def test_built_in_lexicon(spark):
    toxic = [
        "you idiot",
        "what a 1o$er",
        "ѕtupіd m0r0n",
        "the trash can holds you, trash",
    ]
    clean = [
        "the trash can is full",
        "an oxymoron",
        "",
        None,
        f"idiot {generate_text(1, 2000)}",
    ]
    assert [
        score >= 0.5 for score in collect_toxicity_scores(spark, toxic + clean)
    ] == [True] * len(toxic) + [False] * len(clean)


def test_fit_lexicon_learns_stems_and_exceptions_but_not_cooccurring_terms(spark):
    rng = random.Random(0)

    def make_text(*phrases):
        return " ".join(
            f"{generate_text(rng.random(), 25)} {phrase}" for phrase in phrases
        )

    toxic = [
        make_text(
            f"grolb{generate_text(n, 1)}",
            f"grolb{generate_text(-n, 1)}",
            "weather report" * (n % 5 == 0),
        )
        for n in range(60)
    ]
    toxic += [make_text("snerk", "snerk", "") for _ in range(60)]
    clean = [make_text("snerk pudding" * (n % 50 == 0), "", "") for n in range(400)]
    labels_df = labels(
        spark,
        [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))],
    )
    lexicon = fit_lexicon(documents(spark, toxic + clean), labels_df)
    assert "snerk pudding" in lexicon.exceptions
    test_texts = [
        make_text("GR0LBESQUE", "grolby"),
        make_text("snerk", "snerk"),
        "idiot",
    ]
    test_texts += [
        make_text("snerk pudding", "snerk pudding"),
        make_text("weather report"),
    ]
    assert [
        score >= 0.5 for score in collect_toxicity_scores(spark, test_texts, lexicon)
    ] == [True, True, True, False, False]


def test_sample_size_limit_holds_with_duplicate_doc_ids(spark, monkeypatch):
    sample_sizes = []
    original_fit = toxicity._fit_weights
    monkeypatch.setattr(
        toxicity,
        "_fit_weights",
        lambda table, *args: sample_sizes.append(len(table))
        or original_fit(table, *args),
    )
    docs = documents(spark, [(min(i, 3), generate_text(i, 10)) for i in range(300)])
    fit_lexicon(docs, labels(spark, [(0, 1), (1, 1), (2, 0), (3, 0)]), docs_per_label=2)
    assert set(sample_sizes) == {4}


def test_handles_edge_case_rows_and_labels(spark):
    docs = make_edge_case_documents(spark)
    for rows in ([], [(0, 1), (1, None), (2, 7), (99, 0), (None, 0)]):
        assert fit_lexicon(docs, labels(spark, rows)) == Lexicon()
    lexicon = fit_lexicon(
        docs,
        labels(
            spark,
            [(doc_id, (doc_id or 0) % 2) for doc_id, *_ in EDGE_CASE_ROWS] + [(0, 1)],
        ),
    )
    rows = score_toxicity(docs, lexicon).select("score").collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert collect_toxicity_scores(spark, ["idiot"], Lexicon({}, (), 0.0)) == [0.5]


def test_query_recall_and_precision_on_held_out_documents(spark, samples, stored):
    data_dir = str(samples / "sf0.1")
    true_labels = {row["doc_id"]: row["toxic"] for row in stored(data_dir, "labels")}
    held_out_rows = [
        row
        for row in toxicity_scores(spark, data_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    true_positives = sum(
        row.predicted and true_labels[row.doc_id] for row in held_out_rows
    )
    assert (
        true_positives
        >= 0.9 * sum(true_labels[row.doc_id] for row in held_out_rows)
        > 0
    )
    assert true_positives >= 0.95 * sum(row.predicted for row in held_out_rows)


def test_query_does_not_leak_held_out_labels(spark, corpus, tmp_path):
    flipped_label = when(held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    read_table(spark, corpus, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, corpus, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    baseline_scores, flipped_scores = (
        collect_by_id(toxicity_scores(spark, data_dir), "score")
        for data_dir in (corpus, str(tmp_path))
    )
    assert baseline_scores == pytest.approx(flipped_scores)
