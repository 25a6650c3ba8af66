"""Tests for language identification and its conditional random field (CRF)."""

from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from stockcast.llm import crf
from stockcast.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from stockcast.llm.queries import document_languages, read_table
from stockcast.llm.sampling import held_out, sample_per_label
from stockcast.llm.words import tokenize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(f"train{doc_id}", 80, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 20)
    ]
    return fit_language_model(documents(spark, rows))


@pytest.fixture
def small_field(monkeypatch):
    """Return a CRF with random weights and tokenized texts, with ``LANE_WORDS`` lowered so texts span several lanes."""
    monkeypatch.setattr(crf, "LANE_WORDS", 2)
    rng = np.random.default_rng(0)
    placeholder = np.zeros(1, np.uint64)
    weights = 0.2 * rng.standard_normal((3, 2**crf.FEATURE_BITS))
    crf_model = crf.WordCrf(
        weights, rng.standard_normal((3, 3)) + 3 * np.eye(3), placeholder, placeholder
    )
    return crf_model, tokenize(
        pa.array(["ka ri tomu ne sako hi ya", "", "ver", "ung ätz ung"])
    )


def compute_path_weights(crf_model, words, start, end):
    """Return the unnormalised weight of every label sequence for the words in ``[start, end)``."""
    features = crf_model.features(words.vocabulary)
    scores = [
        crf_model.weights[:, features.ids[features.words == code]].sum(axis=1)
        for code in words.codes[start:end]
    ]
    return {
        path: np.exp(
            sum(map(np.take, scores, path))
            + crf_model.transitions[path[:-1], path[1:]].sum()
        )
        for path in product(range(3), repeat=end - start)
    }


def test_marginals_match_brute_force(small_field):
    crf_model, words = small_field
    expected = np.zeros((3, len(words.codes)))
    for start, end in pairwise(words.bounds):
        for path, weight in compute_path_weights(crf_model, words, start, end).items():
            expected[path, range(start, end)] += weight
    assert crf_model.marginals(words) == pytest.approx(
        expected / expected.sum(axis=0), abs=1e-4
    )


def test_gradients_match_finite_differences(small_field):
    crf_model, words = small_field
    rng = np.random.default_rng(1)
    labels = rng.integers(3, size=len(words.codes))

    def log_likelihood(candidate):
        sequences = [
            (compute_path_weights(candidate, words, a, b), tuple(labels[a:b]))
            for a, b in pairwise(words.bounds)
        ]
        return sum(
            np.log(weights[path] / sum(weights.values())) for weights, path in sequences
        )

    for name, gradient in zip(
        ("weights", "transitions"), crf_model.gradients(words, labels)
    ):
        step = 1e-6 * rng.standard_normal(gradient.shape)
        delta = log_likelihood(
            replace(crf_model, **{name: getattr(crf_model, name) + step})
        ) - log_likelihood(crf_model)
        assert delta == pytest.approx((gradient * step).sum(), rel=1e-2)


def test_splits_multilingual_text_into_spans(spark, model):
    text = f"{generate_text(1, 100, 'xa')} -- {generate_text(2, 6, 'xb').upper()}, {generate_text(3, 30, 'xc')} 42 {generate_text(4, 64, 'xa')}"
    row = identify_languages(documents(spark, [text]), model).first()
    assert list(map(tuple, row.lang_spans)) == [
        ("xa", 0, 100),
        ("xb", 100, 6),
        ("xc", 106, 30),
        ("xa", 136, 64),
    ]
    assert (row.lang_pred, row.score) == ("xa", pytest.approx(0.82, abs=0.01))


def test_learned_transitions_favour_same_language(model):
    assert model.crf.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    rows = (
        identify_languages(docs, fit_language_model(docs)).drop("lang_spans").collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score) == ("und", 0)
        else:
            assert (
                row.lang_pred in ([row.lang] if row.lang else SYLLABLES)
                and 0 < row.score <= 1
            )


def test_filter_rejects_texts_without_words_or_dominant_language(spark, model):
    docs = documents(
        spark,
        [
            generate_text(1, 5),
            None,
            "1 + 1",
            " ".join(generate_text(2, 30, lang) for lang in SYLLABLES),
        ],
    )
    assert [row.doc_id for row in filter_by_language_score(docs, model).collect()] == [
        0
    ]
    untrained_model = fit_language_model(docs)
    assert sorted(
        row.doc_id for row in filter_by_language_score(docs, untrained_model).collect()
    ) == [0, 3]
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(docs, untrained_model).collect()
    } == {("und", 0)}


def test_stratified_sample_is_bounded_and_keeps_all_rows_of_rare_labels(spark):
    df = spark.range(5000).selectExpr(
        "id", "CASE WHEN id < 3 THEN 'rare' WHEN id > 9 THEN 'common' END AS label"
    )
    label_counts = dict(sample_per_label(df, 400).groupBy("label").count().collect())
    assert label_counts == {"rare": 3, "common": pytest.approx(400, rel=0.15)}
    sampled_id = sample_per_label(df.filter("label = 'common'"), 400).first().id
    single_id_df = df.selectExpr(f"{sampled_id}L AS id", "label", "id AS other")
    assert [
        sample_per_label(input_df, 400).count()
        for input_df in (single_id_df, single_id_df.drop("other"))
    ] == [2 * 400, 2]


def test_query_is_accurate_on_held_out_documents(spark, corpus, stored):
    true_labels = {
        row["doc_id"]: row["lang"] for row in stored(corpus, "documents") if row["text"]
    }
    rows = document_languages(spark, corpus).collect()
    correct = [
        row.lang_pred == true_labels[row.doc_id]
        for row in rows
        if row.held_out and true_labels.get(row.doc_id)
    ]
    assert len(correct) > 150 and sum(correct) / len(correct) > 0.97


def test_query_does_not_leak_held_out_labels(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.001")
    relabelled = when(held_out(), "zz").otherwise(col("lang"))
    docs = read_table(spark, data_dir, "documents").withColumns(
        {"lang": relabelled, "source": lit("other")}
    )
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    baseline_rows, relabelled_rows = (
        sorted(document_languages(spark, path).collect())
        for path in (data_dir, str(tmp_path))
    )
    assert [row[:3] for row in baseline_rows] == [row[:3] for row in relabelled_rows]
    assert [row.score for row in baseline_rows] == pytest.approx(
        [row.score for row in relabelled_rows], abs=1e-5
    )
