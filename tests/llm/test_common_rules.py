"""Contract tests for all operators: empty input works, extra columns pass through, and some use no Python UDFs."""

import re

import pytest
from pyspark.sql.functions import col, expr, length, lit, xxhash64

from stockcast.llm import mixing, sharding, url_filter
from stockcast.llm.decontamination import drop_contaminated, find_leaks
from stockcast.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from stockcast.llm.neighbours import find_nearest_neighbours
from stockcast.llm.queries import SHARDS, SOURCE_WEIGHTS, URL_RULES
from stockcast.llm.repeats import remove_repeats
from stockcast.llm.secret_scan import build_corpus_dictionary, scan_secrets
from stockcast.llm.sharding import assign_shards
from stockcast.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from stockcast.llm.toxicity import fit_lexicon, score_toxicity
from stockcast.sources.paths import materialize
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import get_physical_plan

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = """
    ID variant start stop bytes fresh _fresh kept removed anchor fingerprint least content component_id _stays
    shard Slot _shard _order _block _offset count size weight copies _copies target source_size label place host path
    rule verdict digest gram score block_probability lang_pred lang_spans _language leaks _leaks secrets terms
    _result _found _found_ _key_id _key_source _key_digest vector length block rank query_id _part _content
""".split()


def items(docs):
    return docs.selectExpr("doc_id AS item_id", "reverse(text) AS text")


# Maps each test case to its operator and the columns that the operator adds.
OPERATORS = {
    "repeats": (remove_repeats, "kept removed"),
    "near duplicates": (drop_near_duplicates, ""),
    "shards": (lambda docs: assign_shards(docs, SHARDS), "shard slot"),
    "mix plan": (
        lambda docs: mixing.plan_mix(docs, SOURCE_WEIGHTS, length("text")),
        "source_size target copies",
    ),
    "mix": (lambda docs: mixing.sample_mix(docs, SOURCE_WEIGHTS, length("text")), ""),
    "urls": (
        lambda docs: url_filter.filter_urls(docs, URL_RULES),
        "host path rule verdict score block_probability",
    ),
    "languages": (
        lambda docs: identify_languages(docs, fit_language_model(docs)),
        "lang_pred score lang_spans",
    ),
    "language filter": (
        lambda docs: filter_by_language_score(docs, fit_language_model(docs)),
        "",
    ),
    "leaks": (lambda docs: find_leaks(docs, items(docs)), "leaks"),
    "leak filter": (lambda docs: drop_contaminated(docs, items(docs)), ""),
    "secrets": (
        lambda docs: scan_secrets(docs, build_corpus_dictionary(docs)),
        "secrets",
    ),
    "toxicity": (
        lambda docs: score_toxicity(docs, fit_lexicon(docs, docs)),
        "score terms",
    ),
}


@pytest.fixture(scope="module")
def cluttered(spark):
    docs = documents(spark, EDGE_CASE_ROWS[:6]).selectExpr(
        "*",
        "concat('http://', source, IF(doc_id < 3, '.com', '.net'), '/es/', doc_id) AS url",
        "int(doc_id % 2) AS toxic",
        "array(1D, double(doc_id)) AS embedding",
    )
    return materialize(
        docs.withColumns({name: lit("own") for name in CONFLICTING_COLUMNS}),
        "cluttered",
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_extra_columns_and_returns_same_schema_for_empty_input(
    cluttered, name
):
    operator = OPERATORS[name][0]
    added_columns = OPERATORS[name][1].split()
    passthrough_columns = [
        column for column in cluttered.columns if column.lower() not in added_columns
    ]
    result_df = operator(cluttered)
    empty_df = operator(cluttered.where("doc_id < 0"))
    result_rows = result_df.collect()
    input_rows = cluttered.select(passthrough_columns).collect()
    assert sorted(result_df.columns) == sorted(passthrough_columns + added_columns)
    assert result_rows and all(
        tuple(row[column] for column in passthrough_columns) in input_rows
        for row in result_rows
    )
    assert all(row[column] != "own" for row in result_rows for column in added_columns)
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes


@pytest.mark.parametrize("count", [0, 6])
def test_clustering_and_nearest_neighbours_ignore_extra_columns(cluttered, count):
    df = cluttered.where(col("doc_id") < count)
    assert sorted(
        row.component_id for row in cluster_near_duplicates(df).collect()
    ) == list(range(count))
    assert len(find_nearest_neighbours(df, df, 2, key="doc_id").collect()) == 2 * count


@pytest.mark.parametrize(
    "name", ["repeats", "near duplicates", "languages", "leaks", "secrets", "toxicity"]
)
def test_handles_invalid_utf8(cluttered, name):
    # Deliberately corrupt the synthetic text by appending invalid UTF-8 bytes.
    corrupt_df = cluttered.withColumn(
        "text", expr("string(concat(binary(text), X'FF20C3'))")
    )
    assert OPERATORS[name][0](corrupt_df).select(xxhash64("*")).distinct().count() == 6


@pytest.mark.parametrize("name", ["shards", "mix", "urls"])
def test_physical_plans_have_no_python_udfs(cluttered, monkeypatch, name):
    captured_dfs = []
    for module in (mixing, sharding, url_filter):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df, label: captured_dfs.append(df) or materialize(df, label),
        )
    captured_dfs.append(OPERATORS[name][0](cluttered))
    assert not any(
        re.search(
            "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop",
            get_physical_plan(df),
        )
        for df in captured_dfs
    )
