"""Tests for the corpus pipeline, both per stage on seeded rows and end to end."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from stockcast.sources.paths import materialize
from tests.llm.support import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text

BENCHMARK_ITEM = generate_text("item", 30)
SEEDED_ROWS = [
    (60, " ".join(generate_text(60, 40, lang) for lang in SYLLABLES), None, "s0"),
    (61, generate_text(61, 3000), "xa", "s0"),
    (62, generate_text(61, 3000) + " ka", "xa", "s1"),
    (63, f"{generate_text(63, 50)} {BENCHMARK_ITEM}", "xa", "s1"),
    (
        64,
        f"{BENCHMARK_ITEM.replace(' ', ' ri ', 2)} {generate_text(64, 50)}",
        "xa",
        "s2",
    ),
]


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs = documents(spark, EDGE_CASE_ROWS + SEEDED_ROWS).withColumns(
        dict.fromkeys(["score", "copies", "leaks"], lit("own"))
    )
    input_columns = docs.columns
    id_counts_by_stage = [Counter(row[0] for row in EDGE_CASE_ROWS + SEEDED_ROWS)]
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder), name)
        assert docs.columns == input_columns + ["shard", "slot"] * (name == "sharding")
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    raw, language_filtered, deduplicated, decontaminated, mixed, sharded = (
        id_counts_by_stage
    )
    assert raw - language_filtered == Counter([20, 21, 22, 23, 60, None])
    assert language_filtered - deduplicated == Counter([27, 62])
    assert deduplicated - decontaminated == Counter([63, 64])
    assert (
        mixed != decontaminated
        and set(mixed) <= set(decontaminated)
        and all(mixed[key] <= 3 * decontaminated[key] for key in mixed)
    )
    assert (
        sharded == mixed
        and docs.select("shard", "slot").distinct().count() == mixed.total()
    )


def test_empty_corpus_produces_empty_output(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_end_to_end_output_is_deduplicated_and_decontaminated(spark, corpus, stored):
    rows = corpus_pipeline.run(spark, corpus).collect()
    texts = {row.doc_id: row.text for row in rows}
    assert len(set(texts.values())) == len(texts) > 500 and len(rows) > len(texts)
    assert not any(
        item["text"] in text
        for item in stored(corpus, "benchmark")
        for text in texts.values()
    )
