"""Five-stage pipeline that turns raw documents into a sharded training mix. Each stage reads the previous one's output.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and preserves its
input schema; the last stage adds two columns. Empty input yields empty output. See :mod:`stockcast.llm` for how the
operators handle nulls, long texts, duplicate rows and extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcast.llm.decontamination import drop_contaminated
from stockcast.llm.language import fit_language_model, filter_by_language_score
from stockcast.llm.mixing import sample_mix, word_count
from stockcast.llm.queries import SHARDS, SOURCE_WEIGHTS, read_table
from stockcast.llm.sampling import held_out
from stockcast.llm.sharding import assign_shards
from stockcast.llm.simhash import drop_near_duplicates
from stockcast.sources.paths import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has no language covering half of its words."""
    return filter_by_language_score(docs, fit_language_model(docs.filter(~held_out())))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of near duplicates, the one with the least ID; a null ID comes last."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that each source, including null, gets its weighted share of words."""
    return sample_mix(docs, SOURCE_WEIGHTS, word_count("text"))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Copies of a document get the same shard but distinct slots."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is stored as Parquet in ``spark.checkpoint.dir`` and reread."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
