"""Ready-to-run jobs that apply the corpus operators to the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding), each stored as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from stockcast.functions.formulas import to_aliased_columns
from stockcast.llm.decontamination import find_leaks
from stockcast.llm.frames import bytes_or_empty
from stockcast.llm.language import fit_language_model, identify_languages
from stockcast.llm.mixing import MixConfig, cyclic_weights, plan_mix, word_count
from stockcast.llm.neighbours import find_nearest_neighbours
from stockcast.llm.repeats import remove_repeats
from stockcast.llm.sampling import held_out
from stockcast.llm.secret_scan import (
    SECRET_KINDS,
    build_corpus_dictionary,
    scan_secrets,
)
from stockcast.llm.sharding import ShardTree, assign_shards
from stockcast.llm.simhash import cluster_near_duplicates
from stockcast.llm.toxicity import fit_lexicon, score_toxicity
from stockcast.llm.url_filter import UrlRule, filter_urls
from stockcast.sources.paths import StorePath, materialize

SHARDS = ShardTree.regular(16)
SOURCE_WEIGHTS = cyclic_weights([1, 2, 3])
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet((StorePath(spark, data_dir) / f"{name}.parquet").pattern)


def repeat_removal(
    spark: SparkSession, data_dir: str, min_bytes: int = 100
) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a SHA-256 digest of the remaining bytes."""
    return remove_repeats(read_table(spark, data_dir, "documents"), min_bytes).select(
        "doc_id",
        *to_aliased_columns(
            n_bytes=length(bytes_or_empty("text")).cast("long"),
            n_removed="aggregate(removed, 0L, (total, span) -> total + span.end - span.start)",
            n_spans="bigint(size(removed))",
            kept_sha256="sha2(kept, 256)",
        ),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Each document's SimHash fingerprint in hex, and the least ID among its near duplicates."""
    clusters_df = cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words, radius
    )
    return clusters_df.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, tree: ShardTree = SHARDS
) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more is added. Sizes include a separator byte."""
    text_bytes = bytes_or_empty("text")
    docs = read_table(spark, data_dir, "documents")
    sizes_df = docs.select(
        "doc_id",
        *to_aliased_columns(
            size=length(text_bytes).cast("long") + 1,
            text_crc32=crc32(text_bytes),
            law="'key'",
        ),
    )
    return assign_shards(sizes_df, tree).withColumn(
        "grown_shard", tree.grown().shard_of(col("doc_id"))
    )


def source_mix(
    spark: SparkSession, data_dir: str, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Return the number of words sampled from each document for the data mix, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    sizes_df = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "words"
    )
    plan_df = plan_mix(sizes_df, SOURCE_WEIGHTS, col("size"), mix)
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: tuple[UrlRule, ...] = URL_RULES
) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using the character-level models when no rule matches."""
    verdicts_df = filter_urls(read_table(spark, data_dir, "pages"), rules)
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "score", "block_probability"
    )


def similar_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Find the ``k`` nearest other embeddings for each embedding whose ID is a multiple of ``query_step``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(col("vec_id") % query_step == 0), vectors, k
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and count its language switches. Training excludes the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(
        docs, fit_language_model(docs.filter(~held_out()))
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        *to_aliased_columns(n_switches="greatest(size(lang_spans) - 1, 0)"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the item count and the minimum word-level edit distance."""
    leaks_df = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return leaks_df.select(
        "doc_id",
        *to_aliased_columns(
            contaminated="size(leaks) > 0",
            n_items="bigint(size(leaks))",
            min_edits="array_min(leaks.edits)",
            items="array_join(leaks.item_id, ',')",
        ),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of those found by regex alone.

    A span covers the full regex match, so an ``assign`` starts at the key name. Spans are sorted by start, then kind.
    """
    kinds_sql = ", ".join(f"'{kind}'" for kind in SECRET_KINDS)

    def format_spans(secrets_expr: str) -> str:
        span_expr = f"struct(s.match_start, array_position(array({kinds_sql}), s.kind) AS place, s.kind, s.end)"
        sorted_expr = f"sort_array(transform({secrets_expr}, s -> {span_expr}))"
        return f"array_join(transform({sorted_expr}, span -> concat_ws(':', span.kind, span.match_start, span.end)), ',')"

    docs = read_table(spark, data_dir, "documents")
    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(secrets, s -> s.kind = '{kind}')))"
        for kind in SECRET_KINDS[:-1]
    }
    regex_spans_expr = format_spans("filter(secrets, s -> s.kind != 'credential')")
    scanned_df = scan_secrets(docs, build_corpus_dictionary(docs))
    return scanned_df.select(
        "doc_id",
        *to_aliased_columns(
            **count_exprs,
            base_sha256=f"sha2({regex_spans_expr}, 256)",
            spans=format_spans("secrets"),
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted without the labels of the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        docs,
        fit_lexicon(docs, read_table(spark, data_dir, "labels").filter(~held_out())),
    )
    return scored_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        *to_aliased_columns(predicted="int(score >= 0.5)"),
    )
