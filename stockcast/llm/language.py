"""Word-level and document-level language identification.

A conditional random field (CRF) labels each word, so code-switched text is segmented into language spans. The model
is trained on monolingual texts by splicing fragments of them into mixed-language sequences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, length, lit, size, substring, xxhash64

from stockcast.functions.formulas import to_aliased_columns
from stockcast.llm.arrays import (
    to_list_array,
    offsets_to_row_indices,
    run_start_mask,
    to_struct_array,
    make_text_udf,
)
from stockcast.llm.crf import WordCrf, fit_crf
from stockcast.llm.frames import (
    with_struct_fields,
    unique_column_name,
    text_or_empty,
    deterministic_uniform,
)
from stockcast.llm.sampling import sample_per_label
from stockcast.llm.words import NON_LETTER_PATTERN, tokenize

UNDETERMINED = "und"
_PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<lang: string, first_word: long, n_words: long>>"


@dataclass(frozen=True)
class LanguageModel:
    """A language identification CRF and its ``languages`` in label order. ``crf`` is None if there are no languages."""

    languages: tuple[str, ...] = ()
    crf: WordCrf | None = None

    def label(self, texts: pa.Array) -> pa.Array:
        """Predict the fields described in :func:`identify_languages` for a batch of texts."""
        words = tokenize(texts, NON_LETTER_PATTERN)
        lang_names = pa.array([*self.languages, UNDETERMINED])
        marginals = (
            self.crf.marginals(words) if self.crf else np.zeros((1, len(words.codes)))
        )
        text_idx = offsets_to_row_indices(words.bounds)
        word_counts = np.diff(words.bounds)
        lang_scores = np.stack(
            [np.bincount(text_idx, row, len(texts)) for row in marginals]
        ) / np.maximum(word_counts, 1)

        labels = marginals.argmax(axis=0)
        span_starts = np.flatnonzero(run_start_mask(text_idx, labels))
        spans = to_struct_array(
            lang=lang_names.take(labels[span_starts]),
            first_word=span_starts - words.bounds[text_idx[span_starts]],
            n_words=np.diff(span_starts, append=len(labels)),
        )
        return to_struct_array(
            lang_pred=lang_names.take(
                np.where(
                    word_counts > 0, lang_scores.argmax(axis=0), len(self.languages)
                )
            ),
            score=lang_scores.max(axis=0).clip(0, 1),
            lang_spans=to_list_array(spans, text_idx[span_starts], len(texts)),
        )


def fit_language_model(
    docs: DataFrame,
    docs_per_language: int = 1000,
    excerpt_chars: int = 1000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a language identifier on a bounded sample of the labelled rows, selected deterministically by text hash.

    Args:
        docs: Labelled training documents. Exclude any that will be used for evaluation.
        docs_per_language: Maximum number of documents sampled per language.
        excerpt_chars: Maximum number of characters used per document, starting at a random offset.
        text_col: Name of the text column.
        lang_col: Name of the language label column.
    """
    labelled_df = docs.select(
        *to_aliased_columns(
            id=xxhash64(text_or_empty(text_col)),
            label=col(lang_col).cast("string"),
            text=text_or_empty(text_col),
        )
    )
    offset = deterministic_uniform(lit("excerpt"), col("id")) * greatest(
        length("text") - excerpt_chars, lit(0)
    )
    excerpts = labelled_df.withColumn(
        "text", substring("text", offset.cast("int") + 1, excerpt_chars)
    )
    sample = sample_per_label(excerpts, docs_per_language).toArrow()
    sample = sample.filter(pc.match_substring_regex(sample["text"], r"\pL"))
    if not len(sample):
        return LanguageModel()
    sample = sample.sort_by([("label", "ascending"), ("text", "ascending")])
    labels = sample["label"].combine_chunks().dictionary_encode()
    words = tokenize(sample["text"].combine_chunks(), NON_LETTER_PATTERN)
    languages = tuple(labels.dictionary.to_pylist())
    return LanguageModel(
        languages,
        fit_crf(words, labels.indices.to_numpy().astype(np.int64), len(languages)),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` columns.

    ``lang_pred`` is the language with the highest expected fraction of words, and ``score`` is that fraction; ties
    are broken by name. Spans are runs of consecutive words with the same most likely language. A word is a
    whitespace-delimited token containing a letter, and word positions are zero-based. Null texts and texts without
    letters get ``und`` with score 0, as does every text if the model had no training data.
    """
    return with_struct_fields(
        docs, _predict_language(model, text_col), ["lang_pred", "score", "lang_spans"]
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep documents that contain at least one word and have a language score of at least ``min_score``.

    A model with no training data cannot score documents, so it drops only those without words.
    """
    prediction_col = unique_column_name(docs, "language")
    is_accepted = (size(f"{prediction_col}.lang_spans") > 0) & (
        col(f"{prediction_col}.score") >= (min_score if model.crf else 0)
    )
    return (
        docs.withColumn(prediction_col, _predict_language(model, text_col))
        .filter(is_accepted)
        .drop(prediction_col)
    )


def _predict_language(model: LanguageModel, text_col: str) -> Column:
    return make_text_udf(model.label, _PREDICTION_SCHEMA)(text_or_empty(text_col))
