"""Score text toxicity from weighted lexicon matches, normalized by text length.

The built-in lexicon is small and English-only. :func:`fit_lexicon` extends it from a labelled corpus in any
language: it adds words and stems that predict toxicity and phrases in which they are harmless, then fits all weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, xxhash64

from stockcast.functions.formulas import to_aliased_columns
from stockcast.llm.arrays import (
    to_list_array,
    offsets_to_row_indices,
    iter_batch_slices,
    to_struct_array,
    make_text_udf,
)
from stockcast.llm.frames import with_struct_fields, text_or_empty
from stockcast.llm.lexicon import NormalizedTexts, TermMatcher, normalize_texts
from stockcast.llm.sampling import sample_per_label
from stockcast.llm.words import tokenize
from stockcast.sources.paths import materialize

# English insults and abuse. A trailing * is a wildcard that matches any suffix.
INSULTS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "clown",
    "clowns",
    "cretin*",
    "dimwit*",
    "disgusting",
    "dumb",
    "dumbass*",
    "fuck*",
    "go to hell",
    "idiot*",
    "imbecil*",
    "jerk",
    "kill yourself",
    "loser",
    "losers",
    "moron",
    "moronic",
    "morons",
    "pathetic",
    "scum",
    "scumbag*",
    "shit*",
    "shut up",
    "stupid*",
    "trash",
    "worthless",
)
# Phrases in which those words are harmless.
HARMLESS_PHRASES = (
    "circus clown*",
    "clown fish",
    "dumb luck",
    "dumb terminal*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "trash collection",
)
INSULT_WEIGHT = 6.0
BIAS = -4.0

# Pivot for length normalization: matches are scaled up slightly in shorter texts and down in longer ones.
TYPICAL_WORDS = 100
LENGTH_POWER = 0.75
STEM_LETTERS = range(4, 9)
# Thresholds for a new term: its document frequency in toxic texts, and its toxic-to-clean density ratio (lift).
MIN_TEXTS = 3
MIN_LIFT = 12
SPARSITY = 0.3
FIT_STEPS = 400


@dataclass(frozen=True)
class Lexicon:
    """A linear model: log-odds are ``bias`` plus length-normalized ``weights`` of matches outside ``exceptions``."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, INSULT_WEIGHT)
    )
    exceptions: tuple[str, ...] = HARMLESS_PHRASES
    bias: float = BIAS


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), text: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the distinct matched ``terms``. Empty texts score ``sigmoid(bias)``."""
    terms = list(lexicon.weights)
    matcher = TermMatcher(terms, lexicon.exceptions)
    weights = np.array(list(lexicon.weights.values()))
    bias = lexicon.bias

    def score_batch(texts: pa.Array) -> pa.Array:
        doc_idx, term, density = _flatten_matches(_match_terms(matcher, texts))
        probs = _sigmoid(
            bias + np.bincount(doc_idx, density * weights[term], len(texts))
        )
        return to_struct_array(
            score=probs,
            terms=to_list_array(
                pa.array(terms, pa.string()).take(term), doc_idx, len(texts)
            ),
        )

    return with_struct_fields(
        docs,
        make_text_udf(score_batch, "score double, terms array<string>")(
            text_or_empty(text)
        ),
        ["score", "terms"],
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon = Lexicon(),
    docs_per_label: int = 10_000,
    max_terms: int = 2000,
    *,
    key: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
) -> Lexicon:
    """Extend a lexicon and fit its weights on a bounded sample. Return ``base`` if either class has no examples.

    Args:
        docs: Input documents. Duplicate texts count once; if a key has several texts, only the minimum is used.
        labels: Keys and 0/1 labels for a subset of the documents; other label values are ignored. Exclude any rows
            held out for evaluation.
        base: The initial lexicon. Its weights act as a prior and change only as far as the labels contradict them.
        docs_per_label: Approximate sample size per label. The total is at most twice this value.
        max_terms: Maximum number of terms to add. The same limit applies separately to exceptions.
        key: The join key between ``docs`` and ``labels``, also used for sampling. It is not a feature.
        text: The text column in ``docs``.
        toxic: The label column in ``labels``.
    """
    labels = labels.select(
        *to_aliased_columns(id=col(key), label=col(toxic).try_cast("int"))
    ).filter("label IN (0, 1)")
    sampled_labels = broadcast(sample_per_label(labels, docs_per_label))
    examples = docs.select(
        *to_aliased_columns(id=col(key), text=text_or_empty(text))
    ).join(sampled_labels, "id")
    examples = examples.groupBy("id", "label").agg(F.min("text").alias("text"))
    examples = materialize(examples.select("text", "label").distinct(), "examples")
    sample_counts, label_counts = (
        dict(df.groupBy("label").count().collect()) for df in (examples, labels)
    )
    if len(sample_counts) < 2:
        return base

    counts = _count_terms(examples, _extract_words_and_stems, sample_counts)
    candidates = counts.filter(f"toxic_texts >= {MIN_TEXTS} AND lift > {MIN_LIFT}")
    ranked = candidates.orderBy(expr("-toxic * ln(lift)"), desc("term"))
    terms = _add_non_overlapping_terms(
        list(base.weights), [row.term for row in ranked.take(max_terms)]
    )

    counts = _count_terms(
        examples,
        partial(_extract_context_bigrams, TermMatcher(terms, base.exceptions)),
        sample_counts,
    )
    harmless = counts.filter(f"clean_texts >= {MIN_TEXTS} AND lift < 1").orderBy(
        desc("clean"), "term"
    )
    exceptions = (*base.exceptions, *(row.term for row in harmless.take(max_terms)))

    match_udf = make_text_udf(
        partial(_match_terms, TermMatcher(terms, exceptions)),
        "array<struct<term: long, density: double>>",
    )
    table = examples.select(
        "label", xxhash64("text").alias("order"), match_udf("text").alias("hits")
    ).toArrow()
    # Weight each class by its inverse sampling rate to restore the class balance of the full labelled set.
    label_weights = np.array(
        [max(label_counts[label] / docs_per_label, 1) for label in (0, 1)]
    )
    fit = partial(
        _fit_weights,
        table.sort_by("order"),
        label_weights / label_weights.min(),
        base.bias,
    )
    # The first fit selects terms. The second refits them, with INSULT_WEIGHT as the prior for newly selected ones.
    prior = np.array([base.weights.get(term, 0.0) for term in terms])
    prior[(prior == 0) & (fit(prior, np.ones(len(terms), bool))[0] > 0)] = INSULT_WEIGHT
    weights, bias = fit(prior, prior > 0)
    return Lexicon(
        {term: weight for term, weight in zip(terms, weights.tolist()) if weight > 0},
        exceptions,
        bias,
    )


def _count_terms(
    examples: DataFrame, extract_terms: Callable, sample_counts: Mapping[int, int]
) -> DataFrame:
    """Compute document frequency (``toxic_texts``, ``clean_texts``) and total density (``toxic``, ``clean``) per term.

    Each text contributes its term density, capped at 1 and expressed in thousandths. ``lift`` is the smoothed ratio
    of the mean density in toxic texts to that in clean texts.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            folded = normalize_texts(chunk["text"])
            for terms, *occurrences in extract_terms(folded):
                doc_idx, term, density = _compute_term_densities(*occurrences, folded)
                sums = {"term": terms}
                for label, name in enumerate(("clean", "toxic")):
                    mask = chunk["label"].to_numpy()[doc_idx] == label
                    thousandths = np.bincount(
                        term[mask],
                        np.ceil(1000 * np.minimum(density[mask], 1)),
                        len(terms),
                    )
                    sums |= {
                        name: thousandths.astype(int),
                        f"{name}_texts": np.bincount(term[mask], None, len(terms)),
                    }
                yield pa.record_batch(sums)

    counts = examples.mapInArrow(
        count_partition,
        "term string, clean long, clean_texts long, toxic long, toxic_texts long",
    )
    counts = (
        counts.filter("term IS NOT NULL")
        .groupBy("term")
        .agg(*(F.sum(c).alias(c) for c in counts.columns[1:]))
    )
    return counts.withColumn(
        "lift",
        (col("toxic") / sample_counts[1]) / ((col("clean") + 500) / sample_counts[0]),
    )


def _add_non_overlapping_terms(terms: list[str], candidates: list[str]) -> list[str]:
    """Append candidates in order, skipping any that match a word already matched by an earlier term."""
    patterns = [
        term[:-1] if term.endswith("*") else f"{term} " for term in terms + candidates
    ]
    selected = list(range(len(terms)))
    for index, pattern in enumerate(patterns[len(terms) :], len(terms)):
        if not any(
            pattern.startswith(patterns[other]) or patterns[other].startswith(pattern)
            for other in selected
        ):
            selected.append(index)
    return [(terms + candidates)[index] for index in selected]


def _extract_words_and_stems(
    folded: NormalizedTexts,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield a vocabulary and each occurrence's document and term index, for whole words and then each stem length."""
    words = tokenize(pa.array([folded.text]), ignored=" ")
    doc_idx = np.repeat(np.arange(len(folded.n_words)), folded.n_words)
    yield words.vocabulary, doc_idx, words.codes
    word_lengths = pc.utf8_length(words.vocabulary)
    for stem_len in STEM_LETTERS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.vocabulary, 0, stem_len), "*", ""
        )
        stems = pc.dictionary_encode(
            pc.if_else(pc.greater_equal(word_lengths, stem_len), stems, None),
            null_encoding="encode",
        )
        yield stems.dictionary, doc_idx, stems.indices.to_numpy()[words.codes]


def _extract_context_bigrams(
    matcher: TermMatcher, folded: NormalizedTexts
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield each match paired with its previous and its next word, in the format of :func:`_extract_words_and_stems`."""
    doc_indices, phrases, text = [], [], folded.text
    for doc_idx, _, match_start, match_end in zip(
        *(column.tolist() for column in matcher.hits(folded))
    ):
        word_end = text.index(" ", match_end)
        prev_start = text.rfind(" ", folded.bounds[doc_idx], match_start)
        next_end = text.find(" ", word_end + 1, folded.bounds[doc_idx + 1])
        for start, stop in (prev_start, word_end), (match_start, next_end):
            if min(start, stop) >= 0:
                doc_indices.append(doc_idx)
                phrases.append(text[start + 1 : stop])
    encoded = pc.dictionary_encode(pa.array(phrases, pa.string()))
    yield encoded.dictionary, np.array(
        doc_indices, np.int64
    ), encoded.indices.to_numpy()


def _compute_term_densities(
    doc_idx: np.ndarray, term: np.ndarray, folded: NormalizedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate occurrences into sorted, distinct (document, term) pairs with length-normalized term frequencies."""
    pairs, counts = np.unique(doc_idx << 32 | term, return_counts=True)
    doc_idx, term = np.divmod(pairs, 2**32)
    return (
        doc_idx,
        term,
        counts / ((folded.n_words[doc_idx] / TYPICAL_WORDS + 1) / 2) ** LENGTH_POWER,
    )


def _match_terms(matcher: TermMatcher, texts: pa.Array) -> pa.ListArray:
    """Return the ``term`` index and ``density`` of every matched term, as one list per text."""
    folded = normalize_texts(texts)
    doc_idx, term, density = _compute_term_densities(*matcher.hits(folded)[:2], folded)
    return to_list_array(
        to_struct_array(term=term, density=density), doc_idx, len(texts)
    )


def _flatten_matches(matches: pa.ListArray) -> tuple[np.ndarray, ...]:
    return offsets_to_row_indices(matches.offsets.to_numpy()), *(
        column.to_numpy() for column in matches.flatten().flatten()
    )


def _fit_weights(
    table: pa.Table,
    label_weights: np.ndarray,
    bias: float,
    prior: np.ndarray,
    allowed: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit non-negative logistic regression on the ``allowed`` terms using proximal gradient steps with per-term rates.

    Deviation from the prior has an L1 penalty, so a word that only co-occurs with toxic terms gains no weight.
    """
    labels, (doc_idx, term, density) = table["label"].to_numpy(), _flatten_matches(
        table["hits"].combine_chunks()
    )
    # Model the bias as an extra term present in every text.
    doc_idx = np.append(doc_idx, np.arange(len(labels)))
    density = np.append(density * allowed[term], np.ones(len(labels)))
    term = np.append(term, np.full(len(labels), len(prior)))
    prior, lower_bounds = np.append(prior, bias), np.append(
        np.zeros(len(prior)), -np.inf
    )
    weights = prior.copy()
    mean_sq_grad = np.zeros(len(prior))
    for step in range(FIT_STEPS):
        errors = (
            labels - _sigmoid(np.bincount(doc_idx, density * weights[term]))
        ) * label_weights[labels]
        gradient = np.bincount(term, density * errors[doc_idx], len(prior))
        mean_sq_grad = 0.9 * mean_sq_grad + 0.1 * gradient**2
        step_size = 0.2 * (1 - step / FIT_STEPS) / np.sqrt(mean_sq_grad + 1)
        delta = weights + step_size * gradient - prior
        weights = np.maximum(
            prior
            + np.sign(delta) * np.maximum(np.abs(delta) - step_size * SPARSITY, 0),
            lower_bounds,
        )
    return weights[:-1], float(weights[-1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
