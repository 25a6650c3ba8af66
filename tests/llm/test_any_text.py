"""Property-based tests that executor-side code accepts any text and gives results independent of batching."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from stockcast.llm import secret_scan, simhash, toxicity
from stockcast.llm.crf import fit_crf
from stockcast.llm.edit_index import EditIndex
from stockcast.llm.language import LanguageModel
from stockcast.llm.lexicon import TermMatcher, normalize_texts
from stockcast.llm.words import NON_LETTER_PATTERN, tokenize
from tests.llm.support import generate_text

BENCHMARK_ITEM = generate_text("item", 10)
# The credential is a fake test value.
TEXT_FRAGMENTS = [
    " ",
    "\n",
    "$",
    "!",
    "\u0903",
    "\u200b",
    "idiot",
    "trash can",
    "pwd: Xk29fjP0qLm4",
    BENCHMARK_ITEM,
    *BENCHMARK_ITEM.split(),
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)
TEXT_BATCH_STRATEGY = st.lists(TEXT_STRATEGY, min_size=1, max_size=4)


def languages():
    tokens = tokenize(
        pa.array([generate_text(0, 20, "xa"), generate_text(0, 20, "xb")]),
        NON_LETTER_PATTERN,
    )
    model = LanguageModel(("xa", "xb"), fit_crf(tokens, np.arange(2), 2))
    return lambda texts: model.label(texts).field("lang_spans")


FUNCTIONS = {
    "fingerprints": lambda: lambda texts: simhash._compute_fingerprints(
        texts.cast(pa.binary()), 4
    ),
    "languages": languages,
    "leaks": lambda: EditIndex(
        pa.array([1]), pa.array([BENCHMARK_ITEM]), 0.2, 0.95, 6
    ).search,
    "secrets": lambda: partial(secret_scan._scan, ranks={}, min_bits=36),
    "toxic terms": lambda: partial(
        toxicity._match_terms, TermMatcher(toxicity.INSULTS, toxicity.HARMLESS_PHRASES)
    ),
}


@pytest.fixture(scope="module", params=FUNCTIONS)
def function(request):
    return FUNCTIONS[request.param]()


@settings(deadline=None, derandomize=True)
@given(texts=TEXT_BATCH_STRATEGY)
@example(texts=["", " ", "!"])
def test_sliced_batch_results_match_single_text_results(function, texts):
    expected = [function(pa.array([text])).to_pylist()[0] for text in texts]
    assert function(pa.array(["before", *texts, "after"])[1:-1]).to_pylist() == expected


@settings(deadline=None, derandomize=True)
@given(TEXT_BATCH_STRATEGY)
def test_lexicon_training_and_matching_use_same_tokens(texts):
    normalized = normalize_texts(pa.array(texts))
    vocabulary, doc_indices, token_ids = next(
        toxicity._extract_words_and_stems(normalized)
    )
    assert vocabulary.take(token_ids).to_pylist() == normalized.text.split() and len(
        doc_indices
    ) == len(token_ids)
