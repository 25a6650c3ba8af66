"""Detect secrets by regex and by estimating the password strength of values next to credential keywords.

Three kinds are detected by regex alone: ``assign`` (a value assigned to a key such as password), ``access`` (an access
key ID) and ``hex`` (a long hexadecimal string). Looser contexts, such as "the passphrase is" or a URL's userinfo,
mostly contain ordinary words and placeholders. A value in any context is therefore reported as a ``credential`` only
if its minimum guessing cost, over segmentations into words, dates, repeats, keyboard walks and brute force, is high.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when
from pyspark.sql.pandas.types import from_arrow_type

from stockcast.llm.arrays import iter_batch_slices, make_text_udf
from stockcast.llm.frames import text_or_empty
from stockcast.llm.guess_cost import LONGEST_WORD, SHORTEST_WORD, find_min_cost_segments
from stockcast.llm.words import tokenize

SECRET_KINDS = ("assign", "access", "hex", "credential")
MIN_BITS = 36.0
MASK = "<secret>"

# Well-known passwords and placeholder words, in roughly descending order of frequency.
COMMON_WORDS = (
    "password",
    "admin",
    "secret",
    "test",
    "changeme",
    "example",
    "default",
    "letmein",
    "welcome",
    "login",
    "pass",
    "root",
    "guest",
    "user",
    "master",
    "iloveyou",
    "monkey",
    "dragon",
    "football",
    "baseball",
    "sunshine",
    "princess",
    "shadow",
    "superman",
    "hello",
    "freedom",
    "whatever",
    "trustno",
    "hunter",
    "abc",
    "abcd",
    "abcdef",
    "spring",
    "summer",
    "autumn",
    "winter",
    "your",
    "here",
    "key",
    "api",
    "token",
    "value",
    "string",
    "null",
    "none",
    "true",
    "false",
    "redacted",
    "placeholder",
    "dummy",
    "sample",
    "required",
    "optional",
    "hidden",
    "unknown",
    "todo",
)

# (kind, regex, minimum capture group length) for each kind detected by regex alone.
_FORMAT_PATTERNS = (
    (
        "assign",
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    ("access", re.compile("(AKIA[A-Z0-9]+)"), 20),
    ("hex", re.compile("([0-9a-f]{24,})"), 24),
)

_KEYWORD_PATTERN = "pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|auth|private|secret)[ _-]?key"
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"'<>]*[^\s"'<>.,;:)]))"""
_CONTEXT_PATTERNS = [
    re.compile(context, re.I | re.A)
    for context in (
        rf"""(?:{_KEYWORD_PATTERN})["']?(?: *(?:=>|:=|[:=])| +is\b:?) *{_VALUE_PATTERN}""",
        rf"(?:--(?:{_KEYWORD_PATTERN})|bearer) +{_VALUE_PATTERN}",
        r"://[^\s/:@]+:([^\s/@]+)@",
    )
]
# Every match of the patterns above contains this pattern, so Arrow can use it to prefilter a whole batch at once.
_PREFILTER_PATTERN = f"(?i:{_KEYWORD_PATTERN}|bearer)|AKIA|[0-9a-f]{{24}}|://[^/]*@"

_SECRET_FIELDS = [
    ("kind", pa.string()),
    ("start", pa.int64()),
    ("end", pa.int64()),
    ("bits", pa.float64()),
]
_SECRETS_TYPE = pa.list_(
    pa.struct(
        [
            *_SECRET_FIELDS,
            ("patterns", pa.list_(pa.string())),
            ("match_start", pa.int64()),
        ]
    )
)


def build_corpus_dictionary(
    docs: DataFrame, size: int = 30_000, min_count: int = 5, text: str = "text"
) -> list[str]:
    """Return the ``size`` most frequent words, most frequent first, to model a corpus-aware dictionary attack.

    Only alphabetic words that occur at least ``min_count`` times are included, which keeps actual secrets out.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_batch_slices(batch["text"], 8 << 20):
                words = tokenize(batch["text"][chunk])
                frequencies = np.bincount(words.codes, minlength=len(words.vocabulary))
                lengths = pc.utf8_length(words.vocabulary)
                has_valid_length = pc.and_(
                    pc.greater_equal(lengths, SHORTEST_WORD),
                    pc.less_equal(lengths, LONGEST_WORD),
                )
                counts = pa.record_batch(
                    {"word": words.vocabulary, "uses": frequencies}
                )
                yield counts.filter(
                    pc.and_(has_valid_length, pc.utf8_is_alpha(words.vocabulary))
                )

    counts_df = docs.select(text_or_empty(text).alias("text")).mapInArrow(
        count_words, "word string, uses long"
    )
    frequent_df = (
        counts_df.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .where(col("uses") >= min_count)
    )
    return (
        frequent_df.orderBy(desc("uses"), "word")
        .limit(size)
        .toArrow()["word"]
        .to_pylist()
    )


def scan_secrets(
    docs: DataFrame,
    dictionary: Sequence[str] = (),
    min_bits: float = MIN_BITS,
    text: str = "text",
) -> DataFrame:
    """Add a ``secrets`` array column, sorted by ``start`` and then by ``kind`` in ``SECRET_KINDS`` order.

    A span covers the secret value without its key name, as 0-based code point offsets with ``end`` exclusive. Spans
    from the same regex-only kind never overlap; spans of different kinds may. A ``credential`` also has its guessing
    cost in ``bits`` and the ``patterns`` of its minimum-cost segmentation. ``match_start`` is the start of the full
    match: the key name for an ``assign``, and ``start`` for the other kinds.

    Args:
        docs: Documents to scan. The scan requires no shuffle.
        dictionary: Lowercase words, most likely first, that an attacker would try after ``COMMON_WORDS``.
        min_bits: Minimum guessing cost, in bits, for a value to be reported as a credential.
        text: Name of the text column.
    """
    scan_fn = partial(_scan, ranks=_build_word_ranks(dictionary), min_bits=min_bits)
    return docs.withColumn(
        "secrets",
        make_text_udf(scan_fn, from_arrow_type(_SECRETS_TYPE).simpleString())(
            text_or_empty(text)
        ),
    )


def mask_secrets(
    docs: DataFrame,
    dictionary: Sequence[str] = (),
    min_bits: float = MIN_BITS,
    text: str = "text",
) -> DataFrame:
    """Replace the spans found by :func:`scan_secrets` with ``MASK``, merging overlapping spans. Nulls are preserved."""
    mask_udf = make_text_udf(
        partial(_mask_batch, ranks=_build_word_ranks(dictionary), min_bits=min_bits),
        "string",
    )
    return docs.withColumn(
        text, when(col(text).isNotNull(), mask_udf(text_or_empty(text)))
    )


def _build_word_ranks(dictionary: Sequence[str]) -> dict[str, int]:
    return {
        word: rank
        for rank, word in enumerate(dict.fromkeys([*COMMON_WORDS, *dictionary]), 1)
    }


def _mask_batch(texts: pa.Array, ranks: Mapping[str, int], min_bits: float) -> pa.Array:
    masked = []
    for text, secrets in zip(
        texts.to_pylist(), _scan(texts, ranks, min_bits).to_pylist()
    ):
        unmasked_parts, last_end = [], 0
        for secret in secrets:
            if secret["start"] >= last_end:
                unmasked_parts.append(text[last_end : secret["start"]])
            last_end = max(last_end, secret["end"])
        masked.append(MASK.join([*unmasked_parts, text[last_end:]]))
    return pa.array(masked, pa.string())


def _scan(texts: pa.Array, ranks: Mapping[str, int], min_bits: float) -> pa.Array:
    secrets_per_row = [[] for _ in range(len(texts))]
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        secrets_per_row[row_idx] = _find_secrets(
            texts[row_idx].as_py(), ranks, min_bits
        )
    return pa.array(secrets_per_row, _SECRETS_TYPE)


def _find_secrets(text: str, ranks: Mapping[str, int], min_bits: float) -> list[tuple]:
    secrets = [
        (kind, *match.span(1), None, None, match.start())
        for kind, regex, min_length in _FORMAT_PATTERNS
        for match in regex.finditer(text)
        if len(match[1]) >= min_length
    ]
    last_end = 0
    candidate_spans = {
        match.span(match.lastindex)
        for regex in _CONTEXT_PATTERNS
        for match in regex.finditer(text)
    }
    for start, end in sorted(candidate_spans):
        segments = find_min_cost_segments(text[start:end], ranks)
        if end > last_end and segments[-1].bits >= min_bits:
            patterns = [segment.pattern for segment in segments]
            secrets.append(
                ("credential", start, end, segments[-1].bits, patterns, start)
            )
            last_end = end
    return sorted(
        secrets, key=lambda secret: (secret[1], SECRET_KINDS.index(secret[0]))
    )
