"""Allow or block URLs by rule, and classify unmatched URLs with a model trained on the matched ones.

One character-level Markov model is trained on allowed URLs and another on blocked URLs. Both are variable-order:
infrequent n-grams are pruned and their probability mass backs off to the next shorter context, with Witten-Bell
smoothing. A URL's score is its mean log-likelihood ratio per character. One fold of the labelled URLs is held out
from training and used to calibrate scores into probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    lit,
    ln,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from stockcast.functions.formulas import with_columns, to_aliased_columns
from stockcast.llm.frames import (
    with_struct_fields,
    join_lookup,
    lower_ascii,
    text_or_empty,
)
from stockcast.session import get_shuffle_partitions
from stockcast.sources.paths import materialize

VERDICTS = ("allow", "block")
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
# Base probability of a character not seen in training, before backoff weights are applied.
UNSEEN_CHARACTER = 1 / 256
CALIBRATION_FOLDS = 5
MAX_MODEL_ROWS = 5_000_000


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS:
            raise ValueError(f"a verdict is one of {VERDICTS}, not {self.verdict!r}")

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """The allow and block Markov models, with a linear calibration from score to the log-odds of being blocked.

    ``strings`` is the n-gram table. For each ``string`` and verdict, ``*_mass`` is the discounted probability of the
    last character given the preceding ones, and ``*_escape`` is the backoff weight when the string is the context.
    """

    strings: DataFrame
    order: int
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, urls: DataFrame) -> DataFrame:
        """Return the ``digest``, ``score`` and ``block_probability`` of each distinct ``url``."""
        # URLs are small but expensive to score, so set the partition count explicitly instead of by shuffle size.
        repartitioned = (
            urls.select("url")
            .distinct()
            .repartition(
                get_shuffle_partitions(urls.sparkSession), _hash_url(col("url"))
            )
        )
        hashed = repartitioned.withColumn("digest", _hash_url(col("url")))
        ngrams = hashed.select("digest", _char_ngrams(self.order))
        probs = dict.fromkeys(VERDICTS, lit(UNSEEN_CHARACTER))
        ngram_table = broadcast(self.strings)
        for length in range(self.order + 1):
            start = self.order + 1 - length
            for prefix, size in (("context", length), ("gram", length + 1)):
                alias = f"{prefix}{length}"
                join_key = substring("gram", start, size)
                ngrams = ngrams.join(
                    ngram_table.alias(alias), join_key == col(f"{alias}.string"), "left"
                )
            for verdict in VERDICTS:
                mass = coalesce(f"gram{length}.{verdict}_mass", lit(0.0))
                probs[verdict] = (
                    mass
                    + coalesce(f"context{length}.{verdict}_escape", lit(1.0))
                    * probs[verdict]
                )
        scores = ngrams.groupBy("digest").agg(
            avg(ln(probs["block"] / probs["allow"])).alias("score")
        )
        return scores.withColumn(
            "block_probability",
            1 / (1 + exp(-self.slope * col("score") - self.intercept)),
        )


def apply_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url: str = "url"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, plus the matching ``rule`` and ``verdict`` (null if no rule matches).

    The host is parsed after the first ``://``, with only A-Z lowercased. Host and path are empty if the URL is null
    or has no ``://``. The longest matching rule takes precedence, with ties broken by rule order.
    """
    host, path = (
        regexp_extract(text_or_empty(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed = pages.withColumns({"host": lower_ascii(host), "path": path})
    rule_matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(*to_aliased_columns(rule=lit(str(rule)), verdict=lit(rule.verdict))),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    best_match = coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
    return with_struct_fields(parsed, best_match, ["rule", "verdict"])


def fit_url_model(
    examples: DataFrame, order: int = 4, min_share: float = 1e-5
) -> UrlModel:
    """Train and calibrate the Markov models on rows of ``url`` and ``verdict``.

    Duplicate URLs count once. If either verdict has no training examples, the model blocks nothing. If the holdout
    fold is too small for calibration, URLs are classified by whichever model gives the higher likelihood.

    Args:
        examples: Labelled URLs, scanned twice. Rows without a verdict are ignored.
        order: Maximum context length, in characters.
        min_share: Minimum frequency for an n-gram to be kept, as a fraction of all character positions. This bounds
            the model at ``2 * (order + 1) / min_share`` rows, regardless of the number of examples.
    """
    if order < 0 or not 2 * (order + 1) <= min_share * MAX_MODEL_ROWS:
        raise ValueError(
            f"order and min_share must allow for a model of at most {MAX_MODEL_ROWS} rows"
        )
    labelled = examples.filter(col("verdict").isin(*VERDICTS))
    examples = labelled.select(text_or_empty("url").alias("url"), "verdict").distinct()
    is_holdout = pmod(xxhash64("url"), lit(CALIBRATION_FOLDS)) == 0

    counts = materialize(
        _count_ngrams(examples.filter(~is_holdout), order), "url-counts"
    )
    char_totals = (
        counts.filter("length(string) = 1")
        .agg(*(F.sum(verdict) for verdict in VERDICTS))
        .first()
    )
    model = UrlModel(
        materialize(
            _smooth_counts(counts, min_share * sum(filter(None, char_totals))),
            "url-model",
        ),
        order,
    )
    if not all(char_totals):
        return replace(model, slope=0.0, intercept=-math.inf)
    return _calibrate(model, examples.filter(is_holdout))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    url: str = "url",
) -> DataFrame:
    """Run :func:`apply_rules`, add the model's ``score`` and ``block_probability``, and fill in missing verdicts.

    Rule verdicts take precedence. Any other URL, including a null or empty one, is blocked if its probability exceeds
    0.5. If ``model`` is not given, one is trained on the URLs that match a rule.
    """
    urls = pages.select(text_or_empty(url).alias("url"))
    model = model or fit_url_model(apply_rules(urls, rules))
    scored = join_lookup(
        pages,
        materialize(model.score(urls), "url-scores"),
        {"digest": _hash_url(text_or_empty(url))},
    )
    model_verdict = "IF(block_probability > 0.5, 'block', 'allow')"
    return with_columns(
        apply_rules(scored, rules, url), verdict=f"coalesce(verdict, {model_verdict})"
    )


def _hash_url(url: Column) -> Column:
    """Hash a URL to a fixed-size join key, so long URLs are not copied into every exploded n-gram row."""
    return unhex(sha2(url, 256))


def _char_ngrams(order: int) -> Column:
    """Explode ``url`` into one ``gram`` per character and the end marker, each with ``order`` characters of context."""
    padded = concat(lit(_START * order), "url", lit(_END))
    return explode(
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    ).alias("gram")


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Count the occurrences of each n-gram (``string``) of up to ``order + 1`` characters, per verdict."""
    full_ngrams = examples.select("verdict", _char_ngrams(order)).groupBy("gram")
    full_ngrams = full_ngrams.agg(
        *(count_if(col("verdict") == verdict).alias(verdict) for verdict in VERDICTS)
    )
    suffixes = with_columns(
        full_ngrams,
        string=f"explode(transform(sequence(1, {order + 1}), n -> right(gram, n)))",
    )
    return suffixes.groupBy("string").agg(
        *(F.sum(verdict).alias(verdict) for verdict in VERDICTS)
    )


def _smooth_counts(counts: DataFrame, min_count: float) -> DataFrame:
    """Build the n-gram table for :class:`UrlModel` by pruning and Witten-Bell smoothing.

    A context's escape count is its number of distinct next characters plus the counts of its pruned n-grams.
    """
    counts = with_columns(
        counts,
        context="left(string, length(string) - 1)",
        kept=col("allow") + col("block") >= min_count,
    )
    weights = {
        f"{verdict}_weight": f"sum({verdict} + sign({verdict}))" for verdict in VERDICTS
    }
    escapes = {
        f"{verdict}_escape": f"1 - try_divide(sum(IF(kept, {verdict}, 0)), {weights[f'{verdict}_weight']})"
        for verdict in VERDICTS
    }
    contexts = (
        counts.groupBy("context")
        .agg(*to_aliased_columns(used="bool_or(kept)", **weights, **escapes))
        .filter("used")
    )
    masses = {
        f"{verdict}_mass": f"try_divide({verdict}, {verdict}_weight)"
        for verdict in VERDICTS
    }
    ngrams = (
        counts.filter("kept")
        .join(contexts, "context")
        .select("string", *to_aliased_columns(**masses))
    )
    return ngrams.join(
        contexts.selectExpr("context AS string", *escapes), "string", "full"
    )


def _calibrate(model: UrlModel, examples: DataFrame) -> UrlModel:
    """Fit the log-odds as a linear function of the score, assuming Gaussian scores per class with pooled variance."""
    scored = examples.select(_hash_url(col("url")).alias("digest"), "verdict").join(
        model.score(examples), "digest"
    )
    moments = scored.groupBy("verdict").agg(
        *to_aliased_columns(n="count(*)", mean="avg(score)", variance="var_pop(score)")
    )
    moments = sorted(moments.collect())
    if len(moments) < 2:
        return model
    allowed, blocked = moments
    variance = (allowed.n * allowed.variance + blocked.n * blocked.variance) / (
        allowed.n + blocked.n
    )
    if variance < 1e-12:
        return model
    slope = max(blocked.mean - allowed.mean, 0.0) / variance
    intercept = (
        math.log(blocked.n / allowed.n) - slope * (allowed.mean + blocked.mean) / 2
    )
    # Round off floating-point noise from the summation order across tasks, so reruns are reproducible.
    return replace(model, slope=round(slope, 6), intercept=round(intercept, 6))
