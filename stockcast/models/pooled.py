"""Pooled MLlib models trained on year-over-year demand across all items.

Most items have too few issues to fit individually. Instead, each item and past year forms one training example,
with features as of the end of the previous year and a label from the year itself.
"""

from __future__ import annotations

import logging

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stockcast.functions.formulas import with_columns, to_aliased_columns
from stockcast.operators.series import any_nonzero, filter_item_movements
from stockcast.sources.paths import StorePath

logger = logging.getLogger(__name__)

HISTORY_YEARS = 5

# Demand in the years before the target year, oldest first.
HISTORY_COLUMNS = [f"demand_{lag}" for lag in range(HISTORY_YEARS, 0, -1)]

_RECENT_LAGS = (1, 2, 3)
_ACTIVITY_FEATURES = [
    *(f"log1p(issues_{lag})" for lag in _RECENT_LAGS),
    *(f"int(issues_{lag} > 0)" for lag in _RECENT_LAGS),
    "log1p(late_issues)",
    "log1p(active_months)",
    "idle_days / 365",
    "log1p(idle_days)",
]
_VOLUME_FEATURES = [
    *(f"log1p(greatest(demand_{lag}, 0))" for lag in _RECENT_LAGS),
    *(
        f"log_size * {weight}"
        for weight in (
            "1",
            "log1p(active_months)",
            "int(issues_1 > 0)",
            "int(issues_2 > 0)",
        )
    ),
]


def item_years(issues: DataFrame, target_year: int) -> DataFrame:
    """Build one example per item and ``year``, up to and including the target year.

    Columns with the suffix ``_0`` are outcomes for the year itself. All others are features from
    earlier years, with the suffix giving the lag in years.
    """
    postings = filter_item_movements(issues).filter(
        f"txn_date < DATE '{target_year + 1}-01-01'"
    )
    yearly = (
        with_columns(postings, txn_year="year(txn_date)")
        .groupBy("item_id", "txn_year")
        .agg(
            *to_aliased_columns(
                demand="sum(qty)",
                issues="count_if(qty > 0)",
                late_issues="count_if(qty > 0 AND month(txn_date) > 6)",
                months="bit_count(bit_or(IF(qty > 0, shiftleft(1, month(txn_date)), 0)))",
                last_issue="max(IF(qty > 0, txn_date, NULL))",
                smallest="min(IF(qty > 0, qty, NULL))",
            )
        )
    )
    lagged = with_columns(
        with_columns(yearly, lag=f"explode(sequence(0, {HISTORY_YEARS}))"),
        year="txn_year + lag",
    )
    features = to_aliased_columns(
        **{
            f"demand_{lag}": f"sum(IF(lag = {lag}, demand, 0))"
            for lag in range(HISTORY_YEARS + 1)
        },
        **{
            f"issues_{lag}": f"sum(IF(lag = {lag}, issues, 0))"
            for lag in (0, *_RECENT_LAGS)
        },
        late_issues="sum(IF(lag = 1, late_issues, 0))",
        active_months="sum(IF(lag = 1, months, 0))",
        idle_days=f"least(datediff(make_date(year, 1, 1), max(IF(lag > 0, last_issue, NULL))), {365 * len(_RECENT_LAGS)})",
        log_size="ln(coalesce(avg(IF(lag > 0, smallest, NULL)), 1))",
    )
    return (
        lagged.filter(f"year <= {target_year}")
        .groupBy("item_id", "year")
        .agg(*features)
    )


def _score_year(
    examples: DataFrame,
    features: list[str],
    year: int,
    estimator: Estimator,
    fallback_expr: str,
    path: StorePath,
) -> DataFrame:
    """Score one year's examples with the model at ``path``, training it on earlier years if it doesn't exist.

    A new model is staged and then moved to ``path`` to avoid a partial write. If there is no training data,
    log a warning and score with ``fallback_expr`` without saving a model.
    """
    vectorized = examples.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(features)})"))
    )
    train_df = vectorized.filter(f"year < {year}").select("features", "label")
    score_df = vectorized.filter(f"year = {year}")
    if path.exists():
        return PipelineModel.load(str(path)).transform(score_df)
    if train_df.isEmpty():
        logger.warning(
            "no year before %d has an example to train on; scoring by %s instead",
            year,
            fallback_expr,
        )
        return with_columns(score_df, prediction=fallback_expr)
    model = Pipeline(stages=[estimator]).fit(train_df)
    staging_path = path.draft()
    model.save(str(staging_path))
    staging_path.move_to(path)
    return model.transform(score_df)


def predict_demand(examples: DataFrame, year: int, model_path: StorePath) -> DataFrame:
    """Add ``predicted`` demand to the year's examples that have demand history, using log-scale ridge regression."""
    labelled = with_columns(
        examples.filter(any_nonzero(HISTORY_COLUMNS)),
        label="log1p(greatest(demand_0, 0))",
    )
    ridge = LinearRegression(solver="normal", regParam=1e-3)
    scored = _score_year(
        labelled,
        _ACTIVITY_FEATURES + _VOLUME_FEATURES,
        year,
        ridge,
        _VOLUME_FEATURES[0],
        model_path,
    )
    return with_columns(
        scored, predicted="expm1(least(greatest(prediction, 0), ln(9e18)))"
    )


def predict_dormancy(
    examples: DataFrame, year: int, model_path: StorePath
) -> DataFrame:
    """Add the ``risk`` of no issues in ``year`` for items issued the previous year, using logistic regression."""
    labelled = with_columns(
        examples.filter("issues_1 > 0"), label="double(issues_0 = 0)"
    )
    logistic = LogisticRegression(
        family="binomial", regParam=1e-2, maxIter=25, tol=1e-4
    )
    scored = _score_year(
        labelled, _ACTIVITY_FEATURES, year, logistic, "1 / (issues_1 + 2)", model_path
    )
    was_trained = "probability" in scored.columns
    return with_columns(
        scored,
        risk=vector_to_array(col("probability"))[1] if was_trained else "prediction",
    )
