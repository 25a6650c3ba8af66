"""Models trained across all items, with the last year of history as the holdout. Demand includes issues only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcast.config import DEFAULT_CONFIG, ForecastConfig
from stockcast.functions.formulas import round_even
from stockcast.models.pooled import (
    HISTORY_COLUMNS,
    item_years,
    predict_demand,
    predict_dormancy,
)
from stockcast.models.shapes import cluster_seasonal_profiles, compute_seasonal_profiles
from stockcast.operators.regression import fit_line_from_columns
from stockcast.sources.paths import materialize, resolve_work_folder
from stockcast.sources.warehouse import WarehouseLike, open_warehouse


def _build_training_examples(
    spark: SparkSession, data_dir: WarehouseLike, year: int
) -> DataFrame:
    return materialize(
        item_years(open_warehouse(spark, data_dir).issues, year), "item-years"
    )


def pooled_demand_model(
    spark: SparkSession,
    data_dir: WarehouseLike,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast the last year with a pooled model trained on prior years, alongside a per-item trend baseline.

    The model is saved under ``model_dir``. Later runs with the same directory reuse it without retraining.
    """
    year = cfg.last_year
    model_path = (
        resolve_work_folder(spark, model_dir, "models") / f"pooled_demand_{year}"
    )
    scored = fit_line_from_columns(
        predict_demand(
            _build_training_examples(spark, data_dir, year), year, model_path
        ),
        HISTORY_COLUMNS,
    )
    trend_expr = round_even(f"{len(HISTORY_COLUMNS) + 1} * slope + intercept", 2)
    return scored.selectExpr(
        "item_id", "demand_0 AS actual", f"{trend_expr} AS trend_predicted", "predicted"
    )


def dormancy_risk_model(
    spark: SparkSession,
    data_dir: WarehouseLike,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the risk that an active item has no issues in the following year, alongside the actual outcome.

    The model is saved under ``model_dir``. Later runs with the same directory reuse it without retraining.
    """
    year = cfg.last_year
    model_path = (
        resolve_work_folder(spark, model_dir, "models") / f"dormancy_risk_{year}"
    )
    scored = predict_dormancy(
        _build_training_examples(spark, data_dir, year), year, model_path
    )
    return scored.selectExpr("item_id", "issues_0 = 0 AS went_dormant", "risk")


def seasonal_shape_clusters(
    spark: SparkSession,
    data_dir: WarehouseLike,
    cfg: ForecastConfig = DEFAULT_CONFIG,
    clusters: int = 5,
    min_rows: int = 24,
) -> DataFrame:
    """Cluster items by their monthly issue pattern so that similar items can share a seasonal profile."""
    issues = open_warehouse(spark, data_dir).scan("issues", years=cfg.years)
    profiles = materialize(
        compute_seasonal_profiles(issues, cfg.years, min_rows), "shapes"
    )
    clustered = cluster_seasonal_profiles(profiles, clusters)
    return clustered.select(
        "item_id", "issue_rows", "peak_month", "cluster_id", "centre_distance"
    )
