"""Choosing a time-series model per item by rolling-origin validation.

Each family maps the history of a batch of items, one per row, to their next twelve months. Its settings are
tuned on the error of forecasts made from earlier points of the history, and Spark keeps the best family.
The error is the mean absolute one of demand accumulated over the months ahead, which is what stock has to cover.

A few years of lumpy demand are little to choose by, and the best of many candidates is often just the
luckiest. So cautious candidates compete on equal terms: a blend of several families, and each family fitted
without one-off spikes. All are scored against real demand, and the least error wins.
"""

import sys
from collections.abc import Callable
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

# Ship the functions below with the job, so that executors needn't have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORECAST_STEPS = np.arange(1, 13)


def moving_average(history: np.ndarray, months: int) -> np.ndarray:
    """The mean of the last months, held flat."""
    return np.repeat(history[:, -months:].mean(axis=1, keepdims=True), 12, axis=1)


def linear_trend(history: np.ndarray, months: int) -> np.ndarray:
    """The least-squares line through the last months."""
    recent = history[:, -months:]
    x = np.arange(recent.shape[1]) - (recent.shape[1] - 1) / 2
    return moving_average(recent, months) + np.outer(
        (recent * x).sum(axis=1) / (x * x).sum(), x[-1] + FORECAST_STEPS
    )


def exponential_smoothing(
    history: np.ndarray, alpha: float, beta: float, damping: float = 0.9
) -> np.ndarray:
    """A smoothed level with a damped trend; without a trend when ``beta`` is 0."""
    level, trend = history[:, :12].mean(axis=1), 0.0
    for demand in history.T:
        miss = demand - level - damping * trend
        level = level + damping * trend + alpha * miss
        trend = damping * trend + alpha * beta * miss
    return level[:, None] + np.outer(trend, np.cumsum(damping**FORECAST_STEPS))


def seasonal_profile(history: np.ndarray, months: int, strength: float) -> np.ndarray:
    """A moving average, shaped by each calendar month's share of past demand to the given strength."""
    years = np.maximum(history[:, history.shape[1] % 12 :], 0).reshape(
        len(history), -1, 12
    )
    by_month = years.sum(axis=1) + 1e-9
    return moving_average(history, months) * (
        1 + strength * (by_month / by_month.mean(axis=1, keepdims=True) - 1)
    )


def intermittent(history: np.ndarray, alpha: float, beta: float) -> np.ndarray:
    """A smoothed demand size times a smoothed chance of demand, which decays while an item lies idle."""
    used = history > 0
    size = (history * used).sum(axis=1) / np.maximum(used.sum(axis=1), 1)
    chance = used[:, :12].mean(axis=1)
    for demand, occurred in zip(history.T, used.T):
        size = size + alpha * occurred * (demand - size)
        chance = chance + beta * (occurred - chance)
    return np.repeat((size * chance)[:, None], 12, axis=1)


def blend(history: np.ndarray, months: int) -> np.ndarray:
    """The mean of a short and a long average, a smoothed forecast and a line, whose errors partly cancel."""
    parts = (
        moving_average(history, 12),
        moving_average(history, months),
        exponential_smoothing(history, 0.1, 0.1),
    )
    return np.mean([*parts, np.maximum(linear_trend(history, 2 * months), 0)], axis=0)


def baseline(history: np.ndarray, alpha: float, beta: float) -> np.ndarray:
    """Exponential smoothing with fixed, slow weights: seldom the best for an item and seldom far off."""
    return exponential_smoothing(history, alpha, beta)


# The families, with the values tried for each setting. The earlier one wins a tie.
MODEL_PARAM_GRIDS = {
    moving_average: {"months": (12, 24, 36)},
    exponential_smoothing: {"alpha": (0.05, 0.1, 0.2, 0.3), "beta": (0.0, 0.1)},
    intermittent: {"alpha": (0.05, 0.2), "beta": (0.05, 0.1, 0.2)},
    seasonal_profile: {"months": (12, 24), "strength": (0.5, 1.0)},
    linear_trend: {"months": (24, 48)},
    blend: {"months": (24,)},
    baseline: {"alpha": (0.05,), "beta": (0.1,)},
}


def _clip_spikes(history: np.ndarray) -> np.ndarray:
    """Each month cut to twice the third-largest or twice a neighbour, so a peak that recurs or lasts is left alone."""
    largest = np.sort(history, axis=1)[:, -3:]
    padded = np.pad(history, ((0, 0), (1, 1)))
    usual = np.where(largest > 0, largest, np.inf).min(axis=1, keepdims=True)
    limit = 2 * np.maximum(usual, np.maximum(padded[:, :-2], padded[:, 2:]))
    return np.asfortranarray(np.clip(history, -limit, limit))


def forecast_candidates(family: Callable, history: np.ndarray) -> dict[str, np.ndarray]:
    """The forecast of each of a family's settings by its description, from nothing but the given history."""
    grid = [
        dict(zip(MODEL_PARAM_GRIDS[family], values))
        for values in product(*MODEL_PARAM_GRIDS[family].values())
    ]
    forecasts = {}
    for (spikes, known), settings in product(
        [("cut", _clip_spikes(history)), ("kept", history)], grid
    ):
        label = ", ".join(
            f"{name}={value}" for name, value in {**settings, "spikes": spikes}.items()
        )
        forecasts[label] = np.maximum(family(known, **settings), 0)
    return forecasts


def _tune_model_family(family: Callable, n_months: int) -> Column:
    """Per item, the family's least validation error, the settings that reach it and their forecast."""
    origins = range(24, n_months - 11, 6)

    def tune(series: pa.Array) -> pa.Array:
        demand = np.asfortranarray(
            series.flatten().to_numpy().reshape(len(series), n_months)
        )

        def errors_from(origin: int) -> np.ndarray:
            misses = (
                np.array([*forecast_candidates(family, demand[:, :origin]).values()])
                - demand[:, origin : origin + 12]
            )
            return np.abs(np.cumsum(misses, axis=2)).mean(axis=2)

        errors = np.mean([errors_from(origin) for origin in origins], axis=0)
        labels, forecasts = zip(*forecast_candidates(family, demand).items())
        best = errors.argmin(axis=0)
        forecast = np.array(forecasts)[best, np.arange(len(best))]
        months = pa.ListArray.from_arrays(
            np.arange(0, forecast.size + 1, 12), forecast.ravel()
        )
        columns = [
            errors.min(axis=0),
            pa.array(labels).take(best),
            forecast.sum(axis=1),
            months,
        ]
        return pa.StructArray.from_arrays(
            columns, ["error", "settings", "total", "forecast"]
        )

    return arrow_udf(
        tune, "error double, settings string, total double, forecast array<double>"
    )("series")


def select_best_model(series: DataFrame, n_months: int) -> DataFrame:
    """Per item of ``(item_id, series)``: the winning model, its errors and its twelve-month ``forecast``."""
    if n_months < 36:
        raise ValueError("validation needs at least 36 months of history")
    tuned = series.select(
        "item_id",
        *[
            _tune_model_family(family, n_months).alias(family.__name__)
            for family in MODEL_PARAM_GRIDS
        ],
    )

    def entry(rank: int, family: Callable) -> str:
        name = family.__name__
        return f"struct({name}.error AS error, {rank} AS rank, '{name}' AS family, {name} AS fit)"

    entries = ", ".join(
        entry(rank, family) for rank, family in enumerate(MODEL_PARAM_GRIDS)
    )
    return tuned.withColumn("best", expr(f"least({entries})")).selectExpr(
        "item_id",
        "best.family AS model_family",
        "best.fit.settings AS model_settings",
        "best.fit.error AS validation_error",
        "baseline.error AS baseline_error",
        "best.fit.total AS next_year_demand",
        "best.fit.forecast",
    )
