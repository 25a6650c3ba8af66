"""Fixed-weight exponential smoothing, implemented with ``aggregate`` over each item's monthly demand array."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, struct, when

from stockcast.functions.formulas import to_aliased_columns


def holt(series: str, alpha: float, beta: float) -> Column:
    """Apply Holt's linear method and return the final ``level``, ``trend`` and ``squared_misses``.

    ``squared_misses`` is the sum of squared one-step-ahead errors. The level is initialised to the mean of the
    first twelve months and the trend to 0.
    """

    def update(state: Column, demand: Column) -> Column:
        forecast = state.level + state.trend
        level = alpha * demand + (1 - alpha) * forecast
        trend = beta * (level - state.level) + (1 - beta) * state.trend
        sse = state.squared_misses + (demand - forecast) ** 2
        return struct(*to_aliased_columns(level=level, trend=trend, squared_misses=sse))

    initial_level = (
        f"aggregate(slice({series}, 1, 12), 0D, (total, demand) -> total + demand) / 12"
    )
    return aggregate(
        series,
        struct(
            *to_aliased_columns(level=initial_level, trend="0D", squared_misses="0D")
        ),
        update,
    )


def croston(demands: str, alpha: float) -> Column:
    """Apply Croston's method to ordered ``(x, y)`` demands and return the smoothed ``size`` and interval (``gap``).

    Both are initialised from the first demand, whose interval is measured from the start of the history.
    """

    def update(state: Column, demand: Column) -> Column:
        weight = when(state.x == 0, 1.0).otherwise(alpha)
        size = (1 - weight) * state.size + weight * demand.y
        interval = (1 - weight) * state.gap + weight * (demand.x - state.x)
        return struct(*to_aliased_columns(size=size, gap=interval, x=demand.x))

    return aggregate(
        demands, struct(*to_aliased_columns(size="0D", gap="0D", x="0")), update
    )
