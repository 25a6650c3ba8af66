"""Inventory simulations driven by historical demand, vectorised over an Arrow batch of items."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# This many simulations keep the standard error of an estimated probability at or below 0.005.
NUM_SIMULATIONS = 10_000
ITEM_BATCH_SIZE = 256


def simulate_order_up_to(
    demand: str, reorder_point: str, target_level: str, days: int, lead_days: int
) -> Column:
    """Simulate an order-up-to policy and return ``lost_qty``, ``order_count`` and ``avg_stock``.

    ``demand`` is an array of ``(day, qty)`` with zero-based days. Stock starts at the target level. Each day, due
    orders arrive, demand is filled from stock and unmet demand is lost. If the inventory position (stock plus open
    orders) is then at or below the reorder point, an order is placed to raise it to the target level.
    """

    def simulate_batch(
        demands: pa.Array, reorder_points: pa.Array, target_levels: pa.Array
    ) -> pa.Array:
        day, qty = (field.to_numpy() for field in demands.flatten().flatten())
        daily_demand = np.zeros((days, len(demands)), np.int64)
        daily_demand[day, pc.list_parent_indices(demands).to_numpy()] = qty
        reorder_level = reorder_points.to_numpy()
        target = target_levels.to_numpy()
        stock = target.copy()
        position = target.copy()
        stock_sum = np.zeros(len(target))
        lost_qty = daily_demand.sum(axis=0)
        order_count = np.zeros(len(target), np.int32)
        arrivals = np.zeros_like(daily_demand)
        for today in range(days):
            stock += arrivals[today]
            filled_qty = np.minimum(stock, daily_demand[today])
            stock = stock - filled_qty
            position = position - filled_qty
            lost_qty = lost_qty - filled_qty
            order_qty = np.where(position <= reorder_level, target - position, 0)
            arrivals[today + lead_days : today + lead_days + 1] = order_qty
            position = position + order_qty
            order_count = order_count + (order_qty > 0)
            stock_sum = stock_sum + stock
        return pa.StructArray.from_arrays(
            [lost_qty, order_count, stock_sum / days],
            ["lost_qty", "order_count", "avg_stock"],
        )

    return arrow_udf(
        simulate_batch, "lost_qty long, order_count int, avg_stock double"
    )(demand, reorder_point, target_level)


def estimate_shortfall_risks(
    series: str, quantity: str, n_months: int, horizons: list[int]
) -> Column:
    """Estimate the probability that demand over each horizon exceeds ``quantity`` by bootstrapping past months.

    All items and horizons share one fixed set of sample paths, balanced so that every historical month is drawn
    equally often at each step. Results are therefore deterministic, non-decreasing in the horizon, and exact for
    a one-month horizon.
    """

    def estimate_batch(histories: pa.Array, quantities: pa.Array) -> pa.Array:
        month_indices = np.tile(
            np.arange(n_months), (max(horizons), -(-NUM_SIMULATIONS // n_months))
        )
        samples = np.random.default_rng(0).permuted(month_indices, axis=1)
        sample_counts = [
            (samples[:horizon, :, None] == np.arange(n_months))
            .sum(axis=0, dtype=float)
            .T
            for horizon in horizons
        ]
        demand = np.maximum(histories.flatten().to_numpy().reshape(-1, n_months), 0)
        available = quantities.to_numpy()
        risks = np.empty((len(demand), len(horizons)))
        for start in range(0, len(demand), ITEM_BATCH_SIZE):
            chunk = slice(start, start + ITEM_BATCH_SIZE)
            risks[chunk] = np.transpose(
                [
                    (demand[chunk] @ counts > available[chunk, None]).mean(axis=1)
                    for counts in sample_counts
                ]
            )
        return pa.ListArray.from_arrays(
            np.arange(0, risks.size + 1, len(horizons)), risks.ravel()
        )

    return arrow_udf(estimate_batch, "array<double>")(series, quantity)
