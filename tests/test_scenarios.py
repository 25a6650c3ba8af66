"""Test the replenishment replay against a Python simulation, and stockout risk against exact convolution."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from stockcast.plans.backtests import forecast_backtest
from stockcast.plans.scenarios import replenishment_replay, stockout_risk
from tests.support import index_by_key, read_rows


@pytest.fixture(scope="module")
def sample(samples):
    return str(samples / "sf0.001")


def get_issues_for_years(data_dir, years) -> list[tuple]:
    rows = [
        (row["item_id"], row["txn_date"], row["qty"])
        for row in read_rows(data_dir, "issues")
    ]
    return [row for row in rows if None not in row and row[1].year in years]


def test_replenishment_replay_matches_daily_simulation(spark, sample):
    demand = defaultdict(Counter)
    for item_id, day, qty in get_issues_for_years(sample, [2021]):
        demand[item_id][day.timetuple().tm_yday] += max(qty, 0)
    rows = index_by_key(replenishment_replay(spark, sample), "item_id")
    forecasts = (
        forecast_backtest(spark, sample).filter("forecast_year = 2021").collect()
    )
    assert len(rows) == len(forecasts) > 50
    for forecast in forecasts:
        reorder_point, target = (
            math.ceil(days * max(forecast.forecast_upper, 0) / 365) for days in (30, 90)
        )
        stock = target
        lost_qty = 0
        order_count = 0
        open_orders = {}
        closing_stock = []
        daily_demand = demand[forecast.item_id]
        for day in range(1, 366):
            stock += open_orders.pop(day, 0)
            stock, lost_qty = max(stock - daily_demand[day], 0), lost_qty + max(
                daily_demand[day] - stock, 0
            )
            if (
                position := stock + sum(open_orders.values())
            ) <= reorder_point and position < target:
                open_orders[day + 30], order_count = target - position, order_count + 1
            closing_stock.append(stock)
        fill_rate = (
            1 - lost_qty / daily_demand.total() if daily_demand.total() else None
        )
        expected = (
            reorder_point,
            target,
            daily_demand.total(),
            lost_qty,
            order_count,
            np.mean(closing_stock),
            fill_rate,
        )
        assert rows[forecast.item_id][1:] == pytest.approx(expected)


def test_stockout_risk_approximates_exact_probability(spark, sample):
    monthly_demand = defaultdict(lambda: np.zeros(60, int))
    for item_id, day, qty in get_issues_for_years(sample, range(2017, 2022)):
        monthly_demand[item_id][12 * (day.year - 2017) + day.month - 1] += qty
    expected = {}
    for row in read_rows(sample, "stock"):
        history, available_qty = (
            monthly_demand[row["item_id"]].clip(0),
            row["on_hand"] + row["on_order"] - row["committed_qty"],
        )
        # Probability mass function of cumulative demand, truncated at the available quantity.
        demand_pmf = (np.arange(max(available_qty + 1, 0)) == 0) * 1.0
        for months_ahead in range(1, 13) if history.any() else ():
            demand_pmf = np.mean(
                [
                    np.pad(demand_pmf, (min(qty, len(demand_pmf)), 0))[
                        : len(demand_pmf)
                    ]
                    for qty in history
                ],
                axis=0,
            )
            if months_ahead in (1, 3, 6, 12):
                expected[row["item_id"], months_ahead] = 1 - demand_pmf.sum()
    risks = {
        key: row.risk
        for key, row in index_by_key(
            stockout_risk(spark, sample), "item_id", "months_ahead"
        ).items()
    }
    assert len(risks) > 200 and risks == pytest.approx(expected, abs=0.02)
    assert all(
        risks[item_id, 1]
        <= risks[item_id, 3]
        <= risks[item_id, 6]
        <= risks[item_id, 12]
        for item_id, _ in risks
    )
    assert all(
        risks[item_id, 1] == pytest.approx(expected[item_id, 1], abs=1e-12)
        for item_id, _ in risks
    )
