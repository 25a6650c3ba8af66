"""Jobs without a SQL definition: optimality conditions, held-out accuracy and known answers."""

import random
from dataclasses import replace
from datetime import date, timedelta
from unittest import mock

import numpy as np
import pytest
from pyspark.ml import Pipeline

from stockcast import Warehouse
from stockcast.config import DEFAULT_CONFIG
from stockcast.models import huber
from stockcast.models.selection import MODEL_PARAM_GRIDS, forecast_candidates
from stockcast.operators.series import build_monthly_series
from stockcast.plans.backtests import forecast_backtest
from stockcast.plans.models import (
    dormancy_risk_model,
    pooled_demand_model,
    seasonal_shape_clusters,
)
from stockcast.plans.monthly import auto_model_forecast, robust_trend
from stockcast.plans.stock_levels import lost_demand_estimate
from tests.awkward_books import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    index_by_key,
    make_posting,
    read_rows,
    make_stock_row,
)

X = np.arange(1, 61)
EDGE_CASE_ROWS = [
    make_posting(None),
    make_posting("odd", None),
    make_posting("odd", qty=None),
    make_posting("odd", qty=0),
]


def make_monthly_postings(item_id: str, totals) -> list[dict]:
    return [
        make_posting(item_id, date(2017 + x // 12, x % 12 + 1, 9), int(qty))
        for x, qty in enumerate(totals)
        if qty
    ]


def goods_out(data_dir: str) -> list[tuple[str, date]]:
    rows = [
        (row["item_id"], row["txn_date"])
        for row in read_rows(data_dir, "issues")
        if (row["qty"] or 0) > 0
    ]
    return [row for row in rows if None not in row]


@pytest.fixture(scope="module")
def sample(samples):
    return str(samples / "sf0.01")


def test_robust_trend_is_a_minimum_of_the_huber_loss(spark, sample, make_books):
    for books in (sample, make_books(**make_edge_case_tables())):
        series = build_monthly_series(Warehouse(spark, books).issues, DEFAULT_CONFIG)
        for row in robust_trend(spark, books).join(series, "item_id", "full").collect():
            plain = row.series - np.polyval(np.polyfit(X, row.series, 1), X)
            assert row.cutoff == pytest.approx(
                1.345 * np.sqrt((plain**2).sum() / 58), rel=1e-9, abs=1e-9
            )
            # The loss is convex, so a vanishing gradient proves the minimum.
            pull = np.clip(
                row.series - (row.intercept + row.slope * X), -row.cutoff, row.cutoff
            )
            assert (pull.sum(), pull @ X / 60) == pytest.approx(
                (0, 0), abs=1e-9 * (1 + row.cutoff)
            )


def test_robust_trend_keeps_a_perfect_line_and_resists_a_spike(spark, make_books):
    books = make_books(
        issues=make_monthly_postings("line", 3 + 2 * X)
        + make_monthly_postings("spike", 10 + 1000 * (X == 60))
    )
    rows = index_by_key(robust_trend(spark, books), "item_id")
    assert rows["line"][1:] == (0, 2, 3, 798 * 2 + 12 * 3)
    assert 0 < rows["spike"].slope < np.polyfit(X, 10 + 1000 * (X == 60), 1)[0] / 4


def test_a_huber_fit_that_has_not_converged_is_not_returned():
    with mock.patch.object(huber, "MAX_STEPS", 2), pytest.raises(
        ArithmeticError, match="converge"
    ):
        huber._fit_unit_cutoff(np.random.default_rng(0).standard_cauchy((3, 60)))


def test_model_search_picks_the_least_error_on_real_demand(spark, make_books):
    rng = np.random.default_rng(0)
    patterns = {
        str(n): rng.poisson(n, 60) * rng.choice([0, 1, 40], 60, p=[0.3, 0.67, 0.03])
        for n in range(1, 9)
    }
    patterns["surge"] = np.array([1] * 58 + [500] * 2)
    books = make_books(
        issues=[
            row
            for name, totals in patterns.items()
            for row in make_monthly_postings(name, totals)
        ]
    )
    rows = index_by_key(
        auto_model_forecast(spark, books).where("month(forecast_month) = 1"), "item_id"
    )

    def least_error(demand, family) -> float:
        made = {
            origin: [*forecast_candidates(family, demand[None, :origin] * 1.0).values()]
            for origin in range(24, 49, 6)
        }
        misses = [
            np.cumsum(forecasts - demand[origin:][:12], axis=2)
            for origin, forecasts in made.items()
        ]
        return np.abs(misses).mean(axis=(0, 2, 3)).min()

    for name, demand in patterns.items():
        errors = {
            family.__name__: least_error(demand, family) for family in MODEL_PARAM_GRIDS
        }
        assert (
            rows[name].validation_error
            == pytest.approx(min(errors.values()))
            == errors[rows[name].model_family]
        )
    assert (
        rows["surge"].validation_error == pytest.approx((499 + 998) / 60)
        and rows["surge"].next_year_demand > 500
    )


def test_model_search_recognises_clean_patterns(spark, make_books):
    season = [0, 0, 5, 20, 40, 60, 60, 40, 20, 5, 0, 0]
    patterns = {
        "steady": [7] * 60,
        "rising": 2 * X,
        "seasonal": season * 5,
        "returned": [-3] * 60,
    }
    books = make_books(
        issues=[
            row
            for name, totals in patterns.items()
            for row in make_monthly_postings(name, totals)
        ]
        + EDGE_CASE_ROWS
    )
    rows = index_by_key(auto_model_forecast(spark, books), "item_id", "forecast_month")
    expected = {
        "steady": ("moving_average", [7] * 12),
        "rising": ("linear_trend", 2 * np.arange(61, 73)),
        "seasonal": ("seasonal_profile", season),
        "returned": ("moving_average", [0] * 12),
    }
    for name, (family, forecast) in expected.items():
        months = [rows[name, date(2022, month, 1)] for month in range(1, 13)]
        assert [row.predicted for row in months] == pytest.approx(forecast, abs=1e-6)
        assert (months[0].model_family, months[0].next_year_demand) == (
            family,
            pytest.approx(sum(forecast)),
        )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_model_search_beats_the_yearly_trend_on_a_held_out_year(spark, samples, scale):
    sample = str(samples / scale)
    until_2020 = replace(DEFAULT_CONFIG, first_year=2016)
    searched = auto_model_forecast(spark, sample, until_2020).where(
        "month(forecast_month) = 1"
    )
    trend = (
        forecast_backtest(spark, sample)
        .where("forecast_year = 2021")
        .join(searched.drop("predicted"), "item_id")
    )
    misses = [
        "avg(abs(next_year_demand - actual))",
        "avg(abs(greatest(predicted, 0) - actual))",
    ]
    errors = trend.selectExpr(*misses).first()
    assert errors[0] < errors[1]


def test_pooled_model_beats_the_per_item_trend(spark, sample):
    rows = pooled_demand_model(spark, sample).toPandas()

    def error(forecast) -> float:
        return np.sqrt(
            np.mean((np.log1p(forecast.clip(0)) - np.log1p(rows.actual.clip(0))) ** 2)
        )

    assert (
        len(rows) >= 500
        and np.isfinite(rows.predicted).all()
        and (rows.predicted >= 0).all()
    )
    assert error(rows.predicted) <= 0.95 * error(rows.trend_predicted)
    trend = (
        forecast_backtest(spark, sample)
        .where("forecast_year = 2021")
        .select("item_id", "actual", "predicted")
    )
    assert set(rows.drop(columns="predicted").itertuples(index=False)) == set(
        map(tuple, trend.collect())
    )


def test_dormancy_risk_ranks_and_is_calibrated(spark, sample):
    rows = dormancy_risk_model(spark, sample).toPandas()
    used = {(name, day.year) for name, day in goods_out(sample)}
    outcomes = {name: (name, 2021) not in used for name, year in used if year == 2020}
    assert dict(zip(rows.item_id, rows.went_dormant)) == outcomes
    differences = np.subtract.outer(
        rows.risk[rows.went_dormant].to_numpy(),
        rows.risk[~rows.went_dormant].to_numpy(),
    )
    assert (np.sign(differences).mean() + 1) / 2 >= 0.7
    assert (
        rows.risk.between(0, 1).all()
        and abs(rows.risk.mean() - rows.went_dormant.mean()) <= 0.1
    )


def test_shared_models_learn_a_planted_life_cycle(spark, make_books):
    # Staples go out every month. One-offs go out once, in February of some year, and never again.
    staples = [
        row
        for n in range(1, 21)
        for row in make_monthly_postings(f"staple {n}", [n] * 60)
    ]
    one_offs = [
        make_posting(f"one-off {year} {n}", f"{year}-02-01", n)
        for year in range(2017, 2021)
        for n in range(1, 21)
    ]
    books = make_books(issues=staples + one_offs + EDGE_CASE_ROWS)
    risks = dormancy_risk_model(spark, books).collect()
    forecasts = pooled_demand_model(spark, books).collect()
    assert (len(risks), len(forecasts)) == (40, 100)
    assert [row.risk for row in risks] == pytest.approx(
        [float(row.went_dormant) for row in risks], abs=0.05
    )
    assert [row.predicted for row in forecasts] == pytest.approx(
        [row.actual for row in forecasts], rel=0.1, abs=0.1
    )


@pytest.mark.parametrize(
    "job, score", [(pooled_demand_model, "predicted"), (dormancy_risk_model, "risk")]
)
class TestSharedModels:
    def test_the_scored_year_does_not_leak(self, spark, make_books, job, score):
        issues = make_edge_case_tables()["issues"]
        earlier = [
            row for row in issues if row["txn_date"] and row["txn_date"].year < 2021
        ]
        with_future = job(spark, make_books(issues=issues))
        without = job(spark, make_books(issues=earlier))
        assert_same_rows(
            with_future.select("item_id", score), without.select("item_id", score)
        )

    def test_a_saved_model_scores_without_training(
        self, spark, sample, tmp_path, job, score
    ):
        trained = job(spark, sample, model_dir=str(tmp_path))
        with mock.patch.object(
            Pipeline, "fit", side_effect=AssertionError("trained again")
        ):
            assert_same_rows(job(spark, sample, model_dir=str(tmp_path)), trained)

    @pytest.mark.parametrize("years", [[2020], [2019, 2020], [2005, 2020]])
    def test_any_earlier_year_trains_and_a_stand_in_is_not_saved(
        self, spark, make_books, tmp_path, job, score, years
    ):
        books = make_books(issues=[make_posting(day=f"{year}-05-05") for year in years])
        assert (
            0
            <= job(spark, books, model_dir=str(tmp_path / "models")).first()[score]
            <= 1 + 1e-9
        )
        assert (tmp_path / "models").exists() == (len(years) > 1)


def test_shape_clusters_are_tight_and_measured_from_their_means(spark, sample):
    counts: dict[str, np.ndarray] = {}
    for name, day in goods_out(sample):
        if 2017 <= day.year <= 2021:
            counts.setdefault(name, np.zeros(12))[day.month - 1] += 1
    rows = seasonal_shape_clusters(spark, sample).toPandas()
    assert dict(zip(rows.item_id, rows.issue_rows)) == {
        name: n.sum() for name, n in counts.items() if n.sum() >= 24
    }
    shapes = np.array([counts[name] / counts[name].sum() for name in rows.item_id])
    centres = np.array(
        [shapes[rows.cluster_id == cluster].mean(axis=0) for cluster in rows.cluster_id]
    )
    assert set(rows.cluster_id) == set(range(5)) and list(rows.peak_month) == list(
        shapes.argmax(axis=1) + 1
    )
    assert list(rows.centre_distance) == pytest.approx(
        np.linalg.norm(shapes - centres, axis=1)
    )
    assert (rows.centre_distance**2).sum() <= 0.65 * (
        (shapes - shapes.mean(axis=0)) ** 2
    ).sum()


def test_planted_seasons_become_the_clusters(spark, make_books):
    peaks = {f"{month} {n}": month for month in (1, 3, 6, 9, 12) for n in range(4)}
    issues = [
        make_posting(name, date(2020, month, 1))
        for name, month in peaks.items()
        for _ in range(24)
    ]
    issues += [
        make_posting(name, date(2019, 1 + place % 12, 1))
        for place, name in enumerate(peaks)
    ]
    rows = seasonal_shape_clusters(
        spark, make_books(issues=issues + EDGE_CASE_ROWS * 24)
    ).collect()
    assert {row.item_id: row.peak_month for row in rows} == peaks
    assert (
        len({row.cluster_id for row in rows})
        == len({(row.cluster_id, row.peak_month) for row in rows})
        == 5
    )


@pytest.mark.parametrize("names", ["a", "abc"])
def test_equal_shapes_share_a_cluster(spark, make_books, names):
    books = make_books(
        issues=[row for name in names for row in make_monthly_postings(name, [1] * 24)]
    )
    rows = seasonal_shape_clusters(spark, books).collect()
    assert len(rows) == len(names) and len({row.cluster_id for row in rows}) == 1
    assert [(row.peak_month, row.centre_distance) for row in rows] == [
        (1, pytest.approx(0))
    ] * len(names)


def test_lost_demand_recovers_what_an_empty_shelf_turned_away(spark, make_books):
    rng = random.Random(3)
    issues = []
    receipts = []
    stock = []
    turned_away = {}
    for name, quarterly_supply in {"ample": 400, "short": 190, "starved": 120}.items():
        on_hand, turned_away[name] = 0, 0
        for day in (date(2016, 12, 31) + timedelta(n) for n in range(1827)):
            wanted = rng.randint(0, 6)
            served = min(wanted, on_hand)
            turned_away[name] += wanted - served
            on_hand -= served
            issues.append(make_posting(name, day, served))
            if (day + timedelta(1)).day == 1 and day.month % 3 == 0:
                receipts.append(make_posting(name, day, quarterly_supply))
                on_hand += quarterly_supply
        stock.append(make_stock_row(name, on_hand))
    odd = [
        make_posting(None),
        make_posting("short", None),
        make_posting("short", qty=None),
        issues[2000],
        make_posting("unstocked"),
    ]
    books = make_books(issues=issues + odd, receipts=receipts, stock=stock)
    rows = index_by_key(lost_demand_estimate(spark, books), "item_id")
    assert set(rows) == set(turned_away)
    assert (rows["ample"].days_out, rows["ample"].lost_demand) == (0, 0)
    assert rows["ample"].corrected_forecast == rows["ample"].observed_forecast
    for name in ("short", "starved"):
        assert rows[name].lost_demand == pytest.approx(turned_away[name], rel=0.1)
        assert rows[name].corrected_forecast == pytest.approx(3 * 365, rel=0.15)
        assert rows[name].observed_forecast < 0.75 * 3 * 365


def test_no_demand_is_lost_before_an_item_first_moves(spark, make_books):
    issues = [
        make_posting(name, date(2021, 1, 2) + timedelta(n))
        for name in ("new", "old")
        for n in range(364)
    ]
    receipts = [make_posting(name, "2021-01-01", 400) for name in ("new", "old")]
    # The old item sold out in 2015, so it really was out of stock from 2017 to 2020.
    issues.append(make_posting("old", "2015-03-01", 9))
    books = make_books(
        issues=issues,
        receipts=receipts,
        stock=[make_stock_row("new", 36), make_stock_row("old", 36)],
    )
    rows = index_by_key(lost_demand_estimate(spark, books), "item_id")
    assert (rows["new"].days_out, rows["new"].lost_demand, rows["old"].days_out) == (
        0,
        0,
        1462,
    )
