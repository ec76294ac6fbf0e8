"""Backtests, seasonal forecasts, rate factors and volatility against direct computations."""

import datetime as dt
import math
import statistics

import numpy as np
import pytest

from pricevault.operators import analytics as an
from pricevault.operators.backtest import backtest, best_forecasts
from pricevault.operators.factors import FACTORS, rate_factors
from pricevault.operators.seasonal import seasonal_forecast

DAY = dt.date(2025, 1, 1)


def series(spark, prices, name="s", gap=1):
    rows = [(name, DAY + dt.timedelta(days=gap * t), t, float(p)) for t, p in enumerate(prices)]
    return spark.createDataFrame(rows, "series string, date date, t int, price double")


def test_backtest_equals_refitting_at_every_origin(spark):
    p, h = np.random.default_rng(1).normal(100, 5, 17), 3
    misses = {}
    origins = range(h, len(p) - h + 1)
    for n in origins:
        slope, level = np.polyfit(np.arange(n), p[:n], 1)
        forest = sum(p[t] * (((t + 1) / n) ** n - (t / n) ** n) for t in range(n))
        for i in range(1, h + 1):
            for model, f in (("linear", level + slope * (n - 1 + i)), ("forest", forest), ("last", p[n - 1])):
                misses.setdefault((model, i), []).append(f - p[n - 1 + i])
    got = backtest(series(spark, p).unionByName(series(spark, p[:5], "short")), h).collect()
    assert len(got) == 9 and {r.series for r in got} == {"s"}
    for r in got:
        miss = np.array(misses[r.model, r.step])
        assert (r.n_origins, r.mae, r.rmse) == (len(origins), pytest.approx(abs(miss).mean()), pytest.approx(math.sqrt((miss ** 2).mean())))


def test_seasonal_forecast_minimises_the_penalised_error(spark):
    p = np.random.default_rng(2).normal(50, 3, 60)
    d = 2.0 * np.arange(60)
    waves = lambda d: np.column_stack([f(2 * np.pi * k * d / T) for T, n in ((7, 3), (365.25, 10)) for k in range(1, n + 1) for f in (np.sin, np.cos)])
    x = np.column_stack([np.ones(60), d, waves(d)])
    fitted = np.linalg.solve(x.T @ x + np.diag([0, 0] + [1] * 26), x.T @ p)
    ahead = d[-1] + np.arange(1, 5)
    want = np.column_stack([np.ones(4), ahead, waves(ahead)]) @ fitted
    both = series(spark, p, gap=2).unionByName(series(spark, [7], "one"))
    got = {(r.series, r.date): r.forecast for r in seasonal_forecast(both, 4).collect()}
    assert [got["s", DAY + dt.timedelta(days=int(a))] for a in ahead] == pytest.approx(list(want), rel=1e-6)
    assert [got["one", DAY + dt.timedelta(days=i)] for i in range(1, 5)] == pytest.approx([7] * 4)


def test_rate_factors_recover_the_effects(spark):
    effects = np.array([0.5, -0.2, 0.1, 0.0, 0.3])
    changes = np.random.default_rng(3).normal(0, 0.02, (30, 5))
    factors = 100 * np.exp(np.vstack([np.zeros(5), changes]).cumsum(axis=0))
    usd = 90 * np.exp(np.concatenate([[0], changes @ effects + 0.001]).cumsum())
    rows = []
    for i in range(31):
        day = DAY + dt.timedelta(days=i)
        rows += [(day, "brent", "eia", factors[i, 0]), (day, "brent", "moex", 0.0), (day, "currency", "USD", usd[i]), (day, "currency", "PEG", 3.0)]
        rows += [(day, "metal", name, factors[i, j]) for j, name in enumerate(FACTORS[1:], 1)]
        if i < 7:
            rows.append((day, "currency", "NEW", usd[i]))
    rows.append((DAY, "currency", "NIL", None))
    prices = spark.createDataFrame([(*r[:3], None if r[3] is None else float(r[3])) for r in rows], "date date, entity_type string, entity_code string, price double")
    got = {(r.entity_code, r.factor): (r.n_changes, r.effect, r.r2) for r in rate_factors(prices).collect()}
    assert len(got) == 20
    for factor, effect in zip(FACTORS, effects):
        assert got["USD", factor] == (30, pytest.approx(effect, abs=1e-9), pytest.approx(1))
        assert got["PEG", factor] == (30, 0, None)
        assert got["NEW", factor] == (6, None, None) and got["NIL", factor] == (0, None, None)


def test_volatility_is_the_deviation_of_recent_returns(spark):
    p = {0: 10.0, 1: 11.0, 2: 9.0, 40: 12.0, 41: 12.0}
    prices = spark.createDataFrame([(DAY + dt.timedelta(days=d), "metal", "gold", v) for d, v in p.items()], "date date, entity_type string, entity_code string, price double")
    got = {(r.date - DAY).days: (r.n_returns, r.volatility) for r in an.price_volatility(prices).collect()}
    spread = lambda *r: pytest.approx(statistics.stdev(map(math.log, r)))
    assert got == {1: (1, None), 2: (2, spread(11 / 10, 9 / 11)), 40: (1, None), 41: (2, spread(12 / 9, 1))}


def test_best_forecasts_take_the_model_that_erred_least(spark):
    line, noise = np.arange(40) * 2.0 + 5, np.random.default_rng(3).normal(50, 9, 40)
    train = series(spark, line, "line").unionByName(series(spark, noise, "noise")).unionByName(series(spark, [7, 8], "short"))
    errors = {}
    for r in backtest(train, 3).collect():
        errors.setdefault((r.series, r.step), {})[r.model] = r.mae
    got = {(r.series, r.step): r for r in best_forecasts(train, 3).collect()}
    assert len(got) == 9 and {r.model for (s, _), r in got.items() if s == "line"} == {"linear"}
    for key, found in errors.items():
        assert got[key].expected_error == pytest.approx(min(found.values())) == pytest.approx(found[got[key].model])
    assert [got["line", i].forecast for i in (1, 2, 3)] == [pytest.approx(85), pytest.approx(87), pytest.approx(89)]
    assert (got["short", 2].model, got["short", 2].forecast, got["short", 2].expected_error) == ("last", 8, None)
