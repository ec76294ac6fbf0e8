import datetime as dt
import math

import pandas as pd

from pricevault.operators import analytics as an
from pricevault.operators import forecast as fc
from pricevault.operators import mart

D = dt.date


def _prices(spark, rows):
    return spark.createDataFrame(rows, "date date, entity_type string, entity_code string, source string, price double")


def test_brent_blend_counts_filler_zeros(spark):
    rows = [(D(2025, 1, 1), "brent", "brent", "eia", 0.0), (D(2025, 1, 1), "brent", "brent", "moex", 80.0),
            (D(2025, 1, 2), "brent", "brent", "eia", 70.0), (D(2025, 1, 2), "brent", "brent", "moex", None),
            (D(2025, 1, 2), "currency", "USD", "cbr", 90.0)]
    got = {r.date: r.blend for r in an.brent_blend(_prices(spark, rows)).collect()}
    assert got == {D(2025, 1, 1): 40.0, D(2025, 1, 2): 70.0}


def test_complete_dates_need_every_currency(spark):
    rows = [(D(2025, 1, 1), "currency", "USD", "cbr", 90.0), (D(2025, 1, 1), "currency", "EUR", "cbr", 99.0),
            (D(2025, 1, 2), "currency", "USD", "cbr", 91.0), (D(2025, 1, 2), "currency", "EUR", "cbr", None),
            (D(2025, 1, 3), "currency", "USD", "cbr", 92.0),
            (D(2025, 1, 3), "metal", "gold", "cbr", 1.0)]
    assert [r.date for r in an.complete_dates(_prices(spark, rows)).collect()] == [D(2025, 1, 1)]


def test_corr_matrix_matches_pandas(spark):
    rows = []
    usd, eur, cny = [90, 91, 93, 92, 95], [99, 98, 97, 99, 96], [12, 12.5, 12.2, 12.9, 13.1]
    for i in range(5):
        day = D(2025, 1, 1) + dt.timedelta(days=i)
        for code, series in (("USD", usd), ("EUR", eur), ("CNY", cny)):
            rows.append((day, "currency", code, "cbr", float(series[i])))
    rows.append((D(2025, 1, 9), "currency", "USD", "cbr", 500.0))  # not complete: ignored
    got = {(r.code_a, r.code_b): r.corr for r in an.corr_matrix(_prices(spark, rows)).collect()}
    want = pd.DataFrame({"USD": usd, "EUR": eur, "CNY": cny}).corr()
    assert len(got) == 9
    for (a, b), value in got.items():
        assert math.isclose(value, want.loc[a, b], rel_tol=1e-9, abs_tol=1e-12)


def test_forward_fill_matches_brute_force(spark):
    obs = spark.createDataFrame(
        [(D(2025, 1, 2), "eia", 70.0), (D(2025, 1, 4), "eia", None), (D(2025, 1, 5), "eia", 72.0),
         (D(2025, 1, 1), "moex", 80.0), (D(2025, 1, 3), "moex", 81.0)],
        "date_value date, source string, price double")
    grid = mart.calendar_grid(mart.date_bounds(obs))
    filled = mart.forward_fill(mart.grid_observations(grid, obs))
    got = {(r.date_value, r.source): float(r.filled) for r in filled.collect()}
    known = {(d, s): p for d, s, p in obs.collect()}
    for source in ("eia", "moex"):
        last = 0.0
        for i in range(5):
            day = D(2025, 1, 1) + dt.timedelta(days=i)
            if known.get((day, source)) is not None:
                last = known[(day, source)]
            assert got[(day, source)] == last


def test_linear_forecast_matches_least_squares(spark):
    import numpy as np
    ys = [10.0, 12.0, 11.0, 15.0, 16.0, 18.0]
    train = spark.createDataFrame(
        [("USD/RUB", D(2025, 1, 1) + dt.timedelta(days=i), i, y) for i, y in enumerate(ys)],
        "series string, date date, t int, price double")
    got = fc.linear_forecast(train, 3).orderBy("date").collect()
    slope, intercept = np.polyfit(range(len(ys)), ys, 1)
    assert [r.date for r in got] == [D(2025, 1, 7), D(2025, 1, 8), D(2025, 1, 9)]
    for k, r in enumerate(got):
        assert math.isclose(r.forecast, intercept + slope * (len(ys) + k), rel_tol=1e-9)


def _series(spark, name, ys):
    return spark.createDataFrame(
        [(name, D(2025, 1, 1) + dt.timedelta(days=i), i, float(y)) for i, y in enumerate(ys)],
        "series string, date date, t int, price double")


def test_forest_expected_weights_latest_bootstrap_row(spark):
    got = fc.forest_expected(_series(spark, "Brent", [100, 102, 104, 106]), 3).collect()
    assert len(got) == 3
    assert all(math.isclose(r.forecast, 105.234375, rel_tol=1e-12) for r in got)


def test_forest_forecast_laws(spark):
    ys = [50, 52, 51, 55, 54, 58, 57, 60, 59, 62, 61, 64]
    train = _series(spark, "USD/RUB", ys)
    got = fc.forest_forecast(train, ["USD/RUB"], 5, seed=7).collect()
    again = fc.forest_forecast(train, ["USD/RUB"], 5, seed=7).collect()
    expected = fc.forest_expected(train, 5).first().forecast
    values = {r.forecast for r in got}
    assert len(got) == 5 and len(values) == 1
    value = values.pop()
    assert min(ys) <= value <= max(ys)
    assert abs(value - expected) <= 0.02 * abs(expected)
    assert sorted(got) == sorted(again)
