"""Outliers, level breaks, similar periods, smoothed gaps and the price cube against direct computations."""

import datetime as dt
import math
import random
import statistics
from itertools import combinations

import numpy as np
import pytest

from pricevault.operators import analytics as an
from pricevault.operators import levels, mart
from pricevault.operators.outliers import flag_outliers

START = dt.date(2025, 1, 1)
PRICES = "entity_type string, entity_code string, date date, price double"


def walk(seed, n, gap=3):
    """A made-up price on ``n`` dates with gaps of up to ``gap`` days, some wrong or not above 0."""
    rng, price, day, out = random.Random(seed), 100.0, START, []
    for _ in range(n):
        day += dt.timedelta(days=rng.randint(1, gap))
        price *= math.exp(rng.gauss(0, 0.01))
        out.append((day, rng.choice([price] * 12 + [price * 100, price / 100, 0.0, -1.0])))
    return out


def expected_outliers(rows):
    out = {}
    for i, (day, price) in enumerate(rows):
        earlier = [(d, p) for d, p in rows[:i] if p > 0]
        moves = [abs(math.log(p / q)) for (d, p), (_, q) in zip(earlier[1:], earlier) if d >= day - dt.timedelta(days=30)]
        low = high = None
        if len(earlier) >= 5 and moves:
            centre, spread = statistics.median(p for _, p in earlier[-5:]), statistics.median(moves)
            low, high = centre * math.exp(-10 * spread), centre * math.exp(10 * spread)
        out[day] = (low and pytest.approx(low), high and pytest.approx(high), price <= 0 or (low is not None and not low <= price <= high))
    return out


def test_outliers_equal_a_direct_computation(spark):
    series = {"USD": walk(1, 90), "EUR": walk(2, 60, gap=12), "CNY": walk(3, 4)}
    frame = spark.createDataFrame([("currency", c, d, p) for c, rows in series.items() for d, p in rows], PRICES)
    got = flag_outliers(frame).collect()
    for code, rows in series.items():
        assert {r.date: (r.low, r.high, r.outlier) for r in got if r.entity_code == code} == expected_outliers(rows)
    assert 0 < sum(r.outlier for r in got) < len(got) / 2


def test_cheapest_cut_is_the_cheapest_of_all():
    rng = np.random.default_rng(5)
    for n in (5, 6, 11, 14, 17):
        for _ in range(12):
            x = rng.integers(0, 4, n) + np.where(np.arange(n) > n // 2, rng.integers(0, 6), 0.0)
            total = ((x - x.mean()) ** 2).sum()
            cuts = [()] + [c for k in range(1, n // 3) for c in combinations(range(3, n - 2), k)
                           if all(b - a >= 3 for a, b in zip((0, *c), (*c, n)))]
            cost = lambda c: sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip((0, *c), (*c, n))) + 0.05 * total * len(c)
            least = min(map(cost, cuts))
            best = min((c for c in cuts if cost(c) <= least + 1e-9), key=lambda c: (len(c), c))
            assert levels.cheapest_cut(x, shortest=3) == (list(best) if n >= 6 and total > 0 else [])


def test_breaks_and_patterns_of_instruments(spark):
    days = [START + dt.timedelta(days=2 * i) for i in range(120)]
    wave = [10 + math.sin(i / 5) for i in range(120)]
    rows = [("metal", "gold", d, 50.0 if i < 40 else 80.0 if i < 90 else 60.0) for i, d in enumerate(days)]
    rows += [("brent", "eia", d, p) for d, p in zip(days, wave)] + [("metal", "tin", d, 5.0) for d in days] + [("metal", "zinc", days[0], 0.0)]
    frame = spark.createDataFrame(rows, PRICES)
    gold = [tuple(r)[2:] for r in levels.price_breaks(frame).orderBy("break_date").collect() if r.entity_code == "gold"]
    assert gold == [(days[40], pytest.approx(50), pytest.approx(80)), (days[90], pytest.approx(80), pytest.approx(60))]
    got = levels.price_patterns(frame).orderBy("rank").collect()
    assert {r.entity_code for r in got} == {"eia"} and [r.rank for r in got] == list(range(1, len(got) + 1))
    shape = lambda p: (np.array(p) - np.mean(p)) / np.std(p)
    far = {i: np.linalg.norm(shape(wave[i:i + 30]) - shape(wave[-30:])) for i in range(61)}
    taken = []
    while len(taken) < 5 and any(all(abs(i - t) >= 30 for t in taken) for i in far):
        taken.append(min((i for i in far if all(abs(i - t) >= 30 for t in taken)), key=lambda i: (round(far[i], 9), -i)))
    assert [(r.start_date, r.end_date, r.distance, r.next_change) for r in got] == [
        (days[i], days[i + 29], pytest.approx(far[i]), pytest.approx(wave[i + 43] / wave[i + 29] - 1)) for i in taken]


def test_gaps_follow_the_line_between_prices(spark):
    day = lambda n: START + dt.timedelta(days=n)
    known = {"eia": {2: 10.0, 5: 16.0, 6: 15.0}, "moex": {4: 7.0}}
    grid = spark.createDataFrame([(day(n), s, known.get(s, {}).get(n)) for s in ("eia", "moex", "none") for n in range(9)],
                                 "date_value date, source string, price double")
    got = {(r.source, (r.date - START).days): (r.price, r.std, r.observed) for r in mart.smooth_gaps(grid).collect()}
    q = (36 / 3 + 1) / 2
    want = {0: (10, (2 * q) ** .5), 1: (10, q ** .5), 2: (10, 0), 3: (12, (q * 2 / 3) ** .5), 4: (14, (q * 2 / 3) ** .5), 5: (16, 0), 6: (15, 0), 7: (15, q ** .5), 8: (15, (2 * q) ** .5)}
    assert {n: got["eia", n] for n in range(9)} == {n: (pytest.approx(p), pytest.approx(s), n in known["eia"]) for n, (p, s) in want.items()}
    assert {got["moex", n] for n in range(9)} == {(7, None, False), (7, 0, True)}
    assert {got["none", n] for n in range(9)} == {(None, None, False)}


def test_cube_holds_every_subtotal(spark):
    series = {("metal", "gold"): walk(4, 80, gap=9), ("metal", "tin"): walk(5, 30), ("brent", "eia"): [(START, 3.0)]}
    frame = spark.createDataFrame([(*k, d, p) for k, rows in series.items() for d, p in rows], PRICES)
    want = {}
    for (kind, code), rows in series.items():
        rows = [(d, p) for d, p in rows if p > 0]
        for i, (d, p) in enumerate(rows):
            for scope in ((kind, code), (kind, None), (None, None)):
                for period in ((d.year, d.month), (d.year, None), (None, None)):
                    own = want.setdefault(scope + period, ([], []))
                    own[0].append(p)
                    own[1].extend([math.log(p / rows[i - 1][1])] if i else [])
    got = {tuple(r)[:4]: tuple(r)[4:] for r in an.price_cube(frame).collect()}
    assert got == {k: (len(p), pytest.approx(np.mean(p)) if k[1] else None, len(r), pytest.approx(np.mean(r)) if r else None) for k, (p, r) in want.items()}
