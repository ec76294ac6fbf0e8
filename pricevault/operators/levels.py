"""Shapes in an instrument's history: lasting changes of its level, and earlier periods like the latest.

One task works on one instrument, which has a price a day.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pricevault.operators.analytics import instrument_days

TIE = 1e-9
# Dates of a pattern, and dates after it over which what followed is measured.
PATTERN, AHEAD = 30, 14


def cheapest_cut(x: np.ndarray, shortest: int = 7, price: float = 0.05) -> list[int]:
    """The first places of all runs but the first, of the cut of ``x`` into runs that costs least.

    A cut costs the squared distance of each value from its run's mean, and ``price`` of that from the
    mean of all for each further run. Runs have ``shortest`` values at least. Ties go to fewer runs, then to earlier breaks.
    """
    n = len(x)
    if n < 2 * shortest or x.min() == x.max():
        return []
    x = x - x.mean()
    sums, squares = np.concatenate(([0], np.cumsum(x))), np.concatenate(([0], np.cumsum(x * x)))
    fee, slack = price * squares[-1], 1e-12 * squares[-1]
    # Cost, number of runs and end of the first run of the cheapest cut from each place on.
    cost, runs, end = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = -fee
    for i in range(n - shortest, -1, -1):
        ends = np.arange(i + shortest, n + 1)
        total = sums[ends] - sums[i]
        costs = squares[ends] - squares[i] - total * total / (ends - i) + fee + cost[ends]
        best = np.flatnonzero(costs <= costs.min() + slack)
        first = best[np.argmin(runs[ends[best]])]
        cost[i], runs[i], end[i] = costs[first], runs[ends[first]] + 1, ends[first]
    breaks, at = [], int(end[0])
    while at < n:
        breaks.append(at)
        at = int(end[at])
    return breaks


def _breaks(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("date", ignore_index=True)
    x = np.log(rows["price"].to_numpy())
    cuts = cheapest_cut(x)
    bounds = [0, *cuts, len(x)]
    level = [float(np.exp(x[a:b].mean())) for a, b in zip(bounds, bounds[1:])]
    return pd.DataFrame({"entity_type": rows["entity_type"][0], "entity_code": rows["entity_code"][0], "break_date": rows["date"][cuts].to_numpy(),
                         "level_before": level[:-1], "level_after": level[1:]})


def price_breaks(prices: DataFrame) -> DataFrame:
    """The dates on which each instrument's price moved to another lasting level, with both levels."""
    return (instrument_days(prices).filter("price > 0").groupBy("entity_type", "entity_code")
            .applyInPandas(_breaks, "entity_type string, entity_code string, break_date date, level_before double, level_after double"))


def similar_runs(price: np.ndarray, length: int = PATTERN, top: int = 5) -> list[tuple[int, float]]:
    """``(start, distance)`` of the runs most like the last ``length`` prices, none sharing a date.

    Runs are compared by their shape: scaled to mean 0 and deviation 1. Of equally near runs the later comes first.
    """
    if len(price) < 2 * length:
        return []
    runs = np.lib.stride_tricks.sliding_window_view(price, length)
    shaped = runs - runs.mean(axis=1, keepdims=True)
    steady = runs.min(axis=1) == runs.max(axis=1)
    shaped /= np.where(steady, 1, shaped.std(axis=1))[:, None]
    if steady[-1]:
        return []
    far = np.sqrt(((shaped[:len(price) - 2 * length + 1] - shaped[-1]) ** 2).sum(axis=1))
    far[steady[:len(far)]] = np.inf
    found = []
    while len(found) < top and np.isfinite(far.min()):
        start = int(np.flatnonzero(far <= far.min() + TIE)[-1])
        found.append((start, float(far[start])))
        far[max(0, start - length + 1):start + length] = np.inf
    return found


def _patterns(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("date", ignore_index=True)
    price, date = rows["price"].to_numpy(), rows["date"]
    out = [(rows["entity_type"][0], rows["entity_code"][0], rank, date[start], date[start + PATTERN - 1], distance,
            price[start + PATTERN - 1 + AHEAD] / price[start + PATTERN - 1] - 1)
           for rank, (start, distance) in enumerate(similar_runs(price), 1)]
    return pd.DataFrame(out, columns=["entity_type", "entity_code", "rank", "start_date", "end_date", "distance", "next_change"])


def price_patterns(prices: DataFrame) -> DataFrame:
    """The past periods in which each instrument moved most like in its last 30 prices, and its change in the 14 after them."""
    return (instrument_days(prices).filter("price > 0").groupBy("entity_type", "entity_code")
            .applyInPandas(_patterns, "entity_type string, entity_code string, rank int, start_date date, end_date date, distance double, next_change double"))
