"""Forecasts by a trend with weekly and yearly seasons."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.operators.forecast import horizon

# Length of each season in days and its number of harmonics.
SEASONS = ((7.0, 3), (365.25, 10))


def _forecast(rows: pd.DataFrame) -> pd.DataFrame:
    """Fits the rows that have a price and evaluates the others.

    The squared season coefficients are added to the squared errors; level and slope are free.
    """
    day = pd.to_datetime(rows["date"])
    d = (day - day.min()).dt.days.to_numpy(dtype=float)
    known = rows["price"].notna().to_numpy()
    trend = np.column_stack([np.ones(len(d)), d / max(1.0, d[known].max())])
    waves = np.column_stack([wave(2 * np.pi * k * d / length) for length, harmonics in SEASONS
                             for k in range(1, harmonics + 1) for wave in (np.sin, np.cos)])
    x = np.hstack([trend, waves])
    penalty = np.hstack([np.zeros((waves.shape[1], 2)), np.eye(waves.shape[1])])
    price = rows["price"].to_numpy(dtype=float)[known]
    level = price.mean()
    fitted = np.linalg.lstsq(np.vstack([x[known], penalty]), np.concatenate([price - level, np.zeros(len(penalty))]), rcond=None)[0]
    return pd.DataFrame({"series": rows["series"], "date": rows["date"], "forecast": x @ fitted + level})[~known]


def seasonal_forecast(train: DataFrame, h: int = 14) -> DataFrame:
    """``(series, date, forecast)`` on the horizon; a task fits one series of at most one row per day."""
    future = horizon(train, h).select("series", "date", F.lit(None).cast("double").alias("price"))
    return (train.select("series", "date", "price").unionByName(future)
            .groupBy("series").applyInPandas(_forecast, "series string, date date, forecast double"))
