"""How strongly each currency rate moves with Brent and the precious metals."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.functions import METAL_NAMES
from pricevault.operators.analytics import mean_price

FACTORS = ("brent", *METAL_NAMES.values())

# An intercept and five effects take six changes; one more leaves something to explain.
MIN_CHANGES = len(FACTORS) + 2

# Centred log changes below this are rounding, not movement.
_STILL = 1e-12


def _fit(days: pd.DataFrame) -> pd.DataFrame:
    """Least squares of one currency's log changes on those of the factors."""
    days = days.sort_values("date")
    changes = np.diff(np.log(days[["price", *FACTORS]].to_numpy(dtype=float)), axis=0)
    effects, r2 = np.full(len(FACTORS), np.nan), np.nan
    if len(changes) >= MIN_CHANGES:
        centred = changes - changes.mean(axis=0)
        y, size = centred[:, 0], np.sqrt((centred[:, 1:] ** 2).sum(axis=0))
        if (size > _STILL).all():
            x = centred[:, 1:] / size
            if np.linalg.matrix_rank(x, tol=1e-9) == len(FACTORS):
                effects = np.zeros(len(FACTORS))
                if np.abs(y).max() > _STILL:
                    fitted = np.linalg.lstsq(x, y, rcond=None)[0]
                    effects = fitted / size
                    r2 = min(1.0, max(0.0, 1 - ((y - x @ fitted) ** 2).sum() / (y ** 2).sum()))
    return pd.DataFrame({"entity_code": days["entity_code"].iloc[0], "factor": FACTORS,
                         "n_changes": len(changes), "effect": effects, "r2": r2})


def rate_factors(prices: DataFrame) -> DataFrame:
    """``entity_code, factor, n_changes, effect, r2`` for every currency and factor.

    A change is the log of a price over the price on the previous date that has the currency
    and all factors. ``effect`` and ``r2`` are NULL with fewer than ``MIN_CHANGES`` changes or without a
    unique fit; a currency that never changes has effects 0 and no ``r2``. A task fits one
    currency, whose rows are at most one per day.
    """
    factor = F.when(F.col("entity_type") == "brent", F.when(F.col("price") != 0, F.lit("brent"))).when(
        F.col("entity_type") == "metal", F.col("entity_code"))
    daily = prices.withColumn("factor", factor).filter(F.col("factor").isin(*FACTORS)).groupBy("date", "factor").agg(mean_price().alias("price"))
    wide = (daily.filter("price > 0").groupBy("date")
            .agg(*[F.max(F.when(F.col("factor") == f, F.col("price"))).alias(f) for f in FACTORS]).dropna())
    currencies = prices.filter("entity_type = 'currency'")
    rates = currencies.groupBy("entity_code", "date").agg(mean_price().alias("price")).filter("price > 0")
    fits = rates.join(wide, "date").groupBy("entity_code").applyInPandas(
        _fit, "entity_code string, factor string, n_changes bigint, effect double, r2 double")
    every = currencies.select("entity_code").distinct().withColumn("factor", F.explode(F.array(*[F.lit(f) for f in FACTORS])))
    return every.join(fits, ["entity_code", "factor"], "left").select(
        "entity_code", "factor", F.coalesce("n_changes", F.lit(0).cast("bigint")).alias("n_changes"), "effect", "r2")
