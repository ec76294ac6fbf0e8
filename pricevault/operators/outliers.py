"""Prices outside the band that an instrument's recent moves allow, to be checked before they are published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricevault.functions import metal_name
from pricevault.operators.mart import brent_observations

BY_DATE = "OVER (PARTITION BY entity_type, entity_code ORDER BY date)"


def observed_prices(vault: dict[str, DataFrame]) -> DataFrame:
    """``(entity_type, entity_code, date, price)``: the vault's non-null prices, nothing filled in.

    Currency rates, metal sell prices (or buy, where there is no sell) and the prices of each Brent source.
    """
    rates = vault["sat_currency_rate"].join(vault["hub_currency"].select("currency_hkey", "char_code"), "currency_hkey")
    metals = vault["sat_metal_price"].join(vault["hub_metal"].select("metal_hkey", "metal_code"), "metal_hkey")
    brent = brent_observations(vault["sat_brent_eia_price"], vault["sat_brent_moex_price"])
    shape = lambda rows, kind, code, date, price: rows.select(F.lit(kind).alias("entity_type"), code.alias("entity_code"),
                                                              F.col(date).alias("date"), price.alias("price"))
    return (shape(rates, "currency", F.col("char_code"), "rate_date", F.col("value"))
            .unionByName(shape(metals, "metal", metal_name(F.col("metal_code")), "price_date", F.coalesce("sell", "buy")))
            .unionByName(shape(brent, "brent", F.col("source"), "date_value", F.col("price"))).filter("price IS NOT NULL"))


def flag_outliers(prices: DataFrame, days: int = 30, recent: int = 5, width: float = 10) -> DataFrame:
    """Each price with its band ``low`` to ``high`` and whether it is an ``outlier``.

    The band lies around the median of the ``recent`` prices before, ``width`` times the median move of the last
    ``days`` days to either side on a log scale. A median is not moved by the errors it is to find. Without
    enough earlier prices there is no band, and only a price that is not above 0 is an outlier.
    An instrument has one row a day, so its window stays small.
    """
    before = lambda k: F.expr(f"lag(positive, {k}) IGNORE NULLS {BY_DATE}")
    span = Window.partitionBy("entity_type", "entity_code").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    last = F.array_sort(F.array(*[F.col(f"before_{k}") for k in range(1, recent + 1)]))
    middle = (last[(recent - 1) // 2] + last[recent // 2]) / 2
    seen = (prices.withColumn("positive", F.when(F.col("price") > 0, F.col("price").cast("double")))
            .select("*", *[before(k).alias(f"before_{k}") for k in range(1, recent + 1)])
            .withColumn("move", F.abs(F.ln(F.col("positive") / F.col("before_1"))))
            .withColumn("spread", F.percentile("move", F.lit(0.5)).over(span))
            .withColumn("centre", F.when(F.col(f"before_{recent}").isNotNull(), middle)))
    band = lambda sign: F.col("centre") * F.exp(F.lit(sign * width) * F.col("spread"))
    value = F.col("price").cast("double")
    return (seen.withColumn("low", band(-1)).withColumn("high", band(1))
            .select("entity_type", "entity_code", "date", "price", "low", "high",
                    ((F.col("price") <= 0) | F.coalesce((value < F.col("low")) | (value > F.col("high")), F.lit(False))).alias("outlier")))
