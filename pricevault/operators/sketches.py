"""How many different prices an instrument had in any period, without reading the prices again.

Each month of an instrument has a small sketch of its prices. Sketches of months merge into that of any
period, and new files only add sketches of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.feeds import BRENT_FEEDS
from pricevault.operators.records import entity_key


def price_sketches(valid: DataFrame, precision: int = 12) -> DataFrame:
    """``(feed, code, month, sketch)`` of the non-null prices in valid records; a sketch takes a few kilobytes at most."""
    price = F.when(F.col("feed").isin(*BRENT_FEEDS), F.col("m1")).otherwise(F.col("m2"))
    return (valid.select("feed", entity_key().alias("code"), F.trunc("obs_date", "month").alias("month"), price.cast("string").alias("price"))
            .filter("price IS NOT NULL").groupBy("feed", "code", "month").agg(F.hll_sketch_agg("price", precision).alias("sketch")))


def distinct_prices(sketches: DataFrame, period: str = "year") -> DataFrame:
    """``(feed, code, period, n_prices)``: about how many different prices each ``period`` ('month', 'quarter' or 'year') had."""
    return (sketches.groupBy("feed", "code", F.trunc("month", period).alias("period"))
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_prices")))
