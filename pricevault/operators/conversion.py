"""Commodity prices in any currency, so that metals in roubles and Brent in dollars can be compared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.operators.mart import unified_price


def converted_prices(fact: DataFrame, currency: str | None = None, max_age: int = 10) -> DataFrame:
    """``(entity_type, entity_code, date, currency, converted)`` of every metal and Brent price above 0.

    ``fact`` has its date as ``date_value``. A rate counts for its own day and ``max_age`` days after it, unless a newer
    one comes; the rouble is 1. Brent is given in dollars, which needs no rate to stay so. Prices
    and rates meet by date, so their pairs are bounded by the currencies of a day.
    """
    rows = fact.select("entity_type", "entity_code", F.col("date_value").alias("date"), unified_price().cast("double").alias("price"),
                       F.when((F.col("value") > 0) & (F.col("nominal") > 0), F.col("value").cast("double") / F.col("nominal").cast("double")).alias("rate"))
    goods = rows.filter(F.col("entity_type").isin("metal", "brent") & (F.col("price") > 0)).drop("rate")
    days = F.explode(F.sequence("date", F.date_add("date", max_age)))
    rates = (rows.filter("entity_type = 'currency' AND rate IS NOT NULL AND entity_code <> 'RUB'")
             .select(F.col("entity_code").alias("currency"), "rate", F.col("date").alias("since"), days.alias("date"))
             .groupBy("date", "currency").agg(F.max_by("rate", "since").alias("rate")))
    dollars = rates.filter("currency = 'USD'").select("date", F.col("rate").alias("dollar"))
    wanted = lambda df: df if currency is None else df.filter(F.col("currency") == currency)
    in_roubles = (goods.join(dollars, "date", "left")
                  .withColumn("roubles", F.when(F.col("entity_type") == "metal", F.col("price")).otherwise(F.col("price") * F.col("dollar"))))
    # Brent in dollars keeps its price, whatever the rate.
    other = wanted(rates).join(in_roubles, "date").filter("NOT (entity_type = 'brent' AND currency = 'USD')").withColumn("converted", F.col("roubles") / F.col("rate"))
    columns = ["entity_type", "entity_code", "date", "currency", "converted"]
    kept = wanted(goods.filter("entity_type = 'brent'").select("entity_type", "entity_code", "date", F.lit("USD").alias("currency"), F.col("price").alias("converted")))
    roubles = wanted(in_roubles.withColumn("currency", F.lit("RUB")).withColumnRenamed("roubles", "converted"))
    return other.select(*columns).unionByName(kept).unionByName(roubles.select(*columns)).filter("converted IS NOT NULL")
