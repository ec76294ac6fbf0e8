"""The most credible price where collecting sites disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricevault.feeds import BRENT_EIA, BRENT_MOEX, BRENT_SOURCE, CURRENCIES, METALS
from pricevault.sources import responses as resp

KEY = ["feed", "code", "date"]
TIE = 1e-9


def site_claims(rate: DataFrame, metal: DataFrame, futures: DataFrame, spot: DataFrame) -> DataFrame:
    """``(feed, code, date, site, price)``: the price each site delivered last for an instrument and day."""
    # The parsers pass the id through, and with it the time of the response.
    timed = lambda responses: responses.withColumn("response_id", F.struct("fetched_at", "response_id"))
    shape = lambda rows, feed, code, price, date="date": rows.select(
        F.lit(feed).alias("feed"), code.cast("string").alias("code"), F.col(date).alias("date"), "site", F.col(price).cast("decimal(28,10)").alias("price"), "response_id", "pos")
    rows = (shape(resp.currency_rates(timed(rate)), CURRENCIES, F.upper("char_code"), "value")
            .unionByName(shape(resp.metal_quotes(timed(metal)), METALS, F.col("metal_code"), "sell"))
            .unionByName(shape(resp.futures_quotes(timed(futures)), BRENT_MOEX, F.col("ticker"), "settle_price"))
            .unionByName(shape(resp.spot_points(timed(spot)), BRENT_EIA, F.lit(BRENT_SOURCE[BRENT_EIA]), "value_num", "period_date")))
    return (rows.filter("price IS NOT NULL AND code <> '' AND date IS NOT NULL").groupBy(*KEY, "site")
            .agg(F.max_by("price", F.struct("response_id", "pos")).alias("price")))


def _winners(votes: DataFrame) -> DataFrame:
    """The price of each key with the most trust; ties go to more sites, then to the lower price."""
    best = F.max("trust").over(Window.partitionBy(*KEY))
    return (votes.withColumn("best", best).filter(F.col("trust") >= F.col("best") - TIE)
            .groupBy(*KEY).agg(F.min_by(F.struct("price", "agreeing"), F.struct(-F.col("agreeing"), "price")).alias("won"))
            .select(*KEY, "won.*"))


def credible_prices(claims: DataFrame, rounds: int = 20) -> DataFrame:
    """``(feed, code, date, price, sites, agreeing)``: the winning price of ``site_claims``.

    Sites start with equal trust. In each round the price with the most trust behind it wins, and a site's
    trust becomes the share of its claims that won, until no winner changes. An undisputed price wins
    in every round, so only the disputed ones take part in the rounds.
    """
    claims = claims.checkpoint()
    keys = claims.groupBy(*KEY).agg(F.count("*").alias("sites"), F.min("price").alias("low"), F.max("price").alias("high")).checkpoint()
    agreed = keys.filter("low = high").select(*KEY, F.col("low").alias("price"), "sites", F.col("sites").alias("agreeing"))
    open_keys = keys.filter("low < high").select(*KEY, "sites")
    disputed = claims.join(open_keys.select(*KEY), KEY, "left_semi").checkpoint()
    lost = disputed.groupBy("site").agg(F.count("*").alias("open"))
    record = (claims.groupBy("site").agg(F.count("*").alias("claims")).join(lost, "site")
              .select("site", "claims", (F.col("claims") - F.col("open")).alias("agreed")).checkpoint())
    trust, before = record.select("site", F.lit(1.0).alias("trust")), None
    for _ in range(rounds):
        votes = disputed.join(trust, "site").groupBy(*KEY, "price").agg(F.sum("trust").alias("trust"), F.count("*").alias("agreeing"))
        won = _winners(votes).checkpoint()
        # A sum of hashes tells whether any winner changed.
        now = won.agg(F.sum(F.xxhash64(*KEY, "price").cast("decimal(20,0)"))).head()[0]
        if now == before:
            break
        before = now
        wins = disputed.join(won.select(*KEY, "price"), [*KEY, "price"]).groupBy("site").agg(F.count("*").alias("wins"))
        trust = record.join(wins, "site", "left").select(
            "site", ((F.col("agreed") + F.coalesce("wins", F.lit(0))) / F.col("claims")).alias("trust")).checkpoint()
    return agreed.unionByName(won.join(open_keys, KEY).select(*agreed.columns))
