"""One continuous futures series from overlapping contract histories, and its candles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ("open", "high", "low", "close", "volume")


def continuous_series(quotes: DataFrame) -> DataFrame:
    """One row per date: ``date, ticker`` and the measures of the contract with the highest volume.

    A contract's date counts as its latest response reports it, as a whole row. A NULL volume
    is the lowest, and the first ticker wins a tie.
    """
    latest = (quotes.filter("date IS NOT NULL").groupBy("ticker", "date")
              .agg(F.max_by(F.struct(*MEASURES), F.struct("fetched_at", "response_id", "pos")).alias("q"))
              .select("ticker", "date", "q.*"))
    rank = F.struct(F.col("volume").isNull(), -F.col("volume"), F.col("ticker"))
    return (latest.groupBy("date").agg(F.min_by(F.struct("ticker", *MEASURES), rank).alias("q"))
            .select("date", "q.*"))


def candles(series: DataFrame) -> DataFrame:
    """Weekly and monthly candles ``period, start_date, open, high, low, close, volume, days``.

    Weeks start on Monday. ``open`` and ``close`` are the first and last that are not NULL.
    """
    periods = F.explode(F.array(*[
        F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "date")).alias("start_date")) for p in ("week", "month")]))
    dated = lambda c: F.when(F.col(c).isNotNull(), F.col("date"))
    return (series.withColumn("p", periods).groupBy("p.period", "p.start_date").agg(
        F.min_by("open", dated("open")).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", dated("close")).alias("close"), F.sum("volume").alias("volume"), F.count("*").alias("days")))
