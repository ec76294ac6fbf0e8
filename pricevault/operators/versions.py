"""The history of restated prices: every state of a price with the time it was known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricevault.operators.records import entity_key

PRICE = ("feed", "code", "obs_date")


def _changes(rows: DataFrame, keys: list) -> DataFrame:
    """The rows whose state differs from the row before within ``keys``; each first row stays."""
    before = F.lag("state").over(Window.partitionBy(*keys).orderBy("landed_at"))
    return rows.withColumn("before", before).filter(~F.col("before").eqNullSafe(F.col("state"))).drop("before")


def price_versions(valid: DataFrame) -> DataFrame:
    """One row per version of each price: ``feed, code, obs_date, version, valid_from, valid_to, m1, m2``.

    ``valid`` holds valid records with their file's ``landed_at``. Of the records that land at
    the same time the last in ``(path, pos)`` order counts; a version opens when the measures
    differ from those known before. All sites report the same prices, so one price may have
    very many records: unchanged ones are dropped within each hour of landing first, and
    only the rest are ordered as a whole, which finds the same changes.
    """
    known = (valid.withColumn("code", entity_key()).groupBy(*PRICE, "landed_at")
             .agg(F.max_by(F.struct("m1", "m2"), F.struct("path", "pos")).alias("state")))
    changed = _changes(_changes(known, [*PRICE, F.date_trunc("hour", "landed_at")]), [*PRICE])
    order = Window.partitionBy(*PRICE).orderBy("landed_at")
    return changed.select(
        *PRICE, F.row_number().over(order).cast("int").alias("version"),
        F.col("landed_at").cast("timestamp_ntz").alias("valid_from"),
        F.lead("landed_at").over(order).cast("timestamp_ntz").alias("valid_to"), "state.m1", "state.m2")
