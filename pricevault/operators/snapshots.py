"""Daily snapshot documents of one site: today's rates and metals and the latest Brent days."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.feeds import BRENT_EIA, BRENT_MOEX, BRENT_SOURCE
from pricevault.operators import backfill as bf
from pricevault.sources import responses as resp

LOOKBACK = 14


def _doc(records: DataFrame, key: str, wrap_date: str | None) -> DataFrame:
    """One ``(lake_key, body, n_records)`` row from ``(response_id, pos, record)`` rows.

    The records are a bare array, or ``{"date", "records"}`` when ``wrap_date`` is given;
    no records at all gives ``{"error": "no data"}``. One site's snapshot of one day is a
    few hundred records at most, so a single group is fine.
    """
    packed = records.agg(
        F.array_sort(F.collect_list(F.struct("response_id", "pos", "record"))).alias("items"))
    arr = F.concat(F.lit("["), F.array_join(F.transform("items", lambda x: x["record"]), ", "), F.lit("]"))
    n = F.size("items")
    if wrap_date is None:
        body = F.when(n > 0, arr)
    else:
        body = F.when(n > 0, F.concat(F.lit('{"date": "' + wrap_date + '", "records": '), arr, F.lit("}")))
    return packed.select(F.lit(key).alias("lake_key"),
                         F.coalesce(body, F.lit('{"error": "no data"}')).alias("body"),
                         n.cast("int").alias("n_records"))


def currency_snapshot(batch: DataFrame, site: str, day: dt.date) -> DataFrame:
    """``(site, lake_key, body)`` of ``currencies/<day>.json``: the batch as a bare array."""
    record = F.to_json(F.struct(F.date_format("date", "dd/MM/yyyy").alias("date"), "char_code", "nominal",
                                F.col("value").cast("double").alias("value")),
                       {"ignoreNullFields": "false"})
    doc = _doc(batch.select("response_id", "pos", record.alias("record")),
               f"currencies/{day.isoformat()}.json", None)
    return doc.select(F.lit(site).alias("site"), "lake_key", "body")


def latest_brent(spot: DataFrame, futures: DataFrame, site: str, as_of: dt.date,
                 lookback: int = LOOKBACK, sources: Sequence[str] = ("eia", "moex"),
                 with_records: bool = False) -> DataFrame:
    """Per Brent source, every candidate of its newest date, or one no-data row.

    Spot candidates are dated ``as_of - lookback`` to ``as_of - 1``; futures candidates from
    ``as_of - lookback`` on. Ties and repeats across responses are all kept. A source with
    no candidate gives ``(source, as_of - 1, NULL, no_data=true)``.
    """
    lo = as_of - dt.timedelta(days=lookback)
    hi = as_of - dt.timedelta(days=1)
    eia = (spot.filter((F.col("site") == site) & F.col("period_date").between(F.lit(lo), F.lit(hi)))
           .select(F.lit(BRENT_SOURCE[BRENT_EIA]).alias("source"), F.col("period_date").alias("date"),
                   F.col("value_num").alias("price"), "response_id", "pos",
                   F.to_json(F.struct("period", "value"), {"ignoreNullFields": "false"}).alias("record")))
    moex = (futures.filter((F.col("site") == site) & (F.col("date") >= F.lit(lo)))
            .select(F.lit(BRENT_SOURCE[BRENT_MOEX]).alias("source"), "date",
                    F.col("settle_price").alias("price"), "response_id", "pos",
                    F.to_json(F.struct(
                        F.date_format("date", "yyyy-MM-dd").alias("date"),
                        *[F.col(c).cast("double").alias(c) for c in ("open", "low", "high", "close", "settle_price")],
                        "volume", F.col("waprice").cast("double").alias("waprice")),
                        {"ignoreNullFields": "false"}).alias("record")))
    cands = eia.unionByName(moex)
    newest = cands.groupBy("source").agg(F.max("date").alias("_newest"))
    top = (cands.join(newest, "source").filter(F.col("date") == F.col("_newest")).drop("_newest")
           .withColumn("no_data", F.lit(False)))
    spark = spot.sparkSession
    empty = (spark.createDataFrame([(s,) for s in sources], "source string")
             .join(newest.select("source"), "source", "left_anti")
             .select("source", F.lit(hi).alias("date"), F.lit(None).cast(top.schema["price"].dataType).alias("price"),
                     F.lit(None).cast("bigint").alias("response_id"), F.lit(None).cast("int").alias("pos"),
                     F.lit(None).cast("string").alias("record"), F.lit(True).alias("no_data")))
    out = top.unionByName(empty)
    return out if with_records else out.select("source", "date", "price", "no_data")


def daily_documents(rate: DataFrame, metal: DataFrame, futures: DataFrame, spot: DataFrame,
                    site: str, as_of: dt.date) -> DataFrame:
    """``(lake_key, body, n_records)`` of the day's four snapshot documents for ``site``."""
    day = as_of.isoformat()
    cur = bf.currency_batch_records(rate.filter(
        (F.col("site") == site) & (F.col("request_date") == F.lit(as_of))))
    first = cur.agg(F.min("response_id").alias("response_id"))
    cur = cur.join(first, "response_id", "left_semi")
    covering = metal.filter((F.col("site") == site) & (F.col("date_from") <= F.lit(as_of))
                            & (F.col("date_to") >= F.lit(as_of)))
    met = bf.metal_batch_records(covering)
    docs = [
        _doc(cur, f"currencies/{day}.json", None),
        _doc(met, f"metals/{day}.json", day),
    ]
    brent = latest_brent(resp.spot_points(spot), resp.futures_quotes(futures), site, as_of, with_records=True)
    for source, folder in ((BRENT_SOURCE[BRENT_EIA], BRENT_EIA), (BRENT_SOURCE[BRENT_MOEX], BRENT_MOEX)):
        rows = brent.filter(F.col("source") == source)
        date = rows.agg(F.date_format(F.max("date"), "yyyy-MM-dd").alias("d"))
        recs = rows.filter(~F.col("no_data")).select("response_id", "pos", "record")
        docs.append(_brent_doc(recs, date, folder))
    out = docs[0]
    for d in docs[1:]:
        out = out.unionByName(d)
    return out


def _brent_doc(recs: DataFrame, date: DataFrame, folder: str) -> DataFrame:
    """``brent_<x>/<date>.json`` holding ``{"date", "records"}``, or the no-data marker."""
    packed = recs.agg(F.array_sort(F.collect_list(F.struct("response_id", "pos", "record"))).alias("items"))
    arr = F.concat(F.lit("["), F.array_join(F.transform("items", lambda x: x["record"]), ", "), F.lit("]"))
    n = F.size("items")
    both = packed.join(date)
    body = F.when(n > 0, F.concat(F.lit('{"date": "'), F.col("d"), F.lit('", "records": '), arr, F.lit("}")))
    return both.select(F.concat(F.lit(folder + "/"), F.col("d"), F.lit(".json")).alias("lake_key"),
                       F.coalesce(body, F.lit('{"error": "no data"}')).alias("body"),
                       n.cast("int").alias("n_records"))
