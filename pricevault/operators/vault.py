"""The insert-only Data Vault as pure transforms of keyed lake records.

Four hubs (currency, metal, Brent source, date), three links (each with date) and four
satellites. Every table keeps the FIRST row per key in precedence order: ascending
``(path, pos)`` for a batch load, ``(landed_at, path, pos)`` for the streaming load. The
choice is ``min_by`` over a struct, which Spark aggregates partially on the map side, so a
hot key is reduced before the shuffle and its NULL measures can still win.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricevault.feeds import BRENT_EIA, BRENT_FEEDS, BRENT_MOEX, BRENT_SOURCE, CURRENCIES, METALS, RECORD_SOURCE
from pricevault.functions import hash_key

DEFAULT_ORDER = ("path", "pos")

HUBS = ("hub_currency", "hub_metal", "hub_brent", "hub_date")
LINKS = ("link_currency_date", "link_metal_date", "link_brent_date")
SATELLITES = ("sat_currency_rate", "sat_metal_price", "sat_brent_eia_price", "sat_brent_moex_price")
# Load order: hubs, then links, then satellites.
VAULT_TABLES = HUBS + LINKS + SATELLITES

# Unique key of every vault table.
VAULT_KEYS = {
    "hub_currency": ("currency_hkey",),
    "hub_metal": ("metal_hkey",),
    "hub_brent": ("brent_hkey",),
    "hub_date": ("date_hkey",),
    "link_currency_date": ("link_currency_date_hkey",),
    "link_metal_date": ("link_metal_date_hkey",),
    "link_brent_date": ("link_brent_date_hkey",),
    "sat_currency_rate": ("currency_hkey", "rate_date"),
    "sat_metal_price": ("metal_hkey", "price_date"),
    "sat_brent_eia_price": ("brent_hkey", "price_date"),
    "sat_brent_moex_price": ("brent_hkey", "price_date"),
}


def load_date_column(load_ts: dt.datetime) -> Column:
    """The run's timestamp as a zone-less timestamp literal."""
    return F.lit(load_ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _order(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def _first(cols: Sequence[str], order: Sequence[str]) -> Column:
    """The struct of ``cols`` from the row that comes first in ``order``."""
    return F.min_by(F.struct(*[F.col(c) for c in cols]), _order(order))


def _feed(keyed: DataFrame, *feeds: str) -> DataFrame:
    return keyed.filter(F.col("feed").isin(*feeds))


def hub_currency(keyed: DataFrame, load_ts: dt.datetime) -> DataFrame:
    return (
        _feed(keyed, CURRENCIES).select(F.col("entity_key").alias("char_code")).distinct()
        .select(hash_key(F.lit("CURR"), F.col("char_code")).alias("currency_hkey"), "char_code",
                load_date_column(load_ts).alias("load_date"),
                F.lit(RECORD_SOURCE[CURRENCIES]).alias("record_source"))
    )


def hub_metal(keyed: DataFrame, load_ts: dt.datetime) -> DataFrame:
    return (
        _feed(keyed, METALS).select(F.col("entity_key").cast("int").alias("metal_code")).distinct()
        .select(hash_key(F.lit("METAL"), F.col("metal_code")).alias("metal_hkey"), "metal_code",
                load_date_column(load_ts).alias("load_date"),
                F.lit(RECORD_SOURCE[METALS]).alias("record_source"))
    )


def hub_brent(routed: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """A row per Brent source with any parseable document, even one without records."""
    source = F.when(F.col("feed") == BRENT_EIA, F.lit(BRENT_SOURCE[BRENT_EIA])).otherwise(
        F.lit(BRENT_SOURCE[BRENT_MOEX]))
    rsrc = F.when(F.col("feed") == BRENT_EIA, F.lit(RECORD_SOURCE[BRENT_EIA])).otherwise(
        F.lit(RECORD_SOURCE[BRENT_MOEX]))
    return (
        routed.filter(F.col("feed").isin(*BRENT_FEEDS)).select("feed").distinct()
        .select(hash_key(F.lit("BRENT"), source).alias("brent_hkey"), source.alias("source"),
                load_date_column(load_ts).alias("load_date"), rsrc.alias("record_source"))
    )


def hub_date(keyed: DataFrame, load_ts: dt.datetime, order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """A row per date seen in any valid record; record_source of the first such record."""
    return (
        keyed.groupBy(F.col("obs_date").alias("date_value"))
        .agg(F.min_by("record_source", _order(order)).alias("record_source"))
        .select(hash_key(F.lit("DATE"), F.date_format("date_value", "yyyy-MM-dd")).alias("date_hkey"),
                "date_value", load_date_column(load_ts).alias("load_date"), "record_source")
    )


def _link(keyed: DataFrame, feeds: Sequence[str], tag: str, entity: str, load_ts: dt.datetime,
          order: Sequence[str]) -> DataFrame:
    link = f"link_{entity.split('_')[0]}_date_hkey"
    return (
        _feed(keyed, *feeds)
        .groupBy(F.col("entity_hkey").alias(entity), "date_hkey")
        .agg(F.min_by("record_source", _order(order)).alias("record_source"))
        .select(hash_key(F.lit(tag), F.col(entity), F.col("date_hkey")).alias(link),
                entity, "date_hkey", load_date_column(load_ts).alias("load_date"), "record_source")
    )


def link_currency_date(keyed, load_ts, order=DEFAULT_ORDER):
    return _link(keyed, (CURRENCIES,), "L_CURR_DATE", "currency_hkey", load_ts, order)


def link_metal_date(keyed, load_ts, order=DEFAULT_ORDER):
    return _link(keyed, (METALS,), "L_METAL_DATE", "metal_hkey", load_ts, order)


def link_brent_date(keyed, load_ts, order=DEFAULT_ORDER):
    return _link(keyed, BRENT_FEEDS, "L_BRENT_DATE", "brent_hkey", load_ts, order)


def _satellite(keyed: DataFrame, feed: str, entity: str, date_col: str, measures: dict[str, str],
               load_ts: dt.datetime, order: Sequence[str]) -> DataFrame:
    first = _first(list(measures), order).alias("first")
    return (
        _feed(keyed, feed)
        .groupBy(F.col("entity_hkey").alias(entity), F.col("obs_date").alias(date_col))
        .agg(first)
        .select(entity, date_col, *[F.col("first")[src].alias(dst) for src, dst in measures.items()],
                load_date_column(load_ts).alias("load_date"),
                F.lit(RECORD_SOURCE[feed]).alias("record_source"))
    )


def sat_currency_rate(keyed, load_ts, order=DEFAULT_ORDER):
    return _satellite(keyed, CURRENCIES, "currency_hkey", "rate_date",
                      {"m1": "nominal", "m2": "value"}, load_ts, order)


def sat_metal_price(keyed, load_ts, order=DEFAULT_ORDER):
    return _satellite(keyed, METALS, "metal_hkey", "price_date",
                      {"m1": "buy", "m2": "sell"}, load_ts, order)


def sat_brent_eia_price(keyed, load_ts, order=DEFAULT_ORDER):
    return _satellite(keyed, BRENT_EIA, "brent_hkey", "price_date", {"m1": "value"}, load_ts, order)


def sat_brent_moex_price(keyed, load_ts, order=DEFAULT_ORDER):
    return _satellite(keyed, BRENT_MOEX, "brent_hkey", "price_date", {"m1": "value"}, load_ts, order)


def vault_tables(keyed: DataFrame, routed: DataFrame, load_ts: dt.datetime,
                 order: Sequence[str] = DEFAULT_ORDER) -> dict[str, DataFrame]:
    """All eleven vault tables, in load order, from keyed valid records and routed documents."""
    return {
        "hub_currency": hub_currency(keyed, load_ts),
        "hub_metal": hub_metal(keyed, load_ts),
        "hub_brent": hub_brent(routed, load_ts),
        "hub_date": hub_date(keyed, load_ts, order),
        "link_currency_date": link_currency_date(keyed, load_ts, order),
        "link_metal_date": link_metal_date(keyed, load_ts, order),
        "link_brent_date": link_brent_date(keyed, load_ts, order),
        "sat_currency_rate": sat_currency_rate(keyed, load_ts, order),
        "sat_metal_price": sat_metal_price(keyed, load_ts, order),
        "sat_brent_eia_price": sat_brent_eia_price(keyed, load_ts, order),
        "sat_brent_moex_price": sat_brent_moex_price(keyed, load_ts, order),
    }
