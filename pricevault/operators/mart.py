"""The star schema: four dimensions and one long market fact, with Brent gap-filled daily."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricevault.feeds import BRENT_SOURCES, RECORD_SOURCE, CURRENCIES, METALS
from pricevault.functions import DECIMAL, metal_name
from pricevault.operators.vault import load_date_column

FACT_COLUMNS = ("date_hkey", "entity_type", "entity_code", "source",
                "value", "nominal", "buy", "sell", "load_date")
FACT_KEY = ("date_hkey", "entity_type", "entity_code", "source")

def fact_shape(df: DataFrame, entity_type: str, entity_code: Column, source: Column,
               value: Column, nominal: Column | None = None, buy: Column | None = None,
               sell: Column | None = None, load_date: Column | None = None) -> DataFrame:
    """Fits rows to the nine fact columns with literal tags and typed NULLs (measures left
    as ``None`` become NULLs)."""
    nominal, buy, sell = (F.lit(None) if c is None else c for c in (nominal, buy, sell))
    return df.select(
        F.col("date_hkey"),
        F.lit(entity_type).alias("entity_type"),
        entity_code.cast("string").alias("entity_code"),
        source.cast("string").alias("source"),
        value.cast(DECIMAL).alias("value"),
        nominal.cast(DECIMAL).alias("nominal"),
        buy.cast(DECIMAL).alias("buy"),
        sell.cast(DECIMAL).alias("sell"),
        (F.col("load_date") if load_date is None else load_date).cast("timestamp_ntz").alias("load_date"),
    )


def currency_fact(sat: DataFrame, hub: DataFrame, hub_date: DataFrame) -> DataFrame:
    """Rate satellite joined to its currency and date hubs; not filled."""
    rows = (
        sat.join(hub.select("currency_hkey", "char_code"), "currency_hkey")
        .join(hub_date.select("date_hkey", "date_value"), F.col("rate_date") == F.col("date_value"))
    )
    return fact_shape(rows, "currency", F.col("char_code"), F.lit(RECORD_SOURCE[CURRENCIES]),
                      F.col("value"), nominal=F.col("nominal"))


def metal_fact(sat: DataFrame, hub: DataFrame, hub_date: DataFrame) -> DataFrame:
    """Metal price satellite joined to metal and date hubs; value is the sell price."""
    rows = (
        sat.join(hub.select("metal_hkey", "metal_code"), "metal_hkey")
        .join(hub_date.select("date_hkey", "date_value"), F.col("price_date") == F.col("date_value"))
    )
    return fact_shape(rows, "metal", metal_name(F.col("metal_code")), F.lit(RECORD_SOURCE[METALS]),
                      F.col("sell"), buy=F.col("buy"), sell=F.col("sell"))


def metal_names(hub: DataFrame) -> DataFrame:
    """Fact code of each hub metal: 1-4 by name, any other code as its digits."""
    return hub.select("metal_hkey", "metal_code", metal_name(F.col("metal_code")).alias("entity_code"))


def brent_observations(sat_eia: DataFrame, sat_moex: DataFrame) -> DataFrame:
    """Both Brent satellites stacked as ``(date_value, source, price)``; NULL prices kept."""
    def tag(sat, source):
        return sat.select(F.col("price_date").alias("date_value"), F.lit(source).alias("source"),
                          F.col("value").cast(DECIMAL).alias("price"))
    return tag(sat_eia, "eia").unionByName(tag(sat_moex, "moex"))


def date_bounds(observations: DataFrame) -> DataFrame:
    """One row: first and last Brent date over both sources, NULL-priced rows included."""
    return observations.agg(F.min("date_value").alias("min_date"), F.max("date_value").alias("max_date"))


def calendar(bounds: DataFrame, lo: str = "min_date", hi: str = "max_date") -> DataFrame:
    """One row per day between inclusive bounds; a NULL bound or ``lo > hi`` gives none."""
    return (
        bounds.filter(F.col(lo) <= F.col(hi))
        .select(F.explode(F.sequence(F.col(lo), F.col(hi), F.expr("INTERVAL 1 DAY"))).alias("date_value"))
    )


def calendar_grid(bounds: DataFrame, sources=BRENT_SOURCES) -> DataFrame:
    """Every calendar day of the bounds for each of the fixed Brent sources.

    The sources are a literal array exploded per day, so no join is needed.
    """
    return calendar(bounds).select(
        "date_value", F.explode(F.array(*[F.lit(s) for s in sources])).alias("source"))


def grid_observations(grid: DataFrame, observations: DataFrame) -> DataFrame:
    """Left join of the grid with each source's price; gaps become NULL."""
    return grid.join(observations, ["date_value", "source"], "left").select("date_value", "source", "price")


def _running(partition: str = "source", order: str = "date_value") -> Window:
    return Window.partitionBy(partition).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def observation_count(grid_obs: DataFrame) -> DataFrame:
    """Running count of non-null prices per source in date order (0 before the first)."""
    return grid_obs.withColumn("grp", F.count("price").over(_running()))


def forward_fill(grid_obs: DataFrame, leading_fill: float | None = 0) -> DataFrame:
    """Carries each source's last non-null price forward without limit.

    Days before a source's first price get ``leading_fill`` (0 by default, which halves the
    daily blend on those days; ``None`` leaves them NULL).
    """
    carried = F.last("price", ignorenulls=True).over(_running())
    if leading_fill is not None:
        carried = F.coalesce(carried, F.lit(leading_fill).cast(DECIMAL))
    return grid_obs.select("date_value", "source", carried.cast(DECIMAL).alias("filled"))


def smooth_gaps(grid_obs: DataFrame) -> DataFrame:
    """``(date, source, price, std, observed)``: each day's expected price and its standard deviation.

    A source is taken as a random walk seen without error, whose variance grows by ``q`` a day, the mean of
    its squared changes per day. Between two prices the expected one lies on the line between
    them, before the first and after the last it is theirs. A Brent source has a row a day.
    """
    days = Window.partitionBy("source").orderBy("date_value")
    seen = F.when(F.col("price").isNotNull(), F.struct(F.col("date_value").alias("day"), F.col("price").cast("double").alias("price")))
    before = F.last(seen, ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first(seen, ignorenulls=True).over(days.rowsBetween(0, Window.unboundedFollowing))
    rows = grid_obs.withColumn("before", before).withColumn("after", after)
    change = F.when(F.col("price").isNotNull(), F.pow(F.col("after.price") - F.col("before.price"), 2) / F.datediff("after.day", "before.day"))
    rows = rows.withColumn("q", F.avg(change).over(Window.partitionBy("source")))
    a, b = F.datediff("date_value", "before.day"), F.datediff("after.day", "date_value")
    between = F.col("before.price") + (F.col("after.price") - F.col("before.price")) * a / (a + b)
    observed = F.col("price").isNotNull()
    return rows.select(
        F.col("date_value").alias("date"), "source",
        F.when(observed, F.col("price").cast("double")).otherwise(F.coalesce(between, "before.price", "after.price")).alias("price"),
        F.when(observed, 0.0).otherwise(F.sqrt(F.col("q") * F.coalesce(a * b / (a + b), a, b))).alias("std"), observed.alias("observed"))


def known_dates(filled: DataFrame, hub_date: DataFrame) -> DataFrame:
    """Filled days that exist in the date hub, with their hash key; the rest are dropped."""
    return filled.join(hub_date.select("date_value", "date_hkey"), "date_value").select(
        "date_hkey", "date_value", "source", "filled")


def brent_fact(sat_eia: DataFrame, sat_moex: DataFrame, hub_date: DataFrame,
               build_ts: dt.datetime, leading_fill: float | None = 0) -> DataFrame:
    """Daily gap-filled Brent fact rows per source, stamped with the build time."""
    obs = brent_observations(sat_eia, sat_moex)
    grid = calendar_grid(date_bounds(obs))
    filled = forward_fill(grid_observations(grid, obs), leading_fill)
    kept = known_dates(filled, hub_date)
    return fact_shape(kept, "brent", F.col("source"), F.col("source"), F.col("filled"),
                      load_date=load_date_column(build_ts))


def market_fact(vault: dict[str, DataFrame], build_ts: dt.datetime,
                leading_fill: float | None = 0) -> DataFrame:
    """Currency, metal and Brent rows stacked into the one market fact."""
    hd = vault["hub_date"]
    return (
        currency_fact(vault["sat_currency_rate"], vault["hub_currency"], hd)
        .unionByName(metal_fact(vault["sat_metal_price"], vault["hub_metal"], hd))
        .unionByName(brent_fact(vault["sat_brent_eia_price"], vault["sat_brent_moex_price"], hd,
                                build_ts, leading_fill))
    )


# Dimension of each hub: (dimension, hub, hash key, business key).
DIMENSIONS = (
    ("dim_date", "hub_date", "date_hkey", "date_value"),
    ("dim_currency", "hub_currency", "currency_hkey", "char_code"),
    ("dim_metal", "hub_metal", "metal_hkey", "metal_code"),
    ("dim_brent", "hub_brent", "brent_hkey", "source"),
)


def dimension_rows(hub: DataFrame, hkey: str, business_key: str) -> DataFrame:
    return hub.select(hkey, business_key)


def upsert_dimension(existing: DataFrame | None, hub_rows: DataFrame, hkey: str) -> DataFrame:
    """Type 1 upsert: hub rows overwrite their hkey; existing rows missing from the hub stay."""
    if existing is None:
        return hub_rows
    return existing.join(hub_rows.select(hkey), hkey, "left_anti").unionByName(hub_rows)


def dimensions(vault: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four dimensions as fresh copies of their hubs."""
    return {dim: dimension_rows(vault[hub], hk, bk) for dim, hub, hk, bk in DIMENSIONS}


def unified_price() -> Column:
    """First non-null of sell, buy and value."""
    return F.coalesce("sell", "buy", "value")


def prices(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """The fact with its date and unified price: ``(date, entity_type, entity_code, source, price)``."""
    return fact.join(dim_date.select("date_hkey", F.col("date_value").alias("date")), "date_hkey").select(
        "date", "entity_type", "entity_code", "source", unified_price().alias("price"))
