"""Named queries of the lake, vault and mart layers.

Each takes ``(spark, root)`` where ``root`` is a folder of Parquet input tables, reads
``lake_files`` from it and returns a lazily planned DataFrame; nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.feeds import BRENT_EIA, BRENT_FEEDS, CURRENCIES, METALS
from pricevault.functions import lenient_int
from pricevault.operators import mart, records as rec
from pricevault.operators.sketches import distinct_prices, price_sketches
from pricevault.operators.versions import price_versions
from pricevault.plans.layers import LakeLayers
from pricevault.session import fresh_location
from pricevault.sinks.tables import read_versioned, write_versioned
from pricevault.sources.lake import record_fields
from pricevault.sources.tables import read_table


def layers(spark: SparkSession, root: str, pinned: bool = False, **kwargs) -> LakeLayers:
    """The lazily built model over ``<root>/lake_files.parquet``.

    ``pinned`` checkpoints the validated records first (``LakeLayers.pin``): queries that
    combine several vault tables then parse the lake once instead of once per table.
    """
    lay = LakeLayers(read_table(spark, root, "lake_files"), **kwargs)
    return lay.pin() if pinned else lay


# ---- lake documents and records -------------------------------------------------------

def src_lake_scan(spark, root):
    return layers(spark, root).scanned.select("path", "site", "lake_key", "feed", "parsed")


def filter_route_feeds(spark, root):
    return layers(spark, root).routed.select("path", "feed")


def src_envelope_records(spark, root):
    return layers(spark, root).records.select("path", "feed", "pos", "target", "actual", "date", "record")


def filter_valid_records(spark, root):
    return layers(spark, root).checked.select(
        "path", "pos", "feed", "obs_date", "code", "m1", "m2", "reason")


def track_price_versions(spark, root):
    """Every restated price with the time it was known."""
    return price_versions(layers(spark, root).valid)


def count_distinct_prices(spark, root, period="year"):
    """About how many different prices each instrument had in a period, from stored monthly sketches."""
    stored = fresh_location(spark, "price_sketches")
    write_versioned(price_sketches(layers(spark, root).valid), stored)
    return distinct_prices(read_versioned(spark, stored), period)


def col_hash_keys(spark, root):
    return layers(spark, root).keyed.select("path", "pos", "entity_hkey", "date_hkey")


def col_parse_dates(spark, root):
    rows = record_fields(layers(spark, root).records)
    text = rec.date_text(F.col("r"))
    eia_text = F.when(F.col("feed") == BRENT_EIA, F.col("r")["period"]).otherwise(text)
    return rows.select("path", "pos", eia_text.alias("date_text"),
                       rec.observation_date(eia_text).alias("obs_date"))


def col_lenient_numbers(spark, root):
    rows = record_fields(layers(spark, root).records)
    code_int = F.when(F.col("feed") == METALS, lenient_int(F.col("r")["metal_code"]))
    return rows.select("path", "pos", rec.main_measure(F.col("r")).alias("measure"),
                       code_int.alias("code_int"))


def col_effective_date(spark, root):
    rows = record_fields(layers(spark, root).records).filter(F.col("feed") == BRENT_EIA)
    chosen = rec.effective_date_text(F.col("r"))
    return rows.select("path", "pos", chosen.alias("chosen"),
                       rec.observation_date(chosen).alias("eff_date"))


def col_normalize_keys(spark, root):
    return (layers(spark, root).keyed.filter(F.col("feed").isin(CURRENCIES, *BRENT_FEEDS))
            .select("path", "pos", F.col("entity_key").alias("norm_code")))


# ---- vault ---------------------------------------------------------------------------

def _vault_table(name):
    def query(spark, root):
        return layers(spark, root).vault[name]
    query.__name__ = name
    query.__doc__ = f"The vault table {name} as a fresh load of the whole lake would write it."
    return query


hub_currency = _vault_table("hub_currency")
hub_metal = _vault_table("hub_metal")
hub_brent = _vault_table("hub_brent")
hub_date = _vault_table("hub_date")
link_currency_date = _vault_table("link_currency_date")
link_metal_date = _vault_table("link_metal_date")
link_brent_date = _vault_table("link_brent_date")
sat_currency_rate = _vault_table("sat_currency_rate")
sat_metal_price = _vault_table("sat_metal_price")
sat_brent_eia_price = _vault_table("sat_brent_eia_price")
sat_brent_moex_price = _vault_table("sat_brent_moex_price")


# ---- mart ----------------------------------------------------------------------------

def join_currency_fact(spark, root):
    v = layers(spark, root, pinned=True).vault
    return mart.currency_fact(v["sat_currency_rate"], v["hub_currency"], v["hub_date"])


def join_metal_fact(spark, root):
    v = layers(spark, root, pinned=True).vault
    return mart.metal_fact(v["sat_metal_price"], v["hub_metal"], v["hub_date"])


def col_metal_names(spark, root):
    return mart.metal_names(layers(spark, root).vault["hub_metal"])


def _brent_obs(spark, root):
    v = layers(spark, root, pinned=True).vault
    return v, mart.brent_observations(v["sat_brent_eia_price"], v["sat_brent_moex_price"])


def union_brent_sources(spark, root):
    return _brent_obs(spark, root)[1]


def agg_date_bounds(spark, root):
    return mart.date_bounds(_brent_obs(spark, root)[1])


def gen_calendar(spark, root):
    return mart.calendar(mart.date_bounds(_brent_obs(spark, root)[1]))


def join_calendar_grid(spark, root):
    return mart.calendar_grid(mart.date_bounds(_brent_obs(spark, root)[1]))


def join_grid_observations(spark, root):
    obs = _brent_obs(spark, root)[1]
    return mart.grid_observations(mart.calendar_grid(mart.date_bounds(obs)), obs)


def win_observation_count(spark, root):
    return mart.observation_count(join_grid_observations(spark, root))


def win_forward_fill(spark, root):
    return mart.forward_fill(join_grid_observations(spark, root))


def smooth_brent_gaps(spark, root):
    """Each day's expected Brent price with its uncertainty, instead of the last price or a zero."""
    return mart.smooth_gaps(join_grid_observations(spark, root))


def join_known_dates(spark, root):
    v, obs = _brent_obs(spark, root)
    grid = mart.calendar_grid(mart.date_bounds(obs))
    return mart.known_dates(mart.forward_fill(mart.grid_observations(grid, obs)), v["hub_date"])


def mart_brent_fact(spark, root):
    lay = layers(spark, root, pinned=True)
    v = lay.vault
    return mart.brent_fact(v["sat_brent_eia_price"], v["sat_brent_moex_price"], v["hub_date"], lay.load_ts)


def union_market_fact(spark, root):
    return layers(spark, root, pinned=True).fact


def project_fact_shape(spark, root):
    return layers(spark, root, pinned=True).fact.select(*mart.FACT_COLUMNS)


def project_unified_price(spark, root):
    return layers(spark, root, pinned=True).fact.select(*mart.FACT_KEY, mart.unified_price().alias("price"))


def join_fact_dates(spark, root):
    return layers(spark, root, pinned=True).prices


def mart_dimensions_rows(dims: dict[str, DataFrame]) -> DataFrame:
    """The four dimensions stacked as ``(dim, hkey, business_key)`` text rows."""
    out = None
    for dim, _hub, hk, bk in mart.DIMENSIONS:
        bk_text = F.date_format(bk, "yyyy-MM-dd") if bk == "date_value" else F.col(bk).cast("string")
        part = dims[dim].select(F.lit(dim).alias("dim"), F.col(hk).alias("hkey"), bk_text.alias("business_key"))
        out = part if out is None else out.unionByName(part)
    return out
