"""Storage jobs of the model: load the vault, stream it, publish the mart, check integrity.

Tables are Parquet folders under a root location: ``<root>/vault/<table>`` (insert-only),
``<root>/mart/<dim>`` and ``<root>/mart/fact_market`` (versioned, see
``pricevault.sinks.tables``).
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.operators import integrity, mart, vault
from pricevault.plans.feed_queries import backfill_lake
from pricevault.plans.layers import LakeLayers
from pricevault.session import fresh_location
from pricevault.sinks import tables
from pricevault.sinks.lake import read_documents
from pricevault.sources.tables import read_table


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def load_vault_tables(layers: LakeLayers, root: str, parallel: int = 4) -> dict[str, int]:
    """Appends every vault table's new keys under ``<root>/vault``: hubs first, then links,
    then satellites. Returns the rows each table gained.

    The tables of one group do not depend on each other, so their jobs are submitted
    together (up to ``parallel`` at once) and the scheduler runs their tasks side by side.
    """
    added = {}
    for group in (vault.HUBS, vault.LINKS, vault.SATELLITES):
        def load(name):
            return name, tables.append_new_keys(layers.vault[name], f"{root}/vault/{name}", vault.VAULT_KEYS[name])
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            added.update(pool.map(load, group))
    return added


def vault_counts(spark: SparkSession, root: str, extra: dict[str, int] | None = None) -> DataFrame:
    """``(table_name, row_count)`` of the eleven vault tables under ``root`` and any ``extra`` counts."""
    counts = []
    for name in vault.VAULT_TABLES:
        path = f"{root}/vault/{name}"
        counts.append((name, spark.read.parquet(path).count() if tables.exists(spark, path) else 0))
    counts += list((extra or {}).items())
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def read_vault(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{root}/vault/{name}") for name in vault.VAULT_TABLES}


def load_vault(spark: SparkSession, data: str, root: str | None = None,
               load_ts: dt.datetime | None = None) -> DataFrame:
    """Loads every landed historical document of ``<data>/lake_files`` into the vault at ``root``.

    Precedence is ``(path, pos)`` and the run has one ``load_date``. A rerun over the same
    files inserts nothing. Returns the row count of each vault table after the run, and the
    run's ``skipped_files`` (``.json`` files that are not JSON) and ``rejected_records``.
    """
    root = root or fresh_location(spark, "warehouse")
    lay = LakeLayers(read_table(spark, data, "lake_files"), load_ts=load_ts or _now()).pin()
    load_vault_tables(lay, root)
    return vault_counts(spark, root, {"skipped_files": lay.skipped_files(), "rejected_records": lay.rejected_records()})


def refresh_market(spark: SparkSession, data: str, root: str | None = None,
                   first: dt.date = dt.date(2025, 1, 1), last: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Fills the lake's gaps of ``[first, last]``, loads the vault and publishes the mart in one job.

    New documents are written to ``<root>/lake`` and loaded together with ``<data>/lake_files``,
    in one ascending path order. Returns the fact without its load date. A second run over
    the same ``root`` lands nothing and returns the same rows.
    """
    root = root or fresh_location(spark, "warehouse")
    backfill_lake(spark, data, f"{root}/lake", first=first, last=last)
    files = read_table(spark, data, "lake_files").select("path", "body").unionByName(
        read_documents(spark, f"{root}/lake").select("path", "body"))
    load_vault_tables(LakeLayers(files, load_ts=_now()).pin(), root)
    return publish_mart(read_vault(spark, root), root).drop("load_date")


def publish_dimensions(vault_tables: dict[str, DataFrame], root: str) -> None:
    """Upserts the four dimensions from the hubs.

    Dimensions are Type 1: a hub row overwrites its hash key's business key, rows whose hub
    row is gone stay.
    """
    for dim, hub, hk, bk in mart.DIMENSIONS:
        path = f"{root}/mart/{dim}"
        current = tables.read_versioned(vault_tables[hub].sparkSession, path)
        rows = mart.upsert_dimension(current, mart.dimension_rows(vault_tables[hub], hk, bk), hk)
        tables.write_versioned(rows.checkpoint(eager=True) if current is not None else rows, path)


def publish_mart(vault_tables: dict[str, DataFrame], root: str, build_ts: dt.datetime | None = None) -> DataFrame:
    """Upserts the dimensions, then replaces the fact in one version switch.

    Readers of the fact see the old or the new version, never a mix.
    """
    publish_dimensions(vault_tables, root)
    fact = mart.market_fact(vault_tables, build_ts or _now())
    version = tables.write_versioned(fact, f"{root}/mart/fact_market")
    return fact.sparkSession.read.parquet(f"{root}/mart/fact_market/v={version}")


def update_fact(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Loads new lake ``files`` into the vault at ``root`` and changes only the fact rows they affect.

    Returns the changed rows with ``change`` ('insert' or 'update') and ``old_value``. Currency and metal rows
    come from what the vault gained since the fact was published, also in a run that failed before this one; Brent
    is filled anew, as a price can change all days up to the next. The new fact is one version, so that
    readers see the old or the new one, never a mix.
    """
    path = f"{root}/mart/fact_market"
    stored = tables.read_versioned(spark, path)
    since = stored.agg(F.max("load_date")).head()[0]
    load_vault_tables(LakeLayers(files, load_ts=_now()).pin(), root)
    loaded = read_vault(spark, root)
    publish_dimensions(loaded, root)
    gained = {name: loaded[name] if since is None else loaded[name].filter(F.col("load_date") > vault.load_date_column(since))
              for name in ("sat_currency_rate", "sat_metal_price")}
    measures = ["value", "nominal", "buy", "sell"]
    old = stored.select(*mart.FACT_KEY, F.struct(*measures).alias("old"))
    changes = (mart.market_fact({**loaded, **gained}, _now()).join(old, list(mart.FACT_KEY), "left")
               .filter(F.col("old").isNull() | ~F.col("old").eqNullSafe(F.struct(*measures))).checkpoint())
    kept = stored.join(changes.select(*mart.FACT_KEY), list(mart.FACT_KEY), "left_anti")
    tables.write_versioned(kept.unionByName(changes.select(*mart.FACT_COLUMNS)), path)
    return changes.select(*mart.FACT_KEY, F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"), *measures,
                          F.col("old.value").alias("old_value"))


def refresh_fact_changes(spark: SparkSession, data: str, root: str | None = None, cut: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Publishes the fact of the lake files landed before ``cut``, updates it with the others and returns the changes."""
    root = root or fresh_location(spark, "warehouse")
    files = read_table(spark, data, "lake_files")
    before = F.col("landed_at") < vault.load_date_column(cut)
    load_vault_tables(LakeLayers(files.filter(before), load_ts=_now()).pin(), root)
    publish_mart(read_vault(spark, root), root)
    return update_fact(spark, files.filter(~before), root)


def read_mart(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    out = {dim: tables.read_versioned(spark, f"{root}/mart/{dim}") for dim, *_ in mart.DIMENSIONS}
    out["fact_market"] = tables.read_versioned(spark, f"{root}/mart/fact_market")
    return out


def build_mart(spark: SparkSession, data: str, root: str | None = None) -> DataFrame:
    """Loads what ``<data>/lake_files`` adds to the vault at ``root`` and publishes the mart from it."""
    root = root or fresh_location(spark, "warehouse")
    load_vault(spark, data, root)
    return publish_mart(read_vault(spark, root), root)


def src_table_scan(spark: SparkSession, data: str, root: str | None = None) -> DataFrame:
    """Every row of the mart's five stored tables, after a build, in one shape.

    ``row_key`` is a dimension's hash key or the fact's key parts joined by ``|``.
    """
    root = root or fresh_location(spark, "warehouse")
    build_mart(spark, data, root)
    stored = read_mart(spark, root)
    measures = ("value", "nominal", "buy", "sell")
    rows = stored["fact_market"].select(F.lit("fact_market_prices").alias("table_name"), F.concat_ws("|", *mart.FACT_KEY).alias("row_key"),
                                        F.lit(None).cast("string").alias("business_key"), *measures)
    for dim, _, hkey, key in mart.DIMENSIONS:
        rows = rows.unionByName(stored[dim].select(
            F.lit(dim).alias("table_name"), F.col(hkey).alias("row_key"), F.col(key).cast("string").alias("business_key"),
            *[F.lit(None).cast("decimal(28,10)").alias(m) for m in measures]))
    return rows


def mart_dimensions(spark: SparkSession, data: str, root: str | None = None) -> DataFrame:
    """The dimensions after a build, stacked as ``(dim, hkey, business_key)`` text rows."""
    from pricevault.plans.model_queries import mart_dimensions_rows
    root = root or fresh_location(spark, "warehouse")
    build_mart(spark, data, root)
    return mart_dimensions_rows(read_mart(spark, root))


def check_integrity(spark: SparkSession, data: str, root: str | None = None) -> DataFrame:
    """Key, null and reference violations of every vault and mart table after a build."""
    root = root or fresh_location(spark, "warehouse")
    build_mart(spark, data, root)
    return integrity.check(read_vault(spark, root), read_mart(spark, root))


def sink_full_refresh(spark: SparkSession, data: str, root: str | None = None) -> DataFrame:
    """Replaces the whole fact with a fresh build as one new version and reads it back."""
    root = root or fresh_location(spark, "warehouse")
    lay = LakeLayers(read_table(spark, data, "lake_files")).pin()
    version = tables.write_versioned(lay.fact, f"{root}/mart/fact_market")
    return spark.read.parquet(f"{root}/mart/fact_market/v={version}")
