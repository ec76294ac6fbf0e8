"""Named queries and jobs over the provider responses: parsing, staging, snapshots, backfill.

Each takes ``(spark, root)`` where ``root`` holds the Parquet input tables. Jobs that write
(staging tables, lake documents) take an output location; without one they write to a new
folder under the session's shared work root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.feeds import BRENT_EIA, BRENT_MOEX, BRENT_SOURCES, CURRENCIES
from pricevault.functions import comma_decimal, lenient_int
from pricevault.operators import backfill as bf
from pricevault.operators import snapshots as snap
from pricevault.operators.audit import audit_prices, provider_prices
from pricevault.operators.candles import candles, continuous_series
from pricevault.operators.credibility import credible_prices, site_claims
from pricevault.operators.deliveries import outages, response_log
from pricevault.plans.layers import LakeLayers
from pricevault.session import fresh_location
from pricevault.sinks import lake as lake_sink
from pricevault.sinks import tables
from pricevault.sources import responses as resp
from pricevault.sources.tables import read_table
from pricevault.streaming.feed_health import FEED_RESPONSES

RESPONSE_TABLES = ("rate_responses", "metal_responses", "futures_responses", "spot_responses")


def _responses(spark, root, first=None, last=None):
    """The four response tables; with bounds, only responses for days of ``[first, last]``, before any is parsed."""
    days = {"rate_responses": ("request_date", "request_date"), "metal_responses": ("date_from", "date_to")}
    found = []
    for table in RESPONSE_TABLES:
        rows = read_table(spark, root, table)
        starts, ends = days.get(table, ("start_date", "start_date"))
        if first is not None:
            rows = rows.filter(F.col(ends) >= F.lit(first))
        if last is not None:
            rows = rows.filter(F.col(starts) <= F.lit(last))
        found.append(rows)
    return found


# ---- parsing -------------------------------------------------------------------------

def src_currency_xml(spark, root):
    return resp.currency_rates(read_table(spark, root, "rate_responses")).drop("site")


def src_metal_xml(spark, root):
    return resp.metal_quotes(read_table(spark, root, "metal_responses")).drop("site")


def src_futures_json(spark, root):
    return resp.futures_quotes(read_table(spark, root, "futures_responses")).drop("site", "start_date", "fetched_at")


def src_spot_json(spark, root):
    return resp.spot_points(read_table(spark, root, "spot_responses")).drop("site", "start_date")


def col_decimal_comma(spark, root):
    rows = resp.currency_elements(read_table(spark, root, "rate_responses"))
    return rows.select("response_id", "pos", "value_text", comma_decimal(F.col("value_text")).alias("number"))


def build_futures_candles(spark, root):
    """Weekly and monthly candles of the continuous futures series."""
    return candles(continuous_series(resp.futures_quotes(read_table(spark, root, "futures_responses"))))


def _response_tables(spark, root):
    return [read_table(spark, root, f"{kind}_responses") for kind in ("rate", "metal", "futures", "spot")]


def resolve_site_prices(spark, root):
    """The most credible price of each instrument and day among what the sites were told."""
    return credible_prices(site_claims(*_response_tables(spark, root)))


def audit_lake_prices(spark, root):
    """Every landed price beside the nearest one that its site received."""
    valid = LakeLayers(read_table(spark, root, "lake_files")).valid
    return audit_prices(valid, provider_prices(*_response_tables(spark, root)))


def sessionize_outages(spark, root):
    """Each run of failed or empty responses of a site's feed, with its length and the delivery that ended it."""
    logs = [response_log(read_table(spark, root, table), feed, parser) for feed, (table, parser) in FEED_RESPONSES.items()]
    return outages(functools.reduce(DataFrame.unionByName, logs).checkpoint())


# ---- staging -------------------------------------------------------------------------

def currency_staging_rows(rate_responses: DataFrame) -> DataFrame:
    """Currency elements as staging text: request day dd/MM/yyyy, digits, dot decimals."""
    rows = resp.currency_elements(rate_responses)
    return rows.select("response_id", "pos", F.date_format("request_date", "dd/MM/yyyy").alias("date"),
                       "char_code", lenient_int(F.col("nominal_text")).cast("string").alias("nominal"),
                       resp.dot_decimal_text(F.col("value_text")).alias("value"))


def metal_staging_rows(metal_responses: DataFrame) -> DataFrame:
    """Metal records as staging text: the Date and Code attributes as written, dot decimals."""
    rows = resp.metal_elements(metal_responses)
    return rows.select("response_id", "pos", F.col("date_text").alias("date"),
                       F.col("code_text").alias("metal_code"),
                       resp.dot_decimal_text(F.col("buy_text")).alias("buy"),
                       resp.dot_decimal_text(F.col("sell_text")).alias("sell"))


def futures_staging_rows(futures_responses: DataFrame) -> DataFrame:
    """Exchange history rows as staging text, each cell as its JSON text."""
    return resp.futures_cells(futures_responses).drop("site", "ticker", "start_date", "fetched_at")


def _stage(rows: DataFrame, out: str | None, name: str) -> DataFrame:
    spark = rows.sparkSession
    out = out or fresh_location(spark, name)
    batch = rows.checkpoint(eager=True)
    tables.append(batch, out, text=False)
    return batch


def stage_currency_rates(spark, root, out=None):
    """Appends the parsed currency elements to the staging table ``out``; returns the rows appended."""
    return _stage(currency_staging_rows(read_table(spark, root, "rate_responses")), out, "rate_staging")


def stage_metal_quotes(spark, root, out=None):
    return _stage(metal_staging_rows(read_table(spark, root, "metal_responses")), out, "metal_staging")


def stage_futures_quotes(spark, root, out=None):
    return _stage(futures_staging_rows(read_table(spark, root, "futures_responses")), out, "futures_staging")


# ---- staging sinks -------------------------------------------------------------------

# Reference SQL of the staging sinks over the staging tables registered under their names:
# what each keyed table holds after the load, written as plain window queries.
STAGED_RATES_AS_TEXT_SQL = """
SELECT CAST(seq AS VARCHAR) AS seq, date, char_code, nominal, value
FROM rate_staging
"""

LAST_STAGED_RATE_SQL = """
SELECT date, char_code, nominal, value
FROM rate_staging
QUALIFY row_number() OVER (PARTITION BY date, char_code ORDER BY seq DESC) = 1
"""

LAST_STAGED_METAL_SQL = """
SELECT date, metal_code, buy, sell, seq
FROM metal_staging
QUALIFY row_number() OVER (PARTITION BY date, metal_code ORDER BY seq DESC) = 1
"""

FIRST_STAGED_RATE_SQL = """
SELECT date, upper(char_code) AS code, nominal, value, seq
FROM rate_staging
WHERE char_code IS NOT NULL AND char_code <> 'None'
QUALIFY row_number() OVER (PARTITION BY date, upper(char_code) ORDER BY seq) = 1
"""


def sink_staging_append(spark, root, out=None):
    """Appends ``rate_staging`` as text to a new staging table and reads it back."""
    out = out or fresh_location(spark, "staging_append")
    rows = read_table(spark, root, "rate_staging").select("seq", "date", "char_code", "nominal", "value")
    tables.append(rows, out, text=True)
    return spark.read.parquet(out)


def upsert_staged_rates(spark, root, out=None):
    """Last staged row per exact ``(date, char_code)`` text, written as a new table version."""
    out = out or fresh_location(spark, "rates_keyed")
    rows = read_table(spark, root, "rate_staging").select("date", "char_code", "nominal", "value", "seq")
    return tables.upsert(rows, out, ["date", "char_code"], "seq").drop("seq")


def sink_upsert(spark, root, out=None, batches: int = 1):
    """Last row per ``(date, metal_code)`` text by ``seq``; ``batches`` splits the input in seq order."""
    out = out or fresh_location(spark, "metal_keyed")
    rows = read_table(spark, root, "metal_staging").select("date", "metal_code", "buy", "sell", "seq")
    return _in_batches(rows, batches, lambda b: tables.upsert(b, out, ["date", "metal_code"], "seq"))


def sink_insert_if_absent(spark, root, out=None, batches: int = 1):
    """First row per ``(date, upper(char_code))`` by ``seq``, never overwriting a stored key."""
    out = out or fresh_location(spark, "rates_first")
    rows = (read_table(spark, root, "rate_staging")
            .filter(F.col("char_code").isNotNull() & (F.col("char_code") != "None"))
            .select("date", F.upper("char_code").alias("code"), "nominal", "value", "seq"))
    return _in_batches(rows, batches, lambda b: tables.insert_if_absent(b, out, ["date", "code"], "seq"))


def _in_batches(rows: DataFrame, batches: int, write):
    """Feeds ``rows`` to ``write`` in ``batches`` consecutive ``seq`` ranges; returns the last result."""
    if batches <= 1:
        return write(rows)
    bounds = rows.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // batches + 1
    result = None
    for i in range(batches):
        part = rows.filter((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        result = write(part)
    return result


# ---- as-of backfill ------------------------------------------------------------------

def _span(batch: DataFrame) -> tuple[dt.date, dt.date]:
    row = batch.agg(F.min("day"), F.max("day")).first()
    return row[0], row[1]


def _batches(spark, root, site=None, first=None, last=None, max_back=bf.MAX_BACK, targets=None):
    """The chosen response batches that days of ``[first, last]`` can look back to.

    With ``targets``, ``(site, feed, target)`` rows, only responses that one of them can look back to are
    parsed. Metal responses cover periods and are few; they are only bounded by ``[first, last]``.
    The batches are checkpointed, as the as-of match reads them twice.
    """
    since = None if first is None else first - dt.timedelta(days=max_back)
    rate, metal, futures, spot = _responses(spark, root, since, last)
    if targets is not None:
        reach = lambda rows, day, feed: bf.in_reach(rows, day, targets.filter(F.col("feed") == feed), max_back)
        rate = reach(rate, "request_date", CURRENCIES)
        futures, spot = reach(futures, "start_date", BRENT_MOEX), reach(spot, "start_date", BRENT_EIA)
    return bf.batches(bf.batch_records(rate, metal, futures, spot, site=site)).checkpoint(eager=True)


def _lookback(spark, root, first=None, last=None, max_back=bf.MAX_BACK):
    batch = _batches(spark, root, None, first, last, max_back)
    if first is None or last is None:
        lo, hi = _span(batch)
        first, last = first or lo, last or hi
    # Every site that asked has targets, also one whose requests all failed.
    sites = functools.reduce(DataFrame.union, [r.select("site") for r in _responses(spark, root)]).distinct()
    return bf.asof_lookback(bf.targets_between(sites, first, last), batch, max_back)


def join_asof_lookback(spark, root, first=None, last=None, max_back=bf.MAX_BACK):
    """Newest batch within ``max_back`` days of each day of ``[first, last]`` (default: the responses' span)."""
    return _lookback(spark, root, first, last, max_back).drop("records")


def agg_pack_envelope(spark, root, first=None, last=None, max_back=bf.MAX_BACK):
    return bf.pack_envelope(_lookback(spark, root, first, last, max_back)).drop("body")


def sink_lake_json(spark, root, out=None, first=None, last=None):
    """Writes every packed envelope as a lake document and reads the documents back."""
    out = out or fresh_location(spark, "lake")
    env = bf.pack_envelope(_lookback(spark, root, first, last))
    docs = env.select("site", F.concat(F.lit("historical/"), "feed", F.lit("/"), "target",
                                       F.lit(".json")).alias("lake_key"), "body")
    lake_sink.write_documents(docs, out)
    return read_envelopes(lake_sink.read_documents(spark, out))


def read_envelopes(docs: DataFrame) -> DataFrame:
    """``(site, feed, target, actual, n_records)`` of historical envelope documents."""
    feed_re = r"^lake/([^/]+)/historical/([^/]+)/[^/]+\.json$"
    env = F.from_json("body", "struct<target:string,actual:string,records:array<string>>")
    return docs.select(
        F.regexp_extract("path", feed_re, 1).alias("site"),
        F.regexp_extract("path", feed_re, 2).alias("feed"),
        env["target"].alias("target"), env["actual"].alias("actual"),
        F.size(env["records"]).cast("int").alias("n_records"))


def _lake_range(lake: DataFrame) -> tuple[dt.date, dt.date]:
    row = bf.historical_days(lake).agg(F.min("day"), F.max("day")).first()
    return row[0], row[1]


# Reference SQL of join_missing_days with its default range (the span of the landed
# historical days), over lake_files registered under its name.
MISSING_DAYS_SQL = r"""
WITH hist AS (
    SELECT regexp_extract(path, '^lake/([^/]+)/historical/(currencies|metals|brent_eia|brent_moex)/(\d{4}-\d{2}-\d{2})\.json$', 1) AS site,
           regexp_extract(path, '^lake/([^/]+)/historical/(currencies|metals|brent_eia|brent_moex)/(\d{4}-\d{2}-\d{2})\.json$', 2) AS feed,
           CAST(try_strptime(regexp_extract(path, '^lake/([^/]+)/historical/(currencies|metals|brent_eia|brent_moex)/(\d{4}-\d{2}-\d{2})\.json$', 3), '%Y-%m-%d') AS DATE) AS day
    FROM lake_files
),
present AS (SELECT site, feed, day FROM hist WHERE day IS NOT NULL),
bounds AS (SELECT min(day) AS lo, max(day) AS hi FROM present),
sites AS (SELECT DISTINCT split_part(path, '/', 2) AS site FROM lake_files),
feeds AS (SELECT unnest(['currencies', 'metals', 'brent_eia', 'brent_moex']) AS feed),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds)
SELECT s.site, f.feed, d.day
FROM sites s, feeds f, days d
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.site = s.site AND p.feed = f.feed AND p.day = d.day)
"""


def join_missing_days(spark, root, first=None, last=None, retry_empty=False):
    """Missing historical documents of ``[first, last]`` (default: the lake's historical span)."""
    lake = read_table(spark, root, "lake_files")
    if first is None or last is None:
        lo, hi = _lake_range(lake)
        first, last = first or lo, last or hi
    return bf.missing_days(lake, first, last, retry_empty)


def col_partition_labels(spark, root, first=None, last=None):
    return bf.partition_labels(join_missing_days(spark, root, first, last))


def backfill_lake(spark: SparkSession, root: str, out: str | None = None, site: str | None = None,
                  first: dt.date | None = None, last: dt.date | None = None,
                  max_back: int = bf.MAX_BACK, retry_empty: bool = False) -> DataFrame:
    """Lands an as-of envelope for every missing ``(site, feed, day)`` of ``[first, last]``.

    Existing documents, in ``lake_files`` or already written to ``out``, are never
    rewritten, so a second run over the same range writes nothing. Returns one row per
    document written: ``site, feed, target, actual, n_records``.
    """
    out = out or fresh_location(spark, "lake")
    lake = read_table(spark, root, "lake_files")
    landed = lake.select("path", "body").unionByName(lake_sink.read_documents(spark, out).select("path", "body"))
    if first is None or last is None:
        lo, hi = _lake_range(lake)
        first, last = first or lo, last or hi
    sites = bf.lake_sites(lake)
    if site is not None:
        sites = sites.filter(F.col("site") == site)
    missing = bf.missing_days(landed, first, last, retry_empty, sites=sites).withColumnRenamed("day", "target").checkpoint(eager=True)
    batch = _batches(spark, root, site, first, last, max_back, missing)
    env = bf.pack_envelope(bf.asof_lookback(missing, batch, max_back)).checkpoint(eager=True)
    docs = env.select("site", F.concat(F.lit("historical/"), "feed", F.lit("/"), "target",
                                       F.lit(".json")).alias("lake_key"), "body")
    if not env.isEmpty():
        lake_sink.write_documents(docs, out)
    return env.select("site", "feed", F.to_date("target").alias("target"),
                      F.to_date("actual").alias("actual"), "n_records")


# ---- daily snapshots -----------------------------------------------------------------

def _default_site_day(spark, root, site=None, day=None):
    """The given site and day, else the first site and its newest successful rate request day."""
    rates = read_table(spark, root, "rate_responses").filter(F.col("http_status") == 200)
    if site is None:
        site = rates.agg(F.min("site")).first()[0]
    if day is None:
        day = rates.filter(F.col("site") == site).agg(F.max("request_date")).first()[0]
    return site, day


def topk_latest_snapshot(spark, root, site=None, as_of=None, lookback: int = 14):
    site, as_of = _default_site_day(spark, root, site, as_of)
    futures = resp.futures_quotes(read_table(spark, root, "futures_responses"))
    spot = resp.spot_points(read_table(spark, root, "spot_responses"))
    return snap.latest_brent(spot, futures, site, as_of, lookback, BRENT_SOURCES)


def land_daily_snapshots(spark, root, out=None, site=None, as_of=None):
    """Lands the day's currency, metal and latest Brent snapshots for one site; returns ``(key, n_records)``."""
    out = out or fresh_location(spark, "lake")
    site, as_of = _default_site_day(spark, root, site, as_of)
    # The documents read these several times; a site's own responses are few.
    rate, metal, futures, spot = [t.filter(F.col("site") == site).checkpoint() for t in _responses(spark, root)]
    docs = snap.daily_documents(rate, metal, futures, spot, site, as_of)
    docs = docs.checkpoint(eager=True)
    lake_sink.write_documents(docs.select(F.lit(site).alias("site"), "lake_key", "body"), out)
    return docs.select(F.col("lake_key").alias("key"), "n_records")


def sink_dual_write(spark, root, staging=None, lake_out=None, site=None, day=None):
    """Parses one site's currency responses of a day once, upserts them into the staging
    table keyed ``(date, char_code)`` and lands them as ``currencies/<day>.json``."""
    site, day = _default_site_day(spark, root, site, day)
    staging = staging or fresh_location(spark, "rate_staging_keyed")
    lake_out = lake_out or fresh_location(spark, "lake")
    rates = read_table(spark, root, "rate_responses").filter(
        (F.col("site") == site) & (F.col("request_date") == F.lit(day)))
    batch = resp.currency_rates(rates).drop("site").checkpoint(eager=True)
    text = batch.select(F.date_format("date", "dd/MM/yyyy").alias("date"), "char_code",
                        F.col("nominal").cast("string").alias("nominal"),
                        F.col("value").cast("string").alias("value"), "response_id", "pos")
    tables.upsert(text, staging, ["date", "char_code"], ["response_id", "pos"])
    lake_sink.write_documents(snap.currency_snapshot(batch, site, day), lake_out)
    return batch.select("response_id", "pos", F.date_format("date", "dd/MM/yyyy").alias("date"),
                        "char_code", "nominal", "value")
