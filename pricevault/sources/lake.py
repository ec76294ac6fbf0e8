"""Lake documents: scan, route by feed and flatten their record lists.

A lake file is ``lake/<site>/<key>``. Historical keys are ``historical/<feed>/<day>.json`` and
hold an envelope ``{"target", "actual", "records": [...]}``; currencies and metals may also be
a bare array of records. Precedence between documents is ascending path (byte order), and
between records the position in the list, so every later step carries ``(path, pos)``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricevault.feeds import BRENT_FEEDS, FEEDS, HISTORICAL_PREFIXES

_ENVELOPE = "struct<target:string,actual:string,date:string,records:array<string>>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Every field any feed's record uses, read as text so that lenient casts decide later.
RECORD_FIELDS = (
    "date", "char_code", "nominal", "value", "metal_code", "buy", "sell",
    "period", "series", "open", "low", "high", "close", "settle_price", "volume", "waprice",
)
RECORD_SCHEMA = "struct<" + ",".join(f"`{f}`:string" for f in RECORD_FIELDS) + ">"


def computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with ``value`` as column ``name``, for values that are dear to compute.

    Spark copies a plain column's expression into every later filter and, so, computes it again; it
    does not copy what a generator makes.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def is_json_document(body: Column) -> Column:
    """Whether a text is exactly one JSON object or array, of any size.

    As the first of two elements of an array it parses back as one element only if it is one
    whole value. Texts nested more than about 1,000 deep or with numbers of more than 1,000 digits
    count as not JSON, as Spark's parser refuses them.
    """
    items = F.from_json(F.concat(F.lit("["), body, F.lit(",0]")), "array<string>", _STRICT)
    return F.coalesce((F.size(items) == 2) & body.rlike(r"^\s*[\[{]"), F.lit(False))


def _document(body: Column) -> Column:
    """A body parsed in one pass: lists of two, led by its envelope or, of a bare array, its elements.

    The second element is one of the parser's own, see ``is_json_document``.
    """
    bare = body.rlike(r"^\s*\[")
    led = lambda second: F.concat(F.lit("["), body, F.lit(f",{second}]"))
    return F.struct(F.when(~bare, F.from_json(led("{}"), f"array<{_ENVELOPE}>", _STRICT)).alias("envelopes"),
                    F.when(bare, F.from_json(led("[]"), "array<array<string>>", _STRICT)).alias("arrays"))


def scan_lake(lake_files: DataFrame) -> DataFrame:
    """One row per ``.json`` lake file with its site, key, historical feed and parse flag.

    Files that are not ``.json`` (partial ``.json.tmp`` copies, manifests) are left out.
    ``parsed`` is false for a body that is not one JSON object or array; such files stay in
    this listing and every later step skips them. ``envelope`` and ``items`` hold the parsed
    object or array, the other is NULL.
    """
    feed_re = r"^historical/(" + "|".join(FEEDS) + r")/[^/]+\.json$"
    first = lambda name: F.when(F.size(f"document.{name}") == 2, F.col(f"document.{name}")[0])
    return (
        computed_once(lake_files.filter(F.col("path").endswith(".json")), "document", _document(F.col("body")))
        .withColumn("site", F.split_part("path", F.lit("/"), F.lit(2)))
        .withColumn("lake_key", F.regexp_extract("path", r"^lake/[^/]*/(.*)$", 1))
        .withColumn("feed", F.nullif(F.regexp_extract("lake_key", feed_re, 1), F.lit("")))
        .withColumn("envelope", first("envelopes")).withColumn("items", first("arrays"))
        .withColumn("parsed", F.col("envelope").isNotNull() | F.col("items").isNotNull())
        .drop("document", "body")
    )


def feed_of_key(prefixes: Iterable[str] = HISTORICAL_PREFIXES) -> Column:
    """The feed named by the prefix that ``lake_key`` starts with, else NULL."""
    feed = None
    for prefix in prefixes:
        name = prefix.rstrip("/").split("/")[-1]
        cond = F.col("lake_key").startswith(prefix)
        feed = F.when(cond, F.lit(name)) if feed is None else feed.when(cond, F.lit(name))
    return feed


def route_feeds(scanned: DataFrame, prefixes: Iterable[str] = HISTORICAL_PREFIXES) -> DataFrame:
    """Parsed documents under one of ``prefixes``, tagged with the feed that loads them.

    The feed is the folder name after ``historical/``; matching is exact and case-sensitive.
    Daily snapshots outside ``historical/`` are not loaded unless their prefix is passed.
    """
    return (
        scanned.filter("parsed")
        .withColumn("feed", feed_of_key(prefixes))
        .filter(F.col("feed").isNotNull())
    )


def _record_list() -> Column:
    """The JSON texts of a document's records: the envelope's, or a bare array of currencies or metals."""
    return F.when(F.col("envelope").isNotNull(), F.col("envelope.records")).when(~F.col("feed").isin(*BRENT_FEEDS), F.col("items"))


def _exploded(documents: DataFrame, records: Column) -> DataFrame:
    cols = [c for c in ("landed_at", "site") if c in documents.columns]
    return documents.select("path", "feed", "parsed", *cols, *[F.col("envelope")[c].alias(c) for c in ("target", "actual", "date")],
                            F.posexplode(records).alias("pos", "record"))


def envelope_records(routed: DataFrame) -> DataFrame:
    """One row per record of each routed document: ``path, feed, pos, target, actual, date, record``.

    A bare array is the record list of a currencies or metals document; a Brent bare array
    has no records. Otherwise the list is the envelope's ``records``; NULL or absent means
    none. ``record`` is the record's JSON text with its field order kept.
    """
    return _exploded(routed, _record_list()).drop("parsed")


def documents_and_records(scanned: DataFrame, prefixes: Iterable[str] = HISTORICAL_PREFIXES) -> DataFrame:
    """The rows of ``envelope_records`` and one for each document, in one pass over the lake.

    A document's own row has ``pos`` -1 if it parsed and -2 if not; its ``feed`` is NULL if none loads it.
    """
    routed = scanned.withColumn("feed", F.when(F.col("parsed"), feed_of_key(prefixes)))
    own = F.array(F.lit(None).cast("string"))
    records = F.when(F.col("feed").isNotNull(), F.concat(own, F.coalesce(_record_list(), F.array().cast("array<string>")))).otherwise(own)
    return _exploded(routed, records).withColumn(
        "pos", F.when(F.col("pos") > 0, F.col("pos") - 1).when(F.col("parsed"), -1).otherwise(-2)).drop("parsed")


def record_fields(records: DataFrame) -> DataFrame:
    """Adds ``r``, the record's fields as text (a JSON number keeps its digits)."""
    return computed_once(records, "r", F.from_json("record", RECORD_SCHEMA))
