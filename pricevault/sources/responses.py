"""Provider responses: currency and metal XML, futures and spot JSON, parsed in the JVM.

Every parser keeps only successful (HTTP 200) responses and returns one row per element of
the payload with ``response_id`` and ``pos``, the element's 0-based position. XML payloads
are windows-1251 bytes; they are decoded with Spark's ``decode`` (which needs
``spark.sql.legacy.javaCharsets`` for that charset) and read with ``from_xml``. JSON
payloads are read with ``from_json``; a field declared as string keeps a JSON number's
own text, so measures are cast exactly later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricevault.functions import comma_decimal, lenient_decimal, lenient_int, parse_day
from pricevault.sources.lake import computed_once

XML_CHARSET = "windows-1251"

_DECLARED = r"""^[^>]*encoding\s*=\s*["']([^"']*)"""


def xml_text(payload: Column) -> Column:
    """The text of an XML payload in the encoding its prolog declares, UTF-8 or else windows-1251."""
    declared = F.lower(F.regexp_extract(F.decode(F.substring(payload, 1, 200), "ISO-8859-1"), _DECLARED, 1))
    return F.when(declared.isin("utf-8", "utf8"), F.decode(payload, "UTF-8")).otherwise(F.decode(payload, XML_CHARSET))


_VALUTE = "Valute array<struct<CharCode:string,Nominal:string,Value:string>>, _Date string"
_NAMED = "Valute array<struct<CharCode:string,NumCode:string,Name:string,Nominal:string>>"
_RECORD = "Record array<struct<_Date:string,_Code:string,Buy:string,Sell:string>>"
_HISTORY = "struct<history:struct<columns:array<string>,data:array<array<string>>>>"
_SPOT = "struct<response:struct<data:array<struct<period:string,series:string,value:string>>>>"

# Exchange history columns and the names the quotes use for them.
FUTURES_COLUMNS = {
    "TRADEDATE": "date", "OPEN": "open", "LOW": "low", "HIGH": "high", "CLOSE": "close",
    "SETTLEPRICE": "settle_price", "VOLUME": "volume", "WAPRICE": "waprice",
}


def enable_charsets(spark) -> None:
    """Lets ``decode`` use every Java charset (windows-1251 among them)."""
    if spark.conf.get("spark.sql.legacy.javaCharsets", "false").lower() != "true":
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def _ok(responses: DataFrame) -> DataFrame:
    return responses.filter(F.col("http_status") == 200)


def _xml_text(responses: DataFrame) -> Column:
    enable_charsets(responses.sparkSession)
    return xml_text(F.col("payload"))


def currency_elements(responses: DataFrame) -> DataFrame:
    """``response_id, site, request_date, pos, char_code, nominal_text, value_text``.

    One row per ``Valute`` element of each successful response, children read by name.
    """
    parsed = computed_once(_ok(responses), "x", F.from_xml(_xml_text(responses), _VALUTE))
    return parsed.select(
        "response_id", "site", "request_date", F.posexplode("x.Valute").alias("pos", "v")
    ).select("response_id", "site", "request_date", F.col("pos").cast("int").alias("pos"),
             F.col("v.CharCode").alias("char_code"), F.col("v.Nominal").alias("nominal_text"),
             F.col("v.Value").alias("value_text"))


def currency_rates(responses: DataFrame) -> DataFrame:
    """Typed currency rows: ``response_id, pos, date, char_code, nominal, value`` (+ ``site``).

    ``date`` is the day the request asked for, not the XML's own ``Date``; the value text
    uses a decimal comma.
    """
    return currency_elements(responses).select(
        "response_id", "pos", F.col("request_date").alias("date"), "char_code",
        lenient_int(F.col("nominal_text")).alias("nominal"),
        comma_decimal(F.col("value_text")).alias("value"), "site")


def currency_names(responses: DataFrame) -> DataFrame:
    """``char_code, num_code, name, nominal, n_names``: each currency as its latest element names it.

    The latest is the last element of the newest request day, then of the highest response id.
    ``n_names`` counts the different names the currency had.
    """
    text = lambda c: F.nullif(F.col(c), F.lit(""))
    parsed = computed_once(_ok(responses), "x", F.from_xml(_xml_text(responses), _NAMED))
    found = parsed.select("response_id", "request_date", F.posexplode("x.Valute").alias("pos", "v"))
    named = found.select("response_id", "request_date", "pos", text("v.CharCode").alias("char_code"), text("v.NumCode").alias("num_code"),
                         text("v.Name").alias("name"), lenient_int(F.col("v.Nominal")).alias("nominal"))
    latest = F.max_by(F.struct("num_code", "name", "nominal"), F.struct("request_date", "response_id", "pos"))
    return (named.filter("char_code IS NOT NULL").groupBy("char_code")
            .agg(latest.alias("latest"), F.count_distinct("name").alias("n_names"))
            .select("char_code", "latest.*", "n_names"))


def metal_elements(responses: DataFrame) -> DataFrame:
    """``response_id, site, pos, date_text, code_text, buy_text, sell_text`` per ``Record``."""
    parsed = computed_once(_ok(responses), "x", F.from_xml(_xml_text(responses), _RECORD))
    return parsed.select("response_id", "site", F.posexplode("x.Record").alias("pos", "r")).select(
        "response_id", "site", F.col("pos").cast("int").alias("pos"),
        F.col("r._Date").alias("date_text"), F.col("r._Code").alias("code_text"),
        F.col("r.Buy").alias("buy_text"), F.col("r.Sell").alias("sell_text"))


def metal_quotes(responses: DataFrame) -> DataFrame:
    """Typed metal rows ``response_id, pos, date, metal_code, buy, sell`` (+ ``site``).

    A record whose date or code does not read is dropped; unknown codes are kept.
    """
    return (metal_elements(responses)
            .select("response_id", "pos", parse_day(F.col("date_text"), "dot").alias("date"),
                    lenient_int(F.col("code_text")).alias("metal_code"),
                    comma_decimal(F.col("buy_text")).alias("buy"),
                    comma_decimal(F.col("sell_text")).alias("sell"), "site")
            .filter(F.col("date").isNotNull() & F.col("metal_code").isNotNull()))


def futures_cells(responses: DataFrame) -> DataFrame:
    """``response_id, site, ticker, start_date, fetched_at, pos`` and each quote field as JSON text.

    Cells are matched to ``history.columns`` by position and picked by name, so column
    order does not matter; an absent name or a short row gives NULL.
    """
    parsed = computed_once(_ok(responses), "h", F.from_json("payload", _HISTORY)["history"])
    rows = parsed.select("response_id", "site", "ticker", "start_date", "fetched_at", F.col("h.columns").alias("columns"),
                         F.posexplode("h.data").alias("pos", "row"))
    picks = []
    for name, field in FUTURES_COLUMNS.items():
        idx = F.array_position("columns", name)
        picks.append(F.when(idx > 0, F.try_element_at("row", idx.cast("int"))).alias(field))
    return rows.select("response_id", "site", "ticker", "start_date", "fetched_at",
                       F.col("pos").cast("int").alias("pos"), *picks)


def futures_quotes(responses: DataFrame) -> DataFrame:
    """Typed daily futures rows by column name (+ ``site``, ``start_date``, ``fetched_at``)."""
    measures = [lenient_decimal(F.col(c)).alias(c)
                for c in ("open", "low", "high", "close", "settle_price")]
    return futures_cells(responses).select(
        "response_id", "pos", "ticker", parse_day(F.col("date"), "iso").alias("date"), *measures,
        F.when(F.col("volume").rlike(r"^\s*[+-]?\d+\s*$"), F.col("volume").try_cast("bigint")).alias("volume"),
        lenient_decimal(F.col("waprice")).alias("waprice"), "site", "start_date", "fetched_at")


def spot_points(responses: DataFrame) -> DataFrame:
    """``response_id, pos, period, period_date, value, value_num`` (+ ``site``, ``start_date``)."""
    parsed = computed_once(_ok(responses), "data", F.from_json("payload", _SPOT)["response"]["data"])
    return parsed.select("response_id", "site", "start_date", F.posexplode("data").alias("pos", "p")).select(
        "response_id", F.col("pos").cast("int").alias("pos"), F.col("p.period").alias("period"),
        parse_day(F.col("p.period"), "iso").alias("period_date"), F.col("p.value").alias("value"),
        lenient_decimal(F.col("p.value")).alias("value_num"), "site", "start_date")


def dot_decimal_text(text: Column) -> Column:
    """Provider decimal-comma text as plain dot-decimal text; NULL when it is not a number."""
    return F.when(comma_decimal(text).isNotNull(), F.trim(F.translate(text, ",", ".")))

