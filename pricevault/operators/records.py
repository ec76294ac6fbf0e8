"""Validation, typing and keying of flattened lake records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricevault.feeds import BRENT_EIA, BRENT_MOEX, BRENT_SOURCE, CURRENCIES, METALS, RECORD_SOURCE
from pricevault.functions import DECIMAL, hash_key, lenient_decimal, lenient_int, parse_day
from pricevault.sources.lake import record_fields

# Reasons of rows that stand for a whole document, not for a record.
DOCUMENT, NOT_JSON = "document", "not_json"


def _case(values: dict[str, Column], default: Column | None = None) -> Column:
    expr = None
    for feed, value in values.items():
        expr = F.when(F.col("feed") == feed, value) if expr is None else expr.when(F.col("feed") == feed, value)
    return expr if default is None else expr.otherwise(default)


def effective_date_text(r: Column | None = None) -> Column:
    """Spot Brent date text: the first non-empty of record period, envelope actual, date, target.

    The choice is made before parsing, so a bad non-empty period is not replaced.
    ``r`` is the record struct, column ``r`` by default.
    """
    r = F.col("r") if r is None else r
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in
                        (r["period"], F.col("actual"), F.col("date"), F.col("target"))])


def date_text(r: Column | None = None) -> Column:
    """The text each feed dates its records with."""
    r = F.col("r") if r is None else r
    return _case({BRENT_EIA: effective_date_text(r)}, r["date"])


def observation_date(text: Column) -> Column:
    """``date_text`` parsed in the record's own feed format only."""
    return _case({
        CURRENCIES: parse_day(text, "slash"),
        METALS: parse_day(text, "dot"),
        BRENT_EIA: parse_day(text, "iso"),
        BRENT_MOEX: parse_day(text, "iso"),
    })


def main_measure(r: Column | None = None) -> Column:
    """Each feed's price: value, sell, spot value or settle price, as a lenient decimal."""
    r = F.col("r") if r is None else r
    return _case({
        CURRENCIES: lenient_decimal(r["value"]),
        METALS: lenient_decimal(r["sell"]),
        BRENT_EIA: lenient_decimal(r["value"]),
        BRENT_MOEX: lenient_decimal(r["settle_price"]),
    })


def validate_records(records: DataFrame) -> DataFrame:
    """Typed records with a ``reason`` that is NULL for valid rows.

    Output: ``path, pos, feed, obs_date, code, m1, m2, reason`` plus any lineage columns
    (``landed_at``, ``site``) of the input. ``code`` is the char code as given, the metal
    code's digits, or 'eia' / 'moex'. ``m1, m2`` are nominal and value, buy and sell, or the
    Brent price and NULL. Rejects are 'bad_date', 'empty_code' or 'bad_code'; a measure
    that does not read as a number is NULL and does not reject its row. Rows that stand for
    documents (see ``documents_and_records``) have the reason ``DOCUMENT`` or ``NOT_JSON``.
    """
    r = F.col("r")
    metal_code = lenient_int(r["metal_code"])
    code = _case({
        CURRENCIES: r["char_code"],
        METALS: metal_code.cast("string"),
        BRENT_EIA: F.lit(BRENT_SOURCE[BRENT_EIA]),
        BRENT_MOEX: F.lit(BRENT_SOURCE[BRENT_MOEX]),
    })
    m1 = _case({
        CURRENCIES: lenient_decimal(r["nominal"]),
        METALS: lenient_decimal(r["buy"]),
    }, main_measure(r))
    m2 = _case({
        CURRENCIES: lenient_decimal(r["value"]),
        METALS: lenient_decimal(r["sell"]),
    }, F.lit(None).cast(DECIMAL))
    reason = (
        F.when(F.col("pos") == -1, F.lit(DOCUMENT)).when(F.col("pos") == -2, F.lit(NOT_JSON))
        .when(F.col("obs_date").isNull(), F.lit("bad_date"))
        .when((F.col("feed") == CURRENCIES) & (F.coalesce(r["char_code"], F.lit("")) == ""), F.lit("empty_code"))
        .when((F.col("feed") == METALS) & metal_code.isNull(), F.lit("bad_code"))
    )
    extra = [c for c in ("landed_at", "site") if c in records.columns]
    return (
        record_fields(records)
        .withColumn("obs_date", observation_date(date_text(r)))
        .select(
            "path", "pos", "feed", *extra, "obs_date",
            code.alias("code"),
            m1.cast(DECIMAL).alias("m1"),
            m2.cast(DECIMAL).alias("m2"),
            reason.alias("reason"),
        )
    )


def entity_key() -> Column:
    """The business key of a record's ``code``: char codes upper-cased, Brent sources lower-cased."""
    return _case({
        CURRENCIES: F.upper("code"),
        METALS: F.col("code"),
    }, F.lower("code"))


def first_records(checked: DataFrame, order: Sequence[str]) -> DataFrame:
    """The first valid record, in ``order``, of each feed, business key and date, with ``n_records``.

    Rejected records, and documents, are counted in one row for each feed and ``reason``. Every vault table keeps
    first rows, so all of them can be built from this small result. It is aggregated before
    the shuffle.
    """
    valid = F.col("reason").isNull()
    first = F.min_by(F.struct(*order, "m1", "m2"), F.struct(*order)).alias("first")
    # Rows are sorted by these keys, in this order: days compare fastest and differ most.
    return (checked.groupBy(F.when(valid, F.col("obs_date")).alias("obs_date"), F.when(valid, entity_key()).alias("code"), "feed", "reason")
            .agg(first, F.count("*").alias("n_records"))
            .select("feed", "reason", "code", "obs_date", "n_records", "first.*"))


def key_records(valid: DataFrame) -> DataFrame:
    """Valid records with business keys normalised and hashed.

    ``entity_key`` is the upper-cased char code, the metal code's digits or the lower-cased
    Brent source (no trimming); ``entity_hkey`` and ``date_hkey`` are the vault hash keys
    and ``record_source`` the feed's loader tag.
    """
    tag = _case({CURRENCIES: F.lit("CURR"), METALS: F.lit("METAL")}, F.lit("BRENT"))
    source = _case({feed: F.lit(src) for feed, src in RECORD_SOURCE.items()})
    return (
        valid.withColumn("entity_key", entity_key())
        .withColumn("entity_hkey", hash_key(tag, F.col("entity_key")))
        .withColumn("date_hkey", hash_key(F.lit("DATE"), F.date_format("obs_date", "yyyy-MM-dd")))
        .withColumn("record_source", source)
    )
