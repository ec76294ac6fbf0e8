"""Lenient numeric casts: a value that does not read as a number becomes NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Prices are stored exactly; 28 digits with 10 after the point hold every provider value.
DECIMAL = DecimalType(28, 10)

_DOT_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_INTEGER = r"^\s*[+-]?\d+\s*$"


def lenient_decimal(text: Column) -> Column:
    """Decimal from a JSON number or dot-decimal text; 'NA', '', 'NaN' and '70,21' give NULL."""
    return F.when(text.rlike(_DOT_NUMBER), text.try_cast(DECIMAL))


def comma_decimal(text: Column) -> Column:
    """Decimal from provider text that uses a decimal comma ('70,2147' is 70.2147).

    More than one comma, a dot, or any other character gives NULL.
    """
    return F.when(
        text.rlike(r"^\s*[+-]?\d+(,\d+)?\s*$"),
        F.translate(text, ",", ".").try_cast(DECIMAL),
    )


def lenient_int(text: Column) -> Column:
    """Integer from integer text or a JSON integer ('02' is 2); '1.9' and 'x' give NULL."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))
