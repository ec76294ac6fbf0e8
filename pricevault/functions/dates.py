"""Strict parsing of the three date spellings used by the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each feed writes dates one way: currency records d/M/yyyy, metal records d.M.yyyy,
# Brent records and envelopes yyyy-M-d. Day and month take one or two digits, the year four.
FORMATS = {
    "slash": (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
    "dot": (r"^\d{1,2}\.\d{1,2}\.\d{4}$", "d.M.yyyy"),
    "iso": (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
}


def parse_day(text: Column, style: str) -> Column:
    """Date from ``text`` in one spelling ('slash', 'dot' or 'iso'); NULL when it does not fit.

    The pattern guard rejects surrounding text and two-digit years; ``try_to_date`` then
    rejects impossible days such as 31/02/2025.
    """
    pattern, fmt = FORMATS[style]
    return F.when(text.rlike(pattern), F.try_to_date(text, fmt))
