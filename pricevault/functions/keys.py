"""Surrogate hash keys of the vault."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the UTF-8 parts joined by '|'.

    A NULL part counts as empty text and the separator is not escaped, so ('A', NULL, 'B')
    and ('A', '', 'B') share a key. ``concat_ws`` would skip NULL parts together with their
    separator, hence the explicit ``coalesce``.
    """
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    return F.md5(F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols]))
