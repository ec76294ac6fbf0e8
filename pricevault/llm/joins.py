"""Joins of a large table with one that is usually small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values up to which the smaller side is broadcast; 8 bytes each and a short key make some 20 MB.
BROADCAST_VALUES = 500_000


def join_sized(rows: DataFrame, small: DataFrame, on: str, how: str = "inner", values: Column | None = None) -> DataFrame:
    """Join ``rows`` with the checkpointed ``small``, which is broadcast if it measures small.

    ``values`` is how many values a row of ``small`` holds (by default 1). Beyond
    ``BROADCAST_VALUES`` both sides are shuffled, and adaptive execution splits a frequent key.
    """
    size = small.agg(F.sum(F.lit(1) if values is None else values)).head()[0] or 0
    return rows.join(F.broadcast(small) if size <= BROADCAST_VALUES else small, on, how)
