"""Bounds that cut sorted keys into ranges of about equally many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 40


def shuffle_ranges(rows: DataFrame) -> int:
    """As many ranges as a shuffle of this session has partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sampled_bounds(rows: DataFrame, key: str, ranges: int) -> list:
    """``ranges - 1`` sorted keys of ``rows``, each the lower end of a range; none for no rows.

    They come from about ``ranges * SAMPLES_PER_RANGE`` rows drawn one by one, and never from more than twice as
    many, which is all that reaches the driver. A frequent key can be several bounds, so that its
    rows can be dealt over several ranges.
    """
    wanted = ranges * SAMPLES_PER_RANGE
    drawn = rows.filter(F.rand(42) <= wanted / max(wanted, rows.count())).select(key).limit(2 * wanted)
    sample = sorted(r[0] for r in drawn.collect())
    return [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []
