"""The lake-to-prices chain as lazily built DataFrames.

``LakeLayers`` derives every layer from one ``lake_files`` DataFrame without writing
anything: scan, routing, records, validation, keys, the eleven vault tables, the
dimensions, the market fact and the ``prices`` every analysis starts from. Each layer is
built once per instance, so a query that uses a layer twice plans the same subtree and
Spark can reuse its exchange.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricevault.feeds import HISTORICAL_PREFIXES
from pricevault.operators import mart, records, vault
from pricevault.sources import lake


class LakeLayers:
    """Layers of the market-data model over landed lake files.

    ``order`` is the record precedence: ``("path", "pos")`` for batch loads,
    ``("landed_at", "path", "pos")`` when files count in arrival order.
    """

    def __init__(self, lake_files: DataFrame, load_ts: dt.datetime | None = None,
                 order: Sequence[str] = vault.DEFAULT_ORDER,
                 prefixes: Sequence[str] = HISTORICAL_PREFIXES,
                 leading_fill: float | None = 0):
        self.lake_files = lake_files
        self.load_ts = load_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.order = tuple(order)
        self.prefixes = tuple(prefixes)
        self.leading_fill = leading_fill

    def pin(self) -> "LakeLayers":
        """Materialises the first record per feed, business key and date, and counts of documents.

        Queries that combine several vault tables call this first: all of them, and the run's
        counts, then come from one small checkpoint, made in one pass over the lake. No copy of
        the lake is made, and a lost executor does not force a re-parse.
        """
        rows = records.validate_records(lake.documents_and_records(self.scanned, self.prefixes))
        firsts = records.first_records(rows, self.order).checkpoint(eager=True)
        for name in ("vault", "dimensions", "fact", "prices"):
            self.__dict__.pop(name, None)
        self.__dict__.update(firsts=firsts, keyed=records.key_records(firsts.filter("reason IS NULL")),
                             routed=firsts.filter((F.col("reason") == records.DOCUMENT) & F.col("feed").isNotNull()))
        return self

    def _counted(self, reasons: Column) -> int:
        return self.firsts.filter(reasons).agg(F.sum("n_records")).first()[0] or 0

    def skipped_files(self) -> int:
        """How many ``.json`` files of the pinned lake are not JSON."""
        return self._counted(F.col("reason") == records.NOT_JSON)

    def rejected_records(self) -> int:
        """How many records of the pinned lake were rejected."""
        return self._counted(~F.col("reason").isin(records.DOCUMENT, records.NOT_JSON))

    @cached_property
    def scanned(self) -> DataFrame:
        return lake.scan_lake(self.lake_files)

    @cached_property
    def routed(self) -> DataFrame:
        return lake.route_feeds(self.scanned, self.prefixes)

    @cached_property
    def records(self) -> DataFrame:
        return lake.envelope_records(self.routed)

    @cached_property
    def checked(self) -> DataFrame:
        return records.validate_records(self.records)

    @cached_property
    def valid(self) -> DataFrame:
        return self.checked.filter(F.col("reason").isNull())

    @cached_property
    def rejected(self) -> DataFrame:
        return self.checked.filter(F.col("reason").isNotNull())

    @cached_property
    def keyed(self) -> DataFrame:
        return records.key_records(self.valid)

    @cached_property
    def vault(self) -> dict[str, DataFrame]:
        return vault.vault_tables(self.keyed, self.routed, self.load_ts, self.order)

    @cached_property
    def dimensions(self) -> dict[str, DataFrame]:
        return mart.dimensions(self.vault)

    @cached_property
    def fact(self) -> DataFrame:
        return mart.market_fact(self.vault, self.load_ts, self.leading_fill)

    @cached_property
    def prices(self) -> DataFrame:
        return mart.prices(self.fact, self.dimensions["dim_date"])
