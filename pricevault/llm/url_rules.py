"""URL allow and block rules: a sort-merge range join over reversed host names.

A rule ``(host, path, verdict)`` fits its host and every subdomain, for urls whose path starts
with the rule's. With its labels reversed (``org.example.``), a rule's host covers one interval
of sorted host keys, and these intervals nest. Urls and rules are dealt into the same ranges
of keys, sorted, and swept once with a stack of the rules whose interval is still open. The
longest fitting rule wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricevault.llm.ranges import sampled_bounds, shuffle_ranges

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LAST = "\U0010ffff"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL_PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for a url without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse, each closed by a dot: ``a.org`` becomes ``org.a.``"""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class _OpenRules:
    """The stack of nested host rules that cover the sweep's present key."""

    def __init__(self):
        self.stack: list[tuple[str, dict[str, tuple[str, str]], list[int]]] = []

    def move(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def add(self, key: str, path: str, rule: str, verdict: str) -> None:
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}, []))
        _, paths, lengths = self.stack[-1]
        if path not in paths or verdict == "block":
            paths[path] = rule, verdict
        if len(path) not in lengths:
            lengths.append(len(path))
            lengths.sort(reverse=True)

    def longest(self, path: str) -> tuple[str | None, str | None]:
        best: tuple[str | None, str | None] = None, None
        for _, paths, lengths in reversed(self.stack):
            fit = next((paths[path[:n]] for n in lengths if n <= len(path) and path[:n] in paths), None)
            if fit and (best[0] is None or len(fit[0]) > len(best[0])):
                best = fit
        return best


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """``(id, host, path, rule, verdict)`` of every row of ``pages``.

    ``rule`` is the winning rule's host and path, or NULL with the ``default`` verdict. Of
    rules that are as long, the one with the longer host wins; of equal rules, a block. A NULL
    url, or one without ``://``, has an empty host and path, which no rule fits. Rules without
    a host are ignored; one without a path fits every path. Repeated pages each get a row.
    """
    url = F.col(url_col).cast("string")
    keyed = pages.select(F.col(id_col).cast("long").alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    keyed = keyed.withColumn("key", host_key(F.col("host")))
    ranges = shuffle_ranges(pages)
    bounds = np.array(sampled_bounds(keyed, "key", ranges), object)

    def deal_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = np.array(batch.column("key").to_pylist() or [], object)
            first, last = (np.searchsorted(bounds, key, side) for side in ("left", "right"))
            own = np.arange(len(key)) % (last - first + 1) + first  # a frequent key has several ranges
            yield pa.RecordBatch.from_arrays([pa.array(own.astype(np.int32)), *batch.columns], ["part", *batch.schema.names])

    def deal_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = np.array(batch.column("key").to_pylist() or [], object)
            first = np.searchsorted(bounds, key, "left")
            last = np.searchsorted(bounds, np.array([k + LAST for k in key], object), "right") if len(key) else first
            again = np.repeat(np.arange(len(key)), last - first + 1)
            parts = [np.arange(a, b + 1) for a, b in zip(first, last)]
            part = np.concatenate(parts) if parts else np.array([])
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), *(c.take(pa.array(again)) for c in batch.columns)],
                                             ["part", *batch.schema.names])

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, at = _OpenRules(), None
        for batch in batches:
            out = []
            for part, key, id_, host, path, verdict in zip(*(c.to_pylist() for c in batch.columns)):
                if part != at:
                    open_, at = _OpenRules(), part
                open_.move(key)
                if verdict is not None:
                    open_.add(key, path, host + path, verdict)
                else:
                    rule, said = open_.longest(path)
                    out.append((id_, host, path, rule, said or default))
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), *[pa.string()] * 4))],
                                             ["id", "host", "path", "rule", "verdict"])

    ruled = rules.filter("host IS NOT NULL").select(
        F.lit(None).cast("long").alias("id"), F.translate("host", UPPER, LOWER).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"), F.coalesce("verdict", F.lit("block")).alias("verdict"))
    ruled = ruled.withColumn("key", host_key(F.col("host")))
    columns = ("part", "key", "id", "host", "path", "verdict")
    page_rows = keyed.mapInArrow(deal_pages, "part int, id long, host string, path string, key string")
    rule_rows = ruled.mapInArrow(deal_rules, "part int, id long, host string, path string, verdict string, key string")
    rows = page_rows.withColumn("verdict", F.lit(None).cast("string")).select(*columns).unionByName(rule_rows.select(*columns))
    return (rows.repartition(ranges, "part").sortWithinPartitions("part", "key", F.col("verdict").isNull())
            .mapInArrow(sweep, "id long, host string, path string, rule string, verdict string"))
