"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree is a sorted array of long hash strings, one bit for each random direction. A query
descends to the longest prefix it shares with a string of each tree, then ascends in all
trees at once, a bit at a time, until the prefixes cover enough rows. Those candidates are
ranked by their exact Euclidean distance.

The rows are dealt into shards, each with a forest in one task, and every query visits every
shard. Distances are computed for candidates only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES = 32
BITS = 32
# Entries that the prefixes of all trees cover, as a share of the shard's rows; rows in several trees count again.
EFFORT = 1.0
SHARD_ROWS = 1 << 16
# Different rows that the prefixes cover at least, or all there are.
LEAST_CANDIDATES = 512
QUERY_BLOCK = 64
SEED = 42


class Forest:
    """The hash strings of one shard's rows, sorted in each tree."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = SEED):
        rng = np.random.default_rng(seed)
        self.directions = rng.normal(size=(trees, rows.shape[1], bits))
        self.weights = np.uint64(1) << np.arange(bits, dtype=np.uint64)[::-1]
        self.bits = bits
        self.middle = np.stack([np.median(rows @ d, axis=0) for d in self.directions])
        strings = self.strings(rows)
        self.order = np.argsort(strings, axis=1)
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, rows: np.ndarray) -> np.ndarray:
        """The hash string of each row in each tree; a bit tells the side of the shard's median."""
        return np.stack([((rows @ d > m) * self.weights).sum(axis=1, dtype=np.uint64) for d, m in zip(self.directions, self.middle)])

    def candidates(self, queries: np.ndarray, others: np.ndarray, entries: float, least: int) -> np.ndarray:
        """Which of its ``others`` share the prefixes at which each query first covers enough.

        That is ``entries`` entries of all trees together and ``least`` different rows of those
        that ``others`` marks for the query, or every row.
        """
        strings = self.strings(queries)
        found = np.zeros((len(queries), self.order.shape[1]), bool)
        waiting = np.arange(len(queries))
        for free in range(self.bits + 1):  # bits given up at the end of the strings
            low = strings[:, waiting] >> np.uint64(free) << np.uint64(free)
            high = low | np.uint64((1 << free) - 1)
            start = np.stack([np.searchsorted(s, x, "left") for s, x in zip(self.sorted, low)])
            end = np.stack([np.searchsorted(s, x, "right") for s, x in zip(self.sorted, high)])
            enough = (end - start).sum(axis=0) >= entries if free < self.bits else np.ones(len(waiting), bool)
            for at in np.flatnonzero(enough):
                for tree, order in enumerate(self.order):
                    found[waiting[at], order[start[tree, at]:end[tree, at]]] = True
                enough[at] = free == self.bits or (found[waiting[at]] & others[waiting[at]]).sum() >= least
            waiting = waiting[~enough]
            if not len(waiting):
                break
        return found & others


def nearest_in_shard(forest: Forest, ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                     k: int, effort: float) -> Iterator[tuple[int, int, float]]:
    """``(query id, row id, distance)`` of each query's ``k`` nearest candidates, ties to smaller ids."""
    among = forest.candidates(queries, ids[None, :] != query_ids[:, None], effort * len(rows), max(LEAST_CANDIDATES, 4 * k))
    for query_id, query, chosen in zip(query_ids, queries, among):
        near = np.flatnonzero(chosen)
        exact = np.sqrt(((rows[near] - query) ** 2).sum(axis=1))
        if len(near) > k:
            close = np.flatnonzero(exact <= np.partition(exact, k - 1)[k - 1])
            near, exact = near[close], exact[close]
        for i in np.lexsort((ids[near], exact))[:k]:
            yield int(query_id), int(ids[near[i]]), float(exact[i])


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", effort: float = EFFORT) -> DataFrame:
    """``(query_id, rank, id, score)``: each query's ``k`` nearest rows of ``vectors`` found.

    A row with the query's own id is no candidate. Vectors that are NULL, zero or hold a NULL,
    NaN or infinite component take no part, and vectors meet only those of their own length.
    Rows that repeat an id and its vector count once. No rows or queries give none.

    Of equal vectors only the ``k + 1`` smallest ids can be among the nearest, so the others
    are left out before the shuffle.
    """
    def read(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        return rows.filter(usable(F.col("v")) & F.col("id").isNotNull())

    copies = Window.partitionBy("v").orderBy("id")
    rows = read(vectors).withColumn("copy", F.dense_rank().over(copies)).filter(F.col("copy") <= k + 1).drop("copy")
    shards = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-vectors.count() // SHARD_ROWS))
    shard = F.pmod(F.xxhash64("v"), F.lit(shards)).cast("int")
    visits = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    both = rows.select(shard.alias("shard"), F.lit(False).alias("asks"), "id", "v").unionByName(
        read(queries).distinct().select(visits.alias("shard"), F.lit(True).alias("asks"), "id", "v"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, parts, forest, data = None, [], [], None, None
        for batch in batches:
            out: list[tuple[int, int, float]] = []
            size = np.asarray(batch.column("size"))
            where = np.asarray(batch.column("shard")), size, np.asarray(batch.column("asks"))
            cuts = np.flatnonzero(np.any([x[1:] != x[:-1] for x in where], axis=0)) + 1 if len(batch) else []
            for lo, hi in zip([0, *cuts], [*cuts, len(batch)] if len(batch) else []):
                own_ids = np.asarray(batch.column("id"))[lo:hi]
                own = np.asarray(batch.column("v").slice(lo, hi - lo).flatten()).reshape(hi - lo, size[lo])
                if at != (where[0][lo], size[lo]):
                    at, ids, parts, data = (where[0][lo], size[lo]), [], [], None
                if not where[2][lo]:
                    ids.append(own_ids)
                    parts.append(own)
                elif parts:
                    if data is None:
                        every = np.column_stack((np.concatenate(ids).view(np.float64), np.concatenate(parts)))
                        keep = np.sort(np.unique(every.view(f"V{every.shape[1] * 8}").ravel(), return_index=True)[1])
                        data = np.concatenate(ids)[keep], np.concatenate(parts)[keep]
                        forest = Forest(data[1])
                    for i in range(0, hi - lo, QUERY_BLOCK):
                        cut = slice(i, i + QUERY_BLOCK)
                        out += nearest_in_shard(forest, *data, own_ids[cut], own[cut], k, effort)
            query, row, score = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(row, pa.int64()), pa.array(score, pa.float64())],
                                             ["query_id", "id", "score"])

    found = (both.withColumn("size", F.size("v")).repartition(shards, "shard").sortWithinPartitions("shard", "size", "asks")
             .mapInArrow(search, "query_id long, id long, score double"))
    best = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", best).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
