"""SimHash near-duplicates: a trie self-join over 64-bit fingerprints.

Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and linked
documents form components. The join walks a binary trie of the fingerprints from its root in
pairs of nodes, adds up the bits in which the two paths differ and drops a pair as soon as
that exceeds the budget.

To spread the trie over tasks, the 64 bits are cut into ``max_bits + 2`` blocks. Two
fingerprints within the budget agree in at least two whole blocks, so one trie is built for
every value of every pair of blocks; no link is lost. Exact copies are joined before that, as
equal fingerprints. A trie with more than ``MAX_LEAVES`` fingerprints is split into chunks,
and each pair of chunks is joined in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
# Distinct fingerprints in one chunk of a trie.
MAX_LEAVES = 1 << 16
# Node pairs expanded at once.
PAIR_BLOCK = 1 << 15
# Shingle hashes unpacked into bits at once.
HASH_BLOCK = 1 << 14


def text_fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """Unsigned SimHash of a UTF-8 text; 0 for a text without words or NULL.

    Letters A-Z are lower-cased, words are runs of anything but ASCII white space, and every
    run of ``width`` words, repeats included, is hashed with XXH64 (seed 42). A shorter text
    is one shingle. A bit is set if it is set in more than half the hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASH_BLOCK):
        block = hashes[at:at + HASH_BLOCK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 width: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fp)`` of every row, ``fp`` being the fingerprint's 64 bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            found = np.fromiter((text_fingerprint(t.as_py(), width) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fp"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")
                       ).mapInArrow(run, "id long, fp long")


class _Forest:
    """Tries over sorted fingerprints and the components found among them so far."""

    def __init__(self, group: np.ndarray, fp: np.ndarray):
        self.fp = fp
        self.parent = np.arange(len(fp))
        self.runs = np.zeros(len(fp), np.int64)
        self.ones: dict[int, np.ndarray] = {}
        bounds = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True])))
        self.roots = bounds[:-1], bounds[1:]
        self._mark()

    def _mark(self) -> None:
        self.runs = np.cumsum(np.concatenate(([0], self.parent[1:] != self.parent[:-1])))

    def split(self, lo: np.ndarray, hi: np.ndarray, bit: int) -> np.ndarray:
        """Where the nodes [lo, hi) divide into those without and with ``bit`` (0 is the highest)."""
        if bit not in self.ones:
            self.ones[bit] = np.concatenate(([0], np.cumsum((self.fp >> np.uint64(63 - bit)) & np.uint64(1)))).astype(np.int32)
        return hi - (self.ones[bit][hi] - self.ones[bit][lo])

    def joined(self, a: np.ndarray, a_end: np.ndarray, b: np.ndarray, b_end: np.ndarray) -> np.ndarray:
        """Whether all leaves of both nodes are in one component already."""
        return ((self.parent[a] == self.parent[b]) & (self.runs[a] == self.runs[a_end - 1])
                & (self.runs[b] == self.runs[b_end - 1]))

    def link(self, u: np.ndarray, v: np.ndarray) -> None:
        changed = False
        while True:
            pu, pv = self.parent[u], self.parent[v]
            apart = pu != pv
            if not apart.any():
                break
            changed = True
            np.minimum.at(self.parent, np.maximum(pu, pv)[apart], np.minimum(pu, pv)[apart])
            while not np.array_equal(up := self.parent[self.parent], self.parent):
                self.parent = up
        if changed:
            self._mark()


def trie_links(group: np.ndarray, fp: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a group within ``max_bits`` bits of each other.

    ``group`` and the unsigned ``fp`` are sorted together. Only links that span the components
    are returned, from each fingerprint to the smallest of its component: a node pair whose
    leaves are connected already is not walked again, so a dense group costs no pair list.
    """
    forest = _Forest(group, fp)
    lo, hi = forest.roots
    many = hi - lo > 1
    lo, hi = lo[many], hi[many]
    stack = [(0, lo[i:i + PAIR_BLOCK], hi[i:i + PAIR_BLOCK], lo[i:i + PAIR_BLOCK], hi[i:i + PAIR_BLOCK],
              np.zeros(len(lo[i:i + PAIR_BLOCK]), np.int8)) for i in range(0, len(lo), PAIR_BLOCK)]
    while stack:
        bit, a, a_end, b, b_end, diff = stack.pop()
        open_ = ~forest.joined(a, a_end, b, b_end)
        leaf = open_ & (a_end - a == 1) & (b_end - b == 1)
        u, v = a[leaf], b[leaf]
        near = np.bitwise_count(fp[u] ^ fp[v]) <= max_bits
        forest.link(u[near], v[near])
        rest = open_ & ~leaf
        if bit == 64 or not rest.any():
            continue
        a, a_end, b, b_end, diff = a[rest], a_end[rest], b[rest], b_end[rest], diff[rest]
        a_mid, b_mid = forest.split(a, a_end, bit), forest.split(b, b_end, bit)
        apart = a != b
        parts = [(a, a_mid, b, b_mid, diff, None), (a_mid, a_end, b_mid, b_end, diff, None),
                 (a, a_mid, b_mid, b_end, diff + 1, None), (a_mid, a_end, b, b_mid, diff + 1, apart)]
        grown = []
        for a0, a1, b0, b1, d, only in parts:
            keep = (a1 > a0) & (b1 > b0) & (d <= max_bits)
            keep &= (a0 != b0) | (a1 - a0 > 1)
            if only is not None:
                keep &= only
            grown.append([x[keep] for x in (a0, a1, b0, b1, d)])
        a, a_end, b, b_end, diff = (np.concatenate(x) for x in zip(*grown))
        for i in reversed(range(0, len(a), PAIR_BLOCK)):
            cut = slice(i, i + PAIR_BLOCK)
            stack.append((bit + 1, a[cut], a_end[cut], b[cut], b_end[cut], diff[cut]))
    below = np.flatnonzero(forest.parent != np.arange(len(fp)))
    return fp[forest.parent[below]], fp[below]


def block_masks(max_bits: int = MAX_BITS) -> list[int]:
    """Bit masks of every pair of the ``max_bits + 2`` blocks of a fingerprint."""
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(blocks, 2)]


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, max_leaves: int = MAX_LEAVES) -> DataFrame:
    """Links ``(a, b)`` that span every component of the distinct fingerprints ``(fp)``."""
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    tries = distinct.select("fp", F.posexplode(F.array(*[
        F.col("fp").bitwiseAND(F.lit(signed(m))) for m in block_masks(max_bits)])).alias("trie", "shared"))
    key = F.xxhash64("trie", "shared")
    tries = tries.select("fp", key.alias("key"))
    # Chunks of each large trie: every fingerprint meets every chunk once, in the task of that pair.
    large = (tries.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > max_leaves)
             .select("key", F.ceil(F.col("n") / max_leaves).cast("int").alias("chunks")))
    own = F.pmod(F.xxhash64("fp", F.lit(1)), "chunks").cast("int")
    pairs = F.when(F.col("chunks").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("chunks") - 1),
        lambda other: F.least(own, other) * F.col("chunks") + F.greatest(own, other)))
    dealt = (tries.join(large, "key", "left").select("key", "fp", F.explode(pairs).alias("pair"))
             .select(F.xxhash64("key", "pair").alias("key"), "fp"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(keys: list[np.ndarray], fps: list[np.ndarray]) -> pa.RecordBatch:
            key, fp = np.concatenate(keys), np.concatenate(fps).view(np.uint64)
            order = np.lexsort((fp, key))
            a, b = trie_links(key[order], fp[order], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        keys: list[np.ndarray] = []
        fps: list[np.ndarray] = []
        for batch in batches:
            if not len(batch):
                continue
            key, fp = (np.asarray(batch.column(i)) for i in (0, 1))
            if sum(map(len, keys)) + len(key) > max_leaves:
                cut = np.searchsorted(key, key[-1])  # the last trie may go on in the next batch
                if cut:
                    yield found([*keys, key[:cut]], [*fps, fp[:cut]])
                    keys, fps, key, fp = [], [], key[cut:], fp[cut:]
                elif keys and keys[0][0] != key[0]:
                    held, held_fp = np.concatenate(keys), np.concatenate(fps)
                    cut = np.searchsorted(held, key[0])
                    yield found([held[:cut]], [held_fp[:cut]])
                    keys, fps = [held[cut:]], [held_fp[cut:]]
            keys.append(key)
            fps.append(fp)
        if keys:
            yield found(keys, fps)

    return dealt.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(id, fp, component)`` per row: the component's id is its smallest document id.

    Documents without words, NULL texts included, have fingerprint 0 and are linked like any
    other. A NULL id never names a component unless no member has an id. Repeated rows
    each get a row. An empty table gives no rows.
    """
    prints = fingerprints(docs, id_col, text_col, width).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first_id")).checkpoint()
    roots = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component")), "root")
    return prints.join(named.select("fp", "component"), "fp").select("id", "fp", "component")
