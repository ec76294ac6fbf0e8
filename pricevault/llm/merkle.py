"""A Merkle manifest of a table: one root that vouches for every row, and a proof for each.

Rows are leaves. Each group of rows (a language, a source) has a tree over its leaves in
ascending order of their ids, and the groups' roots, in order of the groups' names, are the leaves of
the tree above. Two neighbouring nodes become the hash of both, a last one without a neighbour
the hash of itself, until one is left. A row that changed by one character no longer leads to the root.

No rows are sorted to find their places. The ids of a group are set as bits of 64-bit words,
equal words are merged before their shuffle, and a directory holds how many rows precede each word: a leaf's
place is that number plus the bits below its own. Places put nodes into arrays of
``2 ** BLOCK_LEVELS`` slots, each of which one task reduces by ``BLOCK_LEVELS`` levels at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_LEVELS = 10
# Children of a directory entry: as many rows as one task puts in order.
FANOUT_BITS = 14
NO_ID = -(1 << 63)


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 in hex of values as text, each led by its number of bytes and a colon; NULL is ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(parts: Sequence[bytes]) -> bytes:
    return hashlib.sha256(b"".join(parts)).hexdigest().encode()


def reduce_levels(nodes: list[bytes], size: int) -> list[list[bytes]]:
    """A block's nodes level by level, up to ``BLOCK_LEVELS`` above; its tree has ``size`` nodes beside them."""
    levels = [nodes]
    for _ in range(min(BLOCK_LEVELS, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([_digest(below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def path(levels: list[list[bytes]], slot: int) -> tuple[bytes, str]:
    """The siblings met from a slot up, joined, and for each level whether one stands left (l), right (r) or nowhere (-)."""
    siblings, sides = [], []
    for nodes in levels[:-1]:
        other = slot ^ 1
        if other < len(nodes):
            siblings.append(nodes[other])
        sides.append("-" if other >= len(nodes) else "l" if other < slot else "r")
        slot >>= 1
    return b"".join(siblings), "".join(sides)


def fold(node: bytes, siblings: bytes, sides: str) -> bytes:
    """The root that a leaf and its path lead to."""
    at = 0
    for side in sides:
        other = b"" if side == "-" else siblings[at:at + 64]
        at += len(other)
        node = _digest((other, node) if side == "l" else (node, other))
    return node


def _in_slots(nodes: pa.Table) -> pa.Table:
    """The rows of a block, each put at the place that its slot names."""
    slots = nodes["slot"].to_numpy() % (1 << BLOCK_LEVELS)
    order = np.empty(len(slots), np.int64)
    order[slots] = np.arange(len(slots))
    return nodes.take(pa.array(order))


def _bytes(column: pa.ChunkedArray) -> list[bytes]:
    return column.cast(pa.binary()).to_pylist()


def _blocks(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, slot, size, digest) reduced to one node for each block of slots."""
    def reduce(block: pa.Table) -> pa.Table:
        size, slot = block["size"][0].as_py(), block["slot"][0].as_py()
        top = reduce_levels(_bytes(_in_slots(block)["digest"]), size)[-1][0]
        return pa.table({"tree": block["tree"].slice(0, 1), "slot": [slot >> BLOCK_LEVELS],
                         "size": [-(-size >> BLOCK_LEVELS)], "digest": [top.decode()]})

    return (nodes.select("tree", "slot", "size", "digest").groupBy("tree", F.shiftright("slot", BLOCK_LEVELS))
            .applyInArrow(reduce, "tree string, slot long, size long, digest string").checkpoint())


def _climb(nodes: DataFrame) -> DataFrame:
    """``(tree, slot, siblings, sides, top)``: each node's path to the root of its tree."""
    if (nodes.agg(F.max("size")).head()[0] or 0) <= 1:
        return nodes.select("tree", "slot", F.lit("").alias("siblings"), F.lit("").alias("sides"), F.col("digest").alias("top"))

    def extend(block: pa.Table, above: pa.Table) -> pa.Table:
        block = _in_slots(block)
        levels = reduce_levels(_bytes(block["digest"]), block["size"][0].as_py())
        siblings, sides, top = (above[c][0].as_py() for c in ("siblings", "sides", "top"))
        paths = [path(levels, i) for i in range(len(block))]
        return pa.table({"tree": block["tree"], "slot": block["slot"], "siblings": [s.decode() + siblings for s, _ in paths],
                         "sides": [s + sides for _, s in paths], "top": [top] * len(block)})

    above = _climb(_blocks(nodes))
    return (nodes.groupBy("tree", F.shiftright("slot", BLOCK_LEVELS)).cogroup(above.groupBy("tree", "slot"))
            .applyInArrow(extend, "tree string, slot long, siblings string, sides string, top string").checkpoint())


def _before(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, node, rows) with ``start``: how many rows of the tree lie in smaller nodes."""
    earlier = lambda *keys: F.coalesce(F.sum("rows").over(
        Window.partitionBy(*keys).orderBy("node").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    if (nodes.groupBy("tree").count().agg(F.max("count")).head()[0] or 0) <= 1 << FANOUT_BITS:
        return nodes.withColumn("start", earlier("tree"))
    nodes = nodes.withColumn("parent", F.shiftright("node", FANOUT_BITS))
    parents = nodes.groupBy("tree", F.col("parent").alias("node")).agg(F.sum("rows").alias("rows")).checkpoint()
    above = _before(parents).select("tree", F.col("node").alias("parent"), F.col("start").alias("base"))
    return (nodes.withColumn("start", earlier("tree", "parent")).join(above, ["tree", "parent"])
            .withColumn("start", F.col("start") + F.col("base")).drop("parent", "base"))


def id_directory(ids: DataFrame) -> DataFrame:
    """The bitmap index of ``ids`` (tree, key): ``tree, word, bits, repeats, start, size``.

    ``bits`` holds the ids from ``64 * word`` on, ``repeats`` the further rows of ids that occur
    more than once, ``start`` the tree's rows before the word and ``size`` all its rows. A row takes
    a few bytes for up to 64 ids, and words without an id take none.
    """
    bit = F.col("key").bitwiseAND(63).cast("int")
    words = (ids.groupBy("tree", "key").agg(F.count("*").alias("n"))
             .groupBy("tree", F.shiftright("key", 6).alias("node"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"), F.sum("n").alias("rows"),
                  F.collect_list(F.when(F.col("n") > 1, F.struct(bit.alias("bit"), (F.col("n") - 1).alias("more")))).alias("repeats"))
             .checkpoint())
    sizes = words.groupBy("tree").agg(F.sum("rows").alias("size"))
    return _before(words).join(sizes, "tree").withColumnRenamed("node", "word").drop("rows")


def _spread_repeats(rows: DataFrame) -> DataFrame:
    """Places for rows that share an id, which all hold its first one: in order of their digests.

    Equal rows are merged first. The others are dealt by the first digits of their digests, so
    that no task has to order all rows of an id.
    """
    same = ["tree", "key", "slot", "size", "id", "digest", "found"]
    merged = rows.groupBy(*same).agg(F.count("*").alias("n")).withColumn("part", F.substring("digest", 1, 3))
    earlier = lambda keys, *order: F.coalesce(F.sum("n").over(
        Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = merged.groupBy("tree", "key", "part").agg(F.sum("n").alias("n")).withColumn("base", earlier(["tree", "key"], "part")).drop("n")
    first = F.col("slot") + F.col("base") + earlier(["tree", "key", "part"], "digest", "found")
    placed = merged.join(parts, ["tree", "key", "part"]).withColumn("first", first)
    return placed.withColumn("slot", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)))


def place_leaves(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, key, id, digest, found) with ``slot``, the place in the tree, and its ``size``."""
    bit = F.col("key").bitwiseAND(63).cast("int")
    below = F.col("bits").bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit)))
    more = lambda test: F.aggregate(F.filter("repeats", test), F.lit(0).cast("long"), lambda total, r: total + r["more"])
    placed = (leaves.withColumn("word", F.shiftright("key", 6)).join(id_directory(leaves.select("tree", "key")), ["tree", "word"])
              .select(*leaves.columns, "size", (F.col("start") + F.bit_count(below) + more(lambda r: r["bit"] < bit)).alias("slot"),
                      (more(lambda r: r["bit"] == bit) > 0).alias("repeated")).checkpoint())
    columns = ["tree", "slot", "size", "id", "digest", "found"]
    return placed.filter("NOT repeated").select(*columns).unionByName(_spread_repeats(placed.filter("repeated")).select(*columns)).checkpoint()


def manifest(rows: DataFrame, fields: Sequence[str], id_col: str = "doc_id", group_col: str = "lang",
             found: Mapping[str, str] | None = None) -> DataFrame:
    """``(id, leaf, subroot, root, siblings, sides, folded_root)`` of every row.

    ``leaf`` is the digest of the row's ``fields``, ``subroot`` that of its group and ``root`` that of
    the table. ``siblings`` and ``sides`` are the row's proof, see ``path``. ``folded_root`` is where
    the row as it is now leads to by that proof; it differs from ``root`` if the row has changed. ``found``
    names the columns that hold present values of fields; the others count as unchanged.

    A NULL group comes before all names, a NULL id before all ids. Rows that share an id
    follow each other in order of their digests. No rows give none. One row for each group is put in
    order by a single task, so groups should be fewer than some millions.
    """
    found = found or {}
    group = F.col(group_col).cast("string")
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    leaves = rows.select(
        # A mark before each name keeps the NULL group apart and first.
        F.coalesce(F.concat(F.lit("+"), group), F.lit("")).alias("tree"), key.alias("key"), F.col(id_col).cast("long").alias("id"),
        row_digest([F.col(f) for f in fields]).alias("digest"), row_digest([F.col(found.get(f, f)) for f in fields]).alias("found")).checkpoint()
    placed = place_leaves(leaves)
    above = _climb(_blocks(placed))
    names = above.filter("slot = 0").select("tree", F.col("top").alias("digest"))
    roots = names.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest",
                         (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("slot"),
                         F.count("*").over(Window.partitionBy()).alias("size")).checkpoint()
    over = _climb(roots.drop("name")).join(roots.select("slot", "name"), "slot").select(
        F.col("name").alias("tree"), F.col("siblings").alias("more"), F.col("sides").alias("turns"), F.col("top").alias("root"))
    above = above.join(over, "tree").select("tree", "slot", F.concat("siblings", "more").alias("siblings"),
                                            F.concat("sides", "turns").alias("sides"), F.col("top").alias("subroot"), "root")

    def prove(block: pa.Table, above: pa.Table) -> pa.Table:
        block = _in_slots(block)
        leaves = _bytes(block["digest"])
        levels = reduce_levels(leaves, block["size"][0].as_py())
        siblings, sides, subroot, root = (above[c][0].as_py() for c in ("siblings", "sides", "subroot", "root"))
        proofs = [(s + siblings.encode(), turns + sides) for s, turns in (path(levels, i) for i in range(len(leaves)))]
        folded = [fold(leaf, *proof).decode() for leaf, proof in zip(_bytes(block["found"]), proofs)]
        return pa.table({"id": block["id"], "leaf": block["digest"], "subroot": [subroot] * len(leaves), "root": [root] * len(leaves),
                         "siblings": [s.decode() for s, _ in proofs], "sides": [t for _, t in proofs], "folded_root": folded})

    return (placed.groupBy("tree", F.shiftright("slot", BLOCK_LEVELS)).cogroup(above.groupBy("tree", "slot"))
            .applyInArrow(prove, "id long, leaf string, subroot string, root string, siblings string, sides string, folded_root string"))
