"""Order MinHash fingerprints of whole texts, sensitive to edit distance.

Every run of ``K`` characters is numbered by how often it has occurred in the text before. For
each of ``HASHES`` hash functions the two numbered runs with the smallest hashes are taken,
put back in text order, and hashed as a tuple. Two texts agree in an entry only if they share
both runs in the same order, so moved and replaced passages both lower the share of equal
entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.llm.ranges import sampled_bounds, shuffle_ranges

K = 8
HASHES = 64
# Hash values computed at once: the block stays in a core's cache.
HASH_BLOCK = 1 << 17
_MULTIPLIERS = np.random.default_rng(42).integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def signature(text: str) -> np.ndarray:
    """The ``HASHES`` tuple hashes of a text; one shorter than ``K`` characters is a single run."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    runs = np.pad(codes, (0, max(0, K - len(codes))))
    width, base = 1, 0x100000001B3
    while width < K:  # a run's polynomial hash from those of its halves
        runs = runs[:-width] * np.uint64(base) + runs[width:]
        width, base = 2 * width, base * base % (1 << 64)
    runs = _mix(runs)
    n = len(runs)
    low = np.uint64(max(1, (n - 1).bit_length()))
    order = np.sort((runs >> low << low) | np.arange(n, dtype=np.uint64))
    first = np.concatenate(([True], (order[1:] >> low) != (order[:-1] >> low)))
    place = np.arange(n)
    seen = np.empty(n, np.uint64)
    seen[(order & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)] = place - np.maximum.accumulate(np.where(first, place, 0))
    numbered = (_mix(runs + seen * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)).astype(np.uint32)
    least, second = np.empty(HASHES, np.int64), np.empty(HASHES, np.int64)
    step = min(HASHES, max(1, HASH_BLOCK // n))
    block = np.empty((step, n), np.uint32)
    for at in range(0, HASHES, step):
        multipliers = _MULTIPLIERS[at:at + step, None]
        values = np.multiply(numbered[None, :], multipliers, out=block[:len(multipliers)])
        least[at:at + step] = values.argmin(axis=1)
        values[np.arange(len(values)), least[at:at + step]] = np.uint32(0xFFFFFFFF)
        second[at:at + step] = values.argmin(axis=1)
    pair = runs[np.minimum(least, second)] * np.uint64(31) + runs[np.maximum(least, second)]
    return (_mix(pair) >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of equal entries of two signatures, 0 to 1."""
    return float((a == b).mean())


def as_text(sig: np.ndarray) -> str:
    """A signature as lowercase hex digits, four for each entry."""
    return sig.astype(">u2").tobytes().hex()


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` of every row; a NULL text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [as_text(signature(t or "")) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")
                       ).mapInArrow(run, "id long, fingerprint string")


EDITED_SCHEMA = ("id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def edit_sensitivity(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How alike each text's fingerprint is to that of an edited text and of an unrelated one.

    The edited text ends in the first characters of the next document in place of its own last
    half; the next document is the one with the next smaller id, and the first follows the
    last. A NULL text counts as empty, a NULL id as the smallest. Rows that repeat an id
    follow each other in the order of their texts; a single row follows itself.

    Texts are shuffled once, into ranges of ids. The documents that open a range are also
    sent to the range before it, whose last row they follow.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("key"),
                       F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    ids = rows.select("key")
    ranges = shuffle_ranges(docs)
    top = ids.agg(F.max("key")).head()[0]
    opening = np.array(sorted({*sampled_bounds(ids, "key", ranges), *([] if top is None else [top])}), np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = np.asarray(batch.column(0))
            part = np.searchsorted(opening, key)
            again = np.flatnonzero(opening[np.minimum(part, len(opening) - 1)] == key) if len(key) else part
            before = (part[again] + 1) % len(opening)
            for at, of, after in ((part, batch, False), (before, batch.take(pa.array(again)), True)):
                yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(np.full(len(at), after)), *of.columns],
                                                 ["part", "after", *batch.schema.names])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the row whose next document is still to come
        for batch in batches:
            out = []
            for part, after, _, id_, text in zip(*(c.to_pylist() for c in batch.columns)):
                if held is None and after:
                    continue
                sig = signature(text)
                if held is not None:
                    _, own_id, own, own_sig = held
                    half = len(own) // 2
                    edited = own[:len(own) - half] + text[:half]
                    edited_sig = signature(edited)
                    out.append((own_id, len(own), hashlib.sha256(edited.encode()).hexdigest(), as_text(own_sig),
                                as_text(edited_sig), likeness(own_sig, edited_sig), likeness(own_sig, sig)))
                held = None if after else (part, id_, text, sig)
            types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
            columns = list(zip(*out)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             [f.split()[0] for f in EDITED_SCHEMA.split(", ")])

    dealt = rows.mapInArrow(deal, "part int, after boolean, key long, id long, text string")
    return (dealt.repartition(ranges, "part").sortWithinPartitions("part", "after", F.desc("key"), "text")
            .mapInArrow(compare, EDITED_SCHEMA))
