"""Packing tokenized documents into training windows of several lengths.

Whole windows of the longest tier are cut off a long document first. What remains is routed
to the shortest tier that holds it. Tiers are then packed from long to short: the gap behind
a document is filled with the longest shorter documents that fit, and at last with the head of
one that doesn't, whose rest goes back to its own tier. So every window is full, and documents
are cut only to close a gap. Windows of one length form step groups of ``STEP_TOKENS`` tokens,
so that all steps cost the same and no step mixes lengths.

Each task packs the documents it reads, in rounds over a bounded buffer; nothing is shuffled. The
packed pieces are written once. Then the tasks' window counts are known, and the windows of a length
are numbered through all tasks: a step takes up where the task before left off, so that only the last
step of each length can be short.
"""

from __future__ import annotations

import base64
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricevault.llm.joins import join_sized
from pricevault.session import fresh_location

TIERS = (256, 512, 1024, 2048)
END_ID = 1
STEP_TOKENS = 32 * TIERS[-1]
# Tokens of unpacked remainders that a task holds before it packs them.
BUFFER_TOKENS = 1 << 20
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# Bits of a sequence id that number the windows of one task; the bits above are the task's.
WINDOW_BITS = 36


@cache
def byte_bpe(ranks_path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file; the end-of-text string in a text is the id after the last rank."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


class Packer:
    """Packs token arrays into full windows, and hands out their pieces.

    A piece is ``(doc, start, ids, doc_tokens, window number, offset, window length)``.
    """

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = tiers
        self.pool: list[tuple[int, int, tuple]] = []  # (length, arrival, (doc, start, ids, doc_tokens)) by length
        self.held = self.arrived = self.windows = 0
        self.pieces: list[tuple] = []

    def add(self, doc: object, ids: np.ndarray) -> None:
        longest = self.tiers[-1]
        whole = len(ids) // longest * longest
        for start in range(0, whole, longest):
            self._close([(doc, start, ids[start:start + longest], len(ids))], longest)
        if whole < len(ids):
            self._hold(doc, whole, ids[whole:].copy() if whole else ids, len(ids))

    def _hold(self, doc: object, start: int, ids: np.ndarray, total: int) -> None:
        insort(self.pool, (len(ids), self.arrived, (doc, start, ids, total)))
        self.held += len(ids)
        self.arrived += 1

    def _take(self, at: int) -> tuple:
        length, _, piece = self.pool.pop(at)
        self.held -= length
        return piece

    def _close(self, window: list[tuple], length: int) -> None:
        offset = 0
        for doc, start, ids, total in window:
            self.pieces.append((doc, start, ids, total, self.windows, offset, length))
            offset += len(ids)
        self.windows += 1

    def pack(self) -> None:
        """Pack the held remainders while there are enough tokens to fill any window."""
        while self.held >= 2 * self.tiers[-1]:
            window = [self._take(-1)]
            length = next(t for t in self.tiers if t >= len(window[0][2]))
            gap = length - len(window[0][2])
            while gap:
                fits = bisect_right(self.pool, gap, key=lambda held: held[0])
                doc, start, ids, total = self._take(fits - 1 if fits else 0)
                if len(ids) > gap:
                    self._hold(doc, start + gap, ids[gap:], total)
                window.append((doc, start, ids[:gap], total))
                gap -= len(window[-1][2])
            self._close(window, length)

    def finish(self) -> None:
        """Pack what is left into windows whose lengths are powers of two, so that none is padded."""
        self.pack()
        while self.held:
            length = gap = min(self.tiers[-1], 1 << (self.held.bit_length() - 1))
            window = []
            while gap:
                doc, start, ids, total = self._take(-1)
                if len(ids) > gap:
                    self._hold(doc, start + gap, ids[gap:], total)
                window.append((doc, start, ids[:gap], total))
                gap -= len(window[-1][2])
            self._close(window, length)


PACKED_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
                 "window int, nth long")


def number_steps(pieces: DataFrame) -> DataFrame:
    """Replace ``nth``, a window's place among its task's windows of that length, by ``step_id``.

    Every step holds ``STEP_TOKENS`` tokens in windows of one length, but for the last of each length.
    """
    task = F.shiftright("sequence_id", WINDOW_BITS)
    pieces = pieces.withColumn("share", F.shiftleft(task, 12) + F.col("window"))
    earlier = Window.partitionBy("window").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shares = pieces.groupBy("share", "window").agg((F.max("nth") + 1).alias("windows"))
    before = shares.select("share", F.coalesce(F.sum("windows").over(earlier), F.lit(0)).alias("before")).checkpoint()
    tokens = (F.col("before") + F.col("nth")) * F.col("window")
    step = F.shiftleft(F.floor(tokens / STEP_TOKENS), 12) + F.col("window")
    return join_sized(pieces, before, "share").withColumn("step_id", step).drop("share", "before", "nth")


def pack_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                   tiers: tuple[int, ...] = TIERS, end_id: int = END_ID) -> DataFrame:
    """The pieces of all documents, each with its place in a window.

    ``ids`` holds little-endian unsigned 32-bit token ids, ``window`` the length of the piece's
    sequence and ``step_id`` its step group. The pieces are written to the session's work folder. An empty or NULL text is its end id alone. Rows
    that repeat an id are packed as documents of their own. No rows give no pieces.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(ranks_path).encode_to_numpy
        packer, first, full = Packer(tiers), TaskContext.get().partitionId() << WINDOW_BITS, Counter()

        def packed() -> pa.RecordBatch:
            doc, start, ids, total, window, offset, length = zip(*packer.pieces) if packer.pieces else [()] * 7
            packer.pieces = []
            sizes = dict(zip(window, length))
            nth = {}
            for w in sorted(sizes):
                nth[w] = full[sizes[w]]
                full[sizes[w]] += 1
            columns = [pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(map(len, ids), pa.int64()),
                       pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()), pa.array(total, pa.int64()),
                       pa.array([first + w for w in window], pa.int64()), pa.array(offset, pa.int64()),
                       pa.array(length, pa.int32()), pa.array([nth[w] for w in window], pa.int64())]
            return pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in PACKED_SCHEMA.split(", ")])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or "", allowed_special="all"), end_id).astype(np.uint32)
                packer.add(doc, ids)
                if packer.held > BUFFER_TOKENS:
                    packer.pack()
                if len(packer.pieces) > 4096:
                    yield packed()
        packer.finish()
        yield packed()

    written = fresh_location(docs.sparkSession, "packed")
    docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")
                ).mapInArrow(run, PACKED_SCHEMA).write.parquet(written)
    return number_steps(docs.sparkSession.read.parquet(written))
