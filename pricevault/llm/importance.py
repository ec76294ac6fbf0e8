"""A quality classifier by importance resampling with hashed n-gram models.

Two generative models of hashed words and word pairs are fitted: one of the whole corpus, one
of labelled target text. A document's log importance weight is the log ratio of its
probabilities under the two. With Gumbel noise added, the ``k`` highest weights are a sample
without replacement in proportion to importance; the other documents are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 22
# Labelled target documents the target model is fitted on, at most: those with the lowest hashed ids.
TARGET_DOCS = 20_000
# Standard deviations by which an n-gram's target count must differ from its share of the corpus to weigh.
CHANCE = 4.0
# Log ratio below which an n-gram weighs nothing, so that long texts do not add up small differences.
LEAST_RATIO = 0.7
# Expected target documents from which an n-gram is common.
COMMON = 30
SEED = 42
# Bytes of text hashed at once, but for a longer text.
CHUNK_BYTES = 1 << 20
# Buckets whose counts leave a task at once.
SENT = 1 << 16

_SPACE, _WORD, _MARK = 0, 1, 2
_KIND = np.array([_SPACE if b <= 32 else _WORD if chr(b).isalnum() or b >= 128 else _MARK for b in range(256)], np.uint8)
_BASE = 0x100000001B3
_REPEAT = np.uint64(0x5851F42D4C957F2D)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n, base, np.uint64))))


def ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of words and word pairs in each of the UTF-8 texts end to end in ``data``.

    Words are runs of letters and digits, or single marks. A word that repeats the one before
    stands, with its place in the run of repeats, for any such word, so that chains of repeats
    have buckets of their own. Returns the buckets text by text, and where each text's begin,
    with the total at the end.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    kind = _KIND[data]
    opens = np.zeros(len(data) + 1, bool)
    opens[offsets] = True
    joined = (kind[1:] == _WORD) & (kind[:-1] == _WORD) & ~opens[1:-1]
    start = np.flatnonzero((kind != _SPACE) & ~np.concatenate(([False], joined)))
    end = np.flatnonzero((kind != _SPACE) & ~np.concatenate((joined, [False]))) + 1
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data) - 1))))
    word = (total[end] - total[start]) * _powers(pow(_BASE, -1, 1 << 64), len(data))[start]
    text = np.searchsorted(offsets, start, "right") - 1
    before = np.concatenate(([np.uint64(0)], word[:-1]))
    before[np.concatenate(([True], text[1:] != text[:-1]))[:len(word)]] = 0
    index = np.arange(len(word))
    run = (index - np.maximum.accumulate(np.where(before == word, 0, index))).astype(np.uint64)
    pair = np.where(run > 0, _REPEAT * run, before * np.uint64(31) + word)
    both = np.concatenate((word, pair))
    both = (both ^ (both >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    bits = (BUCKETS - 1).bit_length()
    found = np.sort(np.tile(text, 2) << bits | (both >> np.uint64(64 - bits)).astype(np.int64))
    found = found[np.concatenate(([True], found[1:] != found[:-1]))[:len(found)]]
    return found & (BUCKETS - 1), np.searchsorted(found, np.arange(len(offsets)) << bits)


def _chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes and offsets of consecutive texts, NULL as empty, about ``CHUNK_BYTES`` at a time."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        yield data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def log_ratios(docs: DataFrame, labels: DataFrame, target: Column | str = "quality = 1 AND toxic = 0",
               id_col: str = "doc_id", text_col: str = "text", target_docs: int = TARGET_DOCS) -> np.ndarray:
    """Log ratio of target to corpus probability of each n-gram bucket.

    Both models count the documents that hold an n-gram: the corpus model over all documents,
    the target model over at most ``target_docs`` labelled ones. N-grams whose counts differ by
    chance alone weigh nothing, and neither do those without target text to compare with.
    Each task adds up its counts; only the ``BUCKETS`` sums reach the driver.
    """
    chosen = labels.filter(target).select(F.col(id_col).alias("id")).filter("id IS NOT NULL").distinct()
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(target_docs).withColumn("good", F.lit(True))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.join(F.broadcast(chosen), "id", "left").select("text", F.coalesce("good", F.lit(False)).alias("good"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, good = np.zeros(BUCKETS, np.int32), np.zeros(BUCKETS, np.int32)
        for batch in batches:
            for sums, texts in ((raw, batch.column(0)), (good, batch.column(0).filter(batch.column(1)))):
                for data, offsets in _chunks(texts):
                    found = np.sort(ngram_buckets(data, offsets)[0])
                    first = np.flatnonzero(np.append(True, found[1:] != found[:-1])[:len(found)])
                    sums[found[first]] += np.diff(np.append(first, len(found))).astype(np.int32)
        for at in range(0, BUCKETS, SENT):
            seen = np.flatnonzero(raw[at:at + SENT]).astype(np.int32) + np.int32(at)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, raw[seen], good[seen])], ["bucket", "raw", "good"])

    # A task names each bucket once. Dealt out by bucket first, its rows are not hashed into a
    # map of millions of sums that could merge nothing.
    sums = rows.mapInArrow(count, "bucket int, raw int, good int").repartition("bucket").groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("good").alias("good")).toArrow()
    bucket, raw, good = (np.asarray(c) for c in sums.columns)
    ratios = np.zeros(BUCKETS, np.float32)
    if not good.sum():
        return ratios
    # The usual ratio is that of text which target and corpus share, and weighs nothing. Common
    # n-grams show it: the median over documents, of those expected in ``COMMON`` or more.
    ratio = np.log((good + 0.5) / (raw + 0.5))
    common = np.flatnonzero(raw * (good.sum() / raw.sum()) >= min(COMMON, good.max()))
    common = common[np.argsort(ratio[common])]
    usual = ratio[common[np.searchsorted(np.cumsum(raw[common]), raw[common].sum() / 2)]] if len(common) else 0.0
    expected = raw * np.exp(usual)
    telling = (np.abs(good - expected) > CHANCE * np.sqrt(expected)) & (np.abs(ratio - usual) > LEAST_RATIO)
    ratios[bucket] = np.where(telling, ratio - usual, 0)
    return ratios


def log_weight(ratios: np.ndarray, text: Column) -> Column:
    """A text's log importance weight; 0 for a text without words or NULL."""
    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for data, offsets in _chunks(texts):
            buckets, first = ngram_buckets(data, offsets)
            out.append(np.diff(np.concatenate(([0.0], np.cumsum(ratios[buckets], dtype=np.float64)))[first]))
        return pa.array(np.concatenate(out))

    return weigh(text.cast("string"))


def sampling_key(weight: Column, id_: Column, seed: int = SEED) -> Column:
    """The log weight plus Gumbel noise drawn from the seed and the document's id."""
    uniform = (F.pmod(F.xxhash64(id_, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return weight - F.log(-F.log(uniform))


def top_threshold(keys: DataFrame, k: int) -> float:
    """The ``k``-th highest value of the one column of ``keys``, found digit by digit.

    Four counts over 16-bit digits of the values' ordered bits each bring at most 65,536 rows to
    the driver. Infinity for ``k`` of 0, minus infinity for more rows than there are.
    """
    if k <= 0:
        return float("inf")

    @F.arrow_udf("long")
    def ordered(values: pa.Array) -> pa.Array:
        bits = np.asarray(values, np.float64).view(np.int64)
        return pa.array(np.where(bits < 0, bits ^ np.int64(0x7FFFFFFFFFFFFFFF), bits))

    rows, found = keys.select(ordered(keys.columns[0]).alias("v")).checkpoint(), None
    for shift in (48, 32, 16, 0):
        among = rows if found is None else rows.filter(F.shiftright("v", shift + 16) == found)
        counts = among.groupBy(F.shiftright("v", shift).alias("digit")).count().collect()
        for digit, n in sorted(map(tuple, counts), reverse=True):
            if k <= n:
                found = digit
                break
            k -= n
        else:
            return float("-inf")
    return float(np.array([found if found >= 0 else found ^ 0x7FFFFFFFFFFFFFFF], np.int64).view(np.float64)[0])


def target_share(labels: DataFrame, target: Column | str = "quality = 1 AND toxic = 0") -> float:
    """The share of labelled documents that are target text; 1 without labels."""
    good = F.coalesce(F.expr(target) if isinstance(target, str) else target, F.lit(False))
    share = labels.agg(F.avg(good.cast("double"))).head()[0]
    return 1.0 if share is None else share


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None, id_col: str = "doc_id",
             text_col: str = "text", seed: int = SEED) -> DataFrame:
    """The documents kept, with all their columns and ``log_weight`` and ``sampling_key`` before them.

    ``share`` of all rows is kept, by default the share of target text among the labels. Rows
    that tie at the last place are all kept, so repeated rows stay or go together. Texts
    that are NULL or without words weigh as much as average text. Without target labels
    every weight is about 0 and the sample is uniform. No rows give none.
    """
    ratios = log_ratios(docs, labels, id_col=id_col, text_col=text_col)
    rows = docs.select(F.struct("*").alias("row"))
    weight = log_weight(ratios, F.col(f"row.{text_col}"))
    weighed = rows.withColumn("log_weight", weight)
    keyed = weighed.withColumn("sampling_key", sampling_key(F.col("log_weight"), F.col(f"row.{id_col}"), seed))
    share = target_share(labels) if share is None else share
    least = top_threshold(keyed.select("sampling_key"), round(share * docs.count()))
    return keyed.filter(F.col("sampling_key") >= least).select("log_weight", "sampling_key", "row")
