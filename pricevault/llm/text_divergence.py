"""Quality rules on how far a text's make-up lies from that of its language.

Two histograms describe a text: its kinds of characters, and its most common words. Both are
compared with those of all texts in the language by the Jensen-Shannon distance. Menus, lists of keywords,
shouting and symbol junk use other characters, or lack the small words that prose is full of.

Everything is counted in numpy over the bytes of many texts at once. A word is known by a
64-bit hash, and its frequency in a language by that of its hash's bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 14
COMMON_WORDS = 40
# A language needs this share of all words for histograms of its own, which bounds their number.
MIN_SHARE = 0.001
# Shorter texts are not judged by the histogram.
MIN_WORDS, MIN_CHARS = 50, 200
MAX_WORD_DISTANCE, MAX_CHAR_DISTANCE = 0.35, 0.25
# Base rules: least words, and the most of them, in percent, that may lie in repeated runs of RUN words.
LEAST_WORDS, MAX_REPEATED, RUN = 10, 20, 5

STEP = 1 << 18
TEXT_BLOCK = 1 << 22
_BASE, _MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int) -> np.ndarray:
    """``base`` to the powers 0 to ``STEP - 1``, wrapping at 64 bits."""
    with np.errstate(over="ignore"):
        return np.concatenate(([np.uint64(1)], np.cumprod(np.full(STEP - 1, base, np.uint64))))


_UP, _DOWN = _powers(_BASE), _powers(_INVERSE)
_LETTER = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_BYTES = np.arange(256)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_START = (_BYTES & 0xC0) != 0x80  # the first byte of a character
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))


def _kinds() -> np.ndarray:
    """One column for each kind of character: small and large letters, digits, spaces, sentence marks, symbols, other signs, beyond ASCII."""
    text = [chr(b) for b in range(128)]
    kinds = np.zeros((256, 8))
    for b, c in enumerate(text):
        kinds[b, 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3 if _SPACE[b] else 4 if c in ".,;:'-" else 5 if _SYMBOL[b] else 6] = 1
    kinds[128:, 7] = _START[128:]
    return kinds


KINDS = _kinds()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, whatever its place; spans ascend and do not overlap."""
    cuts = np.stack([starts, ends], 1).ravel()
    sums = np.zeros(len(cuts), np.uint64)
    total, scale = 0, 1
    scales = []
    for at in range(0, len(data), STEP):
        part = np.cumsum(_LETTER[data[at:at + STEP]] * _UP[:min(STEP, len(data) - at)])
        lo, hi = np.searchsorted(cuts, [at, at + len(part)], "right")
        sums[lo:hi] = np.uint64(total) + part[cuts[lo:hi] - at - 1] * np.uint64(scale)
        total, scale = (total + int(part[-1]) * scale) & _MASK, scale * pow(_BASE, STEP, 1 << 64) & _MASK
        scales.append(pow(_INVERSE, at, 1 << 64))
    back = np.array(scales or [1], np.uint64)[np.minimum(starts // STEP, max(0, len(scales) - 1))] * _DOWN[starts % STEP]
    return _mix((sums[1::2] - sums[::2]) * back + (ends - starts).astype(np.uint64))


class Words:
    """The words and lines of consecutive texts in one array of bytes, cut at ``bounds``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.n = len(bounds) - 1
        self.bytes = np.stack([np.bincount(data[a:b], minlength=256) for a, b in zip(bounds, bounds[1:])]) if self.n else np.zeros((0, 256), int)
        word = np.concatenate(([False], ~_SPACE[data], [False]))
        first, last = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
        inner = bounds[(bounds > 0) & (bounds < len(data))]
        first[inner] |= word[1:-1][inner]
        last[inner - 1] |= word[1:-1][inner - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.hashes = span_hashes(data, starts, ends)
        self.text = np.searchsorted(bounds, starts, "right") - 1
        self.counts = np.bincount(self.text, minlength=self.n)
        breaks = np.append(np.flatnonzero(data == 10), len(data))
        heads = np.union1d(bounds[:-1], breaks + 1)
        heads = heads[heads < len(data)]
        ends_of = bounds[np.searchsorted(bounds, heads, "right").clip(max=self.n)]
        tails = np.minimum(breaks[np.searchsorted(breaks, heads)], ends_of)
        used = np.searchsorted(starts, tails) > np.searchsorted(starts, heads)
        heads, tails = heads[used], tails[used]
        line_text = np.searchsorted(bounds, heads, "right") - 1
        again, _ = _repeats(span_hashes(data, heads, tails), line_text)
        self.repeated_lines = np.bincount(line_text[again], minlength=self.n)

    def in_repeated_runs(self) -> np.ndarray:
        """How many words of each text lie in runs of ``RUN`` words that it holds more than once."""
        n = len(self.hashes) - RUN + 1
        if n <= 0:
            return np.zeros(self.n, int)
        runs = self.hashes[:n].copy()
        for k in range(1, RUN):
            runs = _mix(runs) + self.hashes[k:n + k]
        whole = np.flatnonzero(self.text[:n] == self.text[RUN - 1:])
        _, several = _repeats(runs[whole], self.text[whole])
        edges = np.zeros(len(self.hashes) + 1, int)
        edges[whole[several]] += 1
        edges[whole[several] + RUN] -= 1
        return np.bincount(self.text[np.cumsum(edges[:-1]) > 0], minlength=self.n)


def _repeats(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all but one of equal hashes of a text, and those of all of them."""
    keys = _mix(hashes + text.astype(np.uint64) * np.uint64(_BASE))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    return order[1:][same], np.unique(np.concatenate((order[1:][same], order[:-1][same])))


def text_blocks(column: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """``(first, end, words)`` of consecutive texts of a column with together about ``TEXT_BLOCK`` bytes; NULL is empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + TEXT_BLOCK, "right")) - 1)
        bounds = offsets[first:end + 1]
        yield first, end, Words(data[bounds[0]:bounds[-1]], bounds - bounds[0])
        first = end


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def language_histograms(docs: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``{language: (kinds, common, shares)}`` of all ``docs`` (lang, text).

    ``kinds`` are the shares of kinds of characters, ``common`` the buckets of the most common words and ``shares`` theirs,
    led by that of all other words. Each task adds up its texts first. The driver receives at most
    ``COMMON_WORDS`` numbers for each of at most ``1 / MIN_SHARE`` languages.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for first, _, words in text_blocks(batch.column(1)):
                kinds = words.bytes @ KINDS
                ends = np.cumsum(words.counts)
                for i in range(words.n):
                    held = sums.setdefault(langs[first + i], np.zeros(len(KINDS[0]) + (1 << BUCKET_BITS)))
                    held[:len(KINDS[0])] += kinds[i]
                    np.add.at(held, len(KINDS[0]) + _buckets(words.hashes[ends[i] - words.counts[i]:ends[i]]), 1)
        for lang, held in sums.items():
            used = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(held[used])], ["lang", "bin", "n"])

    n_kinds = len(KINDS[0])
    counts = docs.mapInArrow(count, "lang string, bin int, n double").groupBy("lang", "bin").agg(F.sum("n").alias("n")).checkpoint()
    is_word = F.col("bin") >= n_kinds
    total = counts.filter(is_word).agg(F.sum("n")).head()[0] or 0
    large = (counts.filter(is_word & F.col("lang").isNotNull()).groupBy("lang").agg(F.sum("n").alias("words")).filter(F.col("words") >= total * MIN_SHARE))
    place = F.row_number().over(Window.partitionBy("lang", is_word).orderBy(F.desc("n"), "bin"))
    found = {}
    for lang, words, at, n in counts.join(large, "lang").withColumn("place", place).filter(~is_word | (F.col("place") <= COMMON_WORDS)).select(
            "lang", "words", "bin", "n").collect():
        kinds, common, shares = found.setdefault(lang, (np.zeros(n_kinds), [], [1.0]))
        if at < n_kinds:
            kinds[at] = n
        else:
            common.append(at - n_kinds)
            shares.append(n / words)
            shares[0] -= n / words
    return {lang: (kinds / max(1.0, kinds.sum()), np.array(common, int), np.array(shares)) for lang, (kinds, common, shares) in found.items()}


def jensen_shannon(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """The distance (0 to 1) of each row of ``counts`` from ``shares``, less what chance alone makes at its total.

    A sample of n from k bins lies about ``(k - 1) / (8 n ln 2)`` from their true shares.
    """
    n = np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    p = counts / n
    middle = (p + shares) / 2
    part = lambda a: np.where(a > 0, a * np.log2(np.where(a > 0, a, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=-1)
    chance = (len(shares) - 1) / (8 * np.log(2) * n[..., 0])
    return np.sqrt(np.maximum((part(p) + part(np.broadcast_to(shares, p.shape))) / 2 - chance, 0))


SCHEMA = ("id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
          "word_distance double, char_distance double, kept boolean")


def judge_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts, distances and verdict of every text; the columns are those of ``SCHEMA``.

    ``base_failed`` is true for fewer than ``LEAST_WORDS`` words, or with more than ``MAX_REPEATED`` percent of them in repeated
    runs. A text is kept if it passed that and neither distance is above its maximum; a text below ``MIN_WORDS`` or
    ``MIN_CHARS`` is not judged by that distance, which is NULL then. A text without a language, or of one with few words, is compared with the
    language nearest to it. A NULL text has no words. No rows give none.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    languages = language_histograms(rows.select("lang", "text"))
    names = list(languages)

    def distances(words: Words, langs: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        kinds = words.bytes @ KINDS
        least = np.full((2, words.n), np.inf)
        for name in names:
            expected, common, shares = languages[name]
            own = np.array([lang == name or lang not in languages for lang in langs], bool)
            if not own.any():
                continue
            bins = np.zeros(1 << BUCKET_BITS, np.int64)
            bins[common] = np.arange(1, len(common) + 1)
            mine = own[words.text]
            found = np.bincount(words.text[mine] * len(shares) + bins[_buckets(words.hashes[mine])], minlength=words.n * len(shares))
            pair = np.stack([jensen_shannon(found.reshape(words.n, -1), shares), jensen_shannon(kinds, expected)])
            nearer = own & (pair.sum(axis=0) < least.sum(axis=0))
            least[:, nearer] = pair[:, nearer]
        return least[0], least[1]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [f.split()[0] for f in SCHEMA.split(", ")]
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for first, end, words in text_blocks(batch.column(2)):
                by_words, by_kinds = distances(words, langs[first:end])
                repeated = words.in_repeated_runs()
                failed = (words.counts < LEAST_WORDS) | (100 * repeated > MAX_REPEATED * words.counts)
                short = (words.counts < MIN_WORDS) | np.isinf(by_words), (words.bytes @ _START < MIN_CHARS) | np.isinf(by_kinds)
                far = (~short[0] & (by_words > MAX_WORD_DISTANCE)) | (~short[1] & (by_kinds > MAX_CHAR_DISTANCE))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, end - first), *map(pa.array, (words.counts, words.bytes @ (_START & ~_SPACE), words.bytes @ _SYMBOL, words.repeated_lines, repeated, failed)),
                    pa.array(by_words, mask=short[0]), pa.array(by_kinds, mask=short[1]), pa.array(~failed & ~far)], fields)

    return rows.mapInArrow(judge, SCHEMA)
