"""Token counts of whole texts under a word-level BPE, by rank-synchronous merging.

The distinct pre-tokens of a batch lie end to end in one ragged numpy array of symbols. In each
round every pre-token's lowest-rank pair is merged at all its places, in all pre-tokens at
once; the symbols that survive are its tokens.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Pre-token counts that a task remembers before it starts anew.
REMEMBERED = 1 << 18
# Characters whose pre-tokens are held at once, but for a longer text.
CHUNK_CHARS = 1 << 20
NEVER = np.iinfo(np.int32).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def _normal(text: str) -> str:
    """NFC in lower case, letter by letter: a capital sigma has one lower case, also at a word's end."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class WordBPE:
    """Counts the tokens of texts under the vocabulary file of a word-level BPE with word ends.

    Texts are normalized to NFC and lower-cased, split by the file's own pattern and merged
    word by word. A special token's string in a text counts as one token.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, symbols = spec["model"], byte_symbols()
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.last = np.array([vocab[s + end] for s in symbols], np.int64)
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]))
        self.known: dict[str, int] = {}
        self.library = Tokenizer.from_file(path)
        # Characters beyond the common alphabets, by whether both Unicode tables agree on them.
        self.unusual = regex.compile("[^\\x00-\\u02AF\\u0370-\\u052F\\u2010-\\u205E\\u3040-\\u30FF\\u4E00-\\u9FA5\\uAC00-\\uD7A3]").findall
        self.agreed: dict[str, bool] = {}

    def merge(self, words: list[str]) -> np.ndarray:
        """How many symbols of each word survive all merges."""
        raw = [w.encode() for w in words]
        left = np.fromiter(map(len, raw), np.int64, len(raw))
        flat = np.frombuffer(b"".join(raw), np.uint8)
        symbol = self.inner[flat]
        ends = np.cumsum(left) - 1
        symbol[ends] = self.last[flat[ends]]
        word, count = np.repeat(np.arange(len(raw)), left), left.copy()
        while len(symbol) > 1:
            pair = symbol[:-1] << 32 | symbol[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            rank = np.append(np.where((self.keys[at] == pair) & (word[:-1] == word[1:]), self.ranks[at], NEVER), NEVER)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.minimum.reduceat(rank, starts)
            lengths = np.diff(np.append(starts, len(word)))
            hit = (rank == np.repeat(lowest, lengths)) & (rank != NEVER)
            place = np.flatnonzero(hit)
            if not len(place):
                break
            # Of overlapping places (aaa), every second one counts, from the left.
            index = np.arange(len(place))
            opens = np.append(True, np.diff(place) != 1)
            place = place[(index - np.maximum.accumulate(np.where(opens, index, 0))) % 2 == 0]
            symbol[place] = self.merged[rank[place]]
            np.subtract.at(count, word[place], 1)
            keep = np.repeat(lowest != NEVER, lengths)  # words without a pair are done
            keep[place + 1] = False
            symbol, word = symbol[keep], word[keep]
        return count

    def _agrees(self, char: str) -> bool:
        """Whether Python's Unicode tables treat a character as those of the vocabulary's own library do."""
        if char not in self.agreed:
            own, probe = _normal(char), f"a{char}1{char}!{char} b"
            theirs = [probe[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(probe)]
            self.agreed[char] = (own == self.library.normalizer.normalize_str(char) and theirs == self.split(probe)
                                 and unicodedata.category(char) != "Cn")
        return self.agreed[char]

    def words(self, text: str) -> list[str]:
        """The normalized pre-tokens of a text; the library splits those with characters that are newer than Python's tables."""
        if all(map(self._agrees, set(self.unusual(text)))):
            return self.split(_normal(text))
        text = self.library.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def counts(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        special, split_texts = [], []
        for text in texts:
            parts = self.special.split(text) if "<|" in text else [text]
            special.append(len(parts) - 1)
            split_texts.append([w for p in parts for w in self.words(p)] if len(parts) > 1 else self.words(parts[0]))
        new = list(set().union(*split_texts).difference(self.known)) if split_texts else []
        if new:
            if len(self.known) > REMEMBERED:
                self.known = {}
                new = list(set().union(*split_texts))
            self.known.update(zip(new, self.merge(new).tolist()))
        count = self.known.__getitem__
        return [n + sum(map(count, words)) for n, words in zip(special, split_texts)]


@cache
def word_bpe(path: str) -> WordBPE:
    """The vocabulary at ``path``, read once by each worker."""
    return WordBPE(path)


def count_tokens(docs: DataFrame, vocab_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens)`` of every row; a NULL text counts as empty.

    Repeated rows each get a row, and no rows give none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(vocab_path)
        for batch in batches:
            counts: list[int] = []
            held: list[str] = []
            size = 0
            for text in batch.column(1):
                held.append(text.as_py() or "")
                size += len(held[-1])
                if size > CHUNK_CHARS:
                    counts += bpe.counts(held)
                    held, size = [], 0
            counts += bpe.counts(held)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    text = F.col(text_col).cast("string")
    return docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes")
                       ).mapInArrow(run, "id long, n_bytes long, n_tokens long")
