import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricevault.llm.packing import STEP_TOKENS, Packer, pack_documents
from pricevault.llm.token_counts import count_tokens, word_bpe

ODD = ["", " ", "\n\n", "a", "aaaaaaa aaa", "It's we'll I'M 12 345,6!!", "ÀÉÎ é é ΣΑΣ ΟΔΟΣ İstanbul ǅ ß ẞ", "漢字かな交じり文。", "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|>",
       "x\u0000y   z   ​ ١٢ ²³½ 🙂🙂👍🏽", "<| |>", "supercalifragilistic" * 40, "'s't're 'ſ", "tab\there\x1cend\x85q"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def random_texts(n, seed=5):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdeé  ., TH\n0'") for _ in range(rng.randrange(0, 4000))) for _ in range(n)]


def test_counts_equal_the_library(spark, folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    texts = ODD + random_texts(30)
    library = Tokenizer.from_file(path)
    want = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert word_bpe(path).counts(texts) == want
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(900, None, 2), (900, None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long").repartition(3)
    got = sorted(tuple(r) for r in count_tokens(docs, path).collect())
    assert got == [(i, len(t.encode()), n) for i, (t, n) in enumerate(zip(texts, want))] + [(900, 0, 0)] * 2
    assert count_tokens(docs.limit(0), path).count() == 0


def check_pieces(pieces, docs):
    """Every token lies in one piece, and every sequence is gapless and exactly full."""
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    assert set(by_doc) == set(docs)
    for doc, ids in docs.items():
        own = sorted(by_doc[doc], key=lambda p: p.start)
        assert np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist() == ids
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    for pieces in by_sequence.values():
        own = sorted(pieces, key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        total = sum(p.length for p in own)
        assert total <= 2048 and total & (total - 1) == 0 and {p.window for p in own} == {total}
        assert len({p.step_id for p in own}) == 1
    return by_sequence


def test_packing_is_an_exact_round_trip(spark, folder):
    texts = dict(enumerate(ODD + random_texts(120))) | {5000: None}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, start int").repartition(3)
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    want = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    pieces = pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"))
    by_sequence = check_pieces(pieces.collect(), want)
    lengths = [sum(p.length for p in own) for own in by_sequence.values()]
    assert sum(n for n in lengths if n >= 256) > 0.98 * sum(lengths)
    row = pieces.selectExpr("ids", "crc32(ids) AS crc").first()
    assert row.crc == zlib.crc32(row.ids)
    assert pack_documents(docs.limit(0), os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0


def test_steps_are_balanced_across_tasks(spark, folder):
    docs = spark.createDataFrame(list(enumerate(random_texts(700))), "doc_id long, text string").repartition(24)
    pieces = pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"))
    steps = pieces.groupBy("step_id", "window").agg(F.sum("length").alias("tokens")).collect()
    assert len({s.step_id for s in steps}) == len(steps)
    short = [s for s in steps if s.tokens != STEP_TOKENS]
    assert len(steps) > 2 * len(short) and len({s.window for s in short}) == len(short) and all(s.tokens < STEP_TOKENS for s in short)


def test_gaps_are_filled_with_whole_documents_first():
    packer = Packer()
    sizes = [1500, 500, 48, 300] + [2000] * 3
    for i, n in enumerate(sizes):
        packer.add(i, np.full(n, i, np.uint32))
    packer.finish()
    windows = {}
    for doc, _, ids, _, window, _, length in packer.pieces:
        windows.setdefault(window, []).append((doc, len(ids)))
    assert windows[0] == [(6, 2000), (2, 48)]
    assert sum(n for own in windows.values() for _, n in own) == sum(sizes)
