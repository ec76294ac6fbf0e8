import random
import re
from collections import Counter

import numpy as np

from pricevault.llm import text_divergence as td

PROSE = "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which".split()


def base_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)


def made_up_texts():
    """Random words and signs, made up for this test."""
    rng = random.Random(4)
    odd = [None, "", " ", "\n\n", "a", "a\nb\na\n a\na", "é é é é é é é é é é é é", "x" * 700_000, "one two three four five " * 3, "漢字　かな\xa0x\x85y",
           "a b c d e\x0bf\x1cg " * 40_000]
    return odd + [rng.choice([" ", "\n"]).join(rng.choice(["a", "b", "a b c", "ü#", "<|x|>", "\t", "dé", "e"]) for _ in range(rng.randrange(60))) for _ in range(600)]


def test_base_counts_equal_a_plain_count(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, ["en", None, "de"][i % 3], 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, kept int").repartition(5)
    got = {r.id: tuple(r[1:7]) for r in td.judge_texts(docs).collect()}
    assert got == {i: base_counts(t) for i, t in enumerate(texts)}
    assert td.judge_texts(docs.limit(0)).count() == 0


def prose(rng, n=200):
    return " ".join(rng.choices(PROSE, [1 / (i + 1) for i in range(len(PROSE))], k=n)) + "."


def test_texts_unlike_their_language_go(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng), "en") for i in range(300)] + [(i, " | ".join(f"word{rng.randrange(10 ** 6)}" for _ in range(150)), "en") for i in range(300, 310)]
    rows += [(i, prose(rng).upper(), "en") for i in range(310, 320)]
    rows += [(320, prose(rng), None), (321, prose(rng), "xx"), (322, "| ".join("abcdefghijklmnop"), "en")]
    got = {r.id: r for r in td.judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert {i for i, r in got.items() if not r.kept} == set(range(300, 320))
    assert got[322].word_distance is None and got[322].char_distance is None


def test_distance_equals_its_definition():
    counts, shares = np.array([[30, 10, 0, 60], [0, 0, 0, 0]]), np.array([0.25, 0.25, 0.25, 0.25])
    p = counts[0] / 100
    m = (p + shares) / 2
    entropy = lambda x: -sum(v * np.log2(v) for v in x if v)
    want = entropy(m) - entropy(p) / 2 - entropy(shares) / 2 - 3 / (8 * np.log(2) * 100)
    assert abs(td.jensen_shannon(counts, shares)[0] - want ** 0.5) < 1e-12
    assert np.isfinite(td.jensen_shannon(counts, shares)).all()
