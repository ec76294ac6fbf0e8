import numpy as np
import pyarrow as pa
import pytest

from pricevault.llm import importance


def test_buckets_do_not_cross_texts():
    texts = ["one two, two", "", "one", "ça va!! va", " ", "x" * 50, "two two two"]
    together = list(importance._chunks(pa.array(texts)))
    assert len(together) == 1
    buckets, first = importance.ngram_buckets(*together[0])
    alone = [importance.ngram_buckets(*next(importance._chunks(pa.array([t]))))[0].tolist() for t in texts]
    assert [buckets[a:b].tolist() for a, b in zip(first, first[1:])] == alone
    # a text's first word is its own pair; the second and third "two" are repeats of a kind each
    assert [len(x) for x in alone] == [6, 0, 1, 7, 0, 1, 3]


def test_chunks_keep_every_text(monkeypatch):
    monkeypatch.setattr(importance, "CHUNK_BYTES", 10)
    texts = pa.array(["skipped", "abc", None, "defghijklmnop", "", "q", "rstuvwxyz"])[1:]
    got = [bytes(data[a:b]) for data, at in importance._chunks(texts) for a, b in zip(at, at[1:])]
    assert got == [b"abc", b"", b"defghijklmnop", b"", b"q", b"rstuvwxyz"]


@pytest.mark.parametrize("k", [0, 1, 2, 57, 300, 301, 999])
def test_threshold_is_the_kth_value(spark, k):
    values = np.random.default_rng(1).normal(0, 50, 300).round(1).tolist()
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    want = float("inf") if not k else float("-inf") if k > 300 else sorted(values, reverse=True)[k - 1]
    assert importance.top_threshold(frame, k) == want


def corpus(spark, n=1500):
    rng = np.random.default_rng(3)
    plain, bad = [f"w{i}" for i in range(300)], ["zap", "zip", "zonk"]
    rows, labels = [], []
    for i in range(n):
        junk = i % 5 == 0
        words = rng.choice(plain, rng.integers(20, 120)).tolist()
        for _ in range(6 if junk else 0):
            words.insert(int(rng.integers(len(words))), str(rng.choice(bad)))
        rows.append((i, " ".join(words), "x"))
        if i % 3 == 0:
            labels.append((i, int(not junk), 0))
    return (spark.createDataFrame(rows, "doc_id long, text string, log_weight string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_accuracy_on_documents_without_labels(spark):
    docs, labels = corpus(spark)
    kept = importance.resample(docs, labels)
    assert kept.select("row.*").columns == docs.columns
    ids = {r[0] for r in kept.select("row.doc_id").collect()}
    held_out = [i for i in range(1500) if i % 3]
    assert np.mean([(i in ids) == (i % 5 != 0) for i in held_out]) > 0.97


def test_odd_rows_and_empty_tables(spark):
    docs, labels = corpus(spark, 60)
    odd = docs.unionByName(spark.createDataFrame([(None, None, None), (3, "", "x"), (3, "", "x")], docs.schema))
    assert importance.resample(odd, labels.limit(0)).count() == 63
    assert importance.resample(odd, labels, share=0.0).count() == 0
    assert importance.resample(docs.limit(0), labels).count() == 0
