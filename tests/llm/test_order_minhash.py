import hashlib

import numpy as np

from pricevault.llm import order_minhash as omh


def words(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghijklmnop"), rng.integers(2, 9))) for _ in range(n))


def signature_by_force(text):
    """Entries from an explicit list of numbered runs, hashed with the same functions."""
    codes = [ord(c) + 1 for c in text] + [0] * (omh.K - len(text))
    base, word = 0x100000001B3, (1 << 64) - 1
    runs = [sum(c * pow(base, omh.K - 1 - j, 1 << 64) for j, c in enumerate(codes[i:i + omh.K])) & word
            for i in range(len(codes) - omh.K + 1)]
    mix = lambda x: int(omh._mix(np.array([x & word], np.uint64))[0])
    runs, seen, numbered = [mix(r) for r in runs], {}, []
    for r in runs:
        numbered.append(mix(r + seen.get(r, 0) * 0xD6E8FEB86659FD93) >> 32)
        seen[r] = seen.get(r, 0) + 1
    out = []
    for a in omh._MULTIPLIERS.tolist():
        ranked = sorted(range(len(runs)), key=lambda i: (numbered[i] * a & 0xFFFFFFFF, i))
        two = sorted((ranked * 2)[:2])
        out.append(mix(runs[two[0]] * 31 + runs[two[1]]) >> 48)
    return out


def test_signature_equals_brute_force():
    for text in (words(1, 60), "ab " * 50, "é", "exactly8", words(2, 5) * 3):
        assert omh.signature(text).tolist() == signature_by_force(text)


def test_order_and_edits_matter():
    text = words(3, 500)
    half = len(text) // 2
    moved, edited = text[half:] + text[:half], text[:half] + words(4, 500)[:half]
    like = [omh.likeness(omh.signature(text), omh.signature(x)) for x in (text, text.replace("a", "z", 3), moved, edited, words(5, 500))]
    assert like[0] == 1 and like[1] > 0.7 and 0 < like[3] < like[2] < like[1] and like[4] == 0


def test_edit_sensitivity_pairs_each_document_with_the_next(spark):
    rows = [(i * 7 - 300, words(i, 3 + i % 40)) for i in range(120)] + [(10_001, None), (10_002, ""), (None, "last"), (10_003, "x" * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS part", "2 AS key").repartition(5)
    got = {r.id: r for r in omh.edit_sensitivity(docs).collect()}
    order = sorted(rows, key=lambda r: -(r[0] if r[0] is not None else -(1 << 63)))
    assert len(got) == len(rows)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        row = got[i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        sigs = [omh.signature(t) for t in (text, edited, after)]
        assert (row.fingerprint, row.edited_fingerprint) == tuple(map(omh.as_text, sigs[:2]))
        assert (row.near_edited, row.near_next) == (omh.likeness(*sigs[:2]), omh.likeness(sigs[0], sigs[2]))


def test_repeated_single_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a")], "doc_id long, text string")
    assert omh.edit_sensitivity(docs).count() == 3
    one = omh.edit_sensitivity(docs.limit(1)).collect()
    assert len(one) == 1 and one[0].near_next == 1
    assert omh.edit_sensitivity(docs.limit(0)).count() == 0
    assert len({r.fingerprint for r in omh.fingerprints(docs).collect()}) == 2
