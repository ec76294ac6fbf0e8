import hashlib
import random

from pricevault.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves):
    """The levels of a tree, and the siblings and sides of each leaf."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest(*below[i:i + 2]) for i in range(0, len(below), 2)])
    proofs = []
    for at in range(len(leaves)):
        proof = []
        for nodes in levels[:-1]:
            other = at ^ 1
            proof.append((nodes[other], "l" if other < at else "r") if other < len(nodes) else ("", "-"))
            at >>= 1
        proofs.append(proof)
    return levels[-1][0], proofs


def expected(rows):
    """(id, leaf, subroot, root, siblings, sides) of rows (id, lang, text), by plain sorting."""
    groups = {}
    for id_, lang, text in rows:
        groups.setdefault(lang, []).append((id_ is not None, id_ or 0, leaf_of(id_, lang, text), id_))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    built = [tree([leaf for _, _, leaf, _ in sorted(groups[name], key=lambda r: r[:3])]) for name in names]
    root, above = tree([subroot for subroot, _ in built])
    out = []
    for name, (subroot, proofs), upper in zip(names, built, above):
        for (_, _, leaf, id_), proof in zip(sorted(groups[name], key=lambda r: r[:3]), proofs):
            full = proof + upper
            out.append((id_, leaf, subroot, root, "".join(s for s, _ in full), "".join(t for _, t in full)))
    return out


def key(row):
    return tuple("" if v is None else str(v) for v in row)


def odd_rows():
    rng = random.Random(3)
    rows = [(rng.choice([i, i * 1000, -i, i << 40]), rng.choice(["en"] * 20 + ["de", "", None]), f"text {i}") for i in range(3000)]
    return (rows + [(7, "en", "same")] * 5 + [(7, "en", f"other {i}") for i in range(9)]
            + [(None, "en", "x"), (None, None, None), (5, "fr", "ä" * 2_000_000)])


def test_proofs_equal_those_of_a_plainly_sorted_tree(spark, monkeypatch):
    monkeypatch.setattr(merkle, "FANOUT_BITS", 3)  # so that few ids need several levels of the directory
    rows = odd_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, lang string, text string, slot int").repartition(5)
    proven = merkle.manifest(docs, ("doc_id", "lang", "text"))
    got = proven.collect()
    assert sorted(key(r[:6]) for r in got) == sorted(map(key, expected(rows)))
    assert {r.folded_root for r in got} == {got[0].root}


def test_only_changed_rows_miss_the_root(spark):
    docs = spark.createDataFrame([(i, "en", i, i + (i % 3 == 0)) for i in range(20)] + [(20, "de", None, None)],
                                 "doc_id long, lang string, n long, n_now long")
    got = merkle.manifest(docs, ("doc_id", "n"), found={"n": "n_now"}).collect()
    assert sorted(r.id for r in got if r.folded_root != r.root) == list(range(0, 20, 3))
    assert merkle.manifest(docs.limit(0), ("doc_id", "n")).count() == 0
