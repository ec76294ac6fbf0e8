from collections import Counter

import numpy as np

from pricevault.llm.site_lines import drop_boilerplate


def by_force(rows, share, least):
    texts = {(s, t) for _, s, t in rows}
    pages, counts = Counter(s for s, _ in texts), Counter()
    for site, text in texts:
        counts.update((site, line) for line in {x.strip(" ") for x in (text or "").split("\n")} if line)
    bad = {k for k, n in counts.items() if n >= least and n > share * pages[k[0]]}
    kept = [(i, t, t and "\n".join(x for x in t.split("\n") if (s, x.strip(" ")) not in bad)) for i, s, t in rows]
    return [(i, left if left and left.strip() else t) for i, t, left in kept]


def test_lines_common_on_their_site_go(spark):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(900):
        site = ["big", "small", None, ""][0 if i % 3 else i // 3 % 4]
        lines = [f"line {rng.integers(10**6)}" for _ in range(rng.integers(0, 6))] + ["", " "]
        lines += [f"  menu {j} " for j in range(12) if rng.random() < j / 60] + (["menu 11", "own"] if site == "small" else [])
        rng.shuffle(lines)
        rows.append((i, site, "\n".join(lines)))
    rows += [(1000, "big", None), (1001, "tiny", "menu 1\nmenu 1"), (1001, "tiny", "menu 1\nmenu 1"), (1002, "big", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "text AS lines", "1 AS site")
    got = drop_boilerplate(docs)
    assert got.select("row.*").columns == docs.columns
    found = sorted((r.id, r.text or "", r.text is None) for r in got.selectExpr("row.doc_id AS id", "text").collect())
    assert found == sorted((i, t or "", t is None) for i, t in by_force(rows, 0.05, 5))
    assert got.agg({"dropped": "sum"}).head()[0] > 50


def test_groups_of_copies_keep_their_text(spark):
    page = lambda i: f"menu\nstory {i}\nend of {i}"
    near = lambda i: f"one more tale\ntold {'twice' if i % 2 else 'again'}{' ' * i}"
    rows = [(i, page(i)) for i in range(100)] + [(i, "menu\na tale\ntold often") for i in range(100, 140)] + [(i, near(i)) for i in range(140, 180)]
    docs = spark.createDataFrame([(i, "site", t) for i, t in rows], "doc_id long, source string, text string")
    got = {r.id: (r.text, r.dropped) for r in drop_boilerplate(docs).selectExpr("row.doc_id AS id", "text", "dropped").collect()}
    assert all(got[i] == (f"story {i}\nend of {i}", 1) for i in range(100))
    assert all(got[i] == ("a tale\ntold often", 1) for i in range(100, 140))
    assert all(got[i] == (near(i), 0) for i in range(140, 180))


def test_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "b")], "doc_id long, source string, text string")
    assert drop_boilerplate(docs.limit(0)).count() == 0
