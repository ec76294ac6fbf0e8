import numpy as np
import pytest

from pricevault.llm import mixing

LEVELS = {name: name for name in mixing.LEVELS}


def fill(budget, rooms, weights):
    """Water filling by small repeated steps: full children drop out, the others share what is left."""
    got, open_ = dict.fromkeys(rooms, 0.0), {c for c in rooms if weights[c] > 0}
    while open_ and budget > 1e-9:
        step = min(budget / sum(weights[c] for c in open_), min((rooms[c] - got[c]) / weights[c] for c in open_))
        for c in open_:
            got[c] += step * weights[c]
        budget -= step * sum(weights[c] for c in open_)
        open_ = {c for c in open_ if rooms[c] - got[c] > 1e-9}
    return got


def by_force(leaves, budget, weights, epochs):
    def down(path, budget):
        if len(path) == 3:
            return {path: budget}
        rooms = {}
        for leaf, tokens in leaves.items():
            if leaf[:len(path)] == path:
                rooms[leaf[len(path)]] = rooms.get(leaf[len(path)], 0) + tokens * epochs
        given = weights.get(mixing.LEVELS[len(path)], {})
        shares = fill(budget, rooms, {c: given.get(c, 1.0) for c in rooms})
        return {k: v for c, b in shares.items() for k, v in down((*path, c), b).items()}
    return down((), min(budget, sum(leaves.values()) * epochs))


@pytest.mark.parametrize("seed", range(3))
def test_shortages_go_to_siblings_before_ancestors(spark, seed):
    rng = np.random.default_rng(seed)
    leaves = {(d, l, s): int(rng.integers(1, 1000)) for d in "ab" for l in ("en", "de", "fr") for s in "xyz" if rng.random() < 0.8}
    weights = {"domain": {"a": 3}, "lang": {"en": 5, "fr": 0}, "source": {"x": 0.5}}
    frame = spark.createDataFrame([(*k, v) for k, v in leaves.items()], "domain string, lang string, source string, tokens long")
    for budget in (500, 3000, 10**6):
        got = {tuple(r)[:3]: r.budget for r in mixing.allocate(frame, mixing.LEVELS, budget, weights, 1.5).collect()}
        want = by_force(leaves, budget, weights, 1.5)
        assert {k: v for k, v in got.items() if v > 1e-6} == pytest.approx({k: v for k, v in want.items() if v > 1e-6})


def documents(spark):
    rng = np.random.default_rng(7)
    rows = [(i, "web" if i % 2 else "books", "en" if i % 3 else None, f"s{i % 5 if i % 4 else 0}", "x" * int(rng.integers(1, 400)))
            for i in range(3000)]
    return spark.createDataFrame(rows, "doc_id long, domain string, lang string, source string, text string")


def test_prefixes_of_epochs_meet_the_budgets(spark):
    docs = documents(spark)
    drawn = mixing.mix(docs, LEVELS, 0.9, {"domain": {"web": 4}}, 2.0)
    assert drawn.select("row.*").columns == docs.columns
    rows = drawn.select("row.*", "epoch", "place").toPandas()
    table = docs.toPandas()
    tokens = lambda t: -(-t.str.len() // 4)
    leaves = table.assign(n=tokens(table.text)).fillna("").groupby(["domain", "lang", "source"]).n.sum().to_dict()
    want = by_force(leaves, 0.9 * sum(leaves.values()), {"domain": {"web": 4}}, 2.0)
    got = rows.assign(n=tokens(rows.text)).fillna("").groupby(["domain", "lang", "source"]).n.sum().to_dict()
    assert all(-1 <= got.get(k, 0) - v <= 100 for k, v in want.items())  # over by less than a document
    assert not rows.duplicated(["doc_id", "epoch"]).any()
    for leaf, own in rows.fillna("").groupby(["domain", "lang", "source"]):
        size = (table.fillna("")[["domain", "lang", "source"]] == leaf).all(axis=1).sum()
        assert (own.groupby("epoch").size().sort_index().iloc[:-1] == size).all()
    again = mixing.mix(docs.repartition(7), LEVELS, 0.9, {"domain": {"web": 4}}, 2.0)
    assert {(r.id, r.epoch) for r in again.select("row.doc_id", "epoch").toDF("id", "epoch").collect()} == set(zip(rows.doc_id, rows.epoch))


def test_whole_budget_odd_rows_and_no_rows(spark):
    docs = documents(spark).limit(50)
    odd = docs.unionByName(spark.createDataFrame([(None, None, None, None, "abc"), (7, "web", "en", "q", None), (7, "web", "en", "q", None)], docs.schema))
    assert mixing.mix(odd, LEVELS, 1.0, max_epochs=1.0).filter("row.text IS NOT NULL").count() == 51
    assert mixing.mix(odd, LEVELS, 0.0).count() == 0
    assert mixing.mix(docs.limit(0), LEVELS).count() == 0
