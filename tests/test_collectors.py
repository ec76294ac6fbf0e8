"""Silences, outages and disputed prices of collecting sites against direct computations."""

import datetime as dt
import random
from decimal import Decimal

from pricevault.operators import credibility, deliveries
from pricevault.streaming import silent_feeds as sf

NOON = dt.datetime(2025, 1, 1, 12)


def made_up_log(seed, pairs=12):
    rng = random.Random(seed)
    rows = []
    for p in range(pairs):
        at = NOON
        for _ in range(rng.randint(1, 40)):
            at += dt.timedelta(hours=rng.choice([1, 5, 24, 24, 100, 260]))
            rows.append((f"site-{p % 4}", ("metals", "currencies", "x")[p // 4], at, rng.randint(1, 3), rng.random() < (0.1 if p % 3 else 0.7)))
    return rows


def by_pair(rows):
    found = {}
    for site, feed, at, n, ok in sorted(rows):
        found.setdefault((site, feed), []).append((at, n, ok))
    return found


LOG = "site string, feed string, fetched_at timestamp_ntz, responses long, delivered boolean"


def expected_silences(rows, days=10):
    now, out = max(r[2] for r in rows), set()
    for pair, own in by_pair(rows).items():
        points = [own[0][0]] + [at for at, _, ok in own[1:] if ok]
        for a, b in zip(points, [*points[1:], None]):
            if (b or now) - a > dt.timedelta(days=days):
                out.add((*pair, a, b, sum(n for at, n, _ in own if at > a and (b is None or at < b))))
    return out


def expected_outages(rows):
    out = set()
    for pair, own in by_pair(rows).items():
        run = []
        for at, n, ok in [*own, (None, 0, True)]:
            if ok and run:
                out.add((*pair, run[0][0], run[-1][0], at, sum(n for _, n in run)))
            run = [] if ok else run + [(at, n)]
    return out


def test_silences_and_outages_equal_a_plain_walk(spark):
    rows = made_up_log(1)
    log = spark.createDataFrame(rows, LOG)
    assert {tuple(r) for r in deliveries.silences(log).collect()} == expected_silences(rows) != set()
    assert {tuple(r) for r in deliveries.outages(log).collect()} == expected_outages(rows) != set()
    assert deliveries.silences(log.limit(0)).count() == deliveries.outages(log.limit(0)).count() == 0


SPOT = "response_id long, site string, start_date date, end_date date, fetched_at timestamp_ntz, http_status int, payload string"


def test_late_responses_correct_reported_silences(spark, out_dir):
    point = '{"response": {"data": [{"period": "2025-01-01", "value": "70"}]}}'
    respond = lambda i, day, status=200, payload=point: (i, "s", NOON.date(), NOON.date(), NOON + dt.timedelta(days=day), status, payload)
    landing, root = f"{out_dir}/landing", f"{out_dir}/silent"

    def arrive(*rows):
        spark.createDataFrame(rows, SPOT).write.mode("append").parquet(landing)
        sf.start(spark, landing, "brent_eia", root).awaitTermination()
        return [((r.silent_from - NOON).days, r.silent_to and (r.silent_to - NOON).days, r.attempts) for r in sf.silent_feeds(spark, root).orderBy("silent_from").collect()]

    assert arrive(respond(1, 0), respond(2, 5, 403), respond(3, 12, payload="{}")) == [(0, None, 2)]
    assert arrive(respond(4, 30)) == [(0, 30, 2)]
    assert arrive(respond(5, 11), respond(6, 11)) == [(0, 11, 1), (11, 30, 1)]


def resolve(claims, rounds=20):
    """Winner, sites and agreeing sites of ``{key: {site: price}}``, by plain loops."""
    trust = {site: 1.0 for own in claims.values() for site in own}
    before = None
    for _ in range(rounds):
        won = {}
        for key, own in claims.items():
            votes = {p: (sum(trust[s] for s in own if own[s] == p), sum(own[s] == p for s in own)) for p in own.values()}
            best = max(t for t, _ in votes.values())
            won[key] = min((-n, p) for p, (t, n) in votes.items() if t >= best - 1e-9)[1]
        if won == before:
            break
        before = won
        trust = {s: sum(own[s] == won[k] for k, own in claims.items() if s in own) / sum(s in own for own in claims.values()) for s in trust}
    return {k: (won[k], len(own), sum(p == won[k] for p in own.values())) for k, own in claims.items()}


def test_credible_prices_equal_plain_loops(spark):
    rng = random.Random(2)
    claims = {}
    for day in range(60):
        # Made-up sites, of which some are often wrong in the same way.
        claims["metals", "1", dt.date(2025, 1, 1) + dt.timedelta(days=day)] = {
            f"s{i}": Decimal(100 + (rng.random() < 0.15 * i) * rng.choice([1, 1, 2])) for i in range(7) if rng.random() < 0.7} or {"s0": Decimal(100)}
    rows = [(*key, site, price) for key, own in claims.items() for site, price in own.items()]
    frame = spark.createDataFrame(rows, "feed string, code string, date date, site string, price decimal(28,10)")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in credibility.credible_prices(frame).collect()}
    assert got == {k: v for k, v in resolve(claims).items()}
    assert credibility.credible_prices(frame.filter("site = 's0'")).filter("sites <> 1 OR agreeing <> 1").count() == 0
