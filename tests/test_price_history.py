"""Versions of restated prices, futures candles and currency names, on small made-up inputs."""

import datetime as dt
import random
from decimal import Decimal

from pricevault.operators.candles import candles, continuous_series
from pricevault.operators.versions import price_versions
from pricevault.sources.responses import currency_names


def test_versions_equal_a_replay_of_all_records(spark):
    rng = random.Random(5)
    start = dt.datetime(2025, 3, 1, 22)
    rows = [(f"p{rng.randrange(9)}", pos, "currencies", start + dt.timedelta(minutes=20 * rng.randrange(25)), dt.date(2025, 3, day),
             code, Decimal(1), rng.choice([None, Decimal(5), Decimal(6)])) for pos in range(400) for day, code in [(rng.choice([1, 2]), rng.choice(["usd", "USD", "USD "]))]]
    frame = spark.createDataFrame(rows, "path string, pos int, feed string, landed_at timestamp_ntz, obs_date date, code string, m1 decimal(28,10), m2 decimal(28,10)")
    want = {}
    for key in {(r[5].upper(), r[4]) for r in rows}:
        last = {}
        for r in sorted((r for r in rows if (r[5].upper(), r[4]) == key), key=lambda r: (r[3], r[0], r[1])):
            last[r[3]] = (r[6], r[7])
        versions = []
        for at, state in last.items():
            if not versions or versions[-1][1] != state:
                versions.append((at, state))
        ends = [v[0] for v in versions[1:]] + [None]
        want |= {(*key, i): (at, end, *state) for i, ((at, state), end) in enumerate(zip(versions, ends), 1)}
    got = {(r.code, r.obs_date, r.version): (r.valid_from, r.valid_to, r.m1, r.m2) for r in price_versions(frame).collect()}
    assert got == want


def test_candles_follow_the_busiest_contract(spark):
    t = dt.datetime(2025, 2, 1)
    day = dt.date
    rows = [  # response, pos, fetched_at, ticker, date, open, high, low, close, volume
        (1, 0, t, "A", day(2025, 1, 31), 10, 12, 9, 11, 100),
        (2, 0, t + dt.timedelta(1), "A", day(2025, 1, 31), None, 13, 9, 12, 5),    # a later report replaces the whole row
        (1, 0, t, "B", day(2025, 1, 31), 20, 22, 19, 21, 5),                       # ties with A, which comes first
        (1, 1, t, "A", day(2025, 2, 1), 14, 15, 8, None, None),
        (1, 2, t, "B", day(2025, 2, 3), 30, 31, 29, 30, 7),
        (1, 3, t, "A", day(2025, 2, 3), 40, 41, 39, 40, None),
        (1, 4, t, "A", None, 1, 1, 1, 1, 1000),
    ]
    money = "decimal(28,10)"
    quotes = spark.createDataFrame([r[:5] + tuple(None if v is None else Decimal(v) for v in r[5:9]) + r[9:] for r in rows],
                                   f"response_id long, pos int, fetched_at timestamp_ntz, ticker string, date date, open {money}, high {money}, low {money}, close {money}, volume long")
    got = {(r.period, r.start_date): (r.open, r.high, r.low, r.close, r.volume, r.days) for r in candles(continuous_series(quotes)).collect()}
    assert got == {
        ("week", day(2025, 1, 27)): (14, 15, 8, 12, 5, 2), ("week", day(2025, 2, 3)): (30, 31, 29, 30, 7, 1),
        ("month", day(2025, 1, 1)): (None, 13, 9, 12, 5, 1), ("month", day(2025, 2, 1)): (14, 31, 8, 30, 7, 2)}


def test_currency_names_keep_their_letters(spark):
    def payload(charset, *elements):
        body = "".join(f"<Valute>{''.join(f'<{k}>{v}</{k}>' for k, v in e.items())}</Valute>" for e in elements)
        return f'<?xml version="1.0" encoding="{charset}"?><ValCurs Date="01.01.2025">{body}</ValCurs>'.encode(charset)
    long = "Рубль " * 2000 + "!"
    rows = [(1, dt.date(2025, 1, 2), 200, payload("windows-1251", {"NumCode": "036", "CharCode": "AUD", "Nominal": "1", "Name": "Доллар"}, {"CharCode": "BYN", "Name": long})),
            (2, dt.date(2025, 1, 1), 200, payload("UTF-8", {"Name": "Старый доллар", "CharCode": "AUD"}, {"CharCode": "", "Name": "x"})),
            (3, dt.date(2025, 1, 2), 200, payload("UTF-8", {"CharCode": "AMD", "Nominal": "1,5", "Name": "Драм"}, {"CharCode": "AMD", "NumCode": "051"})),
            (4, dt.date(2025, 1, 9), 500, payload("UTF-8", {"CharCode": "AUD", "Name": "failed"}))]
    frame = spark.createDataFrame(rows, "response_id long, request_date date, http_status int, payload binary")
    got = {r.char_code: tuple(r)[1:] for r in currency_names(frame).collect()}
    assert got == {"AUD": ("036", "Доллар", 1, 2), "BYN": (None, long, None, 1), "AMD": ("051", None, None, 1)}
