"""Builds, reruns and analyses of a mart over small lakes written by the tests."""

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from pricevault.operators import analytics as an
from pricevault.plans import analysis_queries as aq
from pricevault.plans import feed_queries as fq
from pricevault.plans import jobs
from pricevault.sinks import lake as lake_sink
from pricevault.plans import model_queries as model
from pricevault.sources.lake import is_json_document, scan_lake


def write_lake(spark, folder, docs):
    rows = [(f"lake/site-1/historical/{feed}/{day}.json", dt.datetime(2026, 1, 1), json.dumps({"target": day, "actual": day, "records": records}))
            for feed, day, records in docs]
    spark.createDataFrame(rows, "path string, landed_at timestamp, body string").write.mode("overwrite").parquet(f"{folder}/lake_files.parquet")


def rate(day, code, value, nominal=1):
    return {"date": f"{day[8:]}/{day[5:7]}/{day[:4]}", "char_code": code, "nominal": nominal, "value": value}


DAYS = ("2025-01-01", "2025-01-02", "2025-01-05")
RATES = [("currencies", d, [rate(d, "USD", 90 + i), rate(d, "KZT", 18, 100)]) for i, d in enumerate(DAYS)]
SPOT = [("brent_eia", "2025-01-02", [{"period": "2025-01-02", "value": "75.5"}])]


def test_rebuild_takes_new_files(spark, out_dir):
    write_lake(spark, out_dir, RATES[:1])
    root = f"{out_dir}/warehouse"
    assert jobs.build_mart(spark, out_dir, root).count() == 2
    write_lake(spark, out_dir, RATES + SPOT)
    fact = jobs.build_mart(spark, out_dir, root)
    assert fact.filter("entity_type = 'currency'").count() == 6
    # one Brent day times both sources; the one without a price is 0
    assert sorted(float(r.value) for r in fact.filter("entity_type = 'brent'").collect()) == [0.0, 75.5]


def test_analysis_of_a_stored_mart_needs_no_lake(spark, out_dir):
    write_lake(spark, out_dir, RATES)
    jobs.build_mart(spark, out_dir, f"{out_dir}/published")
    got = {r.date.isoformat(): r.avg_price for r in aq.agg_daily_price(spark, f"{out_dir}/published").collect()}
    assert got == {"2025-01-01": 90, "2025-01-02": 91, "2025-01-05": 92}


def test_table_scan_equals_what_was_published(spark, out_dir):
    write_lake(spark, out_dir, RATES + SPOT)
    rows = jobs.src_table_scan(spark, out_dir, f"{out_dir}/w").collect()
    tables = {}
    for r in rows:
        tables.setdefault(r.table_name, []).append(r)
    assert {k: len(v) for k, v in tables.items()} == {"fact_market_prices": 8, "dim_date": 3, "dim_currency": 2, "dim_brent": 1}
    assert sorted(r.business_key for r in tables["dim_date"]) == list(DAYS)
    assert {r.row_key.split("|")[0] for r in tables["fact_market_prices"]} <= {r.row_key for r in tables["dim_date"]}


@pytest.mark.parametrize("table", ["hub_currency", "sat_currency_rate"])
def test_a_load_recovers_from_a_first_write_that_never_ended(spark, out_dir, table):
    write_lake(spark, out_dir, RATES)
    left = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out_dir}/w/vault/{table}/_temporary/0")
    left.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(left)
    counts = {r.table_name: r.row_count for r in jobs.load_vault(spark, out_dir, f"{out_dir}/w").collect()}
    assert (counts["hub_currency"], counts["hub_date"], counts["link_currency_date"], counts["sat_currency_rate"]) == (2, 3, 6, 6)


def test_json_documents(spark):
    big = json.dumps({"records": ["x" * 1000] * 20_000})
    bodies = {'{"a":1}': True, " [1, 2]\n": True, "[]": True, "{}": True, '{"a":1,"a":2}': True, big: True, "[] x": False,
              '{"a":1}{"b":2}': False, "1": False, '"a"': False, "": False, '{"a":': False, "[1],[2]": False, None: False,
              "{'a': 1}": False, '{"a": NaN}': False, "null": False, '{"records": 5}': True}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r.body: r.ok for r in rows.select("body", is_json_document(rows.body).alias("ok")).collect()}
    assert {b for b in bodies if got[b] != bodies[b]} == set()
    files = rows.selectExpr("'lake/s/historical/metals/x.json' AS path", "body")
    assert {r.parsed: r.n for r in scan_lake(files).groupBy("parsed").agg(F.count("*").alias("n")).collect()} == {
        ok: list(bodies.values()).count(ok) for ok in (True, False)}


def test_each_body_is_parsed_once(spark, small):
    plan = model.filter_valid_records(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    # one for the envelope, one for a bare array (a body is one of them), one for each record
    assert plan.count("from_json") == 3


@pytest.mark.parametrize("root", ["lake/prod/lake", "site=a b/l%20ake+", "lake"])
def test_documents_read_back_under_any_root(spark, out_dir, root):
    docs = [("s=1 é:+%", "historical/metals/2025-01-01.json", "[]"), ("s2", "currencies/2025-01-01.json", "{}")]
    lake_sink.write_documents(spark.createDataFrame(docs, "site string, lake_key string, body string"), f"{out_dir}/{root}")
    got = {r.path for r in lake_sink.read_documents(spark, f"{out_dir}/{root}").collect()}
    assert got == {f"lake/{site}/{key}" for site, key, _ in docs}


def test_new_documents_load_below_a_folder_named_lake(spark, small, out_dir):
    days = {"first": dt.date(2025, 12, 20), "last": dt.date(2025, 12, 31)}
    root = f"{out_dir}/lake/prod"
    fact = jobs.refresh_market(spark, small, root, **days)
    landed = lake_sink.read_documents(spark, f"{root}/lake")
    assert landed.count() > 0 and landed.filter("path NOT LIKE 'lake/site-_____/historical/%'").count() == 0
    assert fact.count() == jobs.refresh_market(spark, small, f"{out_dir}/elsewhere", **days).count()


def test_lake_documents_lie_under_their_feed(spark, out_dir):
    docs = [("s1", "historical/metals/2025-01-01.json", '{"a":1}'), ("s2", "historical/metals/2025-01-01.json", "[]"), ("s1", "currencies/2025-01-01.json", '["é"]')]
    frame = lambda rows: spark.createDataFrame(rows, "site string, lake_key string, body string")
    lake_sink.write_documents(frame(docs), f"{out_dir}/lake")
    lake_sink.write_documents(frame([docs[1][:2] + ("[2]",)]), f"{out_dir}/lake")
    got = {r.path: r.body for r in lake_sink.read_documents(spark, f"{out_dir}/lake").collect()}
    assert got == {"lake/s1/historical/metals/2025-01-01.json": '{"a":1}', "lake/s2/historical/metals/2025-01-01.json": "[2]",
                   "lake/s1/currencies/2025-01-01.json": '["é"]'}
    assert os.path.isdir(f"{out_dir.removeprefix('file:')}/lake/historical/metals/site=s1")


def test_backfill_writes_once(spark, small, out_dir):
    last = dt.date(2025, 12, 31)
    first = last - dt.timedelta(days=40)
    written = fq.backfill_lake(spark, small, f"{out_dir}/lake", first=first, last=last)
    assert written.count() == fq.join_missing_days(spark, small, first, last).count() > 0
    landed = [files for at, _, files in os.walk(f"{out_dir.removeprefix('file:')}/lake") if "/name=" in at]
    assert landed == [["part-0.txt"]] * written.count()  # no file beside the document itself
    bound = {(r.site, r.feed, r.target): (r.actual, r.n_records) for r in written.collect()}
    every = {(r.site, r.feed, r.target): (r.actual, r.n_records) for r in fq.join_asof_lookback(spark, small).collect()}
    assert all(every[k] == v for k, v in bound.items() if k in every)
    assert fq.backfill_lake(spark, small, f"{out_dir}/lake", first=first, last=last).count() == 0


def prices(spark):
    day = lambda n: dt.date(2025, 1, 1) + dt.timedelta(days=n)
    rows = [(day(0), "brent", "eia", 0.0), (day(1), "brent", "eia", 50.0), (day(3), "brent", "eia", 60.0), (day(3), "brent", "eia", 80.0),
            (day(20), "brent", "eia", None), (day(35), "brent", "eia", 35.0), (day(1), "brent", "moex", 10.0)]
    return spark.createDataFrame(rows, "date date, entity_type string, entity_code string, price double"), day


def test_returns_and_rolling_means(spark):
    frame, day = prices(spark)
    got = {r.date: (r.prev_date, r.log_return) for r in an.price_returns(frame).collect()}
    assert got == {day(3): (day(1), pytest.approx(math.log(70 / 50))), day(35): (day(3), pytest.approx(math.log(35 / 70)))}
    means = {r.date: (r.price, r.mean_7, r.mean_30) for r in an.rolling_means(frame).filter("entity_code = 'eia'").collect()}
    assert means == {day(0): (0, 0, 0), day(1): (50, 25, 25), day(3): (70, 40, 40), day(20): (None, None, 40), day(35): (35, 35, 35)}


def test_cross_rates_use_the_nominal(spark, out_dir):
    write_lake(spark, out_dir, RATES)
    got = {(r.date.isoformat(), r.base_code): r.cross_rate for r in aq.join_currency_cross_rate(spark, out_dir).collect()}
    assert len(got) == 6 and got["2025-01-01", "USD"] == 1 and got["2025-01-05", "KZT"] == pytest.approx(0.18 / 92)
    assert aq.join_currency_cross_rate(spark, out_dir, "KZT", "XXX").count() == 0
