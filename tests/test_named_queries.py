"""Named queries over a small made-up lake and a few made-up responses, against values worked out by hand."""

import datetime as dt
import hashlib
import json
from decimal import Decimal

import pytest

from pricevault.plans import analysis_queries as aq
from pricevault.plans import feed_queries as fq
from pricevault.plans import jobs
from pricevault.plans import model_queries as mq
from pricevault.session import fresh_location
from pricevault.sinks import lake as lake_sink
from pricevault.sinks import tables

D1, D2, D3 = (dt.date(2025, 1, n) for n in (1, 2, 3))
EARLY, LATE = dt.datetime(2025, 6, 1), dt.datetime(2026, 2, 1)


def document(feed, day, records, landed=EARLY):
    return (f"lake/s1/historical/{feed}/{day}.json", landed, json.dumps({"target": str(day), "actual": str(day), "records": records}))


def rate(day, code, value, nominal=1):
    return {"date": f"{day:%d/%m/%Y}", "char_code": code, "nominal": nominal, "value": value}


LAKE = [
    document("currencies", D1, [rate(D1, "USD", 90), rate(D1, "EUR", 100)]), document("currencies", D2, [rate(D2, "USD", 92)]),
    document("metals", D1, [{"date": "01.01.2025", "metal_code": 1, "buy": 10, "sell": 11}, {"date": "01.01.2025", "metal_code": 5, "buy": 7, "sell": None}]),
    document("brent_eia", D1, [{"period": "2025-01-01", "value": "70"}]), document("brent_eia", D3, [{"period": "2025-01-03", "value": "72"}]),
    document("brent_moex", D2, [{"date": "2025-01-02", "settle_price": 71}]),
]
XML = ('<?xml version="1.0" encoding="windows-1251"?><ValCurs Date="31.12.2024"><Valute><CharCode>USD</CharCode><Nominal>1</Nominal><Value>90,50</Value></Valute>'
       '<Valute><CharCode>KZT</CharCode><Nominal>100</Nominal><Value></Value></Valute></ValCurs>')
METALS = '<?xml version="1.0" encoding="windows-1251"?><Metall><Record Date="01.01.2025" Code="1"><Buy>10,5</Buy><Sell></Sell></Record></Metall>'
FUTURES = json.dumps({"history": {"columns": ["SETTLEPRICE", "TRADEDATE", "VOLUME"], "data": [[71.5, "2024-12-31", 3], [72, "2025-01-02", None], [73, "2025-01-02", 4]]}})


@pytest.fixture(scope="module")
def folder(spark):
    out = fresh_location(spark, "test")
    write = lambda name, schema, rows: spark.createDataFrame(rows, schema).write.parquet(f"{out}/{name}.parquet")
    write("lake_files", "path string, landed_at timestamp_ntz, body string", LAKE)
    head = "response_id long, site string, fetched_at timestamp_ntz, http_status int, "
    write("rate_responses", head + "request_date date, payload binary", [(1, "s1", EARLY, 200, D1, XML.encode()), (2, "s1", EARLY, 500, D1, b"<html>")])
    write("metal_responses", head + "date_from date, date_to date, payload binary", [(1, "s1", EARLY, 200, D1, D1, METALS.encode())])
    write("futures_responses", head + "ticker string, start_date date, payload string", [(1, "s1", EARLY, 200, "BRF5", D1, FUTURES), (2, "s2", EARLY, 200, "BRF5", D1, FUTURES)])
    write("spot_responses", head + "start_date date, end_date date, payload string", [(1, "s1", EARLY, 200, D1, D1, '{"response": {"data": []}}')])
    return out


@pytest.fixture(scope="module")
def published(spark, folder):
    jobs.build_mart(spark, folder, f"{folder}/warehouse")
    return f"{folder}/warehouse"


def rows(frame, *columns):
    return sorted((tuple(r) for r in (frame.select(*columns) if columns else frame).collect()), key=str)


def md5(*parts):
    return hashlib.md5("|".join(parts).encode()).hexdigest()


def test_metal_and_brent_links_and_metal_prices(spark, folder):
    day = {d: md5("DATE", str(d)) for d in (D1, D2, D3)}
    gold, five, eia, moex = md5("METAL", "1"), md5("METAL", "5"), md5("BRENT", "eia"), md5("BRENT", "moex")
    link = lambda tag, entity, d: (md5(tag, entity, day[d]), entity, day[d])
    assert rows(mq.link_metal_date(spark, folder), "link_metal_date_hkey", "metal_hkey", "date_hkey") == sorted(
        [link("L_METAL_DATE", gold, D1), link("L_METAL_DATE", five, D1)])
    assert rows(mq.link_brent_date(spark, folder), "link_brent_date_hkey", "brent_hkey", "date_hkey") == sorted(
        [link("L_BRENT_DATE", eia, D1), link("L_BRENT_DATE", eia, D3), link("L_BRENT_DATE", moex, D2)])
    assert rows(mq.sat_metal_price(spark, folder), "metal_hkey", "price_date", "buy", "sell") == sorted(
        [(gold, D1, Decimal(10), Decimal(11)), (five, D1, Decimal(7), None)], key=str)
    assert rows(mq.join_metal_fact(spark, folder), "date_hkey", "entity_code", "value", "buy", "sell") == sorted(
        [(day[D1], "gold", Decimal(11), Decimal(10), Decimal(11)), (day[D1], "5", None, Decimal(7), None)], key=str)


def test_observations_are_counted_by_source(spark, folder):
    assert rows(mq.win_observation_count(spark, folder), "source", "date_value", "grp") == [
        ("eia", D1, 1), ("eia", D2, 1), ("eia", D3, 2), ("moex", D1, 0), ("moex", D2, 1), ("moex", D3, 1)]


def test_analyses_of_the_published_mart(spark, published):
    assert rows(aq.agg_pivot_prices(spark, published)) == [(D1, "EUR", 100.0), (D1, "USD", 90.0), (D2, "EUR", None), (D2, "USD", 92.0)]
    assert rows(aq.agg_instrument_list(spark, published)) == sorted(
        [("currency", "EUR", 1), ("currency", "USD", 2), ("brent", "eia", 1), ("brent", "moex", 2),
         ("metal", "gold", 1), ("metal", "palladium", 2), ("metal", "platinum", 3), ("metal", "silver", 4)], key=str)
    assert [tuple(r) for r in aq.sort_price_table(spark, published).collect()] == [(1, D1, 90.0), (2, D2, 92.0)]
    assert rows(aq.win_time_index(spark, published).filter("entity_type <> 'brent'")) == sorted(
        [("currency", "EUR", D1, 0), ("currency", "USD", D1, 0), ("currency", "USD", D2, 1), ("metal", "gold", D1, 0), ("metal", "5", D1, 0)], key=str)
    assert rows(aq.filter_date_window(spark, published, as_of=D3, a=1, b=1), "date", "entity_code", "price") == [
        (D2, "USD", Decimal(92)), (D2, "eia", Decimal(70)), (D2, "moex", Decimal(71))]
    assert {r.date for r in aq.filter_date_window(spark, published).collect()} == {D1, D2, D3}
    assert rows(aq.forecast_training_set(spark, published).filter("series IN ('USD/RUB', 'Brent')")) == [
        ("Brent", D1, 0, 35.0), ("Brent", D2, 1, 70.5), ("Brent", D3, 2, 71.5), ("USD/RUB", D1, 0, 90.0), ("USD/RUB", D2, 1, 92.0)]
    both = rows(aq.union_actual_forecast(spark, published, h=2).filter("series = 'USD/RUB'"))
    assert both == [("USD/RUB", "actual", D1, 90.0), ("USD/RUB", "actual", D2, 92.0), ("USD/RUB", "forecast", D3, pytest.approx(94)),
                    ("USD/RUB", "forecast", dt.date(2025, 1, 4), pytest.approx(96))]
    assert rows(aq.sink_forecast_export(spark, published, h=2).filter("series = 'USD/RUB'")) == [
        ("USD/RUB", D3, pytest.approx(94)), ("USD/RUB", dt.date(2025, 1, 4), pytest.approx(96))]


def test_missing_days_are_labelled(spark, folder):
    labels = {(r.feed, r.day): tuple(r)[3:] for r in fq.col_partition_labels(spark, folder, D1, D3).collect()}
    assert set(labels) == {("currencies", D3), ("metals", D2), ("metals", D3), ("brent_eia", D2), ("brent_moex", D1), ("brent_moex", D3)}
    assert labels["metals", D2] == ("2025-01-02", "02/01/2025", "02.01.2025", "historical/metals/2025-01-02.json", "lake/s1/historical/metals/2025-01-02.json")


@pytest.mark.parametrize("stage, want", [
    (fq.stage_currency_rates, [(1, 0, "01/01/2025", "USD", "1", "90.50"), (1, 1, "01/01/2025", "KZT", "100", None)]),
    (fq.stage_metal_quotes, [(1, 0, "01.01.2025", "1", "10.5", None)]),
    (fq.stage_futures_quotes, [(i, n, day, None, None, None, None, price, volume, None) for i in (1, 2)
                               for n, (day, price, volume) in enumerate([("2024-12-31", "71.5", "3"), ("2025-01-02", "72", None), ("2025-01-02", "73", "4")])])])
def test_staged_rows_are_text_and_each_run_appends(spark, folder, out_dir, stage, want):
    assert rows(stage(spark, folder, f"{out_dir}/staged")) == sorted(want, key=str)
    stage(spark, folder, f"{out_dir}/staged")
    assert rows(spark.read.parquet(f"{out_dir}/staged")) == sorted(want * 2, key=str)


def test_latest_snapshot_keeps_ties_and_marks_missing_data(spark, folder):
    assert rows(fq.topk_latest_snapshot(spark, folder, "s1", D3)) == [
        ("eia", D2, None, True), ("moex", D2, Decimal(72), False), ("moex", D2, Decimal(73), False)]
    assert rows(fq.topk_latest_snapshot(spark, folder, "none", D3)) == [("eia", D2, None, True), ("moex", D2, None, True)]


def test_daily_snapshots_and_dual_write(spark, folder, out_dir):
    for _ in range(2):  # a rerun replaces the documents
        assert rows(fq.land_daily_snapshots(spark, folder, f"{out_dir}/lake", "s1", D1)) == [
            ("brent_eia/2024-12-31.json", 0), ("brent_moex/2025-01-02.json", 2), ("currencies/2025-01-01.json", 2), ("metals/2025-01-01.json", 1)]
    bodies = {r.path: json.loads(r.body) for r in lake_sink.read_documents(spark, f"{out_dir}/lake").collect()}
    assert len(bodies) == 4 and bodies["lake/s1/brent_eia/2024-12-31.json"] == {"error": "no data"}
    batch = fq.sink_dual_write(spark, folder, f"{out_dir}/staged", f"{out_dir}/dual", "s1", D1)
    assert rows(batch) == [(1, 0, "01/01/2025", "USD", 1, Decimal("90.5")), (1, 1, "01/01/2025", "KZT", 100, None)]
    assert rows(tables.read_versioned(spark, f"{out_dir}/staged"), "date", "char_code") == [("01/01/2025", "KZT"), ("01/01/2025", "USD")]
    [landed] = lake_sink.read_documents(spark, f"{out_dir}/dual").collect()
    assert [r["char_code"] for r in json.loads(landed.body)] == ["USD", "KZT"]


def test_audit_finds_altered_and_undelivered_prices(spark, folder):
    got = {(r.feed, r.code, r.obs_date): (r.provider_price, r.verdict) for r in fq.audit_lake_prices(spark, folder).collect()}
    assert got["currencies", "USD", D1] == (Decimal("90.5"), "contradicted")
    assert got["currencies", "EUR", D1] == got["metals", "1", D1] == (None, "unbacked")
    assert got["brent_moex", "moex", D2] == (Decimal(72), "contradicted")
    assert len(got) == 7


def test_commodities_in_every_currency(spark, published):
    got = {(r.entity_code, r.date, r.currency): r.converted for r in aq.convert_commodity_prices(spark, published).collect()}
    assert got["gold", D1, "RUB"] == 11 and got["gold", D1, "EUR"] == pytest.approx(0.11) and got["5", D1, "USD"] == pytest.approx(7 / 90)
    # Rates of earlier days count where a day has none.
    assert got["eia", D3, "USD"] == 72 and got["eia", D3, "RUB"] == pytest.approx(72 * 92) and got["eia", D3, "EUR"] == pytest.approx(72 * 92 / 100)
    assert ("moex", D1, "USD") not in got and len(got) == 3 * (2 + 3 + 2)
    assert {r.currency for r in aq.convert_commodity_prices(spark, published, "USD").collect()} == {"USD"}


NEW = [document("currencies", D3, [rate(D3, "USD", 93), rate(D1, "USD", 5)], LATE), document("brent_eia", D2, [{"period": "2025-01-02", "value": "80"}], LATE),
       document("brent_moex", dt.date(2025, 1, 5), [{"date": "2025-01-05", "settle_price": 75}], LATE)]


def test_new_files_change_only_the_rows_they_affect(spark, out_dir):
    spark.createDataFrame(LAKE + NEW, "path string, landed_at timestamp_ntz, body string").write.parquet(f"{out_dir}/lake_files.parquet")
    root, key = f"{out_dir}/w", ["date_hkey", "entity_type", "entity_code", "source"]
    dated = {md5("DATE", str(dt.date(2025, 1, n))): n for n in range(1, 6)}
    changes = {(r.entity_code, dated[r.date_hkey]): (r.change, r.value, r.old_value) for r in jobs.refresh_fact_changes(spark, out_dir, root).collect()}
    assert changes == {("USD", 3): ("insert", 93, None), ("eia", 2): ("update", 80, 70), ("eia", 5): ("insert", 72, None), ("moex", 5): ("insert", 75, None)}
    after = tables.read_versioned(spark, f"{root}/mart/fact_market").drop("load_date")
    whole = jobs.publish_mart(jobs.read_vault(spark, root), f"{out_dir}/whole").drop("load_date")
    assert rows(after) == rows(whole) and after.select(key).distinct().count() == after.count()
    files = spark.createDataFrame(NEW, "path string, landed_at timestamp_ntz, body string")
    assert jobs.update_fact(spark, files, root).count() == 0


def test_sketches_of_months_merge(spark, folder):
    assert {(r.code, r.period.year): r.n_prices for r in mq.count_distinct_prices(spark, folder).collect()} == {
        ("USD", 2025): 2, ("EUR", 2025): 1, ("1", 2025): 1, ("eia", 2025): 2, ("moex", 2025): 1}
