import datetime as dt
import json
from decimal import Decimal

from pricevault.operators import records
from pricevault.plans import jobs
from pricevault.plans.layers import LakeLayers

LOADED = dt.datetime(2025, 1, 10)


def _env(target, actual, records):
    return json.dumps({"target": target, "actual": actual, "records": records}, ensure_ascii=False)


# Made-up lake documents for the test, with the dirt the loader must survive.
LAKE = [
    ("lake/site-1/historical/currencies/2025-01-06.json", _env("2025-01-06", "2025-01-06", [
        {"date": "06/01/2025", "char_code": "USD", "nominal": 1, "value": 90.5},
        {"date": "06/01/2025", "char_code": "usd", "nominal": 1, "value": 91.0},
        {"date": "06/01/2025", "char_code": "", "nominal": 1, "value": 1.0},
        {"date": "31/02/2025", "char_code": "EUR", "nominal": 1, "value": 99.0},
        {"date": "06/01/2025", "char_code": "CNY", "nominal": 10, "value": "70,21"},
    ])),
    ("lake/site-1/historical/currencies/2025-01-07.json", json.dumps([
        {"date": "7/1/2025", "char_code": "USD", "nominal": "1", "value": "92.25"}])),
    ("lake/site-1/historical/metals/2025-01-06.json", _env("2025-01-06", "2025-01-06", [
        {"date": "06.01.2025", "metal_code": "02", "buy": 100, "sell": 101},
        {"date": "06.01.2025", "metal_code": "x", "buy": 1, "sell": 2},
        {"date": "06.01.2025", "metal_code": 5, "buy": 7, "sell": None},
    ])),
    ("lake/site-1/historical/brent_eia/2025-01-06.json", _env("2025-01-06", "2025-01-03", [
        {"period": "", "value": "75.5", "series": "RBRTE"},
        {"period": "2025-01-02", "value": "NA", "series": "RBRTE"},
    ])),
    ("lake/site-1/historical/brent_moex/2025-01-07.json", _env("2025-01-07", None, [])),
    ("lake/site-1/historical/brent_moex/2025-01-06.json", _env("2025-01-06", "2025-01-06", [
        {"date": "2025-01-06", "settle_price": 76.1, "close": 76.0},
        {"date": "2025-01-06", "settle_price": 80.0, "close": 80.0},
    ])),
    ("lake/site-1/historical/currencies/2025-01-08.json", '{"target": "2025-01-08", "records": [{"da'),
    ("lake/site-1/historical/currencies/2025-01-09.json.tmp", "[]"),
    ("lake/site-1/currencies/2025-01-06.json", json.dumps([{"date": "06/01/2025", "char_code": "GBP",
                                                           "nominal": 1, "value": 110}])),
]


def _lake(spark):
    return spark.createDataFrame([(p, LOADED, b) for p, b in LAKE], "path string, landed_at timestamp_ntz, body string")


def test_vault_tables_keep_first_row_per_key(spark):
    vault = LakeLayers(_lake(spark), load_ts=LOADED).vault
    assert sorted(r.char_code for r in vault["hub_currency"].collect()) == ["CNY", "USD"]
    assert sorted(r.metal_code for r in vault["hub_metal"].collect()) == [2, 5]
    assert sorted(r.source for r in vault["hub_brent"].collect()) == ["eia", "moex"]
    rates = {(r.rate_date, r.value) for r in vault["sat_currency_rate"].join(vault["hub_currency"], "currency_hkey")
             .filter("char_code = 'USD'").collect()}
    assert rates == {(dt.date(2025, 1, 6), Decimal("90.5")), (dt.date(2025, 1, 7), Decimal("92.25"))}
    cny = vault["sat_currency_rate"].join(vault["hub_currency"], "currency_hkey").filter("char_code = 'CNY'").first()
    assert cny.value is None and cny.nominal == Decimal("10")
    eia = vault["sat_brent_eia_price"].collect()
    # An empty period falls back to the envelope's actual day; 'NA' keeps its row with a NULL value.
    assert sorted((r.price_date, r.value) for r in eia) == [
        (dt.date(2025, 1, 2), None), (dt.date(2025, 1, 3), Decimal("75.5"))]
    moex = vault["sat_brent_moex_price"].collect()
    assert [(r.price_date, r.value) for r in moex] == [(dt.date(2025, 1, 6), Decimal("76.1"))]
    dates = sorted(r.date_value for r in vault["hub_date"].collect())
    assert dates == sorted({dt.date(2025, 1, 6), dt.date(2025, 1, 7), dt.date(2025, 1, 3), dt.date(2025, 1, 2)})


def test_rejects_and_skipped_files(spark):
    lay = LakeLayers(_lake(spark), load_ts=LOADED)
    reasons = sorted(r.reason for r in lay.rejected.collect())
    assert reasons == ["bad_code", "bad_date", "empty_code"]
    skipped = [r.path for r in lay.scanned.filter("not parsed").collect()]
    assert skipped == ["lake/site-1/historical/currencies/2025-01-08.json"]


def test_load_vault_rerun_adds_nothing(spark, out_dir):
    data = f"{out_dir}/data"
    _lake(spark).write.parquet(f"{data}/lake_files.parquet")
    root = f"{out_dir}/warehouse"
    first = {r.table_name: r.row_count for r in jobs.load_vault(spark, data, root, LOADED).collect()}
    again = {r.table_name: r.row_count for r in jobs.load_vault(spark, data, root, LOADED).collect()}
    assert first == again
    assert first["hub_currency"] == 2 and first["sat_brent_moex_price"] == 1
    assert first["skipped_files"] == 1 and first["rejected_records"] == 3


def test_records_are_compared_by_day_first(spark):
    files = spark.createDataFrame([], "path string, landed_at timestamp, body string")
    first = records.first_records(LakeLayers(files).checked, ("path", "pos"))
    plan = first._jdf.queryExecution().analyzed()
    while plan.nodeName() != "Aggregate":
        plan = plan.children().head()
    # The aggregate sorts by its keys in order: days are numbers, and each feed's name is in many rows.
    assert plan.groupingExpressions().head().dataType().typeName() == "date"
