import datetime as dt
import json
from decimal import Decimal

from pricevault.sources import responses as resp

D = dt.date
TS = dt.datetime(2025, 1, 7, 10, 0)

# Made-up provider payloads for the test: windows-1251 XML and exchange/spot JSON.
RATES_XML = (
    '<?xml version="1.0" encoding="windows-1251"?><ValCurs Date="04.01.2025" name="Foreign Currency Market">'
    '<Valute ID="R01235"><NumCode>840</NumCode><CharCode>USD</CharCode><Nominal>1</Nominal>'
    '<Name>Доллар США</Name><Value>101,6797</Value><VunitRate>101,6797</VunitRate></Valute>'
    '<Valute ID="R01375"><Value>14,0000</Value><Nominal>10</Nominal><CharCode>CNY</CharCode>'
    '<Name>Юань</Name></Valute>'
    '<Valute ID="R01239"><CharCode>EUR</CharCode><Nominal>1</Nominal><Value></Value></Valute>'
    '</ValCurs>'
).encode("windows-1251")

METALS_XML = (
    '<?xml version="1.0" encoding="windows-1251"?><Metall FromDate="20250106" ToDate="20250107" name="Precious metals">'
    '<Record Date="06.01.2025" Code="1"><Buy>8500,1</Buy><Sell>8600,25</Sell></Record>'
    '<Record Date="06.01.2025" Code="5"><Buy>1,0</Buy><Sell></Sell></Record>'
    '</Metall>'
).encode("windows-1251")


def _rates(spark, rows):
    return spark.createDataFrame(rows, "response_id long, site string, request_date date, fetched_at timestamp_ntz, "
                                       "http_status int, payload binary")


def test_currency_xml_by_element_name(spark):
    df = _rates(spark, [(1, "site-1", D(2025, 1, 6), TS, 200, bytearray(RATES_XML)),
                        (2, "site-1", D(2025, 1, 6), TS, 500, bytearray(b"<html>error</html>"))])
    got = [(r.pos, r.date, r.char_code, r.nominal, r.value)
           for r in resp.currency_rates(df).orderBy("pos").collect()]
    assert got == [(0, D(2025, 1, 6), "USD", 1, Decimal("101.6797")),
                   (1, D(2025, 1, 6), "CNY", 10, Decimal("14")),
                   (2, D(2025, 1, 6), "EUR", 1, None)]


def test_metal_xml_attributes(spark):
    df = spark.createDataFrame(
        [(5, "site-1", D(2025, 1, 6), D(2025, 1, 7), TS, 200, bytearray(METALS_XML)),
         (6, "site-1", D(2025, 1, 6), D(2025, 1, 7), TS, 503, bytearray(b""))],
        "response_id long, site string, date_from date, date_to date, fetched_at timestamp_ntz, "
        "http_status int, payload binary")
    got = [(r.date, r.metal_code, r.buy, r.sell) for r in resp.metal_quotes(df).orderBy("pos").collect()]
    assert got == [(D(2025, 1, 6), 1, Decimal("8500.1"), Decimal("8600.25")), (D(2025, 1, 6), 5, Decimal("1"), None)]


def test_futures_json_by_column_name(spark):
    payload = json.dumps({"history": {"columns": ["BOARDID", "SETTLEPRICE", "TRADEDATE", "OPEN", "VOLUME"],
                                      "data": [["RFUD", 75.5, "2025-01-06", 74.0, 100], ["RFUD", None, "2025-01-07"]]}})
    df = spark.createDataFrame(
        [(1, "site-1", "BRF5", D(2025, 1, 6), TS, 200, payload), (2, "site-1", "BRF5", D(2025, 1, 6), TS, 504,
                                                                  '{"error": "timeout"}'),
         (3, "site-1", "BRF5", D(2025, 1, 6), TS, 200, '{"history.cursor": {}}')],
        "response_id long, site string, ticker string, start_date date, fetched_at timestamp_ntz, "
        "http_status int, payload string")
    got = [(r.date, r.settle_price, r.open, r.volume, r.close) for r in resp.futures_quotes(df).orderBy("pos").collect()]
    assert got == [(D(2025, 1, 6), Decimal("75.5"), Decimal("74"), 100, None), (D(2025, 1, 7), None, None, None, None)]


def test_spot_json_points(spark):
    payload = json.dumps({"response": {"data": [{"period": "2025-01-06", "series": "RBRTE", "value": "76.3"},
                                                {"period": "2025-01-07", "series": "RBRTE", "value": "NA"}]}})
    df = spark.createDataFrame(
        [(1, "site-1", D(2025, 1, 6), D(2025, 1, 7), TS, 200, payload),
         (2, "site-1", D(2025, 1, 6), D(2025, 1, 7), TS, 200, '{"request": {}}'),
         (3, "site-1", D(2025, 1, 6), D(2025, 1, 7), TS, 403, '{"error": "key"}')],
        "response_id long, site string, start_date date, end_date date, fetched_at timestamp_ntz, "
        "http_status int, payload string")
    got = [(r.period_date, r.value, r.value_num) for r in resp.spot_points(df).orderBy("pos").collect()]
    assert got == [(D(2025, 1, 6), "76.3", Decimal("76.3")), (D(2025, 1, 7), "NA", None)]


def test_xml_is_read_in_the_encoding_it_declares(spark):
    # payloads made up for this test
    text = '<?xml version="1.0" encoding="{}"?><ValCurs Date="01.02.2025"><Valute><CharCode>Ю</CharCode><Nominal>1</Nominal><Value>2,5</Value></Valute></ValCurs>'
    payloads = [text.format("windows-1251").encode("cp1251"), text.format("UTF-8").encode("utf-8"), text.format("utf-8").replace('"utf-8"', "'utf-8'").encode("utf-8")]
    rows = spark.createDataFrame([(bytearray(p),) for p in payloads], "payload binary")
    assert [r[0].split("CharCode>")[1][0] for r in rows.select(resp.xml_text(rows.payload)).collect()] == ["Ю"] * 3
