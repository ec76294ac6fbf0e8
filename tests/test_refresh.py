"""The whole refresh job and the collectors' health, on the small tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from pricevault.plans import jobs
from pricevault.sinks.lake import read_documents
from pricevault.sources.tables import read_table
from pricevault.streaming import feed_health

KEY = ["date_hkey", "entity_type", "entity_code", "source"]


def test_a_second_refresh_changes_nothing(spark, small, out_dir):
    days = {"first": dt.date(2025, 12, 20), "last": dt.date(2025, 12, 31)}
    rows = lambda: sorted(map(str, jobs.refresh_market(spark, small, f"{out_dir}/w", **days).collect()))
    first, landed = rows(), read_documents(spark, f"{out_dir}/w/lake").count()
    assert landed > 0
    files = [names for at, _, names in os.walk(f"{out_dir.removeprefix('file:')}/w/lake") if "/name=" in at]
    assert files == [["part-0.txt"]] * landed  # no file beside the document itself
    assert rows() == first
    assert read_documents(spark, f"{out_dir}/w/lake").count() == landed
    refreshed = jobs.read_mart(spark, f"{out_dir}/w")["fact_market"]
    assert jobs.build_mart(spark, small, f"{out_dir}/plain").join(refreshed, KEY, "left_anti").count() == 0


def test_health_counts_every_response_once(spark, small, out_dir):
    rates = read_table(spark, small, "rate_responses")
    landing = f"{out_dir}/landing"
    for part in range(2):
        # Later arrivals hold responses of the same days.
        rates.filter(F.col("response_id") % 2 == part).write.mode("append").parquet(landing)
        for _ in range(2):
            feed_health.start(spark, landing, "currencies", f"{out_dir}/health").awaitTermination()
    got = feed_health.health(spark, f"{out_dir}/health")
    cols = ["site", "fetch_day", *feed_health.COUNTS]
    whole = feed_health.response_health(rates, "currencies")
    assert sorted(map(str, got.select(cols).collect())) == sorted(map(str, whole.select(cols).collect()))
    total = got.agg(*[F.sum(c) for c in feed_health.COUNTS]).first()
    assert total[0] == rates.count() and total[1] == rates.filter("http_status <> 200").count()
    assert total[3] == feed_health.FEED_RESPONSES["currencies"][1](rates).count()
