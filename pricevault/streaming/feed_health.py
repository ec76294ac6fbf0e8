"""Health of the collectors: responses, failures, empty answers and records, counted as they arrive.

Each response table is one stream. A micro-batch writes its own counts into a folder named by its
number, so a batch that is retried after a stop replaces its counts, and nothing is counted
twice. There is no watermark: a response counts on its own day however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricevault.feeds import BRENT_EIA, BRENT_MOEX, CURRENCIES, METALS
from pricevault.session import fresh_location
from pricevault.sinks.tables import exists
from pricevault.sources import responses as resp

# Response table and parser of each feed.
FEED_RESPONSES = {
    CURRENCIES: ("rate_responses", resp.currency_rates),
    METALS: ("metal_responses", resp.metal_quotes),
    BRENT_MOEX: ("futures_responses", resp.futures_quotes),
    BRENT_EIA: ("spot_responses", resp.spot_points),
}

COUNTS = ("responses", "failed", "empty", "records")
_STORED = "site string, fetch_day date, responses bigint, failed bigint, empty bigint, records bigint, feed string, batch bigint"


def response_health(responses: DataFrame, feed: str) -> DataFrame:
    """``site, fetch_day`` and the counts of one feed's responses."""
    parsed = FEED_RESPONSES[feed][1](responses).groupBy("response_id").agg(F.count("*").alias("n"))
    ok = F.col("http_status") == 200
    return (responses.select("response_id", "site", F.to_date("fetched_at").alias("fetch_day"), "http_status")
            .join(parsed, "response_id", "left").groupBy("site", "fetch_day")
            .agg(F.count("*").alias("responses"), F.count_if(~ok).alias("failed"),
                 F.count_if(ok & F.col("n").isNull()).alias("empty"), F.coalesce(F.sum("n"), F.lit(0)).alias("records")))


def start(spark: SparkSession, landing: str, feed: str, root: str, available_now: bool = True) -> StreamingQuery:
    """Starts counting the responses of ``feed`` that land at ``landing``; a restart resumes from ``root``."""
    def count(batch: DataFrame, batch_id: int) -> None:
        response_health(batch, feed).write.mode("overwrite").parquet(f"{root}/counts/feed={feed}/batch={batch_id}")

    stream = spark.readStream.schema(spark.read.parquet(landing).schema).parquet(landing)
    writer = stream.writeStream.foreachBatch(count).option("checkpointLocation", f"{root}/checkpoint/{feed}")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def health(spark: SparkSession, root: str) -> DataFrame:
    """``site, feed, fetch_day`` and the counts of everything that has arrived."""
    stored = f"{root}/counts"
    counts = spark.read.schema(_STORED).parquet(stored) if exists(spark, stored) else spark.createDataFrame([], _STORED)
    return counts.groupBy("site", "feed", "fetch_day").agg(*[F.sum(c).alias(c) for c in COUNTS])


def stream_feed_health(spark: SparkSession, data: str, root: str | None = None) -> DataFrame:
    """Streams what has arrived in the four response tables of ``data`` and returns the health so far."""
    root = root or fresh_location(spark, "feed_health")
    # The braces make each path a pattern: a stream takes a table that is a single file only that way.
    running = [start(spark, f"{data}/{{{table}}}.parquet", feed, root) for feed, (table, _) in FEED_RESPONSES.items()]
    for query in running:
        query.awaitTermination()
    return health(spark, root)
