"""Silent collectors, reported while the silence lasts and after it ends.

Each response table is one stream. A micro-batch adds its responses to the log, in a folder named by its
number, so that a batch retried after a stop is counted once. Silences are read from the log at any time; a
late response corrects those already reported, as nothing depends on the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricevault.operators.deliveries import response_log, silences
from pricevault.session import fresh_location
from pricevault.sinks.tables import exists
from pricevault.streaming.feed_health import FEED_RESPONSES

_LOGGED = "site string, feed string, fetched_at timestamp_ntz, responses bigint, delivered boolean, source string, batch bigint"


def start(spark: SparkSession, landing: str, feed: str, root: str, available_now: bool = True) -> StreamingQuery:
    """Starts logging the responses of ``feed`` that land at ``landing``; a restart resumes from ``root``."""
    def log(batch: DataFrame, batch_id: int) -> None:
        response_log(batch, feed, FEED_RESPONSES[feed][1]).write.mode("overwrite").parquet(f"{root}/log/source={feed}/batch={batch_id}")

    stream = spark.readStream.schema(spark.read.parquet(landing).schema).parquet(landing)
    writer = stream.writeStream.foreachBatch(log).option("checkpointLocation", f"{root}/checkpoint/{feed}")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def silent_feeds(spark: SparkSession, root: str, max_days: int = 10) -> DataFrame:
    """The silences in everything that has arrived so far."""
    stored = f"{root}/log"
    log = spark.read.schema(_LOGGED).parquet(stored) if exists(spark, stored) else spark.createDataFrame([], _LOGGED)
    return silences(log.drop("source", "batch"), max_days)


def stream_silent_feeds(spark: SparkSession, data: str, root: str | None = None, max_days: int = 10) -> DataFrame:
    """Streams what has arrived in the four response tables of ``data`` and reports the silences so far."""
    root = root or fresh_location(spark, "silent_feeds")
    # The braces make each path a pattern: a stream takes a table that is a single file only that way.
    running = [start(spark, f"{data}/{{{table}}}.parquet", feed, root) for feed, (table, _) in FEED_RESPONSES.items()]
    for query in running:
        query.awaitTermination()
    return silent_feeds(spark, root, max_days)
