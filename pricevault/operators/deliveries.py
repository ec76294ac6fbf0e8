"""When collectors stop delivering: silences of a site's feed, and runs of responses without data.

Both come from a log of responses: ``site, feed, fetched_at, responses, delivered``. A site's
log is cut into days, which are worked on apart and then joined at their ends, so that no task has to order
all responses of a busy site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["site", "feed"]
DAY = [*PAIR, "day"]


def response_log(responses: DataFrame, feed: str, parser) -> DataFrame:
    """The log of one feed's responses; ``delivered`` tells whether ``parser`` finds a record in one of them."""
    # The parser passes the id through, and with it the site and time of the response.
    marked = responses.withColumn("response_id", F.struct("site", "fetched_at"))
    rows = parser(marked).select("response_id.*", F.lit(0).alias("n"), F.lit(True).alias("delivered"))
    every = responses.select("site", "fetched_at", F.lit(1).alias("n"), F.lit(False).alias("delivered"))
    return _merged(every.unionByName(rows).withColumn("feed", F.lit(feed)).withColumnRenamed("n", "responses"))


def _merged(log: DataFrame) -> DataFrame:
    return log.groupBy(*PAIR, "fetched_at").agg(F.sum("responses").alias("responses"), F.max("delivered").alias("delivered"))


def silences(log: DataFrame, max_days: int = 10) -> DataFrame:
    """``(site, feed, silent_from, silent_to, attempts)``: more than ``max_days`` days without a delivery.

    A silence starts at a delivery or the first response and lasts to the next delivery; it is still open, with a
    NULL ``silent_to``, if none came until the newest response of all. ``attempts`` are the responses in between.
    """
    if max_days < 1:
        raise ValueError("a silence lasts at least one day")
    log = _merged(log).checkpoint()
    firsts = log.groupBy(*PAIR).agg(F.min("fetched_at").alias("first"))
    points = (log.join(firsts, PAIR).withColumn("day", F.to_date("fetched_at"))
              .withColumn("point", F.when(F.col("delivered") | (F.col("fetched_at") == F.col("first")), F.col("fetched_at"))))
    ends = points.groupBy(*DAY).agg(F.min("point").alias("opens"), F.max("point").alias("closes"))
    counted = lambda test: F.coalesce(F.sum(F.when(test, F.col("responses"))), F.lit(0))
    days = (points.join(ends, DAY).groupBy(*DAY, "opens", "closes")
            .agg(F.sum("responses").alias("n"), counted(F.col("fetched_at") < F.col("opens")).alias("early"),
                 counted(F.col("fetched_at") > F.col("closes")).alias("late")))
    order = Window.partitionBy(*PAIR).orderBy("day")
    days = (days.withColumn("so_far", F.sum("n").over(order)).withColumn("total", F.sum("n").over(Window.partitionBy(*PAIR)))
            .filter("opens IS NOT NULL").withColumn("silent_to", F.lead("opens").over(order))
            .withColumn("until", F.lead(F.col("so_far") - F.col("n") + F.col("early")).over(order)))
    now = log.agg(F.max("fetched_at")).head()[0]
    lasted = F.coalesce("silent_to", F.lit(now).cast(log.schema["fetched_at"].dataType)) - F.col("closes")
    return (days.filter(lasted > F.make_dt_interval(F.lit(max_days)))
            .select(*PAIR, F.col("closes").alias("silent_from"), "silent_to",
                    (F.col("late") + F.coalesce("until", "total") - F.col("so_far")).alias("attempts")))


def outages(log: DataFrame) -> DataFrame:
    """``(site, feed, failed_from, failed_to, recovered_at, responses)``: each run of responses without a delivery.

    ``recovered_at`` is the delivery that ended it, NULL while it lasts.
    """
    log = _merged(log).withColumn("day", F.to_date("fetched_at")).withColumn("point", F.when(F.col("delivered"), F.col("fetched_at")))
    order = Window.partitionBy(*PAIR).orderBy("day")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    # The last delivery before each day and the first one after it.
    around = (log.groupBy(*DAY).agg(F.min("point").alias("opens"), F.max("point").alias("closes"))
              .select(*DAY, F.last("closes", ignorenulls=True).over(earlier).alias("before"), F.first("opens", ignorenulls=True).over(later).alias("after")))
    within = Window.partitionBy(*DAY).orderBy("fetched_at")
    rows = (log.withColumn("last", F.last("point", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("next", F.first("point", ignorenulls=True).over(within.rowsBetween(0, Window.unboundedFollowing)))
            .filter("NOT delivered").join(around, DAY))
    return (rows.groupBy(*PAIR, F.coalesce("last", "before").alias("since"), F.coalesce("next", "after").alias("recovered_at"))
            .agg(F.min("fetched_at").alias("failed_from"), F.max("fetched_at").alias("failed_to"), F.sum("responses").alias("responses"))
            .select(*PAIR, "failed_from", "failed_to", "recovered_at", "responses"))
