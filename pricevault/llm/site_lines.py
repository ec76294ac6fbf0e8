"""Boilerplate lines of a site, by the share of its pages that hold them.

Pages are grouped by site. A line that stands on more than ``MAX_SHARE`` of a site's pages, and
on ``MIN_PAGES`` of them at least, is boilerplate there and is dropped from the site's pages.
Copies of a page count as one, as a text is not boilerplate because it was collected often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricevault.llm.joins import join_sized

MAX_SHARE = 0.05
MIN_PAGES = 5


def line_hashes(text: Column) -> Column:
    """The hash of each line without spaces at its ends."""
    return F.transform(F.split(text, "\n"), lambda line: F.xxhash64(F.trim(line)))


def boilerplate_lines(pages: DataFrame, site: Column, text: Column, max_share: float = MAX_SHARE,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """``(site, lines)``: the hashes of each site's boilerplate lines.

    Pages with the same text count as one page, and once for each different line on it. Copies
    are merged and counts added up before their shuffles. A site's list is short whatever the site's size: at most the mean number of lines on its
    pages divided by ``max_share``. Blank lines are never boilerplate.
    """
    blank = F.xxhash64(F.lit(""))
    lines = F.array_remove(F.array_distinct(F.coalesce(line_hashes(text), F.array().cast("array<bigint>"))), blank)
    texts = pages.groupBy(site.alias("site"), F.xxhash64(text).alias("copy")).agg(F.first(lines).alias("lines"))
    # The NULL line stands for the page itself.
    found = texts.select("site", F.explode(F.array_append("lines", F.lit(None).cast("long"))).alias("line"))
    counts = found.groupBy("site", "line").count().filter(F.col("line").isNull() | (F.col("count") >= min_pages)).checkpoint()
    totals = counts.filter("line IS NULL").select("site", F.col("count").alias("pages"))
    return (join_sized(counts.filter("line IS NOT NULL"), totals, "site")
            .filter(F.col("count") > F.col("pages") * max_share)
            .groupBy("site").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(pages: DataFrame, site_col: str = "source", text_col: str = "text",
                     max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``(row, text, dropped)``: each row of ``pages``, its text without boilerplate lines and how many went.

    Pages without a site form a site of their own. A NULL text stays NULL and one without
    boilerplate stays as it is, blank lines included. So does a text of nothing but boilerplate,
    as near copies of one page are: none of them would be left otherwise. No rows give none.
    """
    rows = pages.select(F.struct("*").alias("row"))
    # A marked name, so that pages without a site do not join those of a site with an empty name.
    site = F.concat(F.when(F.col(f"row.{site_col}").isNull(), "-").otherwise("+"), F.coalesce(F.col(f"row.{site_col}").cast("string"), F.lit("")))
    text = F.col(f"row.{text_col}")
    lists = boilerplate_lines(rows, site, text, max_share, min_pages).checkpoint()
    marked = join_sized(rows.withColumn("site", site), lists, "site", "left", F.size("lines"))
    kept = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("lines", F.xxhash64(F.trim(line))))
    cleaned = marked.withColumn("kept", F.when(F.col("lines").isNotNull(), kept))
    cleaned = cleaned.withColumn("kept", F.when(F.exists("kept", lambda line: line.rlike(r"\S")), F.col("kept")))
    dropped = F.coalesce(F.size(F.split(text, "\n")) - F.size("kept"), F.lit(0))
    return cleaned.select("row", F.when(F.col("kept").isNull(), text).otherwise(F.array_join("kept", "\n")).alias("text"), dropped.alias("dropped"))
