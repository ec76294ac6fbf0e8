"""The lake as folders of JSON documents, one per site and lake key.

The document ``historical/<feed>/<day>.json`` of a site lies under
``<root>/historical/<feed>/site=<site>/name=<day>.json/``, and other keys likewise under their own
folder. Each document is a file of its own. A write replaces exactly the documents it carries and
leaves every other one as it was.
Reading the lake back gives rows shaped like landed lake files: ``path, landed_at, body``.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCS_PER_TASK = 500
_PLAIN = "[A-Za-z0-9_.-]+"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def write_documents(docs: DataFrame, root: str) -> None:
    """Writes ``(site, lake_key, body)`` rows as UTF-8 documents under ``root``.

    ``body`` must be one line of JSON (``to_json`` output is). A later write of the same
    ``(site, lake_key)`` replaces the earlier document. On a mounted folder, tasks write new
    documents themselves: there Spark's writer may start several processes for each file, to set
    permissions. All others are written by Spark in dynamic partition-overwrite mode. Keys lie in
    few folders, one or two for each feed, and each folder is overwritten in one job.
    """
    rows = docs.select("site", F.regexp_extract("lake_key", "^(.*)/", 1).alias("folder"),
                       F.regexp_extract("lake_key", "([^/]*)$", 1).alias("name"),
                       F.coalesce("body", F.lit("")).alias("body")).persist()
    left = rows
    mounted = _mounted_folder(docs.sparkSession, root)
    if mounted is not None:
        left = (rows.repartition(_tasks(rows.count()), "site", "folder", "name")
                .mapInPandas(lambda parts: _write_new(parts, mounted), rows.schema).checkpoint(eager=True))
    for folder, count in sorted(left.groupBy("folder").count().collect()):
        # With a number given, tasks are not merged for having few bytes: files take the time here.
        (left.filter(F.col("folder") == folder).select("site", "name", "body")
         .repartition(_tasks(count), "site", "name")
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("site", "name")
         .text(f"{root}/{folder}"))
    rows.unpersist()


def _tasks(count: int) -> int:
    return count // DOCS_PER_TASK + 1


def _mounted_folder(spark: SparkSession, root: str) -> str | None:
    """The plain path of a root on a mounted file system, else None."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    scheme = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme()
    return path.toUri().getPath() if scheme == "file" else None


def _write_new(parts: Iterable[pd.DataFrame], root: str) -> Iterator[pd.DataFrame]:
    """Writes the documents that have no folder yet and returns the others.

    Making the folder claims the document, so a repeated task returns what its first attempt
    began. Names that Spark would escape in a folder's name are returned too.
    """
    for part in parts:
        plain = part["site"].str.fullmatch(_PLAIN, na=False) & part["name"].str.fullmatch(_PLAIN, na=False)
        left = ~plain
        for row in part[plain].itertuples():
            place = f"{root}/{row.folder}/site={row.site}/name={row.name}"
            os.makedirs(os.path.dirname(place), exist_ok=True)
            try:
                os.mkdir(place)
            except FileExistsError:
                left[row.Index] = True
                continue
            with open(f"{place}/.part-0.txt", "w", encoding="utf-8", newline="") as file:
                file.write(f"{row.body}\n")
            os.rename(f"{place}/.part-0.txt", f"{place}/part-0.txt")
        yield part[left]


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """``(path, landed_at, body)`` of every document under ``root``; empty when none exist."""
    schema = "path string, landed_at timestamp, body string"
    jvm = spark.sparkContext._jvm
    jroot = jvm.org.apache.hadoop.fs.Path(root)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    if not jroot.getFileSystem(conf).exists(jroot):
        return spark.createDataFrame([], schema)
    # Many small files: by default Spark lists each folder in a task of its own and reads few files in one.
    cores, listing = spark.sparkContext.defaultParallelism, spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, str(4 * cores))
    try:
        raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    finally:
        spark.conf.set(_LISTING_TASKS, listing)
    # What follows the root, as the file system names it: a file's path has as many folders before it as the root has.
    decoded = lambda text: F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    place = F.split(decoded(F.regexp_replace("_metadata.file_path", "^[^:/]+:(//[^/]*)?", "")), "/")
    below = F.slice(place, jroot.getFileSystem(conf).makeQualified(jroot).depth() + 2, F.size(place))
    named = lambda at: decoded(F.substring_index(F.element_at(below, at), "=", -1))
    folder = F.array_join(F.slice(below, 1, F.size(below) - 3), "/")
    return raw.select(
        F.concat_ws("/", F.lit("lake"), named(-3), folder, named(-2)).alias("path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.regexp_replace(F.col("content").cast("string"), r"\n$", "").alias("body"),
    ).coalesce(32 * cores)
