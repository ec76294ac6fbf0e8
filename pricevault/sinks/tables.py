"""Parquet table writes: append, versioned replace, keyed upsert and insert-if-absent.

A versioned table is a folder of ``v=<n>`` sub-folders. A new version is written whole into
the next number; Spark writes ``_SUCCESS`` only after every task's files are committed, so
readers take the highest version that has it. A failed or running write is never seen and
the previous version stays readable. Old versions are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds data files; the temporary files of a write that never ended are none."""
    fs, jpath, _ = _fs(spark, path)
    return fs.exists(jpath) and any(not f.getPath().getName().startswith(("_", ".")) for f in fs.listStatus(jpath))


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    fs, jpath, jvm = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((int(name[2:]), done))
    return sorted(out)


def current_version(spark: SparkSession, path: str) -> int | None:
    """The newest published version of a versioned table, or None."""
    done = [v for v, ok in _versions(spark, path) if ok]
    return done[-1] if done else None


def read_versioned(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The newest published version; ``schema`` gives an empty frame when there is none."""
    v = current_version(spark, path)
    if v is None:
        return spark.createDataFrame([], schema) if schema else None
    return spark.read.parquet(f"{path}/v={v}")


def write_versioned(df: DataFrame, path: str) -> int:
    """Writes ``df`` as the next version and publishes it; returns its number.

    The version is published by the ``_SUCCESS`` marker of its write, so readers switch to
    it all at once. Older versions are kept; removing them is the table owner's choice.
    """
    spark = df.sparkSession
    versions = _versions(spark, path)
    nxt = (versions[-1][0] + 1) if versions else 0
    df.write.mode("errorifexists").parquet(f"{path}/v={nxt}")
    return nxt


def append(df: DataFrame, path: str, text: bool = False) -> int:
    """Appends ``df`` to the Parquet table at ``path`` (created on first write).

    With ``text`` every column is cast to string first, NULLs kept. An empty input writes
    nothing. Returns the number of rows appended.
    """
    if text:
        df = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    n = df.count()
    if n:
        df.write.mode("append").parquet(path)
    return n


def last_per_key(rows: DataFrame, key: Sequence[str], order: Sequence[str] | str) -> DataFrame:
    """One row per ``key``: the one with the greatest ``order``; NULL values can win."""
    order = [order] if isinstance(order, str) else list(order)
    others = [c for c in rows.columns if c not in key]
    win = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order]))
    return rows.groupBy(*key).agg(win.alias("_w")).select(*key, *[F.col("_w")[c].alias(c) for c in others])


def first_per_key(rows: DataFrame, key: Sequence[str], order: Sequence[str] | str) -> DataFrame:
    """One row per ``key``: the one with the smallest ``order``; NULL values can win."""
    order = [order] if isinstance(order, str) else list(order)
    others = [c for c in rows.columns if c not in key]
    win = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order]))
    return rows.groupBy(*key).agg(win.alias("_w")).select(*key, *[F.col("_w")[c].alias(c) for c in others])


def _absent(rows: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``rows`` whose key ``stored`` lacks; NULL key parts match NULL (null-safe)."""
    stored = stored.select(*[F.col(k).alias(f"_s_{k}") for k in key])
    cond = [rows[k].eqNullSafe(stored[f"_s_{k}"]) for k in key]
    return rows.join(stored, cond, "left_anti")


def upsert(batch: DataFrame, path: str, key: Sequence[str], order: Sequence[str] | str) -> DataFrame:
    """Insert-or-overwrite by ``key``: the row with the highest ``order`` wins.

    The batch is merged with the current version (a full outer merge on the key done as a
    union and one aggregation) and written as a new version, which is returned.
    """
    spark = batch.sparkSession
    current = read_versioned(spark, path)
    rows = batch if current is None else current.unionByName(batch)
    merged = last_per_key(rows, key, order).select(*batch.columns)
    v = write_versioned(merged, path)
    return spark.read.parquet(f"{path}/v={v}")


def insert_if_absent(batch: DataFrame, path: str, key: Sequence[str], order: Sequence[str] | str) -> DataFrame:
    """Appends the first row per ``key`` of ``batch`` for keys the table lacks; returns the table.

    Existing keys are never touched, so loading the same rows again adds nothing.
    """
    spark = batch.sparkSession
    first = first_per_key(batch, key, order).select(*batch.columns)
    if exists(spark, path):
        current = spark.read.parquet(path)
        first = _absent(first, current, key)
        # Materialise the new keys before appending, since the anti join reads the target.
        first = first.checkpoint(eager=True)
    first.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def append_new_keys(rows: DataFrame, path: str, key: Sequence[str]) -> int:
    """Insert-only load: appends the rows of ``rows`` whose ``key`` the table at ``path`` lacks.

    ``rows`` must hold one row per key. The new rows are checkpointed before the append so
    the anti join does not read files the append is adding. A rerun of the same rows adds
    nothing. Returns the number of rows added.
    """
    spark = rows.sparkSession
    if not exists(spark, path):
        rows.write.mode("append").parquet(path)
        return spark.read.parquet(path).count()
    rows = _absent(rows, spark.read.parquet(path), key).checkpoint(eager=True)
    n = rows.count()
    if n:
        rows.write.mode("append").parquet(path)
    return n
