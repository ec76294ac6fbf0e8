"""Streaming vault load: lake files are loaded as they land, insert-only, with no watermark.

Landed lake files arrive as Parquet files of ``(path, landed_at, body)`` rows in a landing
folder. Each micro-batch is loaded exactly like a batch run with precedence
``(landed_at, path, pos)``: keys already stored keep their rows, unseen keys are appended at
any age. The checkpoint records which landing files were processed, so a restart resumes
after the last committed batch; re-running a batch after a failure appends nothing twice,
since every write is keyed insert-if-absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricevault.plans.jobs import load_vault_tables, vault_counts
from pricevault.plans.layers import LakeLayers

LAKE_FILE_SCHEMA = "path string, landed_at timestamp, body string"
ARRIVAL_ORDER = ("landed_at", "path", "pos")
_STATS = "stream_stats"


def _load_batch(root: str):
    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lay = LakeLayers(batch, order=ARRIVAL_ORDER).pin()
        load_vault_tables(lay, root)
        stats = spark.createDataFrame(
            [(batch_id, lay.skipped_files(), lay.rejected_records())],
            "batch_id bigint, skipped_files bigint, rejected_records bigint")
        stats.write.mode("append").parquet(f"{root}/{_STATS}")
    return load


def start(spark: SparkSession, landing: str, root: str, checkpoint: str,
          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Starts the stream from ``landing`` into the vault under ``root``.

    With ``available_now`` it processes what has landed and stops; otherwise it keeps
    running. Within a micro-batch, rows count in ``landed_at`` order, and a batch's keys
    never replace those of an earlier batch, so batching files together keeps arrival
    precedence; ``max_files_per_trigger`` only bounds the size of a micro-batch.
    """
    reader = spark.readStream.schema(LAKE_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)
    writer = stream.writeStream.foreachBatch(_load_batch(root)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def counts(spark: SparkSession, root: str) -> DataFrame:
    """Vault row counts plus the skipped files and rejected records of all batches.

    A batch retried after a failure is counted once.
    """
    from pricevault.sinks.tables import exists
    extra = {"skipped_files": 0, "rejected_records": 0}
    if exists(spark, f"{root}/{_STATS}"):
        row = (spark.read.parquet(f"{root}/{_STATS}").groupBy("batch_id")
               .agg(F.max("skipped_files").alias("s"), F.max("rejected_records").alias("r"))
               .agg(F.sum("s"), F.sum("r")).first())
        extra = {"skipped_files": int(row[0] or 0), "rejected_records": int(row[1] or 0)}
    return vault_counts(spark, root, extra)
