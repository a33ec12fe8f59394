"""Exactly-once micro-batch processing of request streams.

A request table is read with ``readStream`` and each micro-batch is handed to
a ``foreachBatch`` function.  That function writes everything the batch
produces into a fresh folder and then appends one row naming that folder to
a commit log (one small file per commit).  State that later batches need (seq
values already seen, copies already granted, ids already used) is read back
from the committed folders, never held in driver memory.

Spark's checkpoint records which source offsets were processed.  If a run
stops after a batch's folder was committed but before Spark recorded the
offsets, the batch is replayed on restart with the same batch id, found in
the commit log and skipped; a batch stopped before its commit is simply
written again into a new folder.  So no request is skipped or applied twice,
and nothing already written is ever changed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.sources.schema import REQUEST_TABLES
from lendlake.sources.tables import saved


def request_stream(spark: SparkSession, folder: str, name: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """A request table of ``folder`` read as a stream with its declared schema.

    The table may be one Parquet file or a directory of files; with
    ``files_per_batch`` each micro-batch takes that many new files.
    """
    reader = spark.readStream.schema(REQUEST_TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A stream reads a single file only by a pattern; this one fits no other name.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


class BatchLog:
    """The committed micro-batches of one streaming job, below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> dict[int, str]:
        try:
            rows = self.spark.read.parquet(f"{self.root}/_commits").collect()
        except AnalysisException:
            return {}
        return {r["batch_id"]: r["folder"] for r in rows}

    def new_folder(self, batch_id: int) -> str:
        return f"{self.root}/batches/{batch_id}/{uuid.uuid4().hex}"

    def commit(self, batch_id: int, folder: str) -> None:
        row = self.spark.createDataFrame([(batch_id, folder)], "batch_id long, folder string")
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    def read(self, part: str, schema: T.StructType) -> DataFrame:
        """Rows of ``part`` written by all committed batches (empty when none)."""
        paths = [f"{f}/{part}" for _, f in sorted(self.committed().items())]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


Handler = Callable[[DataFrame, int, BatchLog, str], None]


def run_stream(source: DataFrame, root: str, handle: Handler) -> BatchLog:
    """Processes everything available in ``source`` through ``handle`` and stops.

    ``handle(batch, batch_id, log, folder)`` writes the batch's output below
    ``folder``; the batch is committed when it returns.  Running again with the
    same ``root`` resumes after the last processed offsets.
    """
    spark = source.sparkSession
    log = BatchLog(spark, root)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id in log.committed():
            return
        folder = log.new_folder(batch_id)
        handle(batch, batch_id, log, folder)
        log.commit(batch_id, folder)

    query = (source.writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", f"{log.root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return log


def new_requests(batch: DataFrame, log: BatchLog, part: str = "seen") -> DataFrame:
    """The batch's distinct requests whose seq no committed batch has seen."""
    seen = log.read(part, T.StructType([T.StructField("seq", T.LongType())]))
    return batch.dropDuplicates(["seq"]).join(seen, "seq", "left_anti")


def write_part(df: DataFrame, folder: str, part: str) -> DataFrame:
    """Writes one part of a batch's output and returns it as written."""
    return saved(df, f"{folder}/{part}")


def max_of(df: DataFrame, col: str, floor: int) -> int:
    value = df.agg(F.max(col)).first()[0]
    return max(floor, int(value)) if value is not None else floor
