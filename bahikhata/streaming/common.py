"""Shared pieces of the streaming jobs: table streams, an exactly-once batch
sink and reading back its latest state.

Each micro-batch is written to its own ``batch_id=N`` folder with overwrite,
so a batch replayed after a failure replaces its own output and nothing is
counted twice; the checkpoint records which input files each batch took.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.tables import SCHEMAS, table_path


def stream_path(path: str) -> str:
    """A glob naming the table, so a single-file table streams like a folder."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream a table's files in arrival order with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(table_path(folder, name)))


def batch_log_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each micro-batch to ``batch_id=N``."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def run(query_builder, checkpoint: str, out_dir: str, available_now: bool = True,
        output_mode: str = "update") -> StreamingQuery:
    """Start a streaming DataFrame into the batch log; ``availableNow``
    processes everything present and stops."""
    w = (query_builder.writeStream.outputMode(output_mode).foreachBatch(batch_log_writer(out_dir))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


def newest_rows(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The newest row per key of a batch log, keeping ``batch_id``.

    A max over (batch_id, values) is an ordinary aggregate, so it partially
    aggregates per task.
    """
    newest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_n"))
    return newest.select(*keys, F.col("_n.batch_id").alias("batch_id"), *[F.col(f"_n.{v}").alias(v) for v in values])


def latest_by_key(spark: SparkSession, out_dir: str, keys: list[str], values: list[str],
                  snapshot_root: str | None = None) -> DataFrame:
    """The newest emitted row per key over the log (from its newest snapshot on)."""
    return newest_rows(read_log(spark, out_dir, snapshot_root), keys, values).drop("batch_id")


def finished_batches(log_dir: str) -> list[int]:
    """Numbers of the folders ``batch_id=N`` below ``log_dir`` that were written to their end, in order."""
    uri = log_dir if "://" in log_dir or log_dir.startswith("file:") else "file://" + log_dir
    fs, base = pafs.FileSystem.from_uri(uri)
    found = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True, recursive=True))
    return sorted(int(i.path.rsplit("/", 2)[1].split("=")[1]) for i in found if i.base_name == "_SUCCESS")


def _snapshots(spark: SparkSession, snapshot_root: str) -> list[int]:
    """Batch ids covered by the snapshots written so far under ``snapshot_root``."""
    uri = snapshot_root if "://" in snapshot_root or snapshot_root.startswith("file:") else "file://" + snapshot_root
    fs, base = pafs.FileSystem.from_uri(uri)
    infos = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
    return sorted(int(i.base_name.split("=", 1)[1]) for i in infos
                  if i.type == pafs.FileType.Directory and i.base_name.startswith("upto="))


def read_log(spark: SparkSession, log_dir: str, snapshot_root: str | None = None) -> DataFrame:
    """The batch log as the newest snapshot plus the batches written after it."""
    log = spark.read.parquet(log_dir)
    covered = _snapshots(spark, snapshot_root) if snapshot_root else []
    if not covered:
        return log
    upto = covered[-1]
    snap = spark.read.parquet(f"{snapshot_root.rstrip('/')}/upto={upto}")
    return snap.unionByName(log.where(F.col("batch_id") > upto))


def compact(spark: SparkSession, log_dir: str, snapshot_root: str,
            reduce: Callable[[DataFrame], DataFrame]) -> int:
    """Write the reduced state of the log into ``snapshot_root/upto=N``.

    ``reduce`` maps log rows (with ``batch_id``) to rows of the same shape
    that say the same thing, such as the newest row per key; later reads
    start from the newest snapshot. Returns N, the last batch covered.
    """
    log = read_log(spark, log_dir, snapshot_root)
    upto = log.agg(F.max("batch_id")).first()[0]
    reduce(log).withColumn("batch_id", F.lit(upto).cast(log.schema["batch_id"].dataType)).write.mode(
        "errorifexists").parquet(f"{snapshot_root.rstrip('/')}/upto={upto}")
    return upto
