"""Session helpers: a local session for tests and tools, and the shared
checkpoint folder the cluster names."""

from __future__ import annotations

import io
import os
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow.fs as pafs

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC day boundaries, adaptive execution with
# skew-join splitting, and no web UI.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cpus: int = 8, app: str = "bahikhata", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A local session configured like the cluster jobs expect."""
    builder = SparkSession.builder.master(f"local[{cpus}]").appName(app)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or cpus)
    conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from ``SparkContext.setCheckpointDir`` or the ``spark.checkpoint.dir``
    setting. When neither is set, a ``_checkpoints`` folder below the
    session's warehouse directory (shared storage on a cluster) is used and
    registered as the checkpoint folder. Jobs that cut lineage, write files
    or keep stream state write below it.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        try:
            found = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            found = None
    if not found:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        found = warehouse.rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return sc.getCheckpointDir() or found


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to shared storage and read again, so that a lost executor costs no earlier work."""
    path = scratch_path(spark, "stored")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """A new folder on shared storage for rows that a job needs for a while."""

    def __init__(self, spark: SparkSession):
        self.spark, self._path = spark, scratch_path(spark, "scratch")

    def add(self, df: DataFrame) -> DataFrame:
        """Write the rows of ``df`` beside those added before; returns all of them."""
        df.write.mode("append").option("compression", "zstd").parquet(self._path)
        return self.spark.read.schema(df.schema).parquet(self._path)

    def delete(self) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries inside delete their shuffle files when they end, not when the driver next collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    Operators that run Python inside tasks (Arrow-batched helpers, grouped
    folds, stream state) pickle functions by module, so executors need the
    package. It is zipped once per application into the shared checkpoint
    folder and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.join("bahikhata", os.path.relpath(full, pkg)))
    root = checkpoint_root(spark).rstrip("/")
    uri = root if "://" in root or root.startswith("file:") else "file://" + os.path.abspath(root)
    fs, base = pafs.FileSystem.from_uri(uri)
    fs.create_dir(base, recursive=True)
    name = f"bahikhata-{uuid.uuid4().hex[:12]}.zip"
    with fs.open_output_stream(f"{base}/{name}") as fh:
        fh.write(buf.getvalue())
    sc.addPyFile(f"{root}/{name}")
    _SHIPPED.add(app)
