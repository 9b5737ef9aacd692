"""Session helpers shared by every job: time zone and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; all stored times and dates are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


# Bytes of rows that a Python worker gets at a time; the Java side holds as much again.
ARROW_BATCH_BYTES = 8 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Send rows to Python workers in small batches, so that long texts do not fill their memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from ``spark.checkpoint.dir``.

    Jobs write their tables, sinks, stream checkpoints and lineage cuts below it,
    so that they survive the loss of any executor.  Only a local session with
    no setting gets a folder of its own; a cluster must name one.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="pitchside-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def snapshot(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage,
    so that several readers see one consistent set of rows computed once."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name for one run of job ``name`` below the shared folder."""
    return f"{shared_dir(spark)}/pitchside/{name}-{uuid.uuid4().hex[:12]}"


def existing(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match a path with wildcards, on whatever file system it names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])
