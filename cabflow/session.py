"""Where jobs keep their tables and checkpoints.

Jobs write result tables and cut lineage under the shared folder the session
names in ``spark.checkpoint.dir``, so every executor of a cluster can read
them back. Only a local session without that setting gets a fresh folder of
its own.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder; a local session without one gets a folder of its own."""
    context = spark.sparkContext
    path = (spark.conf.get(CHECKPOINT_CONF, None) or context.getConf().get(CHECKPOINT_CONF, None)
            or context.getCheckpointDir())
    if not path:
        if not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="cabflow-"))
        path = context.getCheckpointDir()
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder."""
    return posixpath.join(shared_dir(spark), "cabflow", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df, name: str):
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    This cuts lineage at a result that later steps read more than once:
    the upstream plan runs exactly once, the copy is columnar and compressed,
    and its real size is known to the optimizer (a small copy can then be
    broadcast at run time). An executor lost later costs a re-read, never a
    recomputation of the upstream stages. The copy goes when the session's JVM
    ends, since DataFrames built on it may be read until then.
    """
    spark = df.sparkSession
    path = _own_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def materialize_by(df, name: str, columns):
    """``materialize`` that keeps rows of equal ``columns`` together, in as many buckets as a shuffle has partitions.

    A join or aggregation on exactly these columns then reads the copy without
    shuffling it again. Buckets need a catalog table to be written and found; it
    is dropped at once, while its files stay as long as those of ``materialize``.
    """
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, *columns).option("path", _own_dir(spark, name)).saveAsTable(table)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return stored


def _own_dir(spark: SparkSession, name: str) -> str:
    """A new location that is deleted when the session's JVM ends."""
    path = fresh_dir(spark, name)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return path


# Settings the jobs are designed around on a cluster: adaptive execution
# re-plans joins and coalesces small partitions at run time, and splits
# skewed join partitions (a base that dispatches a third of all trips).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended(spark: SparkSession) -> dict:
    """Set each recommended option the session has not set itself; returns what was set."""
    applied = {}
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
            applied[key] = value
    return applied
