"""Small tables rewritten once per micro-batch, safe to replay.

A streaming sink that folds each batch into a running table must not count a batch twice when
Spark replays it after a failure. Each batch therefore writes a complete new version of the
table under ``<path>/batch=<id>``, computed from the newest version of an earlier batch. A
replay recomputes the same version from the same predecessor and overwrites it, so the result
is identical however often a batch runs. Only small tables (cells, days, value histograms)
are kept this way; row-level state lives in Spark's state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Batch ids with a committed version under ``path`` (a version commits with _SUCCESS)."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def previous_version(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The newest committed version written by a batch before ``batch_id``, if any."""
    earlier = [v for v in committed_versions(spark, path) if v < batch_id]
    if not earlier:
        return None
    return spark.read.parquet(f"{path}/batch={earlier[-1]}")


def latest_version(spark: SparkSession, path: str) -> DataFrame | None:
    versions = committed_versions(spark, path)
    return spark.read.parquet(f"{path}/batch={versions[-1]}") if versions else None


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
