"""Where jobs write their tables.

Outputs go under the shared folder that the cluster names in ``spark.checkpoint.dir`` (the same
place Spark keeps checkpoints), so every executor can reach them and they survive lost
executors. ``sources.committed`` replaces a table without touching what earlier runs wrote.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; jobs refuse to guess a local one."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def dataset_tag(folder: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_dir(spark), "campaignscope", *parts])


def new_output_path(spark: SparkSession, *parts: str) -> str:
    """A folder that no other run writes to, for files that only this run needs."""
    return output_path(spark, *parts, uuid.uuid4().hex)


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a folder of its own and return it as stored, so that repeated passes don't compute it again."""
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
