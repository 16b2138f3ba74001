"""Stored tables made of folders that count only once they are complete.

Every write goes to a new folder under ``<path>/data``. When its job is done, an empty file of the
same name appears under ``<path>/commits``, in one step on every file system. Readers look only at
folders with such a mark. A run that stops anywhere therefore leaves the table as it was, and a
DataFrame made before a later write stays readable, because nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _marks(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/commits")
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def committed(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete folders of the table at ``path``, in order; none if there is no table."""
    fs, folder = _marks(spark, path)
    return sorted(mark.getPath().getName() for mark in fs.listStatus(folder)) if fs.exists(folder) else []


def add_folder(df: DataFrame, path: str, label: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as one more folder of the table at ``path``, mark it complete and return its name."""
    name = f"{label}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(f"{path}/data/{name}")
    fs, folder = _marks(df.sparkSession, path)
    mark = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, name)
    if not fs.createNewFile(mark):
        raise FileExistsError(f"{path} already holds {name}")
    return name


def read_folders(spark: SparkSession, path: str, names: Sequence[str], schema: T.StructType | None = None) -> DataFrame:
    """The rows of the named folders together."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*(f"{path}/data/{name}" for name in names))


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` as the new state of the table at ``path`` and return it as stored.

    Earlier states stay on disk for whoever still reads them; ``replaced_folders`` lists them.
    """
    spark = df.sparkSession
    before = committed(spark, path)
    name = add_folder(df, path, f"{int(before[-1].partition('-')[0]) + 1 if before else 1:012d}", partition_by)
    return read_folders(spark, path, [name], df.schema)


def latest_table(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` as last replaced."""
    names = committed(spark, path)
    if not names:
        raise FileNotFoundError(f"no complete table at {path}")
    return read_folders(spark, path, names[-1:])


def replaced_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of the table at ``path`` that later ones replaced; delete them once nobody reads them."""
    return [f"{path}/data/{name}" for name in committed(spark, path)[:-1]]
