"""Intermediate tables of corpus jobs.

They are written as Parquet under the cluster's shared folder, so work done before an executor
is lost is not repeated, and plans of iterative jobs stay short.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from campaignscope.plans.storage import output_path
from campaignscope.sources.tables import read_table


class Workspace:
    """Tables of one run, each written once into a new folder that only this run uses."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root, self.made = spark, output_path(spark, "corpus", f"{job}-{uuid.uuid4().hex}"), 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write a table and return it as read back from storage."""
        self.made += 1
        path = f"{self.root}/{self.made}"
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        stored.stored_at = path
        return stored

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables of this run that nothing reads any more."""
        for table in tables:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(table.stored_at)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def read_documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "documents", columns or ("doc_id", "text"))
