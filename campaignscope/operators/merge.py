"""A stored current table: deliveries side by side, resolved to the highest version when read.

Every merge adds one folder with the newest rows of its batch, so it writes as much as the batch
holds and never touches what is stored. Readers keep the highest version per key. Replaying a
batch, splitting batches differently or merging them in another order all give the same table.
A merge that stops halfway leaves nothing that readers see. ``compact_current`` folds many
deliveries into one new table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.committed import add_folder, committed, read_folders
from .current import current_contacts


def stored(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds anything."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and len(fs.listStatus(p)) > 0


def read_current_table(spark: SparkSession, path: str, key: str = "contact_id", version: str = "revision") -> DataFrame:
    """One row per key, its highest version over all complete deliveries."""
    return current_contacts(read_folders(spark, path, committed(spark, path)), key=key, version=version)


def not_yet_stored(updates: DataFrame, path: str, key: str = "contact_id", version: str = "revision") -> DataFrame:
    """Rows newer than what the table at ``path`` holds for their key; all rows when there is no table."""
    deliveries = committed(updates.sparkSession, path)
    if not deliveries:
        return updates
    held = read_folders(updates.sparkSession, path, deliveries).select(F.col(key).alias("_key"), F.col(version).alias("_version"))
    return updates.join(held, (F.col(key) == F.col("_key")) & (F.col("_version") >= F.col(version)), "left_anti")


def merge_current(updates: DataFrame, path: str, delivery: str | int, key: str = "contact_id",
                  version: str = "revision") -> None:
    """Add ``updates`` to the table at ``path`` (created on first use); adding the same rows again changes nothing."""
    add_folder(current_contacts(updates, key=key, version=version), path, str(delivery))


def compact_current(spark: SparkSession, path: str, target: str) -> None:
    """Write the resolved table at ``path`` as one delivery of a new table; merge into and read that one from then on."""
    add_folder(read_current_table(spark, path), target, "compacted")
