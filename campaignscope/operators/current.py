"""Current contacts: one row per contact, its highest revision.

The delivered contacts table holds revisions of a contact and exact re-deliveries of a row.
Rows that agree on (contact_id, revision) are identical, so keeping the row with the highest
revision is well defined. Rows are shuffled once by contact_id; then a first-row filter
(``row_number() = 1`` newest first) per contact_id, which Spark plans as a window group limit,
keeps one row per contact. Shuffling comes first because input tasks would otherwise sort all
rows of a file split, however large, in memory. Sorts spill to disk, and no contact id is hot,
since a contact has only a few revisions and copies. (An aggregate over a
struct of the columns would need a sort-based aggregate anyway, because string buffers rule
out hash aggregation, and measured slower.)
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000


def current_contacts(
    contacts: DataFrame,
    columns: Iterable[str] | None = None,
    key: str = "contact_id",
    version: str = "revision",
    rows: int = 0,
) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``version``.

    Pass ``columns`` to carry only what the caller needs: the scan then reads only those
    columns and the shuffle moves only them. The result has ``key`` first, then the columns
    in the order given (``version`` is kept only when requested).

    Pass ``rows``, the number of rows, where wide rows are carried: if the session's shuffle
    partitions would hold more than ``ROWS_PER_TASK`` each, there are more partitions instead, so
    that the memory a task sorts in doesn't grow with the table.
    """
    wanted = list(columns) if columns is not None else [c for c in contacts.columns if c != key]
    carried = [c for c in wanted if c != key]
    payload = carried if version in carried else [version, *carried]
    newest_first = Window.partitionBy(key).orderBy(F.col(version).desc())
    tasks = -(-rows // ROWS_PER_TASK)
    more = [tasks] if tasks > int(contacts.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    ranked = contacts.select(key, *payload).repartition(*more, key).withColumn("_rank", F.row_number().over(newest_first))
    return ranked.where(F.col("_rank") == 1).select(key, *carried)
