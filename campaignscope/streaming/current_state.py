"""Per-contact state for streams of contact records with revisions and re-deliveries.

Aggregates over *current* contacts (highest revision per contact) change when a correction
arrives: the contact's old record leaves its cells and the new one enters. Two built-in
stateful operators keep what is needed in Spark's state store, checkpointed with the query:

1. ``dropDuplicates(contact_id, revision)`` passes each record version once, however often
   and however late it is re-delivered;
2. a streaming aggregation per contact_id (update mode) keeps the list of the contact's
   versions, each stamped with the micro-batch time at which it arrived.

The list holds one entry per distinct revision, so it stays small. For every contact that
changed in a micro-batch, ``changes_from_versions`` compares the newest version overall with
the newest version that arrived before this batch and emits signed change rows: -1 for the
record being replaced and +1 for its replacement. Copies and stale lower revisions emit
nothing. Downstream, any additive aggregate of current contacts is the running sum of signs.
Everything runs in the JVM; the batch time comes from the offset log, so a replayed batch
stamps its rows exactly as the first attempt did. Stamps only tell this batch's rows from
others, never their order, so a clock that steps back does no harm.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_record_versions(records: DataFrame, columns: Sequence[str], key: str = "contact_id",
                            version: str = "revision") -> DataFrame:
    """Streaming per-key version lists; write it in update mode and convert each batch."""
    fields = [version, *[c for c in columns if c != version]]
    stamped = records.select(key, *fields).withColumn("_arrived", F.current_timestamp())
    distinct = stamped.dropDuplicates([key, version])
    return distinct.groupBy(key).agg(
        F.collect_list(F.struct(*fields, "_arrived")).alias("_versions"),
    ).withColumn("_batch_time", F.current_timestamp())


def changes_from_versions(batch: DataFrame, columns: Sequence[str], key: str = "contact_id",
                          version: str = "revision") -> DataFrame:
    """Signed change rows ``(key, sign, version, *columns)`` from one batch of version lists."""
    fields = [version, *[c for c in columns if c != version]]
    versions = F.col("_versions")
    newest = F.array_max(versions)
    before = F.array_max(F.filter(versions, lambda v: v["_arrived"] != F.col("_batch_time")))
    changed = before.isNull() | (newest[version] > before[version])

    def signed(sign: int, record) -> F.Column:
        return F.struct(F.lit(sign).alias("sign"), *[record[f].alias(f) for f in fields])

    rows = F.array(
        F.when(changed & before.isNotNull(), signed(-1, before)),
        F.when(changed, signed(1, newest)),
    )
    return batch.select(key, F.inline(F.filter(rows, lambda r: r.isNotNull())))
