"""Maintained tables: the current-contacts table, the monthly archive, and incremental daily rates.

These jobs write to storage and are safe to rerun: a run writes new folders of its own, or
replaces a table that is derived whole from its input, so a job restarted after a failure ends
in the same state as a clean run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.segments import is_subscriber
from ..operators.current import current_contacts
from ..operators.merge import merge_current, not_yet_stored, read_current_table, stored
from ..sources.committed import replace_table
from ..sources.tables import CONTACT_COLUMNS, read_contacts
from .storage import dataset_tag, output_path


def contacts_current_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered contacts that are news into the stored current table; return the table."""
    table = output_path(spark, "current_contacts", dataset_tag(folder))
    merge_current(not_yet_stored(read_contacts(spark, folder), table), table, uuid.uuid4().hex)
    return read_current_table(spark, table).select(*CONTACT_COLUMNS)


def archive_by_month(contacts: DataFrame, path: str) -> DataFrame:
    """Store current contacts at ``path``, split by ``month_start``; report what each month holds.

    The archive is replaced whole, so a contact whose correction moves it to another month
    leaves nothing behind, even if it was the only one of its month.
    """
    dated = current_contacts(contacts, rows=contacts.count()).withColumn("month_start", F.trunc(F.to_date("contacted_at"), "month"))
    return replace_table(dated, path, ["month_start"]).groupBy("month_start").agg(
        F.count(F.lit(1)).alias("contacts"), F.count_if(is_subscriber("y")).alias("subscribers"))


def contacts_archive_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Archive current contacts by calendar month of the call and summarise each month."""
    return archive_by_month(read_contacts(spark, folder), output_path(spark, "contacts_archive", dataset_tag(folder)))


# ---------------------------------------------------------------- incremental daily rates

DAILY_MEASURES = ("contacts", "successes", "pending", "first_contacts")
_TRACKED = ("campaign_id", "call_date", "y", "campaign")


def _contribution(prefix: str = "") -> list:
    y = F.col(f"{prefix}y")
    return [
        F.lit(1).alias("contacts"),
        F.when(is_subscriber(y), 1).otherwise(0).alias("successes"),
        F.when(y.isNull(), 1).otherwise(0).alias("pending"),
        F.when(F.col(f"{prefix}campaign") == 1, 1).otherwise(0).alias("first_contacts"),
    ]


def _last_run(spark: SparkSession, store: str) -> tuple[int, object]:
    """The last committed run (0 if there is none) and the latest loaded_at that it covers."""
    if not stored(spark, f"{store}/marks"):
        return 0, None
    marks = spark.read.schema("mark timestamp_ntz, run int").parquet(f"{store}/marks")
    run, mark = marks.agg(F.max("run"), F.max("mark")).first()
    return run or 0, mark


def _write_run(df: DataFrame, store: str, table: str, run: int) -> None:
    df.write.mode("overwrite").parquet(f"{store}/{table}/run={run}")


def run_daily_increment(contacts: DataFrame, store: str, upto=None) -> int | None:
    """Fold contacts loaded after the stored mark (and up to ``upto``) into the daily counts.

    Each run adds a folder ``run=<n>`` to three tables of the store: ``records`` (the newest
    record of each contact it loaded), ``daily`` (signed changes of the counts per campaign and
    call date: a contact's earlier record out, its newer one in) and, last, ``marks``, which
    commits the run. Runs without a mark are never read, and the next attempt replaces them, so
    a run may stop anywhere and be repeated, also when more contacts have arrived since. One run
    may work on a store at a time. Returns the run's number, or None when no new rows were loaded.
    """
    spark = contacts.sparkSession
    last, mark = _last_run(spark, store)
    run = last + 1
    new = contacts
    if mark is not None:
        new = new.where(F.col("loaded_at") > F.lit(mark))
    if upto is not None:
        new = new.where(F.col("loaded_at") <= F.lit(upto))
    bound = new.agg(F.max("loaded_at")).first()[0]
    if bound is None:
        return None

    columns = ["revision", *_TRACKED]
    new = new.where(F.col("loaded_at") <= F.lit(bound)).withColumn("call_date", F.to_date("contacted_at"))
    _write_run(current_contacts(new, columns), store, "records", run)
    records = spark.read.parquet(f"{store}/records")
    incoming = records.where(F.col("run") == run)
    known = records.where(F.col("run") <= last).join(incoming.select("contact_id"), "contact_id", "left_semi")
    before = current_contacts(known, columns).select(
        "contact_id", F.lit(True).alias("known"), *[F.col(c).alias(f"prev_{c}") for c in columns])
    changed = incoming.join(before, "contact_id", "left").where("known IS NULL OR revision > prev_revision")
    plus = changed.select("campaign_id", "call_date", *_contribution())
    minus = changed.where("known").select(
        F.col("prev_campaign_id").alias("campaign_id"), F.col("prev_call_date").alias("call_date"),
        *_negated(_contribution("prev_")))
    _write_run(_daily_sums(plus.unionByName(minus)), store, "daily", run)
    _write_run(spark.createDataFrame([(bound,)], "mark timestamp_ntz"), store, "marks", run)
    return run


def _daily_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("campaign_id", "call_date").agg(*[F.sum(m).cast("long").alias(m) for m in DAILY_MEASURES])


def _negated(columns: list) -> list:
    """The same contributions with the opposite sign (a record leaving its day)."""
    return [(-c).alias(name) for c, name in zip(columns, DAILY_MEASURES)]


def daily_rates_table(spark: SparkSession, store: str) -> DataFrame:
    """Counts per campaign and call date over all committed runs."""
    last, _ = _last_run(spark, store)
    if not last:
        return spark.createDataFrame([], "campaign_id long, call_date date, " + ", ".join(f"{m} long" for m in DAILY_MEASURES))
    return _daily_sums(spark.read.parquet(f"{store}/daily").where(F.col("run") <= last)).where("contacts > 0")


def daily_rates_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Fold newly loaded contacts into the stored per-campaign daily counts; return the table."""
    store = output_path(spark, "daily_rate_runs", dataset_tag(folder))
    columns = ["contact_id", "revision", "campaign_id", "contacted_at", "y", "campaign", "loaded_at"]
    run_daily_increment(read_contacts(spark, folder, columns), store)
    return daily_rates_table(spark, store)
