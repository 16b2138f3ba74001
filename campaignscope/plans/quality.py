"""Data-quality views of the delivered contacts: profile, duplicates, invalid values, lateness,
and a normalised copy of the categorical text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.segments import STATUSES
from ..functions.text import clean_category, keep_domain
from ..operators.current import current_contacts
from ..sources.tables import CATEGORICAL_FEATURES, CONTACT_COLUMNS, read_contacts
from .segments import CURRENT_CONTACTS_SQL, current


def data_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of the delivered table: rows, NULLs and exact distinct non-NULL values.

    Each row is unfolded into (column, value as text) pairs; counting per pair (combined
    map-side) and then per column gives all three figures from two aggregates, instead of one
    distinct aggregate per column over copies of every row. Long texts, such as notes, are counted
    by their SHA-256, so that the shuffle doesn't carry them. Rows are first dealt to tasks of even,
    bounded size, because each task holds the distinct values of its rows in memory.
    """
    df = read_contacts(spark, folder)

    def short(column: str) -> Column:
        text = F.col(column).cast("string")
        return F.when(F.length(text) >= 64, F.sha2(text, 256)).otherwise(text)

    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), short(c).alias("value")) for c in df.columns])
    per_value = df.hint("rebalance").select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
        F.count("value").alias("distinct_values"),
    )


def duplicate_contacts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts delivered more than once: rows, distinct revisions, exact copies, load times."""
    df = read_contacts(spark, folder, ["contact_id", "revision", "loaded_at"])
    agg = df.groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("revision").alias("revisions"),
        F.max("revision").alias("max_revision"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return agg.where(F.col("rows") > 1).select(
        "contact_id", "rows", "revisions", (F.col("rows") - F.col("revisions")).alias("copies"),
        "max_revision", "first_loaded_at", "last_loaded_at")


def invalid_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Current contacts per field and offending value outside the expected domain."""
    cur = current(spark, folder, ["marital", "y", "age", "campaign", "balance"])
    checks = [
        ("marital", F.col("marital"), F.col("marital").isin(*STATUSES, "unknown")),
        ("y", F.col("y"), F.col("y").isin("yes", "no")),
        ("age", F.col("age").cast("string"), F.col("age").between(18, 100)),
        ("campaign", F.col("campaign").cast("string"), F.col("campaign") >= 1),
        ("balance", F.col("balance").cast("string"), F.col("balance").isNotNull()),
    ]
    flagged = F.array(*[
        F.struct(F.lit(name).alias("column_name"), value.alias("value"), F.coalesce(ok, F.lit(False)).alias("ok"))
        for name, value, ok in checks
    ])
    return (
        cur.select(F.inline(flagged)).where(~F.col("ok"))
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    )


def late_arrivals(spark: SparkSession, folder: str, threshold_hours: float = 48.0) -> DataFrame:
    """Per call date, delivered records, those loaded later than the threshold, and the worst delay."""
    df = read_contacts(spark, folder, ["contacted_at", "loaded_at"])
    hours = F.expr("timestampdiff(MICROSECOND, contacted_at, loaded_at)") / F.lit(3_600_000_000.0)
    return df.groupBy(F.to_date("contacted_at").alias("call_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(hours > threshold_hours).alias("late_records"),
        F.max(hours).alias("max_delay_hours"),
    )


def contacts_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Current contacts with cleaned categorical text; marital and y reduced to their domains.

    Contacts are read once, after a count that needs no column, and nothing is joined. Only the
    Unicode normalisation leaves the JVM, for all text columns together, and it runs once per
    distinct value of a batch.
    """
    cleaned = {c: clean_category(c) for c in (*CATEGORICAL_FEATURES, "y")}
    cleaned["marital"] = keep_domain(cleaned["marital"], (*STATUSES, "unknown"))
    cleaned["y"] = keep_domain(cleaned["y"], ("yes", "no"))
    contacts = read_contacts(spark, folder, CONTACT_COLUMNS)
    cur = current_contacts(contacts, rows=contacts.count())
    return cur.select(*[cleaned[c].alias(c) if c in cleaned else F.col(c) for c in CONTACT_COLUMNS])


# Reference SQL (DuckDB dialect) stating what each query returns; tests compare with it.
DATA_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values "
    "FROM contacts"
    for c in CONTACT_COLUMNS
)

DUPLICATE_CONTACTS_REPORT_SQL = """
SELECT contact_id, count(*) AS rows, count(DISTINCT revision) AS revisions, count(*) - count(DISTINCT revision) AS copies,
       max(revision) AS max_revision, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM contacts GROUP BY contact_id HAVING count(*) > 1
"""

INVALID_VALUE_REPORT_SQL = f"""
WITH cur AS ({CURRENT_CONTACTS_SQL}),
bad AS (
  SELECT 'marital' AS column_name, marital AS value FROM cur
   WHERE marital IS NULL OR marital NOT IN ('single', 'married', 'divorced', 'unknown')
  UNION ALL SELECT 'y', y FROM cur WHERE y IS NULL OR y NOT IN ('yes', 'no')
  UNION ALL SELECT 'age', age::VARCHAR FROM cur WHERE age IS NULL OR age NOT BETWEEN 18 AND 100
  UNION ALL SELECT 'campaign', campaign::VARCHAR FROM cur WHERE campaign IS NULL OR campaign < 1
  UNION ALL SELECT 'balance', NULL FROM cur WHERE balance IS NULL)
SELECT column_name, value, count(*) AS rows FROM bad GROUP BY column_name, value
"""

LATE_ARRIVALS_SQL = """
SELECT contacted_at::DATE AS call_date, count(*) AS records,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(contacted_at) > 48 * 3600000000) AS late_records,
       max((epoch_us(loaded_at) - epoch_us(contacted_at)) / 3600000000.0) AS max_delay_hours
FROM contacts GROUP BY 1
"""
