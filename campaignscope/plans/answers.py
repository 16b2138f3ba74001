"""The marketing job's questions one at a time, over current contacts.

Each function answers one question of the report on its own table: overall outcome shares, age
and balance statistics, rates per band and per status, the three does-it-matter verdicts, the
best first-call band, plus the SQL-view and CSV entry points of the job. They share the operators
of the full report, so their numbers always agree with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.segments import STATUSES
from ..operators import rates
from ..operators.profile import best_band_columns, outcome_profile, outcome_totals
from ..operators.ranks import combine_by_key, median_of
from ..sources.tables import require_columns
from .reports import REPORT_INPUT_TYPES
from .segments import (
    AGE_BAND_SQL, BANDS_SQL, CURRENT_CONTACTS_SQL, FEATURE_SPREAD_DETAILS_SQL, FIRST_CONTACT_BY_AGE_SQL, PROFILE_INPUT, current,
)
from .storage import new_output_path


def _profile(spark: SparkSession, folder: str) -> DataFrame:
    return outcome_profile(current(spark, folder, PROFILE_INPUT))


def outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers, outcomes recorded, failures, and both shares in percent."""
    return outcome_totals(_profile(spark, folder))


def age_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Oldest, youngest and mean age of current contacts (unknown ages left out)."""
    return _profile(spark, folder).select("max_age", "min_age", "mean_age")


def balance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean balance and the exact median balance (value at rank ceil(n/2))."""
    cur = current(spark, folder, ["balance"])
    mean = cur.agg(F.avg("balance").alias("mean_balance"))
    med = median_of(cur, [], "balance", alias="median_balance").drop("n")
    return combine_by_key([mean, med], []).select("mean_balance", F.col("median_balance").cast("double"))


def rate_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers, rows and rate per age band; always four rows."""
    return rates.band_rates(_profile(spark, folder)).select("age_band", "successes", "total", "rate")


def rate_by_marital(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers, rows and rate per exact marital status; always three rows."""
    return rates.status_rates(_profile(spark, folder)).select("marital", "successes", "total", "rate")


def _verdict(spark: SparkSession, folder: str, feature: str) -> DataFrame:
    details = rates.feature_spread_details(_profile(spark, folder))
    return details.where(F.col("feature") == feature).select("min_rate", "max_rate", "spread", "empty_cells", "matters")


def age_matters(spark: SparkSession, folder: str) -> DataFrame:
    """Does age matter? The spread of band rates and the verdict."""
    return _verdict(spark, folder, "age")


def marital_matters(spark: SparkSession, folder: str) -> DataFrame:
    """Does marital status matter? The spread of status rates and the verdict."""
    return _verdict(spark, folder, "marital")


def age_marital_matters(spark: SparkSession, folder: str) -> DataFrame:
    """Do age and marital status matter together? The spread over the 12 cells."""
    return _verdict(spark, folder, "age_marital")


def best_first_contact_band(spark: SparkSession, folder: str) -> DataFrame:
    """The band with the most first-call subscribers, with its label and count."""
    return _profile(spark, folder).select(*best_band_columns()).select(
        F.col("best_band").alias("age_band"), F.col("best_label").alias("label"), F.col("best_successes").alias("successes"))


def marital_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Current contacts whose marital status is exactly one of the three segment statuses."""
    return current(spark, folder, PROFILE_INPUT).where(F.col("marital").isin(*STATUSES))


def subscriber_ages_by_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Age and calls of subscribers, asked in SQL of current contacts registered as a view."""
    current(spark, folder, PROFILE_INPUT).createOrReplaceTempView("cases")
    return spark.sql("SELECT contact_id, age, campaign FROM cases WHERE y = 'yes'")


# Keep leading and trailing spaces of text fields: they are part of the stored values.
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_semicolon_csv(spark: SparkSession, path: str, infer: bool = True) -> DataFrame:
    """Read semicolon CSV files that share one header, binding columns by header name.

    With ``infer`` the column types come from the data; the report columns are then checked by
    name (a stray ``NA`` makes a column text, which is reported rather than silently misread).
    A number column without any value, as in files that hold only a header, is an integer one.
    """
    df = (spark.read.option("header", True).option("sep", ";").option("inferSchema", infer)
          .option("enforceSchema", False).options(**_KEEP_SPACES).csv(path))
    if infer:
        df = _with_empty_numbers(df)
        require_columns(df, REPORT_INPUT_TYPES)
    return df


def _with_empty_numbers(df: DataFrame) -> DataFrame:
    """Type the report's number columns that were taken for text because they hold nothing."""
    texts = [name for name, family in REPORT_INPUT_TYPES.items() if family != "string" and dict(df.dtypes).get(name) == "string"]
    if not texts:
        return df
    held = df.agg(*(F.count(name).alias(name) for name in texts)).first()
    return df.withColumns({name: F.col(name).cast("int") for name in texts if not held[name]})


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write current contacts' report columns as semicolon CSV, read them back with inferred types."""
    path = new_output_path(spark, "csv_round_trip")
    cur = current(spark, folder, PROFILE_INPUT)
    cur.write.option("header", True).option("sep", ";").options(**_KEEP_SPACES).csv(path)
    return read_semicolon_csv(spark, path).select("contact_id", *PROFILE_INPUT)


# Reference SQL (DuckDB dialect) stating what each answer returns; tests compare with it.
OUTCOME_SUMMARY_SQL = f"""
SELECT count(*) FILTER (WHERE y = 'yes') AS successes, count(y) AS total,
       count(y) - count(*) FILTER (WHERE y = 'yes') AS failures,
       CASE WHEN count(y) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE y = 'yes') / count(y) END AS success_pct,
       CASE WHEN count(y) = 0 THEN NULL ELSE 100.0 * (count(y) - count(*) FILTER (WHERE y = 'yes')) / count(y) END AS failure_pct
FROM ({CURRENT_CONTACTS_SQL})
"""

AGE_SUMMARY_SQL = f"SELECT max(age)::DOUBLE AS max_age, min(age)::DOUBLE AS min_age, avg(age) AS mean_age FROM ({CURRENT_CONTACTS_SQL})"

BALANCE_SUMMARY_SQL = f"""
SELECT avg(balance) AS mean_balance, quantile_disc(balance, 0.5)::DOUBLE AS median_balance FROM ({CURRENT_CONTACTS_SQL})
"""

RATE_BY_AGE_SQL = f"""
WITH b AS (SELECT {AGE_BAND_SQL} AS age_band, y FROM ({CURRENT_CONTACTS_SQL}))
SELECT v.age_band, count(b.age_band) FILTER (WHERE b.y = 'yes') AS successes, count(b.age_band) AS total,
       CASE WHEN count(b.age_band) = 0 THEN NULL
            ELSE (count(b.age_band) FILTER (WHERE b.y = 'yes'))::DOUBLE / count(b.age_band) END AS rate
FROM (VALUES ('early'), ('middle'), ('senior'), ('retired')) v(age_band) LEFT JOIN b USING (age_band)
GROUP BY v.age_band
"""

RATE_BY_MARITAL_SQL = f"""
WITH c AS ({CURRENT_CONTACTS_SQL})
SELECT v.marital, count(c.marital) FILTER (WHERE c.y = 'yes') AS successes, count(c.marital) AS total,
       CASE WHEN count(c.marital) = 0 THEN NULL
            ELSE (count(c.marital) FILTER (WHERE c.y = 'yes'))::DOUBLE / count(c.marital) END AS rate
FROM (VALUES ('single'), ('married'), ('divorced')) v(marital) LEFT JOIN c USING (marital)
GROUP BY v.marital
"""

MARITAL_FILTER_SQL = f"""
SELECT contact_id, age, marital, balance, campaign, y FROM ({CURRENT_CONTACTS_SQL})
WHERE marital IN ('single', 'married', 'divorced')
"""

SUBSCRIBER_AGES_BY_SQL_SQL = f"SELECT contact_id, age, campaign FROM ({CURRENT_CONTACTS_SQL}) WHERE y = 'yes'"

CSV_ROUND_TRIP_SQL = f"SELECT contact_id, age, marital, balance, campaign, y FROM ({CURRENT_CONTACTS_SQL})"


def _verdict_sql(feature: str) -> str:
    return f"SELECT min_rate, max_rate, spread, empty_cells, matters FROM ({FEATURE_SPREAD_DETAILS_SQL}) WHERE feature = '{feature}'"


AGE_MATTERS_SQL = _verdict_sql("age")
MARITAL_MATTERS_SQL = _verdict_sql("marital")
AGE_MARITAL_MATTERS_SQL = _verdict_sql("age_marital")

BEST_FIRST_CONTACT_BAND_SQL = f"""
SELECT age_band, label, successes FROM ({FIRST_CONTACT_BY_AGE_SQL}) JOIN ({BANDS_SQL}) USING (age_band, band_order)
ORDER BY successes DESC, band_order LIMIT 1
"""
