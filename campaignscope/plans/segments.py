"""Segment analyses over current contacts, each a function of (spark, tables folder).

They answer the job's questions one at a time: who subscribed, per age band and marital status,
whether those features matter, and which band wins the most subscribers on the first call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.segments import age_band, band_by_name, in_band, is_subscriber
from ..operators import rates
from ..operators.current import current_contacts
from ..operators.profile import outcome_profile
from ..sources.tables import CATEGORICAL_FEATURES, read_contacts

PROFILE_INPUT = ("age", "marital", "balance", "campaign", "y")


def current(spark: SparkSession, folder: str, columns) -> DataFrame:
    """Current contacts of a tables folder, reading only ``columns``."""
    cols = list(columns)
    needed = ["contact_id", "revision", *[c for c in cols if c not in ("contact_id", "revision")]]
    return current_contacts(read_contacts(spark, folder, needed), cols)


def profile(spark: SparkSession, folder: str) -> DataFrame:
    return outcome_profile(current(spark, folder, PROFILE_INPUT))


def rate_by_age_marital(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers, rows and rate for the 12 band x status cells, empty cells included."""
    return rates.rate_by_age_marital(profile(spark, folder)).select("age_band", "marital", "successes", "total", "rate")


def first_contact_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """First-call subscribers per age band, always four rows."""
    return rates.first_contact_by_age(profile(spark, folder))


def feature_spread_details(spark: SparkSession, folder: str) -> DataFrame:
    """The spread behind the age, marital and joint verdicts, with empty-cell counts."""
    return rates.feature_spread_details(profile(spark, folder))


def segment_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Each cell's rate relative to the overall subscription rate."""
    return rates.segment_lift(profile(spark, folder))


def feature_chi_square(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson chi-square test of subscription against bands, statuses and their cells."""
    return rates.feature_chi_square(profile(spark, folder)).select("feature", "cells", "chi_square", "dof", "p_value")


def contact_age_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Every current contact with its age band (NULL for minors and unknown ages)."""
    return current(spark, folder, ["age"]).select("contact_id", "age", age_band("age").alias("age_band"))


def subscriber_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Current contacts whose outcome is exactly 'yes'."""
    cols = ["client_id", "campaign_id", "age", "marital", "balance", "campaign", "y", "contacted_at"]
    return current(spark, folder, cols).where(is_subscriber("y")).select("contact_id", *cols)


def segment_extract(spark: SparkSession, folder: str, band: str = "middle", status: str = "married") -> DataFrame:
    """Current contacts in one age band with one exact marital status, any outcome."""
    cols = ["client_id", "campaign_id", "age", "marital", "balance", "campaign", "y"]
    b = band_by_name(band)
    return current(spark, folder, cols).where(in_band("age", b) & (F.col("marital") == status)).select("contact_id", *cols)


def first_contact_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers won on the first call of a campaign, adults only, with their band."""
    cur = current(spark, folder, ["age", "campaign", "y"])
    return (
        cur.where(is_subscriber("y") & (F.col("campaign") == 1) & (F.col("age") >= 18))
        .select("contact_id", "age", "campaign", age_band("age").alias("age_band"))
    )


def age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, subscribers and rate for each year of age."""
    cur = current(spark, folder, ["age", "y"]).where(F.col("age").isNotNull())
    return rates.grouped_rates(cur, ["age"]).select("age", "total", "successes", "rate")


def rate_by_contact_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rate by number of calls in the campaign, with the running subscriber count."""
    return rates.cumulative_rates(current(spark, folder, ["campaign", "y"]), "campaign")


def rate_by_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and rate for every stored value of every categorical attribute."""
    cur = current(spark, folder, [*CATEGORICAL_FEATURES, "y"])
    return rates.feature_value_rates(cur, CATEGORICAL_FEATURES).select("feature", "value", "total", "successes", "rate")


def rate_by_feature_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and rate for every observed value pair of every two categorical attributes."""
    cur = current(spark, folder, [*CATEGORICAL_FEATURES, "y"])
    return rates.feature_pair_rates(cur, CATEGORICAL_FEATURES).select(
        "feature_a", "value_a", "feature_b", "value_b", "total", "successes", "rate")


def feature_verdicts_all(spark: SparkSession, folder: str) -> DataFrame:
    """The spread verdict for every categorical attribute and for age bands."""
    cur = current(spark, folder, [*CATEGORICAL_FEATURES, "age", "y"])
    values = rates.feature_value_rates(cur, CATEGORICAL_FEATURES).unionByName(rates.age_band_rates(cur))
    return rates.feature_verdicts(values).select("feature", "cells", "min_rate", "max_rate", "spread", "matters")


def rate_by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rate and mean call length per hour of the call (UTC)."""
    cur = current(spark, folder, ["contacted_at", "duration", "y"])
    return (
        cur.groupBy(F.hour("contacted_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(is_subscriber("y")).alias("successes"),
             F.avg("duration").alias("mean_duration"))
        .select("hour", "total", "successes", (F.col("successes") / F.col("total")).alias("rate"), "mean_duration")
    )


def rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and rate per calendar month of the call."""
    cur = current(spark, folder, ["contacted_at", "y"])
    month = F.trunc(F.to_date("contacted_at"), "month").alias("month_start")
    return rates.grouped_rates(cur, [month]).select("month_start", "total", "successes", "rate")


# Reference SQL (DuckDB dialect) stating what each query returns; tests compare the queries with it.
CURRENT_CONTACTS_SQL = (
    "SELECT * FROM contacts QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY revision DESC) = 1"
)
AGE_BAND_SQL = (
    "CASE WHEN age BETWEEN 18 AND 24 THEN 'early' WHEN age BETWEEN 25 AND 54 THEN 'middle' "
    "WHEN age BETWEEN 55 AND 64 THEN 'senior' WHEN age >= 65 THEN 'retired' END"
)
BANDS_SQL = (
    "SELECT * FROM (VALUES ('early', 1, 'Early Age Campaign : 18-24'), ('middle', 2, 'Middle Age Campaign : 25-54'), "
    "('senior', 3, 'Senior Age Campaign : 55-64'), ('retired', 4, 'Retired Age Campaign : >65')) t(age_band, band_order, label)"
)
STATUSES_SQL = "SELECT * FROM (VALUES ('single', 1), ('married', 2), ('divorced', 3)) t(marital, status_order)"

RATE_BY_AGE_MARITAL_SQL = f"""
WITH cur AS ({CURRENT_CONTACTS_SQL}), banded AS (SELECT *, {AGE_BAND_SQL} AS age_band FROM cur)
SELECT b.age_band, s.marital,
       count(c.contact_id) FILTER (WHERE c.y = 'yes') AS successes, count(c.contact_id) AS total,
       CASE WHEN count(c.contact_id) = 0 THEN NULL
            ELSE (count(c.contact_id) FILTER (WHERE c.y = 'yes'))::DOUBLE / count(c.contact_id) END AS rate
FROM ({BANDS_SQL}) b CROSS JOIN ({STATUSES_SQL}) s
LEFT JOIN banded c ON c.age_band = b.age_band AND c.marital = s.marital
GROUP BY b.age_band, s.marital
"""

FIRST_CONTACT_BY_AGE_SQL = f"""
WITH cur AS ({CURRENT_CONTACTS_SQL}), banded AS (SELECT *, {AGE_BAND_SQL} AS age_band FROM cur)
SELECT b.age_band, b.band_order, count(c.contact_id) FILTER (WHERE c.y = 'yes' AND c.campaign = 1) AS successes
FROM ({BANDS_SQL}) b LEFT JOIN banded c ON c.age_band = b.age_band
GROUP BY b.age_band, b.band_order
"""

_CELLS_SQL = f"""
cur AS ({CURRENT_CONTACTS_SQL}), banded AS (SELECT *, {AGE_BAND_SQL} AS age_band FROM cur),
age_cells AS (
  SELECT 'age' AS feature, b.age_band AS cell, count(c.contact_id) FILTER (WHERE c.y = 'yes') AS s, count(c.contact_id) AS t
  FROM ({BANDS_SQL}) b LEFT JOIN banded c ON c.age_band = b.age_band GROUP BY b.age_band),
marital_cells AS (
  SELECT 'marital' AS feature, s.marital AS cell, count(c.contact_id) FILTER (WHERE c.y = 'yes') AS s, count(c.contact_id) AS t
  FROM ({STATUSES_SQL}) s LEFT JOIN banded c ON c.marital = s.marital GROUP BY s.marital),
joint_cells AS (
  SELECT 'age_marital' AS feature, b.age_band || '/' || s.marital AS cell,
         count(c.contact_id) FILTER (WHERE c.y = 'yes') AS s, count(c.contact_id) AS t
  FROM ({BANDS_SQL}) b CROSS JOIN ({STATUSES_SQL}) s
  LEFT JOIN banded c ON c.age_band = b.age_band AND c.marital = s.marital GROUP BY b.age_band, s.marital),
cells AS (SELECT * FROM age_cells UNION ALL SELECT * FROM marital_cells UNION ALL SELECT * FROM joint_cells)
"""

FEATURE_SPREAD_DETAILS_SQL = f"""
WITH {_CELLS_SQL}
SELECT feature, count(*)::INT AS cells, (count(*) FILTER (WHERE t = 0))::INT AS empty_cells,
       min(s::DOUBLE / t) FILTER (WHERE t > 0) AS min_rate, max(s::DOUBLE / t) FILTER (WHERE t > 0) AS max_rate,
       max(s::DOUBLE / t) FILTER (WHERE t > 0) - min(s::DOUBLE / t) FILTER (WHERE t > 0) AS spread,
       CASE WHEN count(*) FILTER (WHERE t = 0) = 0
             AND max(s::DOUBLE / t) FILTER (WHERE t > 0) - min(s::DOUBLE / t) FILTER (WHERE t > 0) > 0.05
            THEN 'Yes' ELSE 'No' END AS matters
FROM cells GROUP BY feature
"""

SEGMENT_LIFT_SQL = f"""
WITH cur AS ({CURRENT_CONTACTS_SQL}),
overall AS (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE y = 'yes'))::DOUBLE / count(*) END AS overall_rate FROM cur),
cells AS ({RATE_BY_AGE_MARITAL_SQL})
SELECT age_band, marital, total, successes, rate, overall_rate,
       CASE WHEN overall_rate = 0 THEN NULL ELSE rate / overall_rate END AS lift
FROM cells CROSS JOIN overall
"""

CONTACT_AGE_BANDS_SQL = f"SELECT contact_id, age, {AGE_BAND_SQL} AS age_band FROM ({CURRENT_CONTACTS_SQL})"

SUBSCRIBER_EXTRACT_SQL = f"""
SELECT contact_id, client_id, campaign_id, age, marital, balance, campaign, y, contacted_at
FROM ({CURRENT_CONTACTS_SQL}) WHERE y = 'yes'
"""

SEGMENT_EXTRACT_SQL = f"""
SELECT contact_id, client_id, campaign_id, age, marital, balance, campaign, y
FROM ({CURRENT_CONTACTS_SQL}) WHERE age BETWEEN 25 AND 54 AND marital = 'married'
"""

FIRST_CONTACT_SUBSCRIBERS_SQL = f"""
SELECT contact_id, age, campaign, {AGE_BAND_SQL} AS age_band
FROM ({CURRENT_CONTACTS_SQL}) WHERE y = 'yes' AND campaign = 1 AND age >= 18
"""

AGE_HISTOGRAM_SQL = f"""
SELECT age, count(*) AS total, count(*) FILTER (WHERE y = 'yes') AS successes,
       (count(*) FILTER (WHERE y = 'yes'))::DOUBLE / count(*) AS rate
FROM ({CURRENT_CONTACTS_SQL}) WHERE age IS NOT NULL GROUP BY age
"""

RATE_BY_CONTACT_COUNT_SQL = f"""
WITH g AS (
  SELECT campaign, count(*) AS total, count(*) FILTER (WHERE y = 'yes') AS successes
  FROM ({CURRENT_CONTACTS_SQL}) WHERE campaign IS NOT NULL GROUP BY campaign)
SELECT campaign, total, successes, successes::DOUBLE / total AS rate,
       (sum(successes) OVER (ORDER BY campaign))::BIGINT AS cumulative_successes
FROM g
"""

_FEATURE_UNION_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {f}::VARCHAR AS value, y FROM cur" for f in CATEGORICAL_FEATURES
)

RATE_BY_FEATURE_SQL = f"""
WITH cur AS ({CURRENT_CONTACTS_SQL}), long AS ({_FEATURE_UNION_SQL})
SELECT feature, value, count(*) AS total, count(*) FILTER (WHERE y = 'yes') AS successes,
       (count(*) FILTER (WHERE y = 'yes'))::DOUBLE / count(*) AS rate
FROM long GROUP BY feature, value
"""

_FEATURE_PAIR_UNION_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, {a}::VARCHAR AS value_a, '{b}' AS feature_b, {b}::VARCHAR AS value_b, y FROM cur"
    for i, a in enumerate(CATEGORICAL_FEATURES) for b in CATEGORICAL_FEATURES[i + 1:]
)

RATE_BY_FEATURE_PAIR_SQL = f"""
WITH cur AS ({CURRENT_CONTACTS_SQL}), long AS ({_FEATURE_PAIR_UNION_SQL})
SELECT feature_a, value_a, feature_b, value_b, count(*) AS total, count(*) FILTER (WHERE y = 'yes') AS successes,
       (count(*) FILTER (WHERE y = 'yes'))::DOUBLE / count(*) AS rate
FROM long GROUP BY feature_a, value_a, feature_b, value_b
"""

FEATURE_VERDICTS_ALL_SQL = f"""
WITH cur AS ({CURRENT_CONTACTS_SQL}),
long AS ({_FEATURE_UNION_SQL} UNION ALL
         SELECT 'age_band' AS feature, {AGE_BAND_SQL} AS value, y FROM cur WHERE age >= 18),
vals AS (SELECT feature, value, (count(*) FILTER (WHERE y = 'yes'))::DOUBLE / count(*) AS rate FROM long GROUP BY feature, value)
SELECT feature, count(*)::INT AS cells, min(rate) AS min_rate, max(rate) AS max_rate, max(rate) - min(rate) AS spread,
       CASE WHEN max(rate) - min(rate) > 0.05 THEN 'Yes' ELSE 'No' END AS matters
FROM vals GROUP BY feature
"""

RATE_BY_HOUR_OF_DAY_SQL = f"""
SELECT hour(contacted_at)::INT AS hour, count(*) AS total, count(*) FILTER (WHERE y = 'yes') AS successes,
       (count(*) FILTER (WHERE y = 'yes'))::DOUBLE / count(*) AS rate, avg(duration) AS mean_duration
FROM ({CURRENT_CONTACTS_SQL}) GROUP BY 1
"""

RATE_BY_MONTH_SQL = f"""
SELECT date_trunc('month', contacted_at)::DATE AS month_start, count(*) AS total,
       count(*) FILTER (WHERE y = 'yes') AS successes, (count(*) FILTER (WHERE y = 'yes'))::DOUBLE / count(*) AS rate
FROM ({CURRENT_CONTACTS_SQL}) GROUP BY 1
"""
