"""Who responds, and to what: segments, campaigns' share in sales, restated rates and call lists.

Each function answers one question of campaign planning over a folder of tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.segments import age_band
from ..operators.attribution import attribute_subscriptions
from ..operators import outlook
from ..operators.clients import call_list
from ..operators.restatement import restated_months
from ..operators.segment_search import large_segments
from ..operators.verdicts import Question, feature_verdicts
from ..sources.tables import read_contacts
from .segments import AGE_BAND_SQL, CURRENT_CONTACTS_SQL, current

SEGMENT_ATTRIBUTES = ("age_band", "job", "marital", "education", "credit_default", "housing", "loan")
SMALLEST_SHARE = 0.01
AS_OF = dt.date(2026, 1, 1)

# Did age and marital status matter in the campaigns before?
EARLIER_CAMPAIGNS = Question(
    outcome="poutcome", success="success", bands=((18, 29), (30, 44), (45, 59), (60, None)),
    statuses=("single", "married", "divorced", "unknown"), threshold=0.1, skip_empty=True)


def response_segments(spark: SparkSession, folder: str, smallest_share: float = SMALLEST_SHARE) -> DataFrame:
    """Response of every client segment that holds at least 1% of current contacts, by any combination of attributes."""
    contacts = current(spark, folder, ["age", *SEGMENT_ATTRIBUTES[1:], "y"]).withColumn("age_band", age_band("age"))
    return large_segments(contacts, SEGMENT_ATTRIBUTES, smallest_share)


def campaign_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign: subscriptions closed, subscriptions it opened, and its share in all that it took part in."""
    return attribute_subscriptions(current(spark, folder, ["client_id", "campaign_id", "contacted_at", "y"]))


def restated_monthly_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of calls: the rate as known when the month closed, beside today's."""
    return restated_months(read_contacts(spark, folder, ["contact_id", "revision", "contacted_at", "loaded_at", "y"]))


def earlier_outcome_verdicts(spark: SparkSession, folder: str, question: Question = EARLIER_CAMPAIGNS) -> DataFrame:
    """Did age, marital status or both matter for success in the campaigns that clients took part in before?"""
    contacts = current(spark, folder, ["age", "marital", "pdays", question.outcome])
    return feature_verdicts(contacts.where(F.col("pdays") != -1), question)


def next_campaign_targets(spark: SparkSession, folder: str) -> DataFrame:
    """The call list for the next campaign: clients without a subscription, best responding segments first."""
    return call_list(current(spark, folder, ["client_id", "contacted_at", "age", "marital", "y"]))


def subscription_curves(spark: SparkSession, folder: str) -> DataFrame:
    """How soon after their first call clients of each age band subscribe, to decide how long to keep calling."""
    return outlook.subscription_curves(current(spark, folder, ["client_id", "contacted_at", "age", "y"]))


def expected_subscriptions(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """How many subscriptions each month of calls will end with, once late records and corrections have arrived."""
    return outlook.expected_subscriptions(read_contacts(spark, folder, ["contact_id", "revision", "contacted_at", "loaded_at", "y"]), as_of)


# Reference SQL (DuckDB dialect) stating what each query returns; tests compare with it.
_OPEN_OR_KNOWN_SQL = " AND ".join(f"(grouping({a}) = 1 OR {a} IS NOT NULL)" for a in SEGMENT_ATTRIBUTES)
RESPONSE_SEGMENTS_SQL = f"""
WITH cur AS (SELECT *, {AGE_BAND_SQL} AS age_band FROM ({CURRENT_CONTACTS_SQL})),
overall AS (SELECT count(*) AS n, count(*) FILTER (WHERE y = 'yes') AS s FROM cur),
cube AS (
  SELECT {", ".join(SEGMENT_ATTRIBUTES)}, count(*) AS total, count(*) FILTER (WHERE y = 'yes') AS successes
  FROM cur GROUP BY CUBE ({", ".join(SEGMENT_ATTRIBUTES)})
  HAVING {_OPEN_OR_KNOWN_SQL} AND grouping({", ".join(SEGMENT_ATTRIBUTES)}) < {2 ** len(SEGMENT_ATTRIBUTES) - 1})
SELECT {", ".join(SEGMENT_ATTRIBUTES)}, total, successes, successes::DOUBLE / total AS rate,
       CASE WHEN s > 0 THEN (successes::DOUBLE / total) / (s::DOUBLE / n) END AS lift
FROM cube, overall WHERE total * 100 >= n
"""

CAMPAIGN_ATTRIBUTION_SQL = f"""
WITH cur AS ({CURRENT_CONTACTS_SQL}),
touches AS (
  SELECT s.contact_id, t.campaign_id, 1.0 / count(*) OVER (PARTITION BY s.contact_id) AS share,
         row_number() OVER (PARTITION BY s.contact_id ORDER BY t.contacted_at, t.contact_id) AS place
  FROM cur s JOIN cur t ON s.y = 'yes' AND s.client_id = t.client_id
   AND t.contacted_at BETWEEN s.contacted_at - INTERVAL 2160 HOUR AND s.contacted_at),
credit AS (SELECT campaign_id, count(*) FILTER (WHERE place = 1) AS first_touches, sum(share::DOUBLE) AS shared_credit FROM touches GROUP BY campaign_id)
SELECT campaign_id, count(*) FILTER (WHERE y = 'yes') AS subscriptions, coalesce(any_value(first_touches), 0)::BIGINT AS first_touches,
       coalesce(any_value(shared_credit), 0)::DOUBLE AS shared_credit
FROM cur LEFT JOIN credit USING (campaign_id) GROUP BY campaign_id
"""

RESTATED_MONTHLY_RATES_SQL = f"""
WITH months AS (SELECT DISTINCT date_trunc('month', contacted_at)::DATE AS month_start FROM contacts),
closing AS (
  SELECT m.month_start, c.contacted_at, c.y FROM months m JOIN contacts c ON c.loaded_at < m.month_start + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.month_start, c.contact_id ORDER BY c.revision DESC) = 1),
rows_ AS (
  SELECT month_start, 1 AS closed, y FROM closing WHERE date_trunc('month', contacted_at)::DATE = month_start
  UNION ALL SELECT date_trunc('month', contacted_at)::DATE, 0, y FROM ({CURRENT_CONTACTS_SQL})),
counts AS (
  SELECT month_start, count(*) FILTER (WHERE closed = 1) AS closing_total, count(*) FILTER (WHERE closed = 1 AND y = 'yes') AS closing_successes,
         count(*) FILTER (WHERE closed = 0) AS total, count(*) FILTER (WHERE closed = 0 AND y = 'yes') AS successes
  FROM rows_ GROUP BY month_start)
SELECT month_start, closing_total, closing_successes, CASE WHEN closing_total > 0 THEN closing_successes::DOUBLE / closing_total END AS closing_rate,
       total, successes, CASE WHEN total > 0 THEN successes::DOUBLE / total END AS rate
FROM counts
"""

EARLIER_OUTCOME_VERDICTS_SQL = f"""
WITH cur AS (SELECT *, poutcome = 'success' AS won FROM ({CURRENT_CONTACTS_SQL}) WHERE pdays <> -1),
bands AS (SELECT * FROM (VALUES (18, 29), (30, 44), (45, 59), (60, 1000)) t(low, high)),
statuses AS (SELECT * FROM (VALUES ('single'), ('married'), ('divorced'), ('unknown')) t(status)),
cells AS (
  SELECT 'age' AS feature, count(won) FILTER (WHERE won) AS s, count(contact_id) AS t
  FROM bands LEFT JOIN cur ON age BETWEEN low AND high GROUP BY low
  UNION ALL SELECT 'marital', count(won) FILTER (WHERE won), count(contact_id) FROM statuses LEFT JOIN cur ON marital = status GROUP BY status
  UNION ALL SELECT 'age_marital', count(won) FILTER (WHERE won), count(contact_id)
  FROM bands CROSS JOIN statuses LEFT JOIN cur ON age BETWEEN low AND high AND marital = status GROUP BY low, status),
spreads AS (
  SELECT feature, count(*)::INT AS cells, count(*) FILTER (WHERE t = 0)::INT AS empty_cells,
         min(s::DOUBLE / t) FILTER (WHERE t > 0) AS min_rate, max(s::DOUBLE / t) FILTER (WHERE t > 0) AS max_rate
  FROM cells GROUP BY feature)
SELECT *, max_rate - min_rate AS spread, CASE WHEN max_rate - min_rate > 0.1 THEN 'Yes' ELSE 'No' END AS matters FROM spreads
"""

NEXT_CAMPAIGN_TARGETS_SQL = f"""
WITH cur AS (
  SELECT *, {AGE_BAND_SQL} AS age_band, CASE WHEN marital IN ('single', 'married', 'divorced') THEN marital END AS status
  FROM ({CURRENT_CONTACTS_SQL})),
rates AS (
  SELECT age_band, status, count(*) FILTER (WHERE y = 'yes')::DOUBLE / count(*) AS expected_rate
  FROM cur WHERE age_band IS NOT NULL AND status IS NOT NULL GROUP BY age_band, status),
latest AS (
  SELECT client_id, age_band, status FROM cur WHERE client_id NOT IN (SELECT client_id FROM cur WHERE y = 'yes')
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY contacted_at DESC, contact_id DESC) = 1)
SELECT client_id, age_band, status AS marital, expected_rate,
       CASE WHEN expected_rate IS NOT NULL THEN dense_rank() OVER (ORDER BY expected_rate DESC NULLS LAST) END::INT AS priority
FROM latest LEFT JOIN rates USING (age_band, status)
"""

SUBSCRIPTION_CURVES_SQL = f"""
WITH cur AS ({CURRENT_CONTACTS_SQL}),
clients AS (
  SELECT client_id, min(contacted_at) AS first, min(contacted_at) FILTER (WHERE y = 'yes') AS won,
         first(age ORDER BY contacted_at, contact_id) AS age
  FROM cur WHERE contacted_at IS NOT NULL GROUP BY client_id),
watched AS (
  SELECT {AGE_BAND_SQL} AS age_band, won IS NOT NULL AS won,
         ((epoch_us(coalesce(won, (SELECT max(contacted_at) FROM cur))) - epoch_us(first)) // 86400000000)::INT AS days
  FROM clients),
steps AS (
  SELECT w.age_band, w.days, count(*) FILTER (WHERE o.days >= w.days) AS at_risk, count(*) FILTER (WHERE o.days = w.days AND o.won) AS subscribed
  FROM (SELECT DISTINCT age_band, days FROM watched WHERE won) w JOIN watched o ON o.age_band IS NOT DISTINCT FROM w.age_band
  GROUP BY w.age_band, w.days)
SELECT age_band, days, at_risk, subscribed, 1 - product(1 - subscribed::DOUBLE / at_risk) OVER (PARTITION BY age_band ORDER BY days) AS subscribed_share
FROM steps
"""

EXPECTED_SUBSCRIPTIONS_SQL = f"""
WITH recs AS (SELECT * FROM contacts WHERE loaded_at < TIMESTAMP '{AS_OF}'),
months AS (
  SELECT unnest(generate_series((SELECT date_trunc('month', min(contacted_at)) FROM recs)::TIMESTAMP, TIMESTAMP '{AS_OF}' - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS m),
closes AS (SELECT m + INTERVAL 1 MONTH AS close FROM months),
states AS (
  SELECT close, contacted_at, y FROM closes JOIN recs ON loaded_at < close
  QUALIFY row_number() OVER (PARTITION BY close, contact_id ORDER BY revision DESC) = 1),
won AS (SELECT close, date_trunc('month', contacted_at)::TIMESTAMP AS m, count(*) AS s FROM states WHERE y = 'yes' GROUP BY ALL),
totals AS (
  SELECT m, date_diff('month', m, close)::INT - 1 AS k, coalesce(s, 0) AS s
  FROM months JOIN closes ON close > m LEFT JOIN won USING (m, close)),
factors AS (
  SELECT a.k, CASE WHEN sum(a.s) = 0 THEN 1 ELSE sum(b.s)::DOUBLE / sum(a.s) END AS f FROM totals a JOIN totals b ON a.m = b.m AND b.k = a.k + 1 GROUP BY a.k)
SELECT m::DATE AS month_start, k AS months_since, s AS known, s * coalesce((SELECT product(f) FROM factors WHERE factors.k >= t.k), 1)::DOUBLE AS expected
FROM totals t QUALIFY row_number() OVER (PARTITION BY m ORDER BY k DESC) = 1
"""
