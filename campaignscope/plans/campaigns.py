"""Per-campaign and per-day views: rates, rankings, daily activity, windows and pending outcomes.

The campaigns table is a small dimension; contacts are aggregated to one row per campaign (or
campaign and day) before any join, so joins see small inputs and Spark's adaptive planner picks
broadcast joins from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.segments import is_subscriber, rate
from ..operators.rates import grouped_rates
from ..sources.tables import read_campaigns
from .segments import CURRENT_CONTACTS_SQL, current


def _campaign_counts(spark: SparkSession, folder: str) -> DataFrame:
    cur = current(spark, folder, ["campaign_id", "y"])
    return cur.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_subscriber("y")).alias("successes"),
        F.count_if(F.col("y").isNull()).alias("pending"),
    )


def rate_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and rate for every campaign, including campaigns without contacts."""
    camps = read_campaigns(spark, folder, ["campaign_id", "campaign_code"])
    out = camps.join(_campaign_counts(spark, folder), "campaign_id", "left")
    return out.select(
        "campaign_id", "campaign_code",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "successes", "pending")],
    ).withColumn("rate", rate("successes", "total"))


def top_campaigns_by_subscribers(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The campaigns with the most subscribers (ties: smaller id), ranked 1..top."""
    counts = _campaign_counts(spark, folder)
    best = counts.orderBy(F.desc("successes"), F.asc("campaign_id")).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("successes"), F.asc("campaign_id"))))
    camps = read_campaigns(spark, folder, ["campaign_id", "campaign_code"])
    return ranked.join(camps, "campaign_id", "left").select(
        F.col("rank").cast("int"), "campaign_id", "campaign_code", "successes", "total",
        rate("successes", "total").alias("rate"))


def daily_campaign_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign and call date: contacts, subscribers, pending, first calls and talk time."""
    cur = current(spark, folder, ["campaign_id", "contacted_at", "campaign", "duration", "y"])
    return cur.groupBy("campaign_id", F.to_date("contacted_at").alias("call_date")).agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(is_subscriber("y")).alias("successes"),
        F.count_if(F.col("y").isNull()).alias("pending"),
        F.count_if(F.col("campaign") == 1).alias("first_contacts"),
        F.coalesce(F.sum("duration"), F.lit(0)).cast("long").alias("talk_seconds"),
    )


def rolling_7day_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign and call date, the rate over the seven calendar days ending that day.

    Contacts are first reduced to one row per campaign and day; the range window then runs over
    a campaign's days (bounded by the calendar, not by the number of contacts).
    """
    cur = current(spark, folder, ["campaign_id", "contacted_at", "y"])
    daily = grouped_rates(cur, ["campaign_id", F.to_date("contacted_at").alias("call_date")])
    w = Window.partitionBy("campaign_id").orderBy(F.unix_date("call_date")).rangeBetween(-6, 0)
    return daily.select(
        "campaign_id", "call_date",
        F.sum("total").over(w).alias("window_contacts"),
        F.sum("successes").over(w).alias("window_successes"),
    ).withColumn("window_rate", rate("window_successes", "window_contacts"))


def contacts_outside_campaign_window(spark: SparkSession, folder: str) -> DataFrame:
    """Calls dated before their campaign started or after it ended, with days outside."""
    cur = current(spark, folder, ["campaign_id", "contacted_at"])
    camps = read_campaigns(spark, folder, ["campaign_id", "started_on", "ended_on"])
    d = F.to_date("contacted_at")
    joined = cur.join(camps, "campaign_id")
    before = d < F.col("started_on")
    after = F.col("ended_on").isNotNull() & (d > F.col("ended_on"))
    return joined.where(before | after).select(
        "contact_id", "campaign_id", "contacted_at", "started_on", "ended_on",
        F.when(before, F.datediff("started_on", d)).otherwise(F.datediff(d, "ended_on")).cast("int").alias("days_outside"),
    )


def pending_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign, contacts still without an outcome and the oldest such call."""
    cur = current(spark, folder, ["campaign_id", "contacted_at", "y"]).where(F.col("y").isNull())
    agg = cur.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("pending"), F.min("contacted_at").alias("oldest_contacted_at"))
    camps = read_campaigns(spark, folder, ["campaign_id", "campaign_code"])
    return agg.join(camps, "campaign_id", "left").select("campaign_id", "campaign_code", "pending", "oldest_contacted_at")


# Reference SQL (DuckDB dialect) stating what each query returns; tests compare with it.
RATE_BY_CAMPAIGN_SQL = f"""
WITH cur AS ({CURRENT_CONTACTS_SQL})
SELECT k.campaign_id, k.campaign_code, count(c.contact_id) AS total, count(c.contact_id) FILTER (WHERE c.y = 'yes') AS successes,
       count(c.contact_id) FILTER (WHERE c.y IS NULL) AS pending,
       CASE WHEN count(c.contact_id) = 0 THEN NULL
            ELSE (count(c.contact_id) FILTER (WHERE c.y = 'yes'))::DOUBLE / count(c.contact_id) END AS rate
FROM campaigns k LEFT JOIN cur c ON c.campaign_id = k.campaign_id
GROUP BY k.campaign_id, k.campaign_code
"""

TOP_CAMPAIGNS_BY_SUBSCRIBERS_SQL = f"""
WITH g AS (
  SELECT campaign_id, count(*) FILTER (WHERE y = 'yes') AS successes, count(*) AS total
  FROM ({CURRENT_CONTACTS_SQL}) GROUP BY campaign_id),
r AS (SELECT *, row_number() OVER (ORDER BY successes DESC, campaign_id) AS rank FROM g)
SELECT rank::INT AS rank, r.campaign_id, k.campaign_code, successes, total, successes::DOUBLE / total AS rate
FROM r LEFT JOIN campaigns k USING (campaign_id) WHERE rank <= 10
"""

DAILY_CAMPAIGN_ACTIVITY_SQL = f"""
SELECT campaign_id, contacted_at::DATE AS call_date, count(*) AS contacts, count(*) FILTER (WHERE y = 'yes') AS successes,
       count(*) FILTER (WHERE y IS NULL) AS pending, count(*) FILTER (WHERE campaign = 1) AS first_contacts,
       coalesce(sum(duration), 0)::BIGINT AS talk_seconds
FROM ({CURRENT_CONTACTS_SQL}) GROUP BY 1, 2
"""

ROLLING_7DAY_RATE_SQL = f"""
WITH cur AS ({CURRENT_CONTACTS_SQL}),
days AS (SELECT DISTINCT campaign_id, contacted_at::DATE AS call_date FROM cur)
SELECT d.campaign_id, d.call_date, count(*) AS window_contacts, count(*) FILTER (WHERE c.y = 'yes') AS window_successes,
       (count(*) FILTER (WHERE c.y = 'yes'))::DOUBLE / count(*) AS window_rate
FROM days d JOIN cur c ON c.campaign_id = d.campaign_id
 AND c.contacted_at::DATE BETWEEN d.call_date - INTERVAL 6 DAY AND d.call_date
GROUP BY d.campaign_id, d.call_date
"""

CONTACTS_OUTSIDE_CAMPAIGN_WINDOW_SQL = f"""
SELECT c.contact_id, c.campaign_id, c.contacted_at, k.started_on, k.ended_on,
       (CASE WHEN c.contacted_at::DATE < k.started_on THEN k.started_on - c.contacted_at::DATE
             ELSE c.contacted_at::DATE - k.ended_on END)::INT AS days_outside
FROM ({CURRENT_CONTACTS_SQL}) c JOIN campaigns k ON c.campaign_id = k.campaign_id
WHERE c.contacted_at::DATE < k.started_on OR (k.ended_on IS NOT NULL AND c.contacted_at::DATE > k.ended_on)
"""

PENDING_OUTCOMES_SQL = f"""
SELECT c.campaign_id, k.campaign_code, count(*) AS pending, min(c.contacted_at) AS oldest_contacted_at
FROM ({CURRENT_CONTACTS_SQL}) c LEFT JOIN campaigns k ON c.campaign_id = k.campaign_id
WHERE c.y IS NULL GROUP BY c.campaign_id, k.campaign_code
"""
