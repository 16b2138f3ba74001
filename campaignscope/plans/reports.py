"""The marketing report job and its per-campaign and per-month variants.

``run_marketing_report`` is the job's entry point: it checks the input columns, builds the 28-row
report lazily and replaces the stored report table. The profile aggregate and the median plan each
read and deduplicate the input, the latter with three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.clients import client_records
from ..operators.profile import best_band_columns, outcome_profile
from ..operators.report import REPORT_COLUMNS, marketing_report
from ..sources.committed import replace_table
from ..sources.tables import read_campaigns, require_columns
from .segments import AGE_BAND_SQL, BANDS_SQL, CURRENT_CONTACTS_SQL, PROFILE_INPUT, STATUSES_SQL, current
from .storage import dataset_tag, output_path

REPORT_INPUT_TYPES = {"age": "integral", "marital": "string", "balance": "numeric", "campaign": "integral", "y": "string"}


def run_marketing_report(contacts: DataFrame, output: str) -> DataFrame:
    """Compute the report over rows with age, marital, balance, campaign and y; replace ``output``.

    Every input row counts once as given (deduplicate first when the input has revisions).
    Raises ``ValueError`` naming each missing or mistyped column.
    """
    require_columns(contacts, REPORT_INPUT_TYPES)
    rows = contacts.select(*PROFILE_INPUT)
    return replace_table(marketing_report(rows).select(*REPORT_COLUMNS), output)


def marketing_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The report over current contacts, written to the shared output folder."""
    cur = current(spark, folder, PROFILE_INPUT)
    return run_marketing_report(cur, output_path(spark, "marketing_report", dataset_tag(folder)))


def campaign_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One 28-row report per campaign (empty-input report for campaigns without contacts)."""
    cur = current(spark, folder, ["campaign_id", *PROFILE_INPUT])
    camps = read_campaigns(spark, folder, ["campaign_id", "campaign_code"])
    rep = marketing_report(cur, ["campaign_id"], groups=camps.select("campaign_id"))
    out = rep.join(camps, "campaign_id").select("campaign_id", "campaign_code", *REPORT_COLUMNS)
    return replace_table(out, output_path(spark, "campaign_reports", dataset_tag(folder)))


def client_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report with every client counted once, however often they were called."""
    clients = client_records(current(spark, folder, ["client_id", "contacted_at", *PROFILE_INPUT]))
    return run_marketing_report(clients, output_path(spark, "client_report", dataset_tag(folder)))


def report_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """One 28-row report per channel and product that occur in campaigns, over the contacts of all their campaigns.

    Contacts are joined with their campaign's channel and product, not reports of single campaigns
    with each other: medians and verdicts can't be added up.
    """
    keys = ["channel", "product"]
    camps = read_campaigns(spark, folder, ["campaign_id", *keys])
    placed = current(spark, folder, ["campaign_id", *PROFILE_INPUT]).join(camps, "campaign_id")
    return replace_table(marketing_report(placed, keys, groups=camps.select(*keys).distinct()).select(*keys, *REPORT_COLUMNS),
                         output_path(spark, "report_by_channel", dataset_tag(folder)))


def monthly_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One 28-row report per calendar month of the call that holds a current contact."""
    cur = current(spark, folder, ["contacted_at", *PROFILE_INPUT])
    cur = cur.withColumn("month_start", F.trunc(F.to_date("contacted_at"), "month")).drop("contacted_at")
    rep = marketing_report(cur, ["month_start"])
    path = output_path(spark, "monthly_reports", dataset_tag(folder))
    return replace_table(rep, path, ["month_start"]).select("month_start", *REPORT_COLUMNS)


def best_band_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """For every campaign, the band with the most first-call subscribers, ties to the younger."""
    cur = current(spark, folder, ["campaign_id", *PROFILE_INPUT])
    prof = outcome_profile(cur, ["campaign_id"])
    camps = read_campaigns(spark, folder, ["campaign_id"])
    return camps.join(prof, "campaign_id", "left").select("campaign_id", *best_band_columns()).select(
        "campaign_id", F.col("best_band").alias("age_band"), F.col("best_label").alias("label"),
        F.col("best_successes").alias("successes"))


def _report_sql(rows_sql: str, key: str | None, groups_sql: str) -> str:
    """DuckDB SQL for the 28-row report per ``key`` (or one report when ``key`` is None)."""
    k = key or "_k"
    key_expr = key if key else "1 AS _k"
    band_rows = " UNION ALL ".join(
        f"SELECT {k}, {11 + 2 * i} AS position, 'band_subscribers' AS metric, '{b}' AS segment, s::DOUBLE AS value, NULL AS text FROM band_cells WHERE age_band = '{b}' "
        f"UNION ALL SELECT {k}, {12 + 2 * i}, 'band_rows', '{b}', t::DOUBLE, NULL FROM band_cells WHERE age_band = '{b}'"
        for i, b in enumerate(("early", "middle", "senior", "retired"))
    )
    status_rows = " UNION ALL ".join(
        f"SELECT {k}, {20 + 2 * i}, 'status_subscribers', '{m}', s::DOUBLE, NULL FROM status_cells WHERE marital = '{m}' "
        f"UNION ALL SELECT {k}, {21 + 2 * i}, 'status_rows', '{m}', t::DOUBLE, NULL FROM status_cells WHERE marital = '{m}'"
        for i, m in enumerate(("single", "married", "divorced"))
    )

    def verdict(cells: str) -> str:
        return (f"SELECT {k}, CASE WHEN count(*) FILTER (WHERE t = 0) = 0 AND max(s::DOUBLE / t) FILTER (WHERE t > 0) "
                f"- min(s::DOUBLE / t) FILTER (WHERE t > 0) > 0.05 THEN 'Yes' ELSE 'No' END AS matters FROM {cells} GROUP BY {k}")

    return f"""
WITH src AS (SELECT {key_expr}, age, marital, balance, campaign, y, {AGE_BAND_SQL} AS age_band FROM ({rows_sql})),
g AS ({groups_sql}),
tot AS (
  SELECT g.{k}, count(s.y) FILTER (WHERE s.y = 'yes') AS successes, count(s.y) AS total,
         max(s.age)::DOUBLE AS max_age, min(s.age)::DOUBLE AS min_age, avg(s.age) AS mean_age,
         quantile_disc(s.balance, 0.5)::DOUBLE AS median_balance, avg(s.balance) AS mean_balance
  FROM g LEFT JOIN src s ON s.{k} = g.{k} GROUP BY g.{k}),
band_cells AS (
  SELECT g.{k}, b.age_band, b.band_order, b.label, count(s.age) FILTER (WHERE s.y = 'yes') AS s, count(s.age) AS t,
         count(s.age) FILTER (WHERE s.y = 'yes' AND s.campaign = 1) AS f
  FROM g CROSS JOIN ({BANDS_SQL}) b LEFT JOIN src s ON s.{k} = g.{k} AND s.age_band = b.age_band
  GROUP BY g.{k}, b.age_band, b.band_order, b.label),
status_cells AS (
  SELECT g.{k}, m.marital, count(s.marital) FILTER (WHERE s.y = 'yes') AS s,
         count(s.marital) AS t
  FROM g CROSS JOIN ({STATUSES_SQL}) m LEFT JOIN src s ON s.{k} = g.{k} AND s.marital = m.marital
  GROUP BY g.{k}, m.marital),
joint_cells AS (
  SELECT g.{k}, b.age_band, m.marital, count(s.age) FILTER (WHERE s.y = 'yes') AS s, count(s.age) AS t
  FROM g CROSS JOIN ({BANDS_SQL}) b CROSS JOIN ({STATUSES_SQL}) m
  LEFT JOIN src s ON s.{k} = g.{k} AND s.age_band = b.age_band AND s.marital = m.marital
  GROUP BY g.{k}, b.age_band, m.marital),
age_v AS ({verdict("band_cells")}),
marital_v AS ({verdict("status_cells")}),
joint_v AS ({verdict("joint_cells")}),
best AS (SELECT {k}, first(label ORDER BY f DESC, band_order) AS label FROM band_cells GROUP BY {k}),
report AS (
  SELECT {k}, 1 AS position, 'successes' AS metric, NULL AS segment, successes::DOUBLE AS value, NULL AS text FROM tot
  UNION ALL SELECT {k}, 2, 'total', NULL, total::DOUBLE, NULL FROM tot
  UNION ALL SELECT {k}, 3, 'success_pct', NULL, CASE WHEN total = 0 THEN NULL ELSE 100 * successes / total END, NULL FROM tot
  UNION ALL SELECT {k}, 4, 'failures', NULL, (total - successes)::DOUBLE, NULL FROM tot
  UNION ALL SELECT {k}, 5, 'failure_pct', NULL, CASE WHEN total = 0 THEN NULL ELSE 100 * (total - successes) / total END, NULL FROM tot
  UNION ALL SELECT {k}, 6, 'max_age', NULL, max_age, NULL FROM tot
  UNION ALL SELECT {k}, 7, 'min_age', NULL, min_age, NULL FROM tot
  UNION ALL SELECT {k}, 8, 'mean_age', NULL, mean_age, NULL FROM tot
  UNION ALL SELECT {k}, 9, 'median_balance', NULL, median_balance, NULL FROM tot
  UNION ALL SELECT {k}, 10, 'mean_balance', NULL, mean_balance, NULL FROM tot
  UNION ALL {band_rows}
  UNION ALL SELECT {k}, 19, 'age_matters', NULL, NULL, matters FROM age_v
  UNION ALL {status_rows}
  UNION ALL SELECT {k}, 26, 'marital_matters', NULL, NULL, matters FROM marital_v
  UNION ALL SELECT {k}, 27, 'age_marital_matters', NULL, NULL, matters FROM joint_v
  UNION ALL SELECT {k}, 28, 'best_first_contact_band', NULL, NULL, label FROM best)
"""


# Reference SQL (DuckDB dialect) stating what each report returns; tests compare with it.
MARKETING_REPORT_SQL = _report_sql(CURRENT_CONTACTS_SQL, None, "SELECT 1 AS _k") + (
    "SELECT position::INT AS position, metric, segment, value, text FROM report")

CAMPAIGN_REPORTS_SQL = _report_sql(CURRENT_CONTACTS_SQL, "campaign_id", "SELECT campaign_id FROM campaigns") + (
    "SELECT r.campaign_id, c.campaign_code, position::INT AS position, metric, segment, value, text "
    "FROM report r JOIN campaigns c USING (campaign_id)")

MONTHLY_REPORTS_SQL = _report_sql(
    f"SELECT *, date_trunc('month', contacted_at)::DATE AS month_start FROM ({CURRENT_CONTACTS_SQL})",
    "month_start", "SELECT DISTINCT date_trunc('month', contacted_at)::DATE AS month_start FROM contacts",
) + "SELECT month_start, position::INT AS position, metric, segment, value, text FROM report"

_CLIENTS_SQL = f"""
SELECT client_id, last(age ORDER BY contacted_at, contact_id) AS age, last(marital ORDER BY contacted_at, contact_id) AS marital,
       avg(balance) AS balance, CASE WHEN bool_or(y = 'yes' AND campaign = 1) THEN 1 END AS campaign,
       CASE WHEN bool_or(y = 'yes') THEN 'yes' WHEN count(y) > 0 THEN 'no' END AS y
FROM ({CURRENT_CONTACTS_SQL}) GROUP BY client_id"""
CLIENT_REPORT_SQL = _report_sql(_CLIENTS_SQL, None, "SELECT 1 AS _k") + (
    "SELECT position::INT AS position, metric, segment, value, text FROM report")

# Channel and product are one key here, as a struct.
REPORT_BY_CHANNEL_SQL = _report_sql(
    f"SELECT c.*, struct_pack(channel, product) AS sold FROM ({CURRENT_CONTACTS_SQL}) c JOIN campaigns USING (campaign_id)",
    "sold", "SELECT DISTINCT struct_pack(channel, product) AS sold FROM campaigns",
) + "SELECT sold.channel, sold.product, position::INT AS position, metric, segment, value, text FROM report"

BEST_BAND_BY_CAMPAIGN_SQL = f"""
WITH cur AS ({CURRENT_CONTACTS_SQL}), banded AS (SELECT *, {AGE_BAND_SQL} AS age_band FROM cur),
cells AS (
  SELECT k.campaign_id, b.age_band, b.band_order, b.label,
         count(c.contact_id) FILTER (WHERE c.y = 'yes' AND c.campaign = 1) AS successes
  FROM campaigns k CROSS JOIN ({BANDS_SQL}) b LEFT JOIN banded c ON c.campaign_id = k.campaign_id AND c.age_band = b.age_band
  GROUP BY k.campaign_id, b.age_band, b.band_order, b.label)
SELECT campaign_id, first(age_band ORDER BY successes DESC, band_order) AS age_band,
       first(label ORDER BY successes DESC, band_order) AS label, max(successes) AS successes
FROM cells GROUP BY campaign_id
"""
