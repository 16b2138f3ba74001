"""Balance and call-length statistics over current contacts, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.segments import age_band, is_subscriber
from ..operators.ranks import join_null_safe
from ..operators.summaries import approx_quantiles, band_grid, decile_rates, summary_with_median
from .segments import AGE_BAND_SQL, BANDS_SQL, CURRENT_CONTACTS_SQL, current

QUANTILE_PROBABILITIES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def balance_summary_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Balance statistics with an exact median per age band; always four rows."""
    cur = current(spark, folder, ["age", "balance"]).withColumn("age_band", age_band("age")).where(F.col("age_band").isNotNull())
    stats = summary_with_median(cur, ["age_band"], "balance", "balance")
    out = join_null_safe(band_grid(spark), stats, ["age_band"], "left")
    return out.select(
        "age_band", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("balances", F.lit(0)).alias("balances"),
        "mean_balance", "median_balance", "min_balance", "max_balance",
    )


def balance_summary_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Balance statistics with an exact median per stored outcome value (NULL is its own row)."""
    cur = current(spark, folder, ["balance", "y"])
    return summary_with_median(cur, ["y"], "balance", "balance").select(
        "y", "rows", "balances", "mean_balance", "median_balance", "min_balance", "max_balance")


def duration_summary_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Call-length statistics with an exact median per stored outcome value."""
    cur = current(spark, folder, ["duration", "y"])
    return summary_with_median(cur, ["y"], "duration", "duration").select(
        "y", "rows", "mean_duration", "median_duration", "max_duration")


def balance_decile_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription rate per exact balance decile (equal balances share a decile)."""
    cur = current(spark, folder, ["balance", "y"]).where(F.col("balance").isNotNull())
    cur = cur.withColumn("_yes", F.when(is_subscriber("y"), 1).otherwise(0).cast("long"))
    return decile_rates(cur, "balance", "_yes").select("decile", "min_balance", "max_balance", "total", "successes", "rate")


def approx_balance_median(spark: SparkSession, folder: str) -> DataFrame:
    """Median balance within rank error 0.001 of n, for books too large for an exact median."""
    cur = current(spark, folder, ["balance"]).where(F.col("balance").isNotNull())
    q = approx_quantiles(cur, [], "balance", [0.5], accuracy=10_000)
    return q.select("n", F.when(F.col("n") > 0, F.col("_q")[0]).cast("double").alias("approx_median"))


def approx_balance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Balance quantiles at fixed probabilities within rank error 0.001 of n."""
    cur = current(spark, folder, ["balance"]).where(F.col("balance").isNotNull())
    q = approx_quantiles(cur, [], "balance", QUANTILE_PROBABILITIES, accuracy=10_000)
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in QUANTILE_PROBABILITIES]).alias("probability"), F.col("_q").alias("balance"))
    return q.where(F.col("n") > 0).select(F.inline(pairs)).select(
        F.col("probability").cast("double"), F.col("balance").cast("double"))


def approx_duration_percentiles_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of call length per stored outcome, rank error 0.001."""
    cur = current(spark, folder, ["duration", "y"])
    q = approx_quantiles(cur, ["y"], "duration", [0.5, 0.9, 0.99], accuracy=10_000)
    return q.select("y", "rows", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_distinct_clients_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts and an approximate distinct-client count per campaign (HyperLogLog sketch).

    The sketch keeps exact coupon lists for small campaigns and mergeable registers for large
    ones, so memory per campaign is bounded and sketches could be stored and merged later.
    """
    cur = current(spark, folder, ["client_id", "campaign_id"])
    return cur.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.hll_sketch_estimate(F.hll_sketch_agg("client_id", 16)).alias("clients_approx"),
    )


# Reference SQL (DuckDB dialect) stating what each exact query returns; tests compare with it.
BALANCE_SUMMARY_BY_AGE_BAND_SQL = f"""
WITH cur AS ({CURRENT_CONTACTS_SQL}), banded AS (SELECT *, {AGE_BAND_SQL} AS age_band FROM cur)
SELECT b.age_band, count(c.contact_id) AS rows, count(c.balance) AS balances, avg(c.balance) AS mean_balance,
       quantile_disc(c.balance, 0.5)::DOUBLE AS median_balance, min(c.balance) AS min_balance, max(c.balance) AS max_balance
FROM ({BANDS_SQL}) b LEFT JOIN banded c ON c.age_band = b.age_band
GROUP BY b.age_band
"""

BALANCE_SUMMARY_BY_OUTCOME_SQL = f"""
SELECT y, count(*) AS rows, count(balance) AS balances, avg(balance) AS mean_balance,
       quantile_disc(balance, 0.5)::DOUBLE AS median_balance, min(balance) AS min_balance, max(balance) AS max_balance
FROM ({CURRENT_CONTACTS_SQL}) GROUP BY y
"""

DURATION_SUMMARY_BY_OUTCOME_SQL = f"""
SELECT y, count(*) AS rows, avg(duration) AS mean_duration, quantile_disc(duration, 0.5)::DOUBLE AS median_duration,
       max(duration) AS max_duration
FROM ({CURRENT_CONTACTS_SQL}) GROUP BY y
"""

BALANCE_DECILE_RATES_SQL = f"""
WITH cur AS ({CURRENT_CONTACTS_SQL} ), b AS (SELECT balance, y FROM cur WHERE balance IS NOT NULL),
ranked AS (SELECT balance, y, (1 + floor(10 * (rank() OVER (ORDER BY balance) - 1) / count(*) OVER ()))::INT AS decile FROM b)
SELECT decile, min(balance) AS min_balance, max(balance) AS max_balance, count(*) AS total,
       count(*) FILTER (WHERE y = 'yes') AS successes, (count(*) FILTER (WHERE y = 'yes'))::DOUBLE / count(*) AS rate
FROM ranked GROUP BY decile
"""
