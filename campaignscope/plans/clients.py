"""Client-level views: latest profile and contact history.

A client may hold a large share of all contacts, so per-client answers are aggregates (combined
map-side) rather than windows over a client's rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.segments import is_subscriber
from .segments import CURRENT_CONTACTS_SQL, current

# Campaign membership bits per 64-bit word (the sign bit is left unused).
WORD_BITS = 63


def client_latest_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row per client: attributes from the latest call, plus contact and campaign totals."""
    attrs = ["age", "job", "marital", "education", "balance"]
    cur = current(spark, folder, ["client_id", "campaign_id", *attrs, "contacted_at", "y"])
    order = F.struct("contacted_at", "contact_id")
    agg = cur.groupBy("client_id").agg(
        F.max_by(F.struct(*attrs, "contacted_at"), order).alias("_last"),
        F.count(F.lit(1)).alias("contacts"),
        F.count_distinct("campaign_id").alias("campaigns"),
        F.max(F.coalesce(is_subscriber("y"), F.lit(False))).alias("ever_subscribed"),
    )
    return agg.select(
        "client_id", *[F.col(f"_last.{a}").alias(a) for a in attrs],
        F.col("_last.contacted_at").alias("last_contacted_at"), "contacts", "campaigns", "ever_subscribed",
    )


def client_contact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per client: first call, first subscription, calls before it, subscribed campaigns."""
    cur = current(spark, folder, ["client_id", "campaign_id", "contacted_at", "y"])
    yes = is_subscriber("y")
    firsts = cur.groupBy("client_id").agg(
        F.min("contacted_at").alias("first_contacted_at"),
        F.min(F.when(yes, F.col("contacted_at"))).alias("first_subscribed_at"),
        F.count_distinct(F.when(yes, F.col("campaign_id"))).alias("subscribed_campaigns"),
    )
    # Calls before the first subscription need that time per client: join it back to the calls
    # (only subscribing clients), then count. Skewed clients are split by adaptive skew joins.
    subscribed = firsts.where(F.col("first_subscribed_at").isNotNull()).select("client_id", "first_subscribed_at")
    before = (
        cur.select("client_id", "contacted_at")
        .join(subscribed, "client_id")
        .groupBy("client_id")
        .agg(F.count_if(F.col("contacted_at") < F.col("first_subscribed_at")).alias("calls_before_subscription"))
    )
    return firsts.join(before, "client_id", "left").select(
        "client_id", "first_contacted_at", "first_subscribed_at", "calls_before_subscription", "subscribed_campaigns")


def _bit(word: str, position: int) -> F.Column:
    return F.shiftright(F.col(word), position).bitwiseAND(F.lit(1))


def campaign_client_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of campaigns sharing clients: clients of each, shared clients, shared subscribers.

    Each client's campaigns become a bit set (one bit per campaign found in contacts,
    in 63-bit words), and so do the campaigns where the client subscribed. Every
    client-campaign row (campaign a) then adds its client's bits into one counter per campaign b:
    the sum of bit b over the clients of a is the number of clients a and b share. The work per
    client-campaign row is one bit test per campaign, a wide aggregate combined map-side; no
    row is produced per pair of a client's campaigns, so a client present in every campaign
    costs no more than any other. Campaigns are processed one word (63 campaigns) per pass.
    """
    cur = current(spark, folder, ["client_id", "campaign_id", "y"])
    incidence = cur.groupBy("client_id", "campaign_id").agg(
        F.max(F.coalesce(is_subscriber("y"), F.lit(False))).alias("subscribed"))
    indexed = incidence.select("campaign_id").distinct().select(
        "campaign_id", (F.row_number().over(Window.orderBy("campaign_id")) - 1).alias("idx"))
    campaigns = indexed.count()
    words = max(1, math.ceil(campaigns / WORD_BITS))
    inc = incidence.join(indexed, "campaign_id")
    word = F.floor(F.col("idx") / WORD_BITS)
    flag = F.pow(F.lit(2.0), F.col("idx") % WORD_BITS).cast("long")
    masks = inc.groupBy("client_id").agg(
        *[F.bit_or(F.when(word == j, flag)).alias(f"_m{j}") for j in range(words)],
        *[F.bit_or(F.when((word == j) & F.col("subscribed"), flag)).alias(f"_s{j}") for j in range(words)],
    )
    rows = inc.join(masks, "client_id")
    pairs = None
    for j in range(words):
        members = range(j * WORD_BITS, min((j + 1) * WORD_BITS, campaigns))
        counts = rows.groupBy(F.col("idx").alias("idx_a")).agg(
            *[F.sum(F.coalesce(_bit(f"_m{j}", b - j * WORD_BITS), F.lit(0))).alias(f"c{b}") for b in members],
            *[F.sum(F.when(F.col("subscribed"), F.coalesce(_bit(f"_s{j}", b - j * WORD_BITS), F.lit(0))).otherwise(0))
              .alias(f"u{b}") for b in members],
        )
        cells = F.array(*[F.struct(F.lit(b).alias("idx_b"), F.col(f"c{b}").alias("shared_clients"),
                                   F.col(f"u{b}").alias("shared_subscribers")) for b in members])
        part = counts.select("idx_a", F.inline(cells))
        pairs = part if pairs is None else pairs.unionByName(part)
    pairs = pairs.where((F.col("idx_a") < F.col("idx_b")) & (F.col("shared_clients") > 0))
    sizes = incidence.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("clients"))
    a = indexed.join(sizes, "campaign_id").select(
        F.col("idx").alias("idx_a"), F.col("campaign_id").alias("campaign_a"), F.col("clients").alias("clients_a"))
    b = indexed.join(sizes, "campaign_id").select(
        F.col("idx").alias("idx_b"), F.col("campaign_id").alias("campaign_b"), F.col("clients").alias("clients_b"))
    return pairs.join(a, "idx_a").join(b, "idx_b").select(
        "campaign_a", "campaign_b", "clients_a", "clients_b",
        F.col("shared_clients").cast("long"), F.col("shared_subscribers").cast("long"))


# Reference SQL (DuckDB dialect) stating what each query returns; tests compare with it.
CLIENT_LATEST_PROFILE_SQL = f"""
WITH cur AS ({CURRENT_CONTACTS_SQL}),
last AS (SELECT * FROM cur QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY contacted_at DESC, contact_id DESC) = 1),
tot AS (SELECT client_id, count(*) AS contacts, count(DISTINCT campaign_id) AS campaigns,
               coalesce(bool_or(y = 'yes'), false) AS ever_subscribed FROM cur GROUP BY client_id)
SELECT l.client_id, l.age, l.job, l.marital, l.education, l.balance, l.contacted_at AS last_contacted_at,
       t.contacts, t.campaigns, t.ever_subscribed
FROM last l JOIN tot t USING (client_id)
"""

CLIENT_CONTACT_HISTORY_SQL = f"""
WITH cur AS ({CURRENT_CONTACTS_SQL}),
f AS (SELECT client_id, min(contacted_at) AS first_contacted_at, min(contacted_at) FILTER (WHERE y = 'yes') AS first_subscribed_at,
             count(DISTINCT campaign_id) FILTER (WHERE y = 'yes') AS subscribed_campaigns FROM cur GROUP BY client_id)
SELECT f.client_id, f.first_contacted_at, f.first_subscribed_at,
       CASE WHEN f.first_subscribed_at IS NULL THEN NULL
            ELSE (SELECT count(*) FROM cur c WHERE c.client_id = f.client_id AND c.contacted_at < f.first_subscribed_at) END
         AS calls_before_subscription,
       f.subscribed_campaigns
FROM f
"""

CAMPAIGN_CLIENT_OVERLAP_SQL = f"""
WITH inc AS (
  SELECT client_id, campaign_id, coalesce(bool_or(y = 'yes'), false) AS subscribed
  FROM ({CURRENT_CONTACTS_SQL}) GROUP BY client_id, campaign_id),
sizes AS (SELECT campaign_id, count(*) AS clients FROM inc GROUP BY campaign_id)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, sa.clients AS clients_a, sb.clients AS clients_b,
       count(*) AS shared_clients, count(*) FILTER (WHERE a.subscribed AND b.subscribed) AS shared_subscribers
FROM inc a JOIN inc b ON a.client_id = b.client_id AND a.campaign_id < b.campaign_id
JOIN sizes sa ON sa.campaign_id = a.campaign_id JOIN sizes sb ON sb.campaign_id = b.campaign_id
GROUP BY 1, 2, 3, 4
"""
