"""One record per client, from all its contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.segments import SUCCESS_VALUE, age_band, is_subscriber, marital_status
from .rates import grouped_rates


def client_records(contacts: DataFrame) -> DataFrame:
    """Every client as one row in the columns of the marketing report.

    ``contacts`` has one row per contact: contact_id, client_id, contacted_at, age, marital, balance,
    campaign and y. age and marital are those of the latest call (ties: the larger contact_id), as
    stored; balance is the mean of known balances; y is 'yes' if any contact has it, else 'no' if any
    outcome is known, else NULL. campaign is 1 if a first call of some campaign won the client, else
    NULL. All are aggregates combined before the shuffle, so a client may have any number of contacts.
    """
    latest = F.max_by(F.struct("age", "marital"), F.struct("contacted_at", "contact_id"))
    won = F.coalesce(is_subscriber("y"), F.lit(False))
    merged = contacts.groupBy("client_id").agg(
        latest.alias("latest"), F.avg("balance").alias("balance"), F.max(won).alias("won"), F.count("y").alias("known"),
        F.max(won & F.coalesce(F.col("campaign") == 1, F.lit(False))).alias("won_first"))
    return merged.select(
        "client_id", "latest.age", "latest.marital", "balance", F.when(F.col("won_first"), 1).alias("campaign"),
        F.when(F.col("won"), SUCCESS_VALUE).when(F.col("known") > 0, "no").alias("y"))


def call_list(contacts: DataFrame) -> DataFrame:
    """Clients who haven't subscribed, by how well others in their age band and marital status respond.

    ``contacts`` has one row per contact: contact_id, client_id, contacted_at, age, marital and y.
    Band and status come from the client's latest call (ties: the larger contact_id).

    Returns client_id, age_band, marital, expected_rate (subscribers over contacts of the cell, from all
    clients) and priority: 1 for the highest rate on the list, then 2 for the next lower one. Clients
    with unknown band or status have neither. Only the few cells on the list are ranked, never clients.
    """
    cell = [age_band("age").alias("age_band"), marital_status("marital").alias("marital")]
    latest = F.max_by(F.struct("age", "marital"), F.struct("contacted_at", "contact_id"))
    clients = contacts.groupBy("client_id").agg(latest.alias("latest"), F.max(F.coalesce(is_subscriber("y"), F.lit(False))).alias("won"))
    clients = clients.where("NOT won").select("client_id", "latest.*").select("client_id", *cell)
    rates = grouped_rates(contacts.select(*cell, "y"), ["age_band", "marital"]).select("age_band", "marital", F.col("rate").alias("expected_rate"))
    listed = clients.where("age_band IS NOT NULL AND marital IS NOT NULL").select("age_band", "marital").distinct()
    by_rate = Window.orderBy(F.desc("expected_rate"))
    ranked = rates.join(listed, ["age_band", "marital"]).withColumn("priority", F.dense_rank().over(by_rate))
    return clients.join(ranked, ["age_band", "marital"], "left").select("client_id", "age_band", "marital", "expected_rate", "priority")
