"""What is still to come: how soon clients subscribe, and how many more subscriptions a month will get."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.segments import age_band, is_subscriber


def subscription_curves(contacts: DataFrame) -> DataFrame:
    """Per age band, the share of clients who subscribed within so many days of their first call.

    ``contacts`` has one row per contact: contact_id, client_id, contacted_at, age and y. Clients who
    haven't subscribed may still do so. They count as long as they were watched: until the latest call
    of all. The share is the Kaplan-Meier estimate, so clients called for the first time last week
    don't lower it. The band is that of a client's first call; unknown ages are a group of their own.

    Returns age_band, days (full days since the first call, where someone subscribed), at_risk (clients
    watched for so long who hadn't subscribed earlier), subscribed and subscribed_share. Clients are
    counted by band and day first; running sums then cover one row per day.
    """
    won = F.when(is_subscriber("y"), F.col("contacted_at"))
    clients = contacts.groupBy("client_id").agg(
        F.min("contacted_at").alias("first"), F.min(won).alias("won"), F.min_by("age", F.struct("contacted_at", "contact_id")).alias("age"))
    latest = contacts.select(F.max("contacted_at")).scalar()
    watched = F.timestamp_diff("DAY", F.col("first"), F.coalesce("won", latest))
    counts = clients.where("first IS NOT NULL").groupBy(age_band("age").alias("age_band"), watched.cast("int").alias("days")).agg(
        F.count("*").alias("clients"), F.count("won").alias("subscribed"))
    onwards = Window.partitionBy("age_band").orderBy(F.desc("days"))
    until = Window.partitionBy("age_band").orderBy("days")
    risks = counts.withColumn("at_risk", F.sum("clients").over(onwards))
    shares = risks.withColumn("subscribed_share", 1 - F.product(1 - F.col("subscribed") / F.col("at_risk")).over(until))
    return shares.where("subscribed > 0").select("age_band", "days", "at_risk", "subscribed", "subscribed_share")


def _month(moment: str) -> Column:
    """Months since year 0."""
    return F.year(moment) * 12 + F.month(moment) - 1


def _monthly_changes(records: DataFrame, end: int) -> DataFrame:
    """By how much each month's subscriptions changed in each month of loading; a row for every month with a call.

    A contact counts by its highest revision so far, so a correction can take a subscription back or
    move it to another month. Only a contact's few distinct versions are gathered.
    """
    version = F.struct("revision", _month("loaded_at").alias("loaded"), _month("contacted_at").alias("called"), F.coalesce(is_subscriber("y"), F.lit(False)).alias("won"))
    contacts = records.select("contact_id", version.alias("version")).where(F.col("version.loaded") < end).groupBy("contact_id").agg(
        F.collect_set("version").alias("versions"))

    def change(state: Column, loaded: Column, by: Column) -> Column:
        return F.struct(state["called"].alias("called"), loaded.alias("loaded"), F.when(state["won"], by).otherwise(0).alias("change"))

    known = lambda wanted: F.array_max(F.filter("versions", wanted))
    loads = F.array_distinct(F.transform("versions", lambda v: v["loaded"]))
    changes = F.concat(
        F.transform("versions", lambda v: change(v, v["loaded"], F.lit(0))),
        F.transform(loads, lambda at: change(known(lambda v: v["loaded"] <= at), at, F.lit(1))),
        F.transform(loads, lambda at: change(known(lambda v: v["loaded"] < at), at, F.lit(-1))))
    # What was loaded before the month of the call is known at its end.
    return contacts.select(F.inline(changes)).where("called IS NOT NULL").groupBy("called", F.greatest("loaded", "called").alias("loaded")).agg(
        F.sum("change").alias("change"))


def expected_subscriptions(records: DataFrame, as_of: dt.date) -> DataFrame:
    """Per month of calls, the subscriptions known so far and those expected once late records have arrived.

    ``records`` holds all delivered records: contact_id, revision, contacted_at, loaded_at and y.
    ``as_of`` is the first day of a month; only what was loaded before counts. Earlier months tell by
    which factor a month grows from its k-th month-end to the next (the chain-ladder method), and a
    young month is multiplied by all factors still ahead of it.

    Returns month_start, months_since (full months since the month's end), known and expected, for
    every month from that of the first call on, months without calls included. After one grouping by
    contact, all that is left is a row per two months.
    """
    end = as_of.year * 12 + as_of.month - 1
    changes = _monthly_changes(records, end)
    months = changes.agg(F.min("called").alias("first")).where(F.col("first") < end).select(F.explode(F.sequence("first", F.lit(end - 1))).alias("called"))
    ages = months.select("called", F.explode(F.sequence("called", F.lit(end - 1))).alias("loaded"))
    by_age = Window.partitionBy("called").orderBy("loaded")
    totals = ages.join(changes, ["called", "loaded"], "left").select(
        "called", (F.col("loaded") - F.col("called")).alias("months_since"), "loaded", F.coalesce(F.sum("change").over(by_age), F.lit(0)).alias("known"))
    grown = totals.withColumn("next", F.lead("known").over(by_age)).where("next IS NOT NULL").groupBy("months_since").agg(
        F.coalesce(F.try_divide(F.sum("next").cast("double"), F.sum("known").cast("double")), F.lit(1.0)).alias("factor"))
    ahead = Window.orderBy(F.desc("months_since"))     # over one row per month
    factors = grown.select("months_since", F.product("factor").over(ahead).alias("growth"))
    return totals.where(F.col("loaded") == end - 1).join(factors, "months_since", "left").select(
        F.make_date(F.floor(F.col("called") / 12).cast("int"), F.col("called") % 12 + 1, F.lit(1)).alias("month_start"), "months_since", "known",
        (F.col("known") * F.coalesce("growth", F.lit(1.0))).alias("expected"))
