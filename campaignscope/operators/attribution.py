"""Credit for subscriptions, shared among the campaigns that called the client beforehand.

Joining each subscription with its client's earlier contacts would make a row per pair, the square
of a busy client's contacts. Everything needed is a difference of running sums instead: the number
of contacts up to a time less those before another one, and the credit that subscriptions offer from
the start of their range on, less that of ranges that have ended. Running sums go over the hours of a
client and over the moments within one hour, so a client's contacts spread over many tasks however
many there are. Only contacts near a subscription of their client are sorted for this.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.segments import is_subscriber

LOOKBACK_HOURS = 2160                     # 90 days
HOUR = 3_600_000_000                      # in microseconds
CREDIT = "decimal(38,18)"                 # exact, so that differences of sums lose nothing

# At one moment, what opens a range comes before the events and what closes it after them.
OPENS, EVENT, CLOSES = 0, 1, 2


def _micros(time: str) -> Column:
    return F.unix_micros(F.col(time).cast("timestamp"))


def _in_sequence(points: DataFrame, amount: Column, following: Column | None = None) -> DataFrame:
    """Add to each point ``reached``, its client's sum of ``amount`` so far, and ``next``, the nearest non-NULL ``following`` from it on.

    ``points`` has client_id, at (microseconds), side and tie, which orders events of one moment.
    """
    points = points.withColumn("hour", F.floor(F.col("at") / HOUR))
    order, so_far = ("at", "side", "tie"), (Window.unboundedPreceding, 0)
    within, hours = Window.partitionBy("client_id", "hour"), Window.partitionBy("client_id")
    placed = points.withColumn("_within", F.sum(amount).over(within.orderBy(*order).rowsBetween(*so_far)))
    totals = [F.sum(amount).alias("_sum")]
    earlier = [F.coalesce(F.sum("_sum").over(hours.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before")]
    if following is not None:  # looking back in reverse order costs less than looking ahead
        placed = placed.withColumn("_next", F.last(following, ignorenulls=True).over(within.orderBy(*map(F.desc, order)).rowsBetween(*so_far)))
        totals.append(F.min_by(following, F.when(following.isNotNull(), F.struct(*order))).alias("_first"))
        earlier.append(F.last("_first", ignorenulls=True).over(hours.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)).alias("_later"))
    per_hour = points.groupBy("client_id", "hour").agg(*totals).select("client_id", "hour", *earlier)
    joined = placed.join(per_hour, ["client_id", "hour"]).withColumn("reached", F.col("_within") + F.col("_before"))
    return joined if following is None else joined.withColumn("next", F.coalesce("_next", "_later"))


def _near_subscriptions(contacts: DataFrame, reach: int) -> DataFrame:
    """Leave out contacts that can't be touches, most of them where few calls sell.

    Time is cut into pieces of ``reach`` microseconds (an hour at least), so a subscription's touches lie in
    its own piece or the one before. The join keeps or drops a contact and never repeats it.
    """
    piece = lambda at: F.floor(at / max(reach, HOUR))
    ends = F.array(piece(F.col("time") - reach), piece(F.col("time")))
    wanted = contacts.where("subscribed").select("client_id", F.explode(ends).alias("hours")).distinct()
    return contacts.withColumn("hours", piece(F.col("time"))).join(wanted, ["client_id", "hours"], "left_semi").drop("hours")


def attribute_subscriptions(contacts: DataFrame, lookback_hours: int = LOOKBACK_HOURS) -> DataFrame:
    """Per campaign: subscriptions made in it, subscriptions whose first touch it was, and shared credit.

    ``contacts`` has one row per contact: contact_id, client_id, campaign_id, contacted_at and y. The
    touches of a subscription are its client's contacts in the ``lookback_hours`` before it, both
    ends and the subscription itself included. Each gets an equal part of the credit. The first touch
    is the earliest one, or the one with the smallest contact_id. Every campaign found has a row;
    each of the three columns sums to the number of subscriptions. Contacts without client or time
    are a client of their own, or no touch of any other contact.
    """
    reach = lookback_hours * HOUR
    point = lambda at, side, *more: F.struct(at.alias("at"), F.lit(side).alias("side"), *more)
    contacts = contacts.select(
        "contact_id", "campaign_id", _micros("contacted_at").alias("time"),
        F.coalesce(is_subscriber("y"), F.lit(False)).alias("subscribed"), "client_id")
    apart = F.col("client_id").isNull() | F.col("time").isNull()
    rows = _near_subscriptions(contacts.where(~apart), reach)
    time, event = F.col("time"), F.lit(EVENT)

    ends = F.when(F.col("subscribed"), F.array(point(time - reach, OPENS), point(time, EVENT), point(time, CLOSES))).otherwise(F.array(point(time, EVENT)))
    touches = rows.select("client_id", "campaign_id", F.col("contact_id").alias("tie"), "time", F.inline(ends))
    counted = _in_sequence(touches, F.when(F.col("side") == event, 1).otherwise(0), F.when(F.col("side") == event, F.struct("campaign_id")))
    range_end = F.when(F.col("side") == CLOSES, F.col("reached")).otherwise(-F.col("reached"))
    subscriptions = counted.where(F.col("side") != event).groupBy("client_id", "time", F.col("tie").alias("contact_id"), "campaign_id").agg(
        F.sum(range_end).alias("touches"), F.max(F.when(F.col("side") == OPENS, F.col("next.campaign_id"))).alias("first_campaign"))

    # A subscription's share is open to its client's contacts from the start of its range to its end.
    share = (F.lit(1).cast(CREDIT) / F.col("touches")).cast(CREDIT)
    offers = subscriptions.select("client_id", F.col("contact_id").alias("tie"), F.inline(F.array(
        point(time - reach, OPENS, share.alias("share")), point(time, CLOSES, (-share).cast(CREDIT).alias("share")))))
    takers = rows.select("client_id", "campaign_id", F.col("contact_id").alias("tie"), time.alias("at"), event.alias("side"))
    shared = _in_sequence(takers.unionByName(offers, allowMissingColumns=True), F.coalesce("share", F.lit(0).cast(CREDIT)))

    # Sums of a campaign over many contacts are doubles: each is already an exact sum.
    none, no_credit = F.lit(0).cast("long"), F.lit(0.0)
    own = F.col("subscribed") & apart
    parts = (
        contacts.select("campaign_id", F.col("subscribed").cast("long").alias("subscriptions"), own.cast("long").alias("first_touches"), own.cast("double").alias("shared_credit"))
        .union(subscriptions.select(F.col("first_campaign"), none, F.lit(1).cast("long"), no_credit))
        .union(shared.where(F.col("side") == event).select("campaign_id", none, none, F.col("reached").cast("double")))
    )
    return parts.groupBy("campaign_id").agg(*(F.sum(c).alias(c) for c in ("subscriptions", "first_touches", "shared_credit")))
