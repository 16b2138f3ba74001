"""Figures as they were known when a period closed, beside those known today."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.segments import is_subscriber, rate


def restated_months(records: DataFrame) -> DataFrame:
    """Per month of calls: contacts, subscribers and rate at the month's close and today.

    ``records`` holds all delivered records: contact_id, revision, contacted_at, loaded_at and y.
    A month closes as the next one begins. What counts then is each contact's highest revision loaded
    before, if its call lies in that month; today it is the highest revision of all. A contact
    matters only to the months that one of its records names, so one grouping by contact answers all
    months at once. Copies of a record are dropped before they are shuffled.
    """
    month = lambda record: F.trunc(F.to_date(record["contacted_at"]), "month")
    # Versions compare by revision, their first field.
    version = F.struct("revision", "contacted_at", "loaded_at", F.coalesce(is_subscriber("y"), F.lit(False)).alias("success"))
    contacts = records.groupBy("contact_id").agg(F.collect_set(version).alias("versions"))

    def known(month_start: Column) -> Column:
        loaded = F.filter("versions", lambda v: v["loaded_at"] < F.add_months(month_start, 1))
        return F.struct(month_start.alias("month_start"), F.array_max(loaded).alias("closing"), F.array_max("versions").alias("current"))

    months = F.array_compact(F.array_distinct(F.transform("versions", month)))
    states = contacts.select(F.inline(F.transform(months, known)))
    counts = []
    for state, prefix in (("closing", "closing_"), ("current", "")):
        inside = month(F.col(state)) == F.col("month_start")
        counts += [F.count_if(inside).alias(f"{prefix}total"), F.count_if(inside & F.col(f"{state}.success")).alias(f"{prefix}successes")]
    figures = states.groupBy("month_start").agg(*counts).where("closing_total > 0 OR total > 0")
    return figures.select(
        "month_start", "closing_total", "closing_successes", rate("closing_successes", "closing_total").alias("closing_rate"),
        "total", "successes", rate("successes", "total").alias("rate"))
