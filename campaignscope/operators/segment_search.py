"""Search for client segments described by any combination of attributes, level by level.

A segment fixes some attributes to one value each and leaves the others open. With seven attributes
there are 127 ways to choose what is fixed, and most of their segments are tiny. A segment can only
be large if every segment with fewer fixed attributes around it is, so each level extends the large
segments of the one before and drops the rest. Rows are first counted per combination of all
attributes, which makes the search independent of how many rows share a combination.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.segments import is_subscriber, rate


def _fixed(attributes: Sequence[str]) -> list[Column]:
    """Values of the attributes that a row's ``fixed`` bits name; the others are NULL."""
    return [F.when(F.shiftright("fixed", i).bitwiseAND(F.lit(1)) == 1, F.col(a)).alias(a) for i, a in enumerate(attributes)]


def _longer(attributes: Sequence[str]) -> Column:
    """Sets of fixed attributes with one more, taken behind the last one so that each set arises once."""
    options = [F.when((F.col("fixed") < 1 << i) & F.col(a).isNotNull(), F.col("fixed") + (1 << i)) for i, a in enumerate(attributes)]
    return F.array_compact(F.array(*options))


def large_segments(df: DataFrame, attributes: Sequence[str], smallest_share: float, y: str = "y") -> DataFrame:
    """All segments that hold at least ``smallest_share`` of the rows, with their response.

    Returns the attributes (NULL where open), total, successes, rate and lift, the rate over that
    of all rows (NULL if nobody subscribed). NULL is no value of a segment. No rows give no segments.

    At most ``1 / smallest_share`` segments can be large for each choice of attributes, so the
    large segments of a level are few whatever the size of the data, and are broadcast.
    """
    if not 0 < smallest_share <= 1:
        raise ValueError(f"the smallest share must be above 0 and at most 1, not {smallest_share}")
    counted = df.groupBy(*attributes).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(is_subscriber(y)).alias("successes")).checkpoint()
    rows, subscribers = counted.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("successes"), F.lit(0))).first()
    least = max(1, math.ceil(Decimal(str(smallest_share)) * rows))

    members, found = counted.withColumn("fixed", F.lit(0)), None
    for _ in attributes:
        members = members.withColumn("fixed", F.explode(_longer(attributes)))
        sums = members.select("fixed", *_fixed(attributes), "total", "successes").groupBy("fixed", *attributes).agg(
            F.sum("total").alias("total"), F.sum("successes").alias("successes"))
        large = sums.where(F.col("total") >= least).checkpoint()
        found = large if found is None else found.union(large)
        if large.isEmpty():
            break
        named = large.select(F.col("fixed").alias("_fixed"), *(F.col(a).alias(f"_{a}") for a in attributes))
        same = F.col("fixed") == F.col("_fixed")
        for value, a in zip(_fixed(attributes), attributes):
            same &= value.eqNullSafe(F.col(f"_{a}"))
        members = members.join(F.broadcast(named), same, "left_semi")
    share = rate("successes", "total")
    return found.select(*attributes, "total", "successes", share.alias("rate"),
                        F.try_divide(share, F.lit(subscribers / rows if subscribers else None).cast("double")).alias("lift"))
