"""Aggregates that are joined back to the rows they were made from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_for_join(df: DataFrame, keys: list[str], *aggregates: Column) -> DataFrame:
    """Group by integer keys, for a join with the single rows on the same keys.

    Adaptive execution splits a skewed partition of a join only if both sides come straight from
    a shuffle. An aggregate on the join's own keys would share the join's partitioning instead,
    and a frequent key would stay in one task. Grouping by the complement of each key gives the
    join a shuffle of its own, over the (few) groups.
    """
    flipped = [f"flipped_{k}" for k in keys]
    grouped = df.groupBy(*(F.bitwise_not(k).alias(f) for k, f in zip(keys, flipped))).agg(*aggregates)
    return grouped.select(*(F.bitwise_not(f).alias(k) for k, f in zip(keys, flipped)), *grouped.columns[len(keys):])
