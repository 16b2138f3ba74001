"""Exact ranks of values within groups, without putting a whole group into one task.

An exact median or an exact decile needs, for each distinct value, how many values of its group
are strictly smaller. A window ordered over a whole group would send the group to one task, and a
group may hold a third of all rows. Instead, values are counted per distinct value, and the prefix
sums are built from bit-prefix buckets: first over the high bits of the value (at most 2**16
buckets per group for 32-bit values), then within one bucket over the low bits (at most 2**16
distinct values). Every window therefore sorts a bounded number of rows, and the rows of a hot
group spread over many tasks. Each level is a partial aggregate plus a join on small bucket tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LARGEST_WHOLE = 9e18           # numbers beyond it, either way, are ranked as one unit first
UNIT_PARTS = 1 << 16

_WIDTH = {T.ByteType: 8, T.ShortType: 16, T.IntegerType: 32, T.LongType: 64}


def _shifts_for(data_type: T.DataType) -> list[int]:
    for cls, bits in _WIDTH.items():
        if isinstance(data_type, cls):
            return list(range(bits - 16, 0, -16))
    raise TypeError(f"exact ranks need an integral column, got {data_type.simpleString()}")


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal ``cols``, treating NULL keys as equal, and keep one copy of each key."""
    if not cols:
        raise ValueError("join_null_safe needs at least one key column")
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols]
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def combine_by_key(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Put the columns of several per-key frames side by side without a join.

    Each frame holds ``keys`` and columns of its own; they are unioned (missing columns NULL)
    and reduced per key with ``first(ignorenulls)``. With no keys the result is one row.
    """
    keys = list(keys)
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f, allowMissingColumns=True)
    others = [c for c in union.columns if c not in keys]
    return union.groupBy(*keys).agg(*[F.first(c, ignorenulls=True).alias(c) for c in others])


def value_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str | Column | None = None,
    measures: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per group and distinct non-NULL ``value``.

    Columns: ``keys``, ``value``, ``cnt`` (rows or summed weight with that value), ``below``
    (rows of the group with a strictly smaller value), ``n`` (non-NULL values of the group), and
    any extra ``measures`` (aggregate expressions evaluated per group and value).
    """
    keys = list(keys)
    shifts = _shifts_for(df.schema[value].dataType)
    w = F.lit(1).cast("long") if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    aggs = [F.sum(w).alias("cnt")] + [e.alias(n) for n, e in (measures or {}).items()]
    vt = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(*aggs)

    # The group size n rides along the bucket tables: at the top level each group has at most
    # 2**16 bucket rows, so a window over a group's buckets stays bounded.
    group = Window.partitionBy(*keys)
    prefix: list[str] = []
    below_terms: list[str] = []
    for s in shifts:
        bucket = f"_b{s}"
        vt = vt.withColumn(bucket, F.shiftright(F.col(value).cast("long"), s))
        level = vt.groupBy(*keys, *prefix, bucket).agg(F.sum("cnt").alias("_c"))
        frame = Window.partitionBy(*keys, *prefix).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
        extra = [F.sum("_c").over(group).alias("n")] if not prefix else []
        level = level.select(*keys, *prefix, bucket, F.coalesce(F.sum("_c").over(frame), F.lit(0)).alias(f"_below{s}"),
                             *extra)
        vt = join_null_safe(vt, level, [*keys, *prefix, bucket])
        prefix.append(bucket)
        below_terms.append(f"_below{s}")
    frame = Window.partitionBy(*keys, *prefix).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    vt = vt.withColumn("_below_last", F.coalesce(F.sum("cnt").over(frame), F.lit(0)))
    if not shifts:
        vt = vt.withColumn("n", F.sum("cnt").over(group))
    below_terms.append("_below_last")
    below = sum((F.col(c) for c in below_terms[1:]), F.col(below_terms[0]))
    vt = vt.withColumn("below", below).drop(*below_terms, *prefix)
    return vt.select(*keys, value, "cnt", "below", "n", *(measures or {}).keys())


def rank_for(n: Column, fraction: float) -> Column:
    """ceil(fraction * n), computed in decimals so that 0.1 * 30 is exactly 3."""
    return F.ceil(n.cast("decimal(20,0)") * F.lit(Decimal(str(fraction))).cast("decimal(20,10)")).cast("long")


def _holding_rank(counted: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group, the row whose ``cnt`` values in order of ``value`` hold rank ``_k``.

    ``_k`` becomes the rank among the values of that row.
    """
    frame = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn("_before", F.coalesce(F.sum("cnt").over(frame), F.lit(0)))
    held = placed.where((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_before") + F.col("cnt")))
    return held.withColumn("_k", F.col("_k") - F.col("_before")).drop("_before")


def _fraction_at_rank(df: DataFrame, keys: list[str], value: str, fraction: float, weight: str | Column | None) -> DataFrame:
    """``value_at_rank`` for numbers with fractions.

    The whole parts are ranked first, then ``UNIT_PARTS`` equal parts of the one unit that holds
    the rank, then the values of one such part. NaN comes last, as in Spark's order.
    """
    w = F.lit(1).cast("long") if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    number = F.least(F.greatest(F.col(value).cast("double"), F.lit(-LARGEST_WHOLE)), F.lit(LARGEST_WHOLE))
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.sum(w).alias("cnt")).select(
        *keys, value, "cnt", F.floor(number).alias("_whole"), F.floor((number - F.floor(number)) * UNIT_PARTS).alias("_part"))
    k = rank_for(F.col("n"), fraction)
    units = value_ranks(counted, keys, "_whole", "cnt").where((F.col("below") < k) & (k <= F.col("below") + F.col("cnt")))
    inside = join_null_safe(counted, units.select(*keys, "_whole", "n", (k - F.col("below")).alias("_k")), [*keys, "_whole"])
    parts = _holding_rank(inside.groupBy(*keys, "_part", "_k").agg(F.sum("cnt").alias("cnt")), keys, "_part")
    last = join_null_safe(inside.drop("_k"), parts.select(*keys, "_part", "_k"), [*keys, "_part"])
    return _holding_rank(last, keys, value)


def value_at_rank(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    fraction: float = 0.5,
    weight: str | Column | None = None,
    alias: str | None = None,
) -> DataFrame:
    """Per group, the value at rank ceil(fraction * n) in ascending order of the non-NULL values.

    The result is always one of the data values (never an average of two), which is how the
    median of the marketing report is defined. Groups without values are absent. Columns:
    ``keys``, ``n`` and the value (named ``alias``, by default ``value``).
    """
    if not isinstance(df.schema[value].dataType, T.IntegralType):
        return _fraction_at_rank(df, list(keys), value, fraction, weight).select(*keys, "n", F.col(value).alias(alias or value))
    ranked = value_ranks(df, keys, value, weight)
    k = rank_for(F.col("n"), fraction)
    hit = ranked.where((F.col("below") < k) & (k <= F.col("below") + F.col("cnt")))
    return hit.select(*keys, "n", F.col(value).alias(alias or value))


def median_of(df: DataFrame, keys: Sequence[str], value: str, weight: str | Column | None = None,
              alias: str | None = None) -> DataFrame:
    """Exact lower median: the value at rank ceil(n/2)."""
    return value_at_rank(df, keys, value, 0.5, weight, alias)
