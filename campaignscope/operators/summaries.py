"""Numeric summaries per group with exact medians and bounded-error quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.segments import AGE_BANDS
from .ranks import combine_by_key, median_of, value_ranks


def band_grid(spark: SparkSession) -> DataFrame:
    """The four declared age bands as a four-row table (name, order)."""
    rows = [F.struct(F.lit(b.name).alias("age_band"), F.lit(b.order).alias("band_order")) for b in AGE_BANDS]
    return spark.range(1).select(F.inline(F.array(*rows)))


def summary_with_median(
    df: DataFrame, keys: Sequence[str], value: str, prefix: str,
    stats: Sequence[str] = ("rows", "values", "mean", "median", "min", "max"),
) -> DataFrame:
    """Per group: rows, non-NULL values, mean, exact median (rank ceil(n/2)), min and max."""
    keys = list(keys)
    aggs = {
        "rows": F.count(F.lit(1)).alias("rows"),
        "values": F.count(value).alias(f"{prefix}s"),
        "mean": F.avg(value).alias(f"mean_{prefix}"),
        "min": F.min(value).alias(f"min_{prefix}"),
        "max": F.max(value).alias(f"max_{prefix}"),
    }
    base = df.groupBy(*keys).agg(*[aggs[s] for s in stats if s in aggs])
    med = median_of(df, keys, value, alias=f"median_{prefix}").drop("n")
    med = med.withColumn(f"median_{prefix}", F.col(f"median_{prefix}").cast("double"))
    return combine_by_key([base, med], keys)


def decile_rates(df: DataFrame, value: str, y_success: str) -> DataFrame:
    """Exact deciles: a row's decile is 1 + floor(10 * c / n), c = rows with a smaller value."""
    ranked = value_ranks(df, [], value, measures={"successes": F.sum(y_success)})
    decile = (F.floor(F.col("below") * 10 / F.col("n")) + 1).cast("int")
    return (
        ranked.withColumn("decile", decile)
        .groupBy("decile")
        .agg(F.min(value).alias(f"min_{value}"), F.max(value).alias(f"max_{value}"),
             F.sum("cnt").alias("total"), F.sum("successes").cast("long").alias("successes"))
        .withColumn("rate", F.col("successes") / F.col("total"))
    )


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probabilities: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles per group: each answer is a data value within rank error 1/accuracy.

    The sketch is merged map-side, so memory per group is bounded by the accuracy, not the rows.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(value).alias("n"),
        F.percentile_approx(value, list(probabilities), accuracy).alias("_q"),
    )

