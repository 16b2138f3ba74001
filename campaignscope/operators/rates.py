"""Subscription counts and rates by segment, feature value and time.

Every function is a lazy DataFrame transformation over contact rows. Grouped counts use
``count_if`` so Spark combines them map-side before the shuffle; hot groups therefore cost no more
than cold ones. Tables with a fixed set of rows (the 12 age-marital cells, the three spread
features) are reshaped from the one-row outcome profile instead of joining against a grid.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.segments import AGE_BANDS, SPREAD_THRESHOLD, STATUSES, age_band, is_subscriber, rate
from .profile import (
    AGE_CELLS, JOINT_CELLS, MARITAL_CELLS, band_cols, cell_cols, first_contact_col, spread_columns,
    status_cols,
)
from .ranks import value_ranks


def grouped_rates(df: DataFrame, keys: Sequence[str | Column], y: str = "y") -> DataFrame:
    """Per group: ``total`` rows (NULL outcomes included), ``successes`` and ``rate``."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(is_subscriber(y)).alias("successes"))
        .withColumn("rate", rate("successes", "total"))
    )


def rate_by_age_marital(profile: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The 12 band x status cells of a profile, empty cells included."""
    cells = [
        F.struct(F.lit(b.name).alias("age_band"), F.lit(st).alias("marital"),
                 F.col(cell_cols(b.name, st)[0]).alias("successes"), F.col(cell_cols(b.name, st)[1]).alias("total"))
        for b in AGE_BANDS for st in STATUSES
    ]
    return (
        profile.select(*keys, F.inline(F.array(*cells)))
        .withColumn("rate", rate("successes", "total"))
    )


def segment_lift(profile: DataFrame) -> DataFrame:
    """Cell rate over the overall rate (subscribers over every row, whatever its segment)."""
    overall = rate("successes", "rows")
    return (
        rate_by_age_marital(profile.withColumn("overall_rate", overall), ["overall_rate"])
        .withColumn("lift", F.try_divide(F.col("rate"), F.nullif(F.col("overall_rate"), F.lit(0.0))))
        .select("age_band", "marital", "total", "successes", "rate", "overall_rate", "lift")
    )


def first_contact_by_age(profile: DataFrame) -> DataFrame:
    rows = [
        F.struct(F.lit(b.name).alias("age_band"), F.lit(b.order).alias("band_order"),
                 F.col(first_contact_col(b.name)).alias("successes"))
        for b in AGE_BANDS
    ]
    return profile.select(F.inline(F.array(*rows)))


def feature_spread_details(profile: DataFrame, threshold: float = SPREAD_THRESHOLD, skip_empty: bool = False) -> DataFrame:
    """Spread test for age bands, marital statuses and their 12 cells, one row per feature."""
    rows = [
        F.struct(F.lit(name).alias("feature"), *spread_columns(cells, threshold=threshold, skip_empty=skip_empty))
        for name, cells in (("age", AGE_CELLS), ("marital", MARITAL_CELLS), ("age_marital", JOINT_CELLS))
    ]
    return profile.select(F.inline(F.array(*rows)))


def band_rates(profile: DataFrame) -> DataFrame:
    rows = [F.struct(F.lit(b.name).alias("age_band"), F.col(band_cols(b.name)[0]).alias("successes"),
                     F.col(band_cols(b.name)[1]).alias("total")) for b in AGE_BANDS]
    return profile.select(F.inline(F.array(*rows))).withColumn("rate", rate("successes", "total"))


def status_rates(profile: DataFrame) -> DataFrame:
    rows = [F.struct(F.lit(st).alias("marital"), F.col(status_cols(st)[0]).alias("successes"),
                     F.col(status_cols(st)[1]).alias("total")) for st in STATUSES]
    return profile.select(F.inline(F.array(*rows))).withColumn("rate", rate("successes", "total"))


def _chi_square_sf(x: float, dof: int) -> float:
    """Upper tail of the chi-square distribution for an integer number of degrees of freedom."""
    if x <= 0:
        return 1.0
    half = x / 2.0
    if dof % 2 == 0:
        terms = range(dof // 2)
        total = sum(math.exp(-half + i * math.log(half) - math.lgamma(i + 1)) for i in terms)
    else:
        total = math.erfc(math.sqrt(half)) + sum(
            math.exp(-half + (i - 0.5) * math.log(half) - math.lgamma(i + 0.5)) for i in range(1, (dof + 1) // 2)
        )
    return min(1.0, max(0.0, total))


@F.pandas_udf(T.DoubleType())
def chi_square_p_value(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(
        [None if pd.isna(s) or pd.isna(d) else _chi_square_sf(float(s), int(d)) for s, d in zip(stat, dof)],
        dtype="float64",
    )


def feature_chi_square(profile: DataFrame) -> DataFrame:
    """Pearson chi-square of subscribed / not subscribed against each feature's cells with rows."""
    cells = [
        F.struct(F.lit(name).alias("feature"), F.col(s).cast("double").alias("s"), F.col(t).cast("double").alias("t"))
        for name, group in (("age", AGE_CELLS), ("marital", MARITAL_CELLS), ("age_marital", JOINT_CELLS))
        for s, t in group
    ]
    long = profile.select(F.inline(F.array(*cells))).where(F.col("t") > 0)
    totals = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("t").alias("grand"), F.sum("s").alias("yes"))
    e_yes = F.col("t") * F.col("yes") / F.col("grand")
    e_no = F.col("t") * (F.col("grand") - F.col("yes")) / F.col("grand")
    # A class without rows has no statistic; the division is then by zero.
    term = F.try_divide(F.pow(F.col("s") - e_yes, F.lit(2)), e_yes) + F.try_divide(F.pow((F.col("t") - F.col("s")) - e_no, F.lit(2)), e_no)
    stats = long.join(totals, "feature").groupBy("feature", "cells", "grand", "yes").agg(F.sum(term).alias("chi"))
    features = profile.select(F.explode(F.array(*[F.lit(n) for n in ("age", "marital", "age_marital")])).alias("feature"))
    out = features.join(stats, "feature", "left")
    valid = (F.col("cells") >= 2) & (F.col("yes") > 0) & (F.col("yes") < F.col("grand"))
    out = out.select(
        "feature",
        F.coalesce(F.col("cells"), F.lit(0)).cast("int").alias("cells"),
        F.when(valid, F.col("chi")).alias("chi_square"),
        F.when(valid, F.col("cells") - 1).cast("int").alias("dof"),
    )
    return out.withColumn("p_value", chi_square_p_value("chi_square", "dof"))


def feature_value_rates(df: DataFrame, features: Sequence[str], y: str = "y") -> DataFrame:
    """Long table of (feature, value, total, successes, rate) over several categorical columns.

    Each row is unfolded into one (feature, value) pair per feature inside the scan stage and
    combined map-side, so the shuffle carries at most one row per distinct pair and task.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features])
    unfolded = df.select(F.inline(pairs), F.col(y).alias("_y"))
    return grouped_rates(unfolded, ["feature", "value"], "_y")


def feature_pair_rates(df: DataFrame, features: Sequence[str], y: str = "y") -> DataFrame:
    """Counts and rate for every observed value combination of every ordered feature pair.

    Rows are first counted per combination of all features, so that only combinations are unfolded into pairs.
    """
    counted = df.groupBy(*features, F.coalesce(is_subscriber(y), F.lit(False)).alias("_yes")).agg(F.count(F.lit(1)).alias("_n"))
    combos = [(a, b) for i, a in enumerate(features) for b in features[i + 1:]]
    pairs = F.array(*[
        F.struct(F.lit(a).alias("feature_a"), F.col(a).cast("string").alias("value_a"),
                 F.lit(b).alias("feature_b"), F.col(b).cast("string").alias("value_b"))
        for a, b in combos
    ])
    return (
        counted.select(F.inline(pairs), "_yes", "_n")
        .groupBy("feature_a", "value_a", "feature_b", "value_b")
        .agg(F.sum("_n").alias("total"), F.sum(F.when(F.col("_yes"), F.col("_n")).otherwise(0)).alias("successes"))
        .withColumn("rate", rate("successes", "total"))
    )


def feature_verdicts(value_rates: DataFrame, threshold: float = SPREAD_THRESHOLD) -> DataFrame:
    """Spread test per feature over the observed values of a (feature, value, rate) table."""
    return (
        value_rates.groupBy("feature")
        .agg(F.count(F.lit(1)).cast("int").alias("cells"), F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"))
        .withColumn("spread", F.col("max_rate") - F.col("min_rate"))
        .withColumn("matters", F.when(F.col("spread") > F.lit(threshold), "Yes").otherwise("No"))
    )


def age_band_rates(df: DataFrame) -> DataFrame:
    """Observed age bands as a (feature, value, ...) table; rows without a band are left out."""
    banded = df.select(F.lit("age_band").alias("feature"), age_band("age").alias("value"), "y").where(F.col("value").isNotNull())
    return grouped_rates(banded, ["feature", "value"])


def cumulative_rates(df: DataFrame, value: str, y: str = "y") -> DataFrame:
    """Rates per distinct value plus the running subscriber count over ascending values.

    The running sum comes from bounded bucket prefix sums, not from one global window.
    """
    ranked = value_ranks(
        df.withColumn("_yes", F.when(is_subscriber(y), 1).otherwise(0).cast("long")),
        [], value, weight="_yes", measures={"total": F.count(F.lit(1))},
    )
    return ranked.select(
        value, "total", F.col("cnt").alias("successes"), rate("cnt", "total").alias("rate"),
        (F.col("below") + F.col("cnt")).alias("cumulative_successes"),
    )
