"""One-pass outcome profile: every count the marketing report and the spread tests need.

Instead of filtering and counting each segment separately, all segment counts are conditional
aggregates of a single grouped aggregate. Spark computes them in one scan with map-side partial
aggregation, so only one small row per group and task crosses the shuffle, however skewed the
groups are. The profile can be keyed (per campaign, per month, ...) or global, and rows can carry
a weight, which lets pre-aggregated or signed (retraction) rows feed the same code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.segments import AGE_BANDS, SPREAD_THRESHOLD, STATUSES, age_band, is_subscriber, marital_status, rate


def band_cols(band: str) -> tuple[str, str]:
    return f"s_{band}", f"t_{band}"


def status_cols(status: str) -> tuple[str, str]:
    return f"s_{status}", f"t_{status}"


def cell_cols(band: str, status: str) -> tuple[str, str]:
    return f"s_{band}_{status}", f"t_{band}_{status}"


def first_contact_col(band: str) -> str:
    return f"f_{band}"


AGE_CELLS = [band_cols(b.name) for b in AGE_BANDS]
MARITAL_CELLS = [status_cols(s) for s in STATUSES]
JOINT_CELLS = [cell_cols(b.name, s) for b in AGE_BANDS for s in STATUSES]

PROFILE_COUNTS = (
    ["successes", "total"]
    + [c for pair in AGE_CELLS + MARITAL_CELLS + JOINT_CELLS for c in pair]
    + [first_contact_col(b.name) for b in AGE_BANDS]
    + ["rows", "ages", "balances"]
)


def outcome_profile(
    df: DataFrame,
    keys: Sequence[str] = (),
    weight: str | None = None,
    age: str = "age",
    marital: str = "marital",
    y: str = "y",
    campaign: str = "campaign",
    balance: str = "balance",
) -> DataFrame:
    """One row per group with subscriber and row counts for every band, status and cell.

    Counts: ``successes`` (y exactly 'yes'), ``total`` (non-NULL y), ``rows``; per band
    ``s_<band>``/``t_<band>`` and first-call subscribers ``f_<band>``; per status
    ``s_<status>``/``t_<status>``; per cell ``s_<band>_<status>``/``t_<band>_<status>``.
    Statistics: ``max_age``, ``min_age``, ``mean_age``, ``mean_balance`` (doubles).
    Without ``keys`` the result has exactly one row, even for empty input.
    """
    # Band, status and outcome class are computed once per row; the aggregates below then only
    # compare small labels, which keeps the generated code short and the per-row work low.
    prepared = df.select(
        *keys,
        F.col(age).alias("_age"),
        F.col(balance).alias("_balance"),
        age_band(age).alias("_band"),
        marital_status(marital).alias("_status"),
        F.coalesce(is_subscriber(y), F.lit(False)).alias("_yes"),
        F.col(y).isNotNull().alias("_known"),
        F.coalesce(F.col(campaign) == 1, F.lit(False)).alias("_first"),
        *([F.col(weight).alias("_w")] if weight is not None else []),
    )
    a, bal, band, status = F.col("_age"), F.col("_balance"), F.col("_band"), F.col("_status")
    yes = F.col("_yes")
    w = None if weight is None else F.col("_w")

    def count(cond: Column) -> Column:
        if w is None:
            return F.count_if(cond)
        return F.coalesce(F.sum(F.when(cond, w)), F.lit(0)).cast("long")

    def wsum(x: Column) -> Column:
        return F.sum(x if w is None else x * w)

    aggs = [count(yes).alias("successes"), count(F.col("_known")).alias("total")]
    for b in AGE_BANDS:
        s, t = band_cols(b.name)
        aggs += [count((band == b.name) & yes).alias(s), count(band == b.name).alias(t)]
    for st in STATUSES:
        s, t = status_cols(st)
        aggs += [count((status == st) & yes).alias(s), count(status == st).alias(t)]
    for b in AGE_BANDS:
        for st in STATUSES:
            s, t = cell_cols(b.name, st)
            inside = (band == b.name) & (status == st)
            aggs += [count(inside & yes).alias(s), count(inside).alias(t)]
    for b in AGE_BANDS:
        aggs.append(count((band == b.name) & yes & F.col("_first")).alias(first_contact_col(b.name)))
    live = F.lit(True) if w is None else (w != 0)
    aggs += [
        count(F.lit(True)).alias("rows"),
        count(a.isNotNull()).alias("ages"),
        count(bal.isNotNull()).alias("balances"),
        F.max(F.when(live, a)).cast("double").alias("max_age"),
        F.min(F.when(live, a)).cast("double").alias("min_age"),
        wsum(a.cast("double")).alias("_age_sum"),
        wsum(bal.cast("double")).alias("_balance_sum"),
    ]
    prof = prepared.groupBy(*keys).agg(*aggs)
    return (
        prof.withColumn("mean_age", rate("_age_sum", "ages"))
        .withColumn("mean_balance", rate("_balance_sum", "balances"))
        .drop("_age_sum", "_balance_sum")
    )


def spread_columns(cells: Sequence[tuple[str, str]], prefix: str = "", threshold: float = SPREAD_THRESHOLD,
                   skip_empty: bool = False) -> list[Column]:
    """Rate-spread test over the cells of one feature, as columns of a profile row.

    Produces ``cells``, ``empty_cells``, ``min_rate``, ``max_rate``, ``spread`` and ``matters``.
    Rates of empty cells are NULL and left out of min and max; an empty cell forces 'No', unless
    ``skip_empty`` asks to judge the other cells alone.
    The threshold comparison is on unrounded doubles and strict.
    """
    rates = [rate(s, t) for s, t in cells]
    empty = sum((F.when(F.coalesce(F.col(t), F.lit(0)) == 0, 1).otherwise(0) for _, t in cells), F.lit(0))
    if len(rates) == 1:
        lo = hi = rates[0]
    else:
        lo, hi = F.least(*rates), F.greatest(*rates)
    spread = hi - lo
    complete = F.lit(True) if skip_empty else empty == 0
    matters = F.when(complete & (spread > F.lit(threshold)), F.lit("Yes")).otherwise(F.lit("No"))
    return [
        F.lit(len(cells)).alias(prefix + "cells"),
        empty.cast("int").alias(prefix + "empty_cells"),
        lo.alias(prefix + "min_rate"),
        hi.alias(prefix + "max_rate"),
        spread.alias(prefix + "spread"),
        matters.alias(prefix + "matters"),
    ]


def best_band_columns() -> list[Column]:
    """The band with the most first-call subscribers, ties to the younger band (all zero: early)."""
    counts = [F.coalesce(F.col(first_contact_col(b.name)), F.lit(0)) for b in AGE_BANDS]
    top = F.greatest(*counts)
    name = label = None
    for b, cnt in zip(AGE_BANDS, counts):
        name = (F.when if name is None else name.when)(cnt == top, F.lit(b.name))
        label = (F.when if label is None else label.when)(cnt == top, F.lit(b.label))
    return [name.alias("best_band"), label.alias("best_label"), top.cast("long").alias("best_successes")]


def outcome_totals(profile: DataFrame) -> DataFrame:
    """Subscribers, outcomes recorded, failures and both shares in percent (NULL without outcomes)."""
    s, t = F.col("successes"), F.col("total")
    return profile.select(
        "successes", "total", (t - s).alias("failures"),
        rate(s * 100, t).alias("success_pct"), rate((t - s) * 100, t).alias("failure_pct"))
