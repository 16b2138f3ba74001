"""The 28-row marketing report, built from an outcome profile and an exact balance median.

The report answers the job's seven questions in one table: subscription shares, age and balance
statistics, subscribers and rows per age band and marital status, three does-it-matter verdicts
and the age band with the most first-call subscribers. It costs one grouped aggregate (the
profile) plus the exact-median plan; the 28 rows are a reshaping of one row per report key, done
with ``inline`` over an array of structs, so nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.segments import AGE_BANDS, STATUSES, rate
from .profile import (
    AGE_CELLS, JOINT_CELLS, MARITAL_CELLS, PROFILE_COUNTS, band_cols, best_band_columns,
    outcome_profile, spread_columns, status_cols,
)
from .ranks import combine_by_key, median_of

REPORT_COLUMNS = ("position", "metric", "segment", "value", "text")

def _row(position: int, metric: str, segment: str | None, value: Column | None, text: Column | None) -> Column:
    return F.struct(
        F.lit(position).alias("position"),
        F.lit(metric).alias("metric"),
        F.lit(segment).cast("string").alias("segment"),
        (value if value is not None else F.lit(None)).cast("double").alias("value"),
        (text if text is not None else F.lit(None)).cast("string").alias("text"),
    )


def report_wide(profile_with_median: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add the derived figures (percentages, verdicts, best band) to a profile row."""
    p = profile_with_median
    counts = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in PROFILE_COUNTS]
    others = [c for c in p.columns if c not in PROFILE_COUNTS and c not in keys]
    p = p.select(*keys, *counts, *others)
    s, t = F.col("successes"), F.col("total")
    return p.select(
        "*",
        (t - s).alias("failures"),
        rate(s * 100, t).alias("success_pct"),
        rate((t - s) * 100, t).alias("failure_pct"),
        *[F.struct(*spread_columns(cells)).alias(name)
          for name, cells in (("age_spread", AGE_CELLS), ("marital_spread", MARITAL_CELLS),
                              ("joint_spread", JOINT_CELLS))],
        *best_band_columns(),
    )


def report_rows(wide: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Reshape one wide row per key into the 28 report rows."""
    c = F.col
    rows = [
        _row(1, "successes", None, c("successes"), None),
        _row(2, "total", None, c("total"), None),
        _row(3, "success_pct", None, c("success_pct"), None),
        _row(4, "failures", None, c("failures"), None),
        _row(5, "failure_pct", None, c("failure_pct"), None),
        _row(6, "max_age", None, c("max_age"), None),
        _row(7, "min_age", None, c("min_age"), None),
        _row(8, "mean_age", None, c("mean_age"), None),
        _row(9, "median_balance", None, c("median_balance"), None),
        _row(10, "mean_balance", None, c("mean_balance"), None),
    ]
    pos = 11
    for b in AGE_BANDS:
        sc, tc = band_cols(b.name)
        rows += [_row(pos, "band_subscribers", b.name, c(sc), None), _row(pos + 1, "band_rows", b.name, c(tc), None)]
        pos += 2
    rows.append(_row(19, "age_matters", None, None, c("age_spread.matters")))
    pos = 20
    for st in STATUSES:
        sc, tc = status_cols(st)
        rows += [_row(pos, "status_subscribers", st, c(sc), None), _row(pos + 1, "status_rows", st, c(tc), None)]
        pos += 2
    rows += [
        _row(26, "marital_matters", None, None, c("marital_spread.matters")),
        _row(27, "age_marital_matters", None, None, c("joint_spread.matters")),
        _row(28, "best_first_contact_band", None, None, c("best_label")),
    ]
    return wide.select(*keys, F.inline(F.array(*rows)))


def marketing_report(
    contacts: DataFrame,
    keys: Sequence[str] = (),
    weight: str | None = None,
    groups: DataFrame | None = None,
) -> DataFrame:
    """The 28-row report per key over rows with ``age, marital, balance, campaign, y``.

    ``groups`` (one row per key) lists keys that must get a report even without rows; they get
    the empty-input report (zero counts, NULL statistics, verdicts 'No', band 'early').
    With a ``weight`` column each row counts that many times (used for pre-aggregated input).
    """
    keys = list(keys)
    profile = outcome_profile(contacts, keys, weight)
    med = median_of(contacts, keys, "balance", weight, alias="median_balance").drop("n")
    med = med.withColumn("median_balance", F.col("median_balance").cast("double"))
    frames = [profile, med] if groups is None else [groups.select(*keys), profile, med]
    wide = combine_by_key(frames, keys)
    return report_rows(report_wide(wide, keys), keys)
