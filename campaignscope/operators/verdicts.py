"""Does a feature matter? The rate-spread test with outcome, bands, statuses and rules as parameters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.segments import AGE_BANDS, SPREAD_THRESHOLD, STATUSES, SUCCESS_VALUE
from .profile import spread_columns


@dataclass(frozen=True)
class Question:
    """What counts as success, which cells are compared, and when their spread matters.

    ``bands`` are (lowest, highest) ages, both included; None leaves a side open. Text is compared
    exactly as stored, and NULL matches nothing. A feature matters if the largest cell rate exceeds
    the smallest by more than ``threshold``. A cell without rows forces 'No', unless ``skip_empty``.
    """

    outcome: str = "y"
    success: str = SUCCESS_VALUE
    bands: Sequence[tuple[int | None, int | None]] = tuple((b.low, b.high) for b in AGE_BANDS)
    statuses: Sequence[str] = STATUSES
    threshold: float = SPREAD_THRESHOLD
    skip_empty: bool = False


def _in_band(low: int | None, high: int | None) -> Column:
    age = F.col("age")
    return age.isNotNull() & (F.lit(True) if low is None else age >= low) & (F.lit(True) if high is None else age <= high)


def feature_verdicts(df: DataFrame, question: Question = Question()) -> DataFrame:
    """The verdict on age, marital status and both together, with the spread behind each.

    ``df`` has age, marital and the outcome column. One scan counts all cells, combined before the
    shuffle. Returns three rows: feature, cells, empty_cells, min_rate, max_rate, spread, matters.
    """
    if not question.bands or not question.statuses:
        raise ValueError("a question needs at least one age band and one marital status")
    bands = [_in_band(*band) for band in question.bands]
    statuses = [F.col("marital").eqNullSafe(F.lit(status)) for status in question.statuses]
    features = {"age": bands, "marital": statuses, "age_marital": [b & s for b in bands for s in statuses]}
    success = F.col(question.outcome).eqNullSafe(F.lit(question.success))
    counts, rows = [], []
    for feature, cells in features.items():
        names = [(f"{feature}_{i}_successes", f"{feature}_{i}_total") for i in range(len(cells))]
        for cell, (successes, total) in zip(cells, names):
            counts += [F.count_if(cell & success).alias(successes), F.count_if(cell).alias(total)]
        rows.append(F.struct(F.lit(feature).alias("feature"), *spread_columns(names, threshold=question.threshold, skip_empty=question.skip_empty)))
    return df.agg(*counts).select(F.inline(F.array(*rows)))
