"""Segment definitions shared by every analysis: subscriber rule, age bands, marital statuses.

All helpers return Spark ``Column`` expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The outcome value that marks a subscription; compared exactly (case and spaces matter).
SUCCESS_VALUE = "yes"

# The three marital statuses that form segments; compared exactly.
STATUSES = ("single", "married", "divorced")

# Threshold of the rate-spread test: a feature matters when max rate - min rate exceeds it.
SPREAD_THRESHOLD = 0.05


@dataclass(frozen=True)
class AgeBand:
    name: str
    order: int
    low: int
    high: int | None  # inclusive; None means open-ended
    label: str


# The four age bands, youngest first, with the labels the report prints for the best band.
# The last label reads ">65" although the band starts at 65 (ages 65 and over).
AGE_BANDS = (
    AgeBand("early", 1, 18, 24, "Early Age Campaign : 18-24"),
    AgeBand("middle", 2, 25, 54, "Middle Age Campaign : 25-54"),
    AgeBand("senior", 3, 55, 64, "Senior Age Campaign : 55-64"),
    AgeBand("retired", 4, 65, None, "Retired Age Campaign : >65"),
)

BAND_NAMES = tuple(b.name for b in AGE_BANDS)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_subscriber(y: str | Column = "y") -> Column:
    """True when the outcome is exactly the success value; NULL outcomes give NULL (never counted)."""
    return col_of(y) == F.lit(SUCCESS_VALUE)


def in_band(age: str | Column, band: AgeBand) -> Column:
    a = col_of(age)
    if band.high is None:
        return a >= band.low
    return a.between(band.low, band.high)


def band_by_name(name: str) -> AgeBand:
    for b in AGE_BANDS:
        if b.name == name:
            return b
    raise ValueError(f"unknown age band {name!r}; expected one of {BAND_NAMES}")


def age_band(age: str | Column = "age") -> Column:
    """Band name of an age; NULL for NULL ages and ages below the first band."""
    expr = None
    for b in AGE_BANDS:
        expr = (F.when if expr is None else expr.when)(in_band(age, b), F.lit(b.name))
    return expr


def band_order(band: str | Column = "age_band") -> Column:
    """1-based position of a band name, youngest first."""
    expr = None
    for b in AGE_BANDS:
        expr = (F.when if expr is None else expr.when)(col_of(band) == b.name, F.lit(b.order))
    return expr


def band_label(band: str | Column = "age_band") -> Column:
    expr = None
    for b in AGE_BANDS:
        expr = (F.when if expr is None else expr.when)(col_of(band) == b.name, F.lit(b.label))
    return expr


def marital_status(marital: str | Column = "marital") -> Column:
    """The marital value when it is exactly one of the segment statuses, else NULL."""
    m = col_of(marital)
    return F.when(m.isin(*STATUSES), m)


def rate(successes: str | Column, total: str | Column) -> Column:
    """successes / total as a double; NULL when total is 0 or NULL (no ANSI division error)."""
    return F.try_divide(col_of(successes).cast("double"), col_of(total).cast("double"))
