"""Text cleaning for categorical values.

Spark has no built-in Unicode normalization, so NFKC runs in a vectorised pandas UDF (Arrow
batches, one call per batch); trimming, case folding and the domain checks stay in Spark.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfkc(values: pd.Series) -> pd.Series:
    """Unicode NFKC form of each string, worked out once per distinct value; NULL stays NULL."""
    return values.map({v: unicodedata.normalize("NFKC", v) for v in values.dropna().unique()})


def clean_category(c: str | Column) -> Column:
    """NFKC, non-breaking spaces to spaces, trimmed, lower-cased; empty becomes NULL."""
    col = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(nfkc(col), "\u00a0", " ")
    text = F.lower(F.regexp_replace(text, "^[\\s\u00a0]+|[\\s\u00a0]+$", ""))
    return F.when(text != "", text)


def keep_domain(c: Column, allowed) -> Column:
    return F.when(c.isin(*allowed), c)
