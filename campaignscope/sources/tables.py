"""Readers for the contact tables and checks on their columns.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``. Readers only
name columns; Catalyst prunes the scan to them and pushes filters into it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of the delivered contacts table, in table order.
CONTACT_COLUMNS = (
    "contact_id", "revision", "client_id", "campaign_id", "age", "job", "marital", "education",
    "credit_default", "balance", "housing", "loan", "contact", "day", "month", "duration",
    "campaign", "pdays", "previous", "poutcome", "y", "contacted_at", "loaded_at", "agent_note",
)

# Categorical client and call attributes, in the order used by feature tables.
CATEGORICAL_FEATURES = (
    "job", "marital", "education", "credit_default", "housing", "loan", "contact", "month", "poutcome",
)

CAMPAIGN_COLUMNS = (
    "campaign_id", "campaign_code", "product", "channel", "started_on", "ended_on", "description",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_contacts(spark: SparkSession, folder: str, columns: Iterable[str] | None = None) -> DataFrame:
    return read_table(spark, folder, "contacts", columns)


def read_campaigns(spark: SparkSession, folder: str, columns: Iterable[str] | None = None) -> DataFrame:
    return read_table(spark, folder, "campaigns", columns)


def read_contact_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "contact_lines", ("file_name", "line_no", "line"))


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

# Type families a column may belong to, by name.
TYPE_FAMILIES: Mapping[str, tuple[type, ...]] = {
    "integral": _INTEGRAL,
    "numeric": (T.NumericType,),
    "string": (T.StringType,),
}


def require_columns(df: DataFrame, required: Mapping[str, str]) -> None:
    """Fail with one message naming every required column that is missing or of an unusable type.

    ``required`` maps a column name to a family in ``TYPE_FAMILIES``.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, family in required.items():
        if name not in fields:
            problems.append(f"{name} (missing)")
        elif not isinstance(fields[name], TYPE_FAMILIES[family]):
            problems.append(f"{name} (type {fields[name].simpleString()}, expected {family})")
    if problems:
        raise ValueError("unusable input columns: " + ", ".join(problems))
