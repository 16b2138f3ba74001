"""CSV export ingestion: typed rows, quarantine, per-file validation, and the report from CSV.

``ingest_exports`` classifies every data line once and writes one dataset partitioned by
outcome: ``outcome=good`` holds the typed rows, ``outcome=quarantine`` the rejected lines with
their reason. Both sides come from the same job commit, so after any stop and rerun each line
sits in exactly one side, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.csv_exports import (
    PARSED_COLUMNS, QUARANTINE_COLUMNS, classify_lines, column_types, read_export_folder, validate_files, write_export_files,
)
from ..sources.committed import replace_table
from ..sources.tables import read_contact_lines
from .reports import run_marketing_report
from .storage import dataset_tag, new_output_path, output_path


def ingest_exports(lines: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Parse export lines into ``output``; return (typed rows, quarantined lines) as stored."""
    classified = classify_lines(lines)
    outcome = F.when(F.col("good"), F.lit("good")).otherwise(F.lit("quarantine"))
    payload = sorted(set(PARSED_COLUMNS) | set(QUARANTINE_COLUMNS))
    rows = classified.select(*payload, outcome.alias("outcome"))
    stored = replace_table(rows, output, ["outcome"])
    good = stored.where(F.col("outcome") == "good").select(*PARSED_COLUMNS)
    bad = stored.where(F.col("outcome") == "quarantine").select(*QUARANTINE_COLUMNS)
    return good, bad


def contacts_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed contact rows from the good lines of every delivered export."""
    good, _ = ingest_exports(read_contact_lines(spark, folder), output_path(spark, "csv_ingest", dataset_tag(folder)))
    return good


def contacts_csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected lines of every delivered export, with reason and first bad column."""
    _, bad = ingest_exports(read_contact_lines(spark, folder), output_path(spark, "csv_quarantine", dataset_tag(folder)))
    return bad


def csv_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: header check, good and bad line counts, and which file it repeats."""
    return validate_files(read_contact_lines(spark, folder))


def csv_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Write the delivered lines as plain CSV files, read the folder back and infer each column's type."""
    files = new_output_path(spark, "export_files")
    write_export_files(read_contact_lines(spark, folder), files)
    return column_types(read_export_folder(spark, files))


def marketing_report_from_csv(spark: SparkSession, csv_folder: str, output: str) -> DataFrame:
    """Read a folder of CSV exports, keep the good lines (bad ones go to quarantine), and report."""
    lines = read_export_folder(spark, csv_folder)
    good, _ = ingest_exports(lines, f"{output}/parsed")
    return run_marketing_report(good, f"{output}/report")


def marketing_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The report end to end from CSV: write the delivered lines as files, read them back, report."""
    files = new_output_path(spark, "export_files")
    write_export_files(read_contact_lines(spark, folder), files)
    return marketing_report_from_csv(spark, files, output_path(spark, "marketing_report_csv", dataset_tag(folder)))


# Reference SQL (DuckDB dialect) stating what the query returns; tests compare with it.
CSV_COLUMN_TYPES_SQL = """
WITH parts AS (
  SELECT file_name, line_no, list_transform(string_split(regexp_replace(line, '\\r$', ''), ';'),
           lambda x: CASE WHEN len(x) >= 2 AND x[1] = '"' AND x[-1] = '"' THEN x[2:-2] ELSE x END) AS fields
  FROM contact_lines WHERE line_no = 1 OR regexp_replace(line, '\\r$', '') <> ''),
headers AS (SELECT file_name, fields AS names FROM parts WHERE line_no = 1),
files AS (SELECT name, count(*) AS files FROM (SELECT unnest(list_distinct(names)) AS name FROM headers) GROUP BY name),
fields AS (
  SELECT unnest(names) AS name, unnest(fields) AS v FROM parts JOIN headers USING (file_name) WHERE line_no > 1 AND len(names) = len(fields)),
kinds AS (
  SELECT name, v, CASE WHEN v = '' THEN 'empty' WHEN regexp_full_match(v, '-?[0-9]+') AND try_cast(v AS INTEGER) IS NOT NULL THEN 'int'
                       WHEN regexp_full_match(v, '-?[0-9]+([.][0-9]+)?([eE][0-9]+)?') THEN 'double' ELSE 'text' END AS kind FROM fields),
counts AS (
  SELECT name, count(*) FILTER (WHERE kind = 'empty') AS e, count(*) FILTER (WHERE kind = 'int') AS i,
         count(*) FILTER (WHERE kind = 'double') AS d, count(*) FILTER (WHERE kind = 'text') AS t FROM kinds GROUP BY name),
top AS (SELECT name, first(v ORDER BY n DESC, v) AS v FROM (SELECT name, v, count(*) AS n FROM kinds WHERE kind = 'text' GROUP BY name, v) GROUP BY name)
SELECT f.name AS column_name, files, (SELECT count(*) FROM headers) - files AS files_without, coalesce(e, 0) AS empty_values,
       coalesce(i, 0) AS int_values, coalesce(d, 0) AS double_values, coalesce(t, 0) AS text_values,
       CASE WHEN t > 0 THEN 'string' WHEN d > 0 THEN 'double' WHEN i > 0 THEN 'int'
            WHEN f.name IN ('age', 'balance', 'day', 'duration', 'campaign', 'pdays', 'previous') THEN 'int' ELSE 'string' END AS column_type,
       top.v AS top_text
FROM files f LEFT JOIN counts c ON c.name = f.name LEFT JOIN top ON top.name = f.name
"""
