"""Semicolon CSV exports of contacts: parsing by header name, validation and quarantine.

An export is a file of lines: line 1 is the header, the rest are data lines. Files differ in
column order, quoting, line endings and extra or missing columns, so fields are bound to the
header of their own file by name, never by position. Parsing is built from Spark string
functions (split, regexp, try_cast), so it runs in the JVM inside whole-stage codegen.

Lines arrive as rows ``(file_name, line_no, line)``; ``read_export_folder`` turns a folder of CSV
files into such rows. Each data line is joined to its file's header (one row per file); a file
holding a large share of all lines is split across tasks by Spark's adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# The 17 header names of an export, in their usual order.
EXPORT_FIELDS = (
    "age", "job", "marital", "education", "default", "balance", "housing", "loan", "contact",
    "day", "month", "duration", "campaign", "pdays", "previous", "poutcome", "y",
)
# Integer fields, in the order in which a bad value is reported.
INTEGER_FIELDS = ("age", "balance", "day", "duration", "campaign", "pdays", "previous")
# Numbers other than integers, whole to the last character.
DECIMAL = r"^-?[0-9]+(\.[0-9]+)?([eE][0-9]+)?\z"
# Export header names that differ from the contacts table's column names.
RENAMED = {"default": "credit_default"}

PARSED_COLUMNS = ("file_name", "line_no", *[RENAMED.get(f, f) for f in EXPORT_FIELDS])
QUARANTINE_COLUMNS = ("file_name", "line_no", "line", "reason", "bad_column")


def _unquote(x: Column) -> Column:
    quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
    return F.when(quoted, F.substring(x, F.lit(2), F.length(x) - 2)).otherwise(x)


def _fields(text: Column) -> Column:
    return F.transform(F.split(text, ";", -1), _unquote)


def _strip_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: header names, field count, whether all 17 names are present, extras."""
    hdr = lines.where(F.col("line_no") == 1).select("file_name", _fields(_strip_cr(F.col("line"))).alias("header"))
    required = F.array(*[F.lit(n) for n in EXPORT_FIELDS])
    return hdr.select(
        "file_name",
        "header",
        F.size("header").alias("width"),
        F.forall(required, lambda n: F.array_contains(F.col("header"), n)).alias("header_ok"),
        F.size(F.filter("header", lambda h: ~h.isin(*EXPORT_FIELDS))).cast("int").alias("extra_columns"),
        *[F.array_position("header", n).cast("int").alias(f"_pos_{n}") for n in EXPORT_FIELDS],
    )


def _valid_integer(v: Column) -> Column:
    return (v == "") | (v.rlike(r"^-?[0-9]+\z") & v.try_cast(T.IntegerType()).isNotNull())


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line with its file's header, fields, verdict and typed values.

    Columns: file_name, line_no, line, good (bool), reason, bad_column, and the 17 typed
    fields (``default`` renamed ``credit_default``). Empty lines and headers are left out.
    Each step is its own projection (fields, then checks, then verdict), so every field is
    extracted and checked once per line.
    """
    text = _strip_cr(F.col("line"))
    data = lines.where((F.col("line_no") > 1) & (text != "")).select(
        "file_name", "line_no", "line", _fields(text).alias("fields"))
    joined = data.join(file_headers(lines), "file_name", "left")

    def field(name: str) -> Column:
        pos = F.col(f"_pos_{name}")
        return F.when(pos > 0, F.try_element_at("fields", pos))

    bound = joined.select(
        "file_name", "line_no", "line",
        F.coalesce(F.col("header_ok"), F.lit(False)).alias("_header_ok"),
        (F.size("fields") == F.col("width")).alias("_count_ok"),
        *[field(n).alias(f"_raw_{n}") for n in EXPORT_FIELDS],
    )
    checked = bound.select("*", *[_valid_integer(F.col(f"_raw_{n}")).alias(f"_ok_{n}") for n in INTEGER_FIELDS])
    bad_column = None
    for n in INTEGER_FIELDS:
        bad_column = (F.when if bad_column is None else bad_column.when)(~F.col(f"_ok_{n}"), F.lit(n))
    reason = (
        F.when(~F.col("_header_ok"), F.lit("missing_column"))
        .when(~F.col("_count_ok"), F.lit("field_count"))
        .when(bad_column.isNotNull(), F.lit("bad_integer"))
    )
    judged = checked.select("*", reason.alias("reason"), bad_column.alias("_first_bad"))
    typed = []
    for n in EXPORT_FIELDS:
        raw = F.col(f"_raw_{n}")
        v = F.when(raw != "", raw)
        if n in INTEGER_FIELDS:
            v = v.try_cast(T.IntegerType())
        typed.append(v.alias(RENAMED.get(n, n)))
    return judged.select(
        "file_name", "line_no", "line", "reason",
        F.when(F.col("reason") == "bad_integer", F.col("_first_bad")).alias("bad_column"),
        *typed,
        F.col("reason").isNull().alias("good"),
    )


def parse_exports(lines: DataFrame) -> DataFrame:
    """Typed contact rows from the good lines of every file (resent copies included)."""
    return classify_lines(lines).where("good").select(*PARSED_COLUMNS)


def quarantine_exports(lines: DataFrame) -> DataFrame:
    """Every non-empty data line that fails parsing, with the first reason and offending column."""
    return classify_lines(lines).where(~F.col("good")).select(*QUARANTINE_COLUMNS)


def column_types(lines: DataFrame) -> DataFrame:
    """Per header name found in any file: where it occurs, what its values look like and its type.

    Any header is accepted. Only data lines with as many fields as their header count. A column is
    ``int`` or ``double`` if all its values are numbers of that kind, else ``string``. Without any
    value, as in files that hold only a header, it has the type that exports declare for the name.

    Columns: column_name, files, files_without, empty_values, int_values, double_values, text_values,
    column_type and top_text, the most frequent value that keeps the column from being a number.
    """
    text = _strip_cr(F.col("line"))
    headers = lines.where("line_no = 1").select("file_name", _fields(text).alias("column_name"))
    files = headers.select(F.explode(F.array_distinct("column_name")).alias("column_name")).groupBy("column_name").agg(F.count(F.lit(1)).alias("files"))
    data = lines.where((F.col("line_no") > 1) & (text != "")).select("file_name", _fields(text).alias("value"))
    values = data.join(headers, "file_name").where(F.size("column_name") == F.size("value")).select(F.inline(F.arrays_zip("column_name", "value")))
    v = F.col("value")
    kind = F.when(v == "", "empty").when(_valid_integer(v), "int").when(v.rlike(DECIMAL), "double").otherwise("text")
    counted = values.withColumn("kind", kind).groupBy("column_name", "kind", F.when(F.col("kind") == "text", v).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    kinds = [F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(f"{k}_values") for k in ("empty", "int", "double", "text")]
    most_frequent = F.min_by("value", F.when(F.col("kind") == "text", F.struct(-F.col("n"), "value"))).alias("top_text")
    known = files.join(counted.groupBy("column_name").agg(*kinds, most_frequent), "column_name", "left")
    filled = known.fillna(0, [f"{k}_values" for k in ("empty", "int", "double", "text")])
    declared = F.when(F.col("column_name").isin(*INTEGER_FIELDS), "int").otherwise("string")
    chosen = F.when(F.col("text_values") > 0, "string").when(F.col("double_values") > 0, "double").when(F.col("int_values") > 0, "int").otherwise(declared)
    return filled.select(
        "column_name", "files", (F.lit(headers.count()) - F.col("files")).alias("files_without"), "empty_values", "int_values",
        "double_values", "text_values", chosen.alias("column_type"), "top_text")


def typed_rows(lines: DataFrame, types: DataFrame) -> DataFrame:
    """Data lines as rows with one typed column per header name, by the ``column_types`` of the same lines.

    Fields are bound by name, so files may differ in their columns; a column that a file lacks is
    NULL there, as are empty fields. Of a name that a header repeats, the first field counts. Lines with too
    few or too many fields are left out. Columns follow file_name and line_no in order of name.
    """
    columns = sorted((r["column_name"], r["column_type"]) for r in types.select("column_name", "column_type").collect())  # one row per header name
    text = _strip_cr(F.col("line"))
    headers = lines.where("line_no = 1").select("file_name", _fields(text).alias("_header"))
    data = lines.where((F.col("line_no") > 1) & (text != "")).select("file_name", "line_no", _fields(text).alias("_fields"))
    bound = data.join(headers, "file_name").where(F.size("_header") == F.size("_fields"))
    field = lambda name: F.try_element_at("_fields", F.nullif(F.array_position("_header", name), F.lit(0)).cast("int"))
    return bound.select("file_name", "line_no", *(F.nullif(field(name), F.lit("")).try_cast(kind).alias(name) for name, kind in columns))


def _fingerprints(lines: DataFrame) -> DataFrame:
    """Order-aware content fingerprint per file: line count plus two sums of 64-bit line hashes."""
    h1 = F.xxhash64("line_no", "line").cast("decimal(20,0)")
    h2 = F.xxhash64("line", "line_no", F.lit("second")).cast("decimal(20,0)")
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2"))


def duplicate_files(lines: DataFrame) -> DataFrame:
    """For each file whose full line sequence equals another file's: the smallest such other file.

    Files are grouped by fingerprint; each candidate is then compared line by line with the
    smallest file of its group, so the answer is exact and the work is linear in the lines.
    """
    fp = _fingerprints(lines)
    groups = fp.groupBy("lines", "_h1", "_h2").agg(F.min("file_name").alias("rep"), F.count(F.lit(1)).alias("members"))
    cand = fp.join(groups.where(F.col("members") > 1), ["lines", "_h1", "_h2"]).select("file_name", "rep", "lines")
    mine = lines.join(cand.where(F.col("file_name") != F.col("rep")), "file_name").select(
        "file_name", "rep", "lines", "line_no", F.col("line").alias("mine"))
    theirs = lines.select(F.col("file_name").alias("rep"), "line_no", F.col("line").alias("theirs"))
    matched = (
        mine.join(theirs, ["rep", "line_no"], "left")
        .groupBy("file_name", "rep", "lines")
        .agg(F.count_if(F.col("mine") == F.col("theirs")).alias("equal"))
        .where(F.col("equal") == F.col("lines"))
        .select("file_name", "rep")
    )
    reps = matched.groupBy("rep").agg(F.min("file_name").alias("same_as")).select(F.col("rep").alias("file_name"), "same_as")
    others = matched.select("file_name", F.col("rep").alias("same_as"))
    return others.unionByName(reps)


def validate_files(lines: DataFrame) -> DataFrame:
    """Per file: line counts, good and bad data lines, header check, extra columns, duplicate of."""
    counts = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if((F.col("line_no") > 1) & (_strip_cr(F.col("line")) != "")).alias("data_lines"),
    )
    verdicts = classify_lines(lines).groupBy("file_name").agg(
        F.count_if("good").alias("good_lines"), F.count_if(~F.col("good")).alias("bad_lines"))
    headers = file_headers(lines).select("file_name", "header_ok", "extra_columns")
    out = (
        counts.join(verdicts, "file_name", "left")
        .join(headers, "file_name", "left")
        .join(duplicate_files(lines), "file_name", "left")
    )
    return out.select(
        "file_name", "lines", "data_lines",
        F.coalesce("good_lines", F.lit(0)).alias("good_lines"),
        F.coalesce("bad_lines", F.lit(0)).alias("bad_lines"),
        F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
        F.coalesce("extra_columns", F.lit(0)).alias("extra_columns"),
        "same_as",
    )


def write_export_files(lines: DataFrame, folder: str) -> None:
    """Write each file's lines, in line order, as one text file under ``folder/file_name=<name>/``; the folder must be new."""
    (lines.repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
        .write
        .partitionBy("file_name")
        .option("lineSep", "\n")
        .text(folder))


def number_lines(raw: DataFrame) -> DataFrame:
    """Rows ``(file_name, line_no, line)`` from text rows tagged with file path and split start.

    ``raw`` holds ``file_name``, ``_path``, ``_block`` (start offset of the file split) and
    ``line``, in file order within each split. Line numbers come from the split offsets and the
    row order within a split: lines are counted per split, the counts are summed over earlier
    splits of the same file, and each line adds its position in its split. No step needs a
    whole file in one task.
    """
    tagged = raw.withColumn("_rid", F.monotonically_increasing_id())
    blocks = tagged.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return tagged.join(blocks, ["_path", "_block"]).select(
        "file_name", (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).alias("line_no"), "line")


def tag_lines(files: DataFrame) -> DataFrame:
    """Lines of text files as ``number_lines`` takes them, from a batch or a stream.

    A file is named by its ``file_name=<name>`` folder where there is one, else by its own name.
    """
    name = F.col("file_name").cast("string") if "file_name" in files.columns else F.col("_metadata.file_name")
    return files.select(
        name.alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Rows ``(file_name, line_no, line)`` of all CSV files in a folder (see ``tag_lines`` for their names)."""
    return number_lines(tag_lines(spark.read.option("lineSep", "\n").text(folder)))
