"""CSV export parsing, quarantine and file validation against a plain-Python parser."""

from __future__ import annotations

import re
import uuid

import pyarrow.parquet as pq
import pytest

from campaignscope.plans import answers, ingest
from campaignscope.sources.csv_exports import (
    EXPORT_FIELDS, INTEGER_FIELDS, classify_lines, column_types, parse_exports, quarantine_exports, read_export_folder,
    typed_rows, validate_files, write_export_files,
)
from campaignscope.sources.tables import read_contacts
from helpers import assert_same, canonical_rows, spark_rows

INT_RE = re.compile(r"^-?[0-9]+$")


def _unquote(f: str) -> str:
    return f[1:-1] if len(f) >= 2 and f.startswith('"') and f.endswith('"') else f


def brute_force(rows):
    """Parse (file_name, line_no, line) rows one file at a time, the obvious way."""
    files: dict[str, dict[int, str]] = {}
    for name, no, line in rows:
        files.setdefault(name, {})[no] = line
    good, bad, per_file = [], [], []
    for name, lines in files.items():
        header = [_unquote(h) for h in re.sub("\r$", "", lines.get(1, "")).split(";")] if 1 in lines else None
        header_ok = header is not None and all(f in header for f in EXPORT_FIELDS)
        extra = sum(1 for h in header if h not in EXPORT_FIELDS) if header is not None else 0
        n_good = n_bad = n_data = 0
        for no in sorted(lines):
            if no == 1:
                continue
            text = re.sub("\r$", "", lines[no])
            if text == "":
                continue
            n_data += 1
            fields = [_unquote(f) for f in text.split(";")]
            reason = bad_col = None
            if not header_ok:
                reason = "missing_column"
            elif len(fields) != len(header):
                reason = "field_count"
            else:
                rec = {h: fields[header.index(h)] for h in EXPORT_FIELDS}
                for f in INTEGER_FIELDS:
                    v = rec[f]
                    if v != "" and not (INT_RE.match(v) and -2**31 <= int(v) < 2**31):
                        reason, bad_col = "bad_integer", f
                        break
            if reason:
                n_bad += 1
                bad.append((name, no, lines[no], reason, bad_col))
            else:
                n_good += 1
                vals = []
                for f in EXPORT_FIELDS:
                    v = rec[f]
                    vals.append(None if v == "" else (int(v) if f in INTEGER_FIELDS else v))
                good.append((name, no, *vals))
        per_file.append([name, len(lines), n_data, n_good, n_bad, bool(header_ok), extra])
    content = {n: [lines[k] for k in sorted(lines)] for n, lines in files.items()}
    for rec in per_file:
        same = sorted(o for o in content if o != rec[0] and content[o] == content[rec[0]])
        rec.append(same[0] if same else None)
    return canonical_rows(good), canonical_rows(bad), canonical_rows(per_file)


# Made-up export lines for the test, covering the dirty cases one by one.
HANDMADE = [
    ("a.csv", 1, "age;job;marital;education;default;balance;housing;loan;contact;day;month;duration;campaign;pdays;previous;poutcome;y"),
    ("a.csv", 2, "30;admin.;married;secondary;no;100;yes;no;cellular;5;may;120;1;-1;0;unknown;yes"),
    ("a.csv", 3, "NA;admin.;married;secondary;no;100;yes;no;cellular;5;may;120;1;-1;0;unknown;no"),
    ("a.csv", 4, "31;admin.;married;secondary;no;1.234,50;yes;no;cellular;5;may;120;1;-1;0;unknown;no"),
    ("a.csv", 5, ""),
    ("a.csv", 6, "junk line without separators"),
    ("a.csv", 7, "32;admin.;married;secondary;no;5;yes;no;cellular;5;may;120;4O;-1;0;unknown; yes"),
    ("a.csv", 8, "33;admin.;married;secondary;no;99999999999;yes;no;cellular;5;may;120;1;-1;0;unknown;no"),
    ("a.csv", 9, "34;admin.;married;secondary;no;;yes;no;cellular;5;may;120;;-1;0;unknown;YES;"),
    ("a.csv", 10, "35;admin.;married;secondary;no;;yes;no;cellular;5;may;120;;-1;0;unknown;"),
    ("b.csv", 1, '"y";"age";"job";"marital";"education";"default";"balance";"housing";"loan";"contact";"day";"month";"duration";"campaign";"pdays";"previous";"poutcome";"branch_code"\r'),
    ("b.csv", 2, '"no";41;"blue-collar";" single";"primary";"no";-20;"no";"no";"telephone";3;"jun";60;2;-1;0;"unknown";"B7"\r'),
    ("b.csv", 3, '"yes ";12e3;"blue-collar";"single";"primary";"no";20;"no";"no";"telephone";3;"jun";60;2;-1;0;"unknown";"B7"\r'),
    ("c.csv", 1, "age;job;marital;education;default;balance;housing;loan;contact;day;month;duration;pdays;previous;poutcome;y"),
    ("c.csv", 2, "50;retired;divorced;tertiary;no;0;no;no;unknown;1;jan;10;-1;0;unknown;no"),
    ("d.csv", 1, "age;job;marital;education;default;balance;housing;loan;contact;day;month;duration;campaign;pdays;previous;poutcome;y"),
    ("a_resend.csv", 1, "age;job;marital;education;default;balance;housing;loan;contact;day;month;duration;campaign;pdays;previous;poutcome;y"),
    ("a_resend.csv", 2, "30;admin.;married;secondary;no;100;yes;no;cellular;5;may;120;1;-1;0;unknown;yes"),
    ("a_resend.csv", 3, "NA;admin.;married;secondary;no;100;yes;no;cellular;5;may;120;1;-1;0;unknown;no"),
    ("a_resend.csv", 4, "31;admin.;married;secondary;no;1.234,50;yes;no;cellular;5;may;120;1;-1;0;unknown;no"),
    ("a_resend.csv", 5, ""),
    ("a_resend.csv", 6, "junk line without separators"),
    ("a_resend.csv", 7, "32;admin.;married;secondary;no;5;yes;no;cellular;5;may;120;4O;-1;0;unknown; yes"),
    ("a_resend.csv", 8, "33;admin.;married;secondary;no;99999999999;yes;no;cellular;5;may;120;1;-1;0;unknown;no"),
    ("a_resend.csv", 9, "34;admin.;married;secondary;no;;yes;no;cellular;5;may;120;;-1;0;unknown;YES;"),
    ("a_resend.csv", 10, "35;admin.;married;secondary;no;;yes;no;cellular;5;may;120;;-1;0;unknown;"),
]


def _lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def _table_rows(folder):
    t = pq.read_table(f"{folder}/contact_lines.parquet", columns=["file_name", "line_no", "line"])
    return list(zip(*[t.column(c).to_pylist() for c in ("file_name", "line_no", "line")]))


@pytest.fixture(params=["handmade", "sf0.001", "odd"])
def export_lines(request, spark, data_root):
    if request.param == "handmade":
        return HANDMADE, _lines_df(spark, HANDMADE)
    folder = data_root / request.param if (data_root / request.param).exists() else data_root.parent / request.param
    rows = _table_rows(folder)
    return rows, _lines_df(spark, rows)


def test_parse_quarantine_and_validation_match_brute_force(export_lines):
    rows, df = export_lines
    good, bad, files = brute_force(rows)
    assert_same(spark_rows(parse_exports(df)), good)
    assert_same(spark_rows(quarantine_exports(df)), bad)
    assert_same(spark_rows(validate_files(df)), files)


def test_every_nonempty_data_line_lands_once(export_lines):
    rows, df = export_lines
    classified = classify_lines(df)
    expected = sum(1 for _, no, line in rows if no > 1 and re.sub("\r$", "", line) != "")
    assert classified.count() == expected
    assert classified.select("file_name", "line_no").distinct().count() == expected


def test_files_round_trip_through_a_folder(spark, scratch_dir, export_lines):
    rows, df = export_lines
    folder = str(scratch_dir / f"exports-{abs(hash(tuple(rows[:3])))}")
    write_export_files(df, folder)
    back = read_export_folder(spark, folder)
    assert spark_rows(back) == spark_rows(df)


def test_ingest_job_rerun_keeps_each_line_once(spark, scratch_dir):
    df = _lines_df(spark, HANDMADE)
    out = str(scratch_dir / "ingest")
    for _ in range(2):
        good, bad = ingest.ingest_exports(df, out)
    keys = good.select("file_name", "line_no").unionByName(bad.select("file_name", "line_no"))
    assert keys.count() == keys.distinct().count() == 19


def test_report_from_csv_files_equals_report_from_parsed_lines(spark, data_root):
    from campaignscope.operators.report import REPORT_COLUMNS, marketing_report
    from campaignscope.sources.tables import read_contact_lines

    folder = str(data_root / "sf0.001")
    from_files = ingest.marketing_report_csv(spark, folder)
    from_lines = marketing_report(parse_exports(read_contact_lines(spark, folder))).select(*REPORT_COLUMNS)
    assert_same(spark_rows(from_files), spark_rows(from_lines))


HEADER = "age;job;marital;education;default;balance;housing;loan;contact;day;month;duration;campaign;pdays;previous;poutcome;y"


def test_integer_with_leftover_carriage_return_is_rejected(spark):
    values = "30\r;clerk;single;primary;no;5;no;no;cellular;1;may;60;1;-1;0;unknown;yes"
    lines = spark.createDataFrame([("f", 1, HEADER), ("f", 2, values)], "file_name string, line_no long, line string")
    assert [(r["reason"], r["bad_column"]) for r in quarantine_exports(lines).collect()] == [("bad_integer", "age")]


def test_ingest_and_quarantine_results_stay_readable_together(spark, data_root, scratch_dir):
    good = ingest.contacts_csv_ingest(spark, str(data_root / "sf0.001"))
    bad = ingest.contacts_csv_quarantine(spark, str(data_root / "sf0.001"))
    assert good.count() > 0 and bad.count() > 0
    none = spark.createDataFrame([], "file_name string, line_no long, line string")
    assert [x.count() for x in ingest.ingest_exports(none, f"{scratch_dir}/no-lines")] == [0, 0]


def test_types_of_files_with_different_headers(spark, tmp_path):
    """Numbers, near numbers, a repeated name, a wrong field count and header-only files (made up for the test)."""
    (tmp_path / "a.csv").write_text('"age";note;pdays\r\n30;"4.5";\r\n-7;1e3;\r\n1;2\r\n')
    (tmp_path / "b.csv").write_text("note;size;size\n;99999999999;x\n 5;1;y\n 5;2;\n")
    (tmp_path / "c.csv").write_text("balance;note;job\n")
    lines = read_export_folder(spark, str(tmp_path))
    types = column_types(lines)
    assert {r[0]: tuple(r)[1:] for r in types.collect()} == {
        "age": (1, 2, 0, 2, 0, 0, "int", None), "pdays": (1, 2, 2, 0, 0, 0, "int", None),
        "note": (3, 0, 1, 0, 2, 2, "string", " 5"), "size": (1, 2, 1, 2, 1, 2, "string", "x"),
        "balance": (1, 2, 0, 0, 0, 0, "int", None), "job": (1, 2, 0, 0, 0, 0, "string", None)}
    rows = typed_rows(lines, types)
    assert dict(rows.dtypes) | {"file_name": "", "line_no": ""} == {
        "file_name": "", "line_no": "", "age": "int", "balance": "int", "job": "string", "note": "string", "pdays": "int", "size": "string"}
    assert sorted((r.file_name, r.line_no, r.age, r.note, r["size"]) for r in rows.where("note IS NOT NULL").collect()) == [
        ("a.csv", 2, 30, "4.5", None), ("a.csv", 3, -7, "1e3", None), ("b.csv", 3, None, " 5", "1"), ("b.csv", 4, None, " 5", "2")]


def test_files_without_data_give_typed_columns(spark, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.csv").write_text(HEADER + "\n")
    lines = read_export_folder(spark, str(tmp_path / "files"))
    assert dict(typed_rows(lines, column_types(lines)).dtypes)["age"] == "int"
    df = answers.read_semicolon_csv(spark, str(tmp_path / "files"))
    assert df.count() == 0 and [dict(df.dtypes)[c] for c in ("age", "balance", "campaign", "y")] == ["int", "int", "int", "string"]
    assert column_types(lines.limit(0)).collect() == []


def test_round_trip_of_a_table_without_rows(spark, data_root, tmp_path):
    read_contacts(spark, str(data_root / "sf0.001")).limit(0).write.parquet(str(tmp_path / "contacts.parquet"))
    df = answers.csv_round_trip(spark, str(tmp_path))
    assert df.collect() == [] and dict(df.dtypes)["age"] == "int"
