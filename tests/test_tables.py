"""Maintained tables: batch order, replays and reruns never change the result."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from campaignscope.operators import merge
from campaignscope.operators.merge import merge_current, not_yet_stored, read_current_table
from campaignscope.plans import answers, ingest, reports, segments, tables
from campaignscope.sources import committed
from campaignscope.sources.committed import latest_table, replace_table, replaced_folders
from campaignscope.sources.tables import CONTACT_COLUMNS, read_contacts
from helpers import assert_same, duckdb_rows, spark_rows


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = data_root / request.param
    return path if path.exists() else data_root.parent / request.param


def _cuts(df, n=3):
    t = df.select(F.unix_micros(F.col("loaded_at").cast("timestamp")).alias("t"))
    return [int(x) for x in t.approxQuantile("t", [i / n for i in range(1, n)], 0.0)]


def _slices(df, cuts):
    t = F.unix_micros(F.col("loaded_at").cast("timestamp"))
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t > lo)
        if hi is not None:
            cond = cond & (t <= hi)
        out.append(df.where(cond))
    return out


def test_upsert_any_order_and_replay_gives_current_contacts(spark, folder, scratch_dir):
    contacts = read_contacts(spark, str(folder))
    first, second, third = _slices(contacts, _cuts(contacts))
    table = str(scratch_dir / f"current-{uuid.uuid4().hex}")
    for delivery, batch in enumerate((third, first, second, first, third)):
        merge_current(batch, table, delivery)
    assert not_yet_stored(contacts, table).isEmpty()
    expected = duckdb_rows(folder, f"SELECT {', '.join(CONTACT_COLUMNS)} FROM ({segments.CURRENT_CONTACTS_SQL})")
    assert_same(spark_rows(read_current_table(spark, table).select(*CONTACT_COLUMNS)), expected)


def test_archive_rerun_replaces_months(spark, folder, scratch_dir):
    path = str(scratch_dir / f"archive-{uuid.uuid4().hex}")
    contacts = read_contacts(spark, str(folder))
    for _ in range(2):
        summary = tables.archive_by_month(contacts, path)
    sql = f"""SELECT date_trunc('month', contacted_at)::DATE AS month_start, count(*) AS contacts,
                     count(*) FILTER (WHERE y = 'yes') AS subscribers
              FROM ({segments.CURRENT_CONTACTS_SQL}) GROUP BY 1"""
    assert_same(spark_rows(summary), duckdb_rows(folder, sql))
    assert latest_table(spark, path).count() == contacts.select("contact_id").distinct().count()


def test_incremental_runs_and_repeats_equal_batch(spark, folder, scratch_dir):
    store = str(scratch_dir / f"daily-{uuid.uuid4().hex}")
    contacts = read_contacts(spark, str(folder))
    cuts = _cuts(contacts, 4)
    import datetime as dt

    for cut in cuts:
        upto = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=cut)
        tables.run_daily_increment(contacts, store, upto=upto)
    tables.run_daily_increment(contacts, store)
    assert tables.run_daily_increment(contacts, store) is None
    sql = f"""SELECT campaign_id, contacted_at::DATE AS call_date, count(*) AS contacts,
                     count(*) FILTER (WHERE y = 'yes') AS successes, count(*) FILTER (WHERE y IS NULL) AS pending,
                     count(*) FILTER (WHERE campaign = 1) AS first_contacts
              FROM ({segments.CURRENT_CONTACTS_SQL}) GROUP BY 1, 2"""
    assert_same(spark_rows(tables.daily_rates_table(spark, store)), duckdb_rows(folder, sql))


class _Crash(RuntimeError):
    pass


@pytest.mark.parametrize("stop_at", ["daily", "marks"])
def test_incremental_run_repeated_after_a_crash_equals_batch(spark, data_root, scratch_dir, monkeypatch, stop_at):
    folder = data_root / "odd" if (data_root / "odd").exists() else data_root.parent / "odd"
    store = str(scratch_dir / f"daily-crash-{uuid.uuid4().hex}")
    contacts = read_contacts(spark, str(folder))
    import datetime as dt

    upto, later = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=cut) for cut in _cuts(contacts, 3))
    tables.run_daily_increment(contacts, store, upto=upto)
    real = tables._write_run

    def crashing(df, store, table, run):
        if table == stop_at:
            raise _Crash("stopped")
        real(df, store, table, run)

    monkeypatch.setattr(tables, "_write_run", crashing)
    with pytest.raises(_Crash):
        tables.run_daily_increment(contacts, store, upto=later)
    monkeypatch.setattr(tables, "_write_run", real)
    tables.run_daily_increment(contacts, store)  # more contacts than the attempt that stopped
    tables.run_daily_increment(contacts, store)
    sql = f"""SELECT campaign_id, contacted_at::DATE AS call_date, count(*) AS contacts,
                     count(*) FILTER (WHERE y = 'yes') AS successes, count(*) FILTER (WHERE y IS NULL) AS pending,
                     count(*) FILTER (WHERE campaign = 1) AS first_contacts
              FROM ({segments.CURRENT_CONTACTS_SQL}) GROUP BY 1, 2"""
    assert_same(spark_rows(tables.daily_rates_table(spark, store)), duckdb_rows(folder, sql))


def test_archive_forgets_a_month_whose_only_contact_moved(spark, scratch_dir):
    path = str(scratch_dir / f"archive-{uuid.uuid4().hex}")
    schema = "contact_id long, revision int, contacted_at timestamp_ntz, y string"
    import datetime as dt

    first = [(1, 1, dt.datetime(2025, 1, 7), "no"), (2, 1, dt.datetime(2025, 2, 7), "yes")]
    tables.archive_by_month(spark.createDataFrame(first, schema), path)
    moved = [*first, (1, 2, dt.datetime(2025, 2, 8), "no")]
    rows = tables.archive_by_month(spark.createDataFrame(moved, schema), path).collect()
    assert [tuple(r) for r in rows] == [(dt.date(2025, 2, 1), 2, 1)]
    assert tables.archive_by_month(spark.createDataFrame([], schema), path).collect() == []


def test_jobs_accept_empty_tables(spark, data_root, scratch_dir):
    folder = scratch_dir / f"empty-{uuid.uuid4().hex}"
    read_contacts(spark, str(data_root / "sf0.001")).limit(0).write.parquet(str(folder / "contacts.parquet"))
    for job in (tables.contacts_current_upsert, tables.contacts_archive_by_month, tables.daily_rates_incremental, reports.monthly_reports):
        assert job(spark, str(folder)).collect() == []


def _stopping(monkeypatch, rows_written: bool):
    """Make the next write stop, before or after its rows are on disk."""
    def stop(df, path, label, partition_by=()):
        if rows_written:
            df.write.partitionBy(*partition_by).parquet(f"{path}/data/{label}-stopped")
        else:
            Path(f"{path}/data/{label}-stopped/_temporary").mkdir(parents=True)
        raise _Crash("stopped")

    for module in (committed, merge):
        monkeypatch.setattr(module, "add_folder", stop)


@pytest.mark.parametrize("rows_written", [False, True])
def test_stop_during_any_write_leaves_a_readable_table(spark, scratch_dir, monkeypatch, rows_written):
    path = str(scratch_dir / f"replaced-{uuid.uuid4().hex}")
    with monkeypatch.context() as broken, pytest.raises(_Crash):
        _stopping(broken, rows_written)
        replace_table(spark.range(3), path)
    with pytest.raises(FileNotFoundError):
        latest_table(spark, path)
    first = replace_table(spark.range(5), path)
    with monkeypatch.context() as broken, pytest.raises(_Crash):
        _stopping(broken, rows_written)
        replace_table(spark.range(7), path)
    assert latest_table(spark, path).count() == 5 and replaced_folders(spark, path) == []
    second = replace_table(spark.range(9), path)
    assert [df.count() for df in (first, second, latest_table(spark, path))] == [5, 9, 9]
    assert [spark.read.parquet(x).count() for x in replaced_folders(spark, path)] == [5]


@pytest.mark.parametrize("rows_written", [False, True])
def test_merge_after_a_first_write_that_stopped(spark, scratch_dir, monkeypatch, rows_written):
    path = str(scratch_dir / f"merged-{uuid.uuid4().hex}")
    contacts = spark.createDataFrame([(1, 1, "no"), (1, 2, "yes"), (2, 1, None)], "contact_id long, revision int, y string")
    with monkeypatch.context() as broken, pytest.raises(_Crash):
        _stopping(broken, rows_written)
        merge_current(contacts, path, 0)
    merge_current(not_yet_stored(contacts, path), path, 0)
    assert not_yet_stored(contacts, path).isEmpty()
    assert sorted(map(tuple, read_current_table(spark, path).collect())) == [(1, 2, "yes"), (2, 1, None)]


def test_results_stay_readable_when_a_job_runs_again(spark, data_root):
    folder = str(data_root / "sf0.001")
    for job in (ingest.contacts_csv_ingest, ingest.contacts_csv_quarantine, reports.marketing_report_job,
                reports.monthly_reports, answers.csv_round_trip, tables.contacts_archive_by_month):
        first, second = job(spark, folder), job(spark, folder)
        assert spark_rows(first) == spark_rows(second)
