"""Streaming jobs on small made-up record batches: corrections, stale revisions, copies, restarts.

The contact records below are invented for the test. Each batch lands as its own Parquet folder
and the job is restarted on the same checkpoint after every batch.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from campaignscope.operators.rates import rate_by_age_marital
from campaignscope.streaming.current_state import changes_from_versions

T0 = dt.datetime(2025, 3, 3, 9, 0)


def record(contact_id, revision, *, age=40, marital="married", balance=100, campaign=1, y="no",
           day=0, loaded=0, campaign_id=7):
    called = T0 + dt.timedelta(days=day)
    return (contact_id, revision, 900 + contact_id, campaign_id, age, "admin.", marital, "secondary", "no", balance,
            "yes", "no", "cellular", called.day, "mar", 120, campaign, -1, 0, "unknown", y,
            called, called + dt.timedelta(hours=loaded), None)


BATCHES = [
    [record(1, 1, y=None), record(2, 1, y="yes", age=22, marital="single"), record(3, 2, y="no", age=70)],
    [record(1, 2, y="yes"), record(3, 1, y="yes", age=70), record(2, 1, y="yes", age=22, marital="single"),
     record(5, 1, y="YES", marital="[single]", day=1)],
    [record(4, 1, y="yes", age=58, marital="divorced", campaign=2, day=2), record(1, 3, y="no", balance=900),
     record(2, 1, y="yes", age=22, marital="single"), record(6, 1, y="yes ", age=17, day=2)],
]


def test_a_correction_stamped_before_its_predecessor_still_replaces_it(spark):
    lists = spark.createDataFrame(
        [(1, [(1, "no", T0 + dt.timedelta(seconds=30)), (2, "yes", T0)], T0)],
        "contact_id long, _versions array<struct<revision int, y string, _arrived timestamp>>, _batch_time timestamp")
    rows = changes_from_versions(lists, ["y"]).select("sign", "revision", "y").collect()
    assert sorted(tuple(r) for r in rows) == [(-1, 1, "no"), (1, 2, "yes")]
