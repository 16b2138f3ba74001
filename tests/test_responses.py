"""Segment search, attribution, restated months, verdicts and client records on made-up contacts."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest

from campaignscope.operators.attribution import attribute_subscriptions
from campaignscope.operators import outlook
from campaignscope.operators.clients import call_list, client_records
from campaignscope.operators.restatement import restated_months
from campaignscope.operators.segment_search import large_segments
from campaignscope.operators.verdicts import Question, feature_verdicts
from campaignscope.plans import responses, segments
from helpers import assert_same, spark_rows

START = dt.datetime(2025, 1, 1)


@pytest.mark.parametrize("share", [0.05, 0.2, 1.0])
def test_large_segments_equal_a_full_cube(spark, share):
    rng = random.Random(share)
    rows = [(rng.choice("aab"), rng.choice(["x", "y", None]), rng.choice("pq"), rng.choice(["yes", "no", None])) for _ in range(200)]
    cube = defaultdict(lambda: [0, 0])
    for *values, y in rows:
        for mask in itertools.product([0, 1], repeat=3):
            key = tuple(v if m else None for v, m in zip(values, mask))
            if any(mask) and all(v is not None for v, m in zip(values, mask) if m):
                cube[key][0] += 1
                cube[key][1] += y == "yes"
    overall = sum(r[3] == "yes" for r in rows) / len(rows)
    expected = [(*k, n, s, s / n, s / n / overall) for k, (n, s) in cube.items() if n >= share * len(rows)]
    found = large_segments(spark.createDataFrame(rows, "a string, b string, c string, y string"), ["a", "b", "c"], share)
    assert_same(spark_rows(found), sorted(expected, key=lambda r: [(v is None, str(type(v)), v or 0) for v in r]))


def test_large_segments_of_nothing(spark):
    nothing = spark.createDataFrame([], "a string, b string, y string")
    assert large_segments(nothing, ["a", "b"], 0.01).collect() == []
    with pytest.raises(ValueError):
        large_segments(nothing, ["a", "b"], 0)


def brute_attribution(rows, hours):
    credit = defaultdict(lambda: [0, 0, 0.0])
    for contact_id, client, campaign, at, y in rows:
        credit[campaign][0] += y == "yes"
        if y == "yes":
            touches = sorted((t, i, c) for i, k, c, t, _ in rows if k == client and dt.timedelta(0) <= at - t <= dt.timedelta(hours=hours))
            credit[touches[0][2]][1] += 1
            for *_, touched in touches:
                credit[touched][2] += 1 / len(touches)
    return {k: tuple(v) for k, v in credit.items()}


@pytest.mark.parametrize("hours", [1, 48, 2160])
def test_attribution_of_a_very_busy_client(spark, hours):
    """Equal moments, moments exactly at both ends of the range, and a client with most contacts."""
    rng = random.Random(hours)
    minutes = [0, 30, 60, 60 * hours, 60 * hours + 1]
    rows = [(i, rng.choice([1, 1, 1, 2, 3]), rng.randrange(6), START + dt.timedelta(minutes=rng.choice(minutes) + 60 * rng.randrange(3 * hours)),
             rng.choice(["yes", "no", "no", None])) for i in range(300)]
    found = attribute_subscriptions(spark.createDataFrame(rows, "contact_id long, client_id long, campaign_id long, contacted_at timestamp_ntz, y string"), hours)
    found, expected = {r[0]: tuple(r)[1:] for r in found.collect()}, brute_attribution(rows, hours)
    assert found.keys() == expected.keys()
    for campaign, (closed, opened, credit) in expected.items():
        assert found[campaign] == (closed, opened, pytest.approx(credit, abs=1e-12))


def test_attribution_makes_no_row_per_pair(spark, data_root):
    plan = responses.campaign_attribution(spark, str(data_root / "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert all("client_id" in line and "hour" in line for line in plan.splitlines() if "Join" in line)


def test_attribution_sorts_only_contacts_near_a_subscription(spark, data_root):
    plan = responses.campaign_attribution(spark, str(data_root / "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    running_sums = [part for part in plan.split("Join Inner") if "_within" in part]
    assert running_sums and all("Join LeftSemi" in part for part in running_sums)


def test_attribution_of_odd_contacts(spark):
    """Without client or time, a subscription is its own only touch; campaigns may be unknown and times before 1970."""
    old, day = dt.datetime(1969, 12, 31, 12), dt.timedelta(days=1)
    rows = [
        (1, None, 1, START, "yes"), (2, None, 1, START, "no"), (3, 7, 1, None, "yes"), (4, 7, 2, START, None),
        (5, 8, 3, old, "no"), (6, 8, None, old + day, "yes"), (7, 8, 4, old - 90 * day, "no"), (8, 8, 4, old + 2 * day, "no"),
    ]
    schema = "contact_id long, client_id long, campaign_id long, contacted_at timestamp_ntz, y string"
    found = attribute_subscriptions(spark.createDataFrame(rows, schema))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {1: (2, 2, 2.0), 2: (0, 0, 0.0), 3: (0, 1, 0.5), None: (1, 0, 0.5), 4: (0, 0, 0.0)}
    assert attribute_subscriptions(spark.createDataFrame([], schema)).collect() == []


def test_restated_months_know_only_what_was_loaded(spark):
    day = lambda month, day: dt.datetime(2025, month, day)
    rows = [
        (1, 1, day(1, 10), day(1, 11), "no"), (1, 2, day(1, 10), day(2, 3), "yes"),         # corrected after the close
        (2, 1, day(1, 31), day(2, 1), "yes"),                                               # loaded as the month closed
        (3, 1, day(1, 5), day(1, 5), "yes"), (3, 2, day(2, 5), day(2, 6), "yes"),           # moved to the next month
        (4, 1, day(3, 1), day(3, 2), None), (4, 2, day(1, 20), day(3, 5), "no"),            # moved back before March closed
    ]
    schema = "contact_id long, revision int, contacted_at timestamp_ntz, loaded_at timestamp_ntz, y string"
    expected = {
        dt.date(2025, 1, 1): (2, 1, 0.5, 3, 2, 2 / 3),
        dt.date(2025, 2, 1): (1, 1, 1.0, 1, 1, 1.0),
    }
    for copies in (1, 3):
        assert {r[0]: tuple(r)[1:] for r in restated_months(spark.createDataFrame(rows * copies, schema)).collect()} == expected
    assert restated_months(spark.createDataFrame([], schema)).collect() == []


def test_default_question_equals_the_spread_details(spark, data_root):
    folder = str(data_root / "sf0.001")
    found = feature_verdicts(segments.current(spark, folder, ["age", "marital", "y"]))
    assert_same(spark_rows(found), spark_rows(segments.feature_spread_details(spark, folder)))


def test_questions_about_empty_cells(spark):
    df = spark.createDataFrame([(20, "single", "won"), (21, "single", "lost"), (50, "x", "won"), (None, None, None)], "age int, marital string, o string")
    ask = Question(outcome="o", success="won", bands=((None, 30), (31, None), (200, None)), statuses=("single", "x"), threshold=0.5, skip_empty=True)
    rows = {r[0]: tuple(r)[1:] for r in feature_verdicts(df, ask).collect()}
    assert rows == {"age": (3, 1, 0.5, 1.0, 0.5, "No"), "marital": (2, 0, 0.5, 1.0, 0.5, "No"), "age_marital": (6, 4, 0.5, 1.0, 0.5, "No")}
    with pytest.raises(ValueError):
        feature_verdicts(df, Question(bands=()))


CONTACTS = [  # contact_id, client_id, contacted_at, age, marital, balance, campaign, y
    (1, 1, START, 30, "single", 10, 1, "yes"), (2, 1, START, 31, None, None, 2, None),
    (3, 2, START, 30, "single", 5, 1, None), (4, 2, START + dt.timedelta(1), 70, "married", 6, 1, "no"),
    (5, 3, START, 30, "single", None, 3, None), (6, 4, START, None, "single", 1, 2, "yes"), (7, 5, START, 30, "Single", 0, 1, "no"),
]
CONTACT_SCHEMA = "contact_id long, client_id long, contacted_at timestamp_ntz, age int, marital string, balance int, campaign int, y string"


def test_client_records(spark):
    found = client_records(spark.createDataFrame(CONTACTS, CONTACT_SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [
        (1, 31, None, 10.0, 1, "yes"), (2, 70, "married", 5.5, None, "no"), (3, 30, "single", None, None, None),
        (4, None, "single", 1.0, None, "yes"), (5, 30, "Single", 0.0, None, "no")]


def test_call_list(spark):
    found = call_list(spark.createDataFrame(CONTACTS, CONTACT_SCHEMA)).collect()
    assert {tuple(r) for r in found} == {(2, "retired", "married", 0.0, 2), (3, "middle", "single", 1 / 3, 1), (5, "middle", None, None, None)}


def test_subscription_curve_counts_clients_as_long_as_they_were_watched(spark):
    day = lambda n, hours=0: START + dt.timedelta(days=n, hours=hours)
    rows = [
        (1, 1, day(0), 30, "no"), (2, 1, day(2, 5), 30, "yes"),         # after 2 full days
        (3, 2, day(0), 40, "yes"), (4, 2, day(9), 40, "yes"),           # at once; the second one doesn't matter
        (5, 3, day(0), 50, "no"), (6, 4, day(9, 12), 50, None),         # watched for 10 days, and for less than one
        (7, 5, day(10), None, "yes"),                                   # unknown age
    ]
    found = outlook.subscription_curves(spark.createDataFrame(rows, "contact_id long, client_id long, contacted_at timestamp, age int, y string"))
    assert_same(spark_rows(found), [("middle", 0, 4, 1, 0.25), ("middle", 2, 2, 1, 0.625), (None, 0, 1, 1, 1.0)])
    assert outlook.subscription_curves(spark.createDataFrame([], "contact_id long, client_id long, contacted_at timestamp, age int, y string")).collect() == []


def test_young_months_grow_like_earlier_ones(spark):
    """January doubles in the month after, so February, just over, is expected to double; a correction takes one back."""
    january, february, march = dt.datetime(2025, 1, 10), dt.datetime(2025, 2, 10), dt.datetime(2025, 3, 1)
    rows = [(i, 1, january, january, "yes") for i in range(3)] + [(0, 2, january, february, "no")]
    rows += [(i, 1, january, february, "yes") for i in range(10, 14)] + [(i, 1, february, february, "yes") for i in range(20, 25)]
    rows += [(30, 1, february, march, "yes")] + rows[:2]
    records = spark.createDataFrame(rows, "contact_id long, revision int, contacted_at timestamp, loaded_at timestamp, y string")
    found = outlook.expected_subscriptions(records, march.date())
    assert sorted(map(tuple, found.collect())) == [(dt.date(2025, 1, 1), 1, 6, 6.0), (dt.date(2025, 2, 1), 0, 5, 10.0)]
    assert outlook.expected_subscriptions(records.limit(0), march.date()).collect() == []
