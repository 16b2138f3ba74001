"""Golden and edge cases of the report operators on small hand-built contact rows.

The rows are made up for the test: they place ages on every band boundary, leave cells empty,
tie the first-call counts and mix outcome spellings, so each rule of the report is exercised.
"""

from __future__ import annotations

import pytest

from campaignscope.operators import rates
from campaignscope.operators.profile import outcome_profile
from campaignscope.operators.ranks import median_of
from campaignscope.operators.report import marketing_report

SCHEMA = "age int, marital string, balance int, campaign int, y string"

F1 = [
    (18, "single", 100, 1, "yes"), (24, "single", -50, 2, "no"), (20, "married", 0, 1, "yes"),
    (24, "divorced", 30, 1, "no"), (25, "single", 200, 1, "yes"), (40, "single", 900, 3, "no"),
    (54, "married", 1500, 1, "yes"), (30, "married", 400, 2, "no"), (35, "married", 250, 1, None),
    (45, "divorced", -300, 1, "yes"), (50, "divorced", 75, 4, "no"), (55, "single", 2000, 2, "yes"),
    (64, "married", 3200, 1, "no"), (60, "divorced", 800, 1, "YES"), (65, "single", 5000, 1, "yes"),
    (95, "married", 12000, 2, "yes"), (70, "divorced", 600, 1, "no"), (17, "single", 10, 1, "yes"),
    (33, "unknown", 450, 2, "no"), (41, "Single", 50, 5, "no"),
]
F2 = [r for r in F1 if r != (24, "divorced", 30, 1, "no")]
F3 = [(age, m, 100, 1, y) for age in (20, 40, 60, 70) for m in ("single", "married", "divorced") for y in ("yes", "no")]
_F4_SET = {(20, "single"): "yes", (40, "married"): "yes", (20, "married"): "no", (40, "single"): "no"}
F4 = [(a, m, b, c, _F4_SET.get((a, m), y)) for a, m, b, c, y in F3]


def report(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r["position"]: r for r in marketing_report(df).collect()}


@pytest.mark.parametrize("kind", ["decimal(12,2)", "double", "bigint"])
def test_report_takes_any_numeric_balance(spark, kind):
    df = spark.createDataFrame(F1, SCHEMA)
    rows = marketing_report(df.withColumn("balance", df.balance.cast(kind))).collect()
    assert {r["position"]: r for r in rows} == report(spark, F1)


def test_medians_of_fractions(spark):
    nan, inf = float("nan"), float("inf")
    groups = {"close": [0.1, 0.10000001, 0.10000002, 0.9], "below zero": [-2.5, -2.25, -1.0], "far": [-inf, 1e300, 2e300, inf, nan],
              None: [7.5], "repeated": [1.5, 1.5, 1.5, 2.5, None]}
    df = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k string, v double")
    found = {r.k: (r.n, r.v) for r in median_of(df, ["k"], "v").collect()}
    assert found == {"close": (4, 0.10000001), "below zero": (3, -2.25), "far": (5, 2e300), None: (1, 7.5), "repeated": (4, 1.5)}


def test_spread_options(spark):
    prof = outcome_profile(spark.createDataFrame(F2, SCHEMA))
    verdicts = lambda **options: {r["feature"]: r["matters"] for r in rates.feature_spread_details(prof, **options).collect()}
    assert verdicts()["age_marital"] == "No"                       # a cell is empty
    assert verdicts(skip_empty=True)["age_marital"] == "Yes"
    assert set(verdicts(skip_empty=True, threshold=1.0).values()) == {"No"}


def values(rep, positions):
    return [rep[p]["value"] for p in positions]


@pytest.mark.parametrize("rows,expected", [
    (F1, dict(counts=[9, 19, 10], pct=(47.368421, 52.631579), ages=[95, 17, 43.25], balance=(250, 1360.75),
              bands=[2, 4, 3, 9, 1, 3, 2, 3], statuses=[5, 7, 3, 6, 1, 5], verdicts=["Yes", "Yes", "Yes"],
              best="Middle Age Campaign : 25-54")),
    (F2, dict(counts=[9, 18, 9], pct=(50, 50), ages=[95, 17, 44.263158], balance=(400, 1430.789474),
              bands=[2, 3, 3, 9, 1, 3, 2, 3], statuses=[5, 7, 3, 6, 1, 4], verdicts=["Yes", "Yes", "No"],
              best="Middle Age Campaign : 25-54")),
    (F3, dict(counts=[12, 24, 12], pct=(50, 50), ages=[70, 20, 47.5], balance=(100, 100),
              bands=[3, 6] * 4, statuses=[4, 8] * 3, verdicts=["No", "No", "No"], best="Early Age Campaign : 18-24")),
    (F4, dict(counts=[12, 24, 12], pct=(50, 50), ages=[70, 20, 47.5], balance=(100, 100),
              bands=[3, 6] * 4, statuses=[4, 8] * 3, verdicts=["No", "No", "Yes"], best="Early Age Campaign : 18-24")),
], ids=["F1", "F2", "F3", "F4"])
def test_report_golden(spark, rows, expected):
    rep = report(spark, rows)
    assert values(rep, [1, 2, 4]) == expected["counts"]
    assert values(rep, [3, 5]) == pytest.approx(expected["pct"], rel=1e-6)
    assert values(rep, [6, 7, 8]) == pytest.approx(expected["ages"], rel=1e-6)
    assert values(rep, [9, 10]) == pytest.approx(expected["balance"], rel=1e-6)
    assert values(rep, range(11, 19)) == expected["bands"]
    assert values(rep, range(20, 26)) == expected["statuses"]
    assert [rep[p]["text"] for p in (19, 26, 27)] == expected["verdicts"]
    assert rep[28]["text"] == expected["best"]
    assert [rep[p]["segment"] for p in (11, 13, 15, 17, 20, 22, 24)] == [
        "early", "middle", "senior", "retired", "single", "married", "divorced"]


def test_spread_details_golden(spark):
    prof = outcome_profile(spark.createDataFrame(F2, SCHEMA))
    got = {r["feature"]: r for r in rates.feature_spread_details(prof).collect()}
    assert got["age"]["spread"] == pytest.approx(0.333333, rel=1e-5)
    assert got["marital"]["spread"] == pytest.approx(0.464286, rel=1e-5)
    assert got["age_marital"]["empty_cells"] == 1 and got["age_marital"]["matters"] == "No"
    assert got["age_marital"]["spread"] == pytest.approx(1.0)


@pytest.mark.parametrize("rates_pair,verdict", [((1, 0), "No"), ((3, 2), "No"), ((11, 10), "Yes")])
def test_threshold_is_strict_on_unrounded_doubles(spark, rates_pair, verdict):
    hi, lo = rates_pair
    rows = ([(30, "single", 1, 1, "yes")] * hi + [(30, "single", 1, 1, "no")] * (20 - hi)
            + [(30, "married", 1, 1, "yes")] * lo + [(30, "married", 1, 1, "no")] * (20 - lo))
    prof = outcome_profile(spark.createDataFrame(rows, SCHEMA))
    from campaignscope.operators.profile import spread_columns
    got = prof.select(*spread_columns([("s_single", "t_single"), ("s_married", "t_married")])).first()
    assert got["matters"] == verdict


def test_empty_input_report(spark):
    rep = report(spark, [])
    assert values(rep, [1, 2, 4]) == [0, 0, 0]
    assert values(rep, [3, 5, 6, 7, 8, 9, 10]) == [None] * 7
    assert [rep[p]["text"] for p in (19, 26, 27, 28)] == ["No", "No", "No", "Early Age Campaign : 18-24"]


def test_null_age_campaign_and_dirty_statuses_change_nothing_they_should_not(spark):
    base = report(spark, F1)
    extra = F1 + [(None, "single", 5, 1, "yes"), (30, "married", 5, None, "yes"),
                  (30, "[single]", 5, 1, "no"), (30, "single,x", 5, 1, "no"), (30, None, 5, 1, "no")]
    rep = report(spark, extra)
    assert values(rep, [11, 13, 15, 17]) == [2, 4, 1, 2]
    assert values(rep, [6, 7]) == values(base, [6, 7])
    # Exact statuses only: the NULL-age single subscriber and the married subscriber count,
    # the bracketed, suffixed and NULL statuses do not.
    assert values(rep, range(20, 26))[::2] == [6, 4, 1]
    assert rep[28]["text"] == base[28]["text"]


def test_duplicating_rows_keeps_rates_median_and_verdicts(spark):
    once, twice = report(spark, F1), report(spark, F1 + F1)
    assert values(twice, [3, 5, 6, 7, 8, 9, 10]) == pytest.approx(values(once, [3, 5, 6, 7, 8, 9, 10]))
    assert [twice[p]["text"] for p in (19, 26, 27, 28)] == [once[p]["text"] for p in (19, 26, 27, 28)]
    assert values(twice, [1, 2]) == [2 * v for v in values(once, [1, 2])]
