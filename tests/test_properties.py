"""Property tests: invariants of the report and exact ranks on generated rows."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from campaignscope.operators.ranks import median_of, value_ranks
from campaignscope.operators.report import marketing_report

SCHEMA = "age int, marital string, balance int, campaign int, y string"

rows_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(10, 99)),
        st.sampled_from([None, "single", "married", "divorced", "unknown", "Single", " married"]),
        st.one_of(st.none(), st.integers(-5000, 100000)),
        st.one_of(st.none(), st.integers(0, 4)),
        st.sampled_from([None, "yes", "no", "YES", "yes "]),
    ),
    min_size=0, max_size=60,
)

# Values that cross the 16-bit bucket boundaries and reach the ends of the 32-bit range.
int_values = st.one_of(
    st.integers(-70000, 70000),
    st.integers(-2**31, 2**31 - 1),
    st.sampled_from([-65537, -65536, -65535, -1, 0, 1, 65535, 65536, 65537, 2**31 - 1, -2**31]),
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _report(spark, rows, partitions=None):
    df = spark.createDataFrame(rows, SCHEMA)
    if partitions:
        df = df.repartition(partitions)
    return {r["position"]: (r["value"], r["text"]) for r in marketing_report(df).collect()}


@SETTINGS
@given(rows=rows_strategy)
def test_report_invariants(spark, rows):
    rep = _report(spark, rows)
    successes, total, failures = rep[1][0], rep[2][0], rep[4][0]
    assert successes + failures == total
    if total:
        assert math.isclose(rep[3][0] + rep[5][0], 100.0)
    for p in range(11, 19, 2):
        s, t = rep[p][0], rep[p + 1][0]
        assert 0 <= s <= t
    balances = sorted(r[2] for r in rows if r[2] is not None)
    expected = float(balances[math.ceil(len(balances) / 2) - 1]) if balances else None
    assert rep[9][0] == expected


@SETTINGS
@given(rows=rows_strategy)
def test_order_partitioning_and_duplication(spark, rows):
    base = _report(spark, rows)
    assert _report(spark, list(reversed(rows)), partitions=3) == base
    doubled = _report(spark, rows + rows)
    for p in (3, 5, 6, 7, 8, 9, 10):
        a, b = base[p][0], doubled[p][0]
        assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12)
    assert [doubled[p][1] for p in (19, 26, 27, 28)] == [base[p][1] for p in (19, 26, 27, 28)]


@SETTINGS
@given(values=st.lists(st.tuples(st.sampled_from(["a", "b", None]), int_values), min_size=1, max_size=80))
def test_value_ranks_match_brute_force(spark, values):
    df = spark.createDataFrame(values, "g string, v int")
    got = {(r["g"], r["v"]): (r["cnt"], r["below"], r["n"]) for r in value_ranks(df, ["g"], "v").collect()}
    for g in {g for g, _ in values}:
        vs = [v for gg, v in values if gg == g]
        for v in set(vs):
            assert got[(g, v)] == (vs.count(v), sum(1 for x in vs if x < v), len(vs))
    medians = {r["g"]: r["v"] for r in median_of(df, ["g"], "v").collect()}
    for g in {g for g, _ in values}:
        vs = sorted(v for gg, v in values if gg == g)
        assert medians[g] == vs[math.ceil(len(vs) / 2) - 1]


@SETTINGS
@given(values=st.lists(st.one_of(st.integers(-2**63, 2**63 - 1), st.integers(-10, 10)), min_size=1, max_size=40))
def test_value_ranks_on_64_bit_values(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = {r["v"]: r["below"] for r in value_ranks(df, [], "v").collect()}
    for v in set(values):
        assert got[v] == sum(1 for x in values if x < v)
