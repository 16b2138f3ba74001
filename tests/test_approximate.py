"""Approximate answers stay within their stated error of the exact ones."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest

from campaignscope.plans import statistics


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def current_rows(request, data_root):
    folder = data_root / request.param if (data_root / request.param).exists() else data_root.parent / request.param
    t = pq.read_table(folder / "contacts.parquet", columns=["contact_id", "revision", "client_id", "campaign_id",
                                                             "balance", "duration", "y"]).to_pylist()
    best = {}
    for r in t:
        if r["contact_id"] not in best or r["revision"] > best[r["contact_id"]]["revision"]:
            best[r["contact_id"]] = r
    return str(folder), list(best.values())


def _within(values, b, p, eps):
    n = len(values)
    at_most = sum(1 for v in values if v <= b)
    below = sum(1 for v in values if v < b)
    return b in values and at_most >= (p - eps) * n and below <= (p + eps) * n


def test_balance_median_and_quantiles(spark, current_rows):
    folder, rows = current_rows
    balances = [r["balance"] for r in rows if r["balance"] is not None]
    med = statistics.approx_balance_median(spark, folder).first()
    assert med["n"] == len(balances)
    assert _within(balances, med["approx_median"], 0.5, 0.001)
    qs = sorted((r["probability"], r["balance"]) for r in statistics.approx_balance_quantiles(spark, folder).collect())
    assert [p for p, _ in qs] == list(statistics.QUANTILE_PROBABILITIES)
    assert all(_within(balances, b, p, 0.001) for p, b in qs)
    assert [b for _, b in qs] == sorted(b for _, b in qs)


def test_duration_percentiles_by_outcome(spark, current_rows):
    folder, rows = current_rows
    got = statistics.approx_duration_percentiles_by_outcome(spark, folder).collect()
    assert {r["y"] for r in got} == {r["y"] for r in rows}
    for r in got:
        durations = [x["duration"] for x in rows if x["y"] == r["y"]]
        assert r["rows"] == len(durations)
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _within(durations, r[col], p, 0.005)
        assert r["p50"] <= r["p90"] <= r["p99"]


def test_distinct_clients_by_campaign(spark, current_rows):
    folder, rows = current_rows
    exact = {}
    for r in rows:
        exact.setdefault(r["campaign_id"], set()).add(r["client_id"])
    got = {r["campaign_id"]: r for r in statistics.approx_distinct_clients_by_campaign(spark, folder).collect()}
    assert set(got) == set(exact)
    for cid, clients in exact.items():
        approx = got[cid]["clients_approx"]
        if len(clients) <= 100:
            assert approx == len(clients)
        else:
            assert math.isclose(approx, len(clients), rel_tol=0.05)
        assert got[cid]["contacts"] == sum(1 for r in rows if r["campaign_id"] == cid)
