"""Text normalisation and the chi-square test against plain-Python versions."""

from __future__ import annotations

import math
import unicodedata

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from campaignscope.operators.rates import _chi_square_sf
from campaignscope.plans import quality, segments
from helpers import canonical

TEXT = ("job", "marital", "education", "credit_default", "housing", "loan", "contact", "month", "poutcome", "y")


def _clean(v):
    if v is None:
        return None
    v = unicodedata.normalize("NFKC", v).replace("\u00a0", " ").strip().lower()
    return v or None


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = data_root / request.param
    return path if path.exists() else data_root.parent / request.param


def _current(folder):
    rows = pq.read_table(folder / "contacts.parquet").to_pylist()
    best = {}
    for r in rows:
        if r["contact_id"] not in best or r["revision"] > best[r["contact_id"]]["revision"]:
            best[r["contact_id"]] = r
    return best


def test_normalized_matches_python(spark, folder):
    best = _current(folder)
    got = {r["contact_id"]: r.asDict() for r in quality.contacts_normalized(spark, str(folder)).collect()}
    assert set(got) == set(best)
    for cid, r in best.items():
        for c in TEXT:
            want = _clean(r[c])
            if c == "marital" and want not in ("single", "married", "divorced", "unknown"):
                want = None
            if c == "y" and want not in ("yes", "no"):
                want = None
            assert got[cid][c] == want, (cid, c, r[c])
        assert canonical(got[cid]["balance"]) == canonical(r["balance"])


def test_normalizing_twice_changes_nothing():
    samples = ["  Married ", "ＳＩＮＧＬＥ", "[single]", "", None, "Célibataire", "yes "]
    once = [_clean(s) for s in samples]
    assert [_clean(s) for s in once] == once


def test_chi_square_matches_python(spark, folder):
    best = _current(folder)
    bands = [("early", 18, 24), ("middle", 25, 54), ("senior", 55, 64), ("retired", 65, 10**6)]

    def band(age):
        for name, lo, hi in bands:
            if age is not None and lo <= age <= hi:
                return name
        return None

    def stat(key):
        cells = {}
        for r in best.values():
            k = key(r)
            if k is None:
                continue
            s, t = cells.get(k, (0, 0))
            cells[k] = (s + (r["y"] == "yes"), t + 1)
        grand = sum(t for _, t in cells.values())
        yes = sum(s for s, _ in cells.values())
        if len(cells) < 2 or yes in (0, grand):
            return len(cells), None, None
        chi = 0.0
        for s, t in cells.values():
            for obs, cls in ((s, yes), (t - s, grand - yes)):
                exp = t * cls / grand
                chi += (obs - exp) ** 2 / exp
        return len(cells), chi, len(cells) - 1

    statuses = ("single", "married", "divorced")
    expected = {
        "age": stat(lambda r: band(r["age"])),
        "marital": stat(lambda r: r["marital"] if r["marital"] in statuses else None),
        "age_marital": stat(lambda r: (band(r["age"]), r["marital"]) if band(r["age"]) and r["marital"] in statuses else None),
    }
    for r in segments.feature_chi_square(spark, str(folder)).collect():
        cells, chi, dof = expected[r["feature"]]
        assert r["cells"] == cells and r["dof"] == dof
        assert (chi is None and r["chi_square"] is None) or math.isclose(r["chi_square"], chi, rel_tol=1e-9)
        if chi is not None:
            assert math.isclose(r["p_value"], _chi_square_sf(chi, dof), rel_tol=1e-12)


@pytest.mark.parametrize("x,dof,p", [(3.841458820694124, 1, 0.05), (5.991464547107979, 2, 0.05),
                                     (7.814727903251178, 3, 0.05), (19.67513757268249, 11, 0.05),
                                     (0.0, 4, 1.0), (50.0, 3, 7.98918e-11)])
def test_chi_square_tail_known_values(x, dof, p):
    assert math.isclose(_chi_square_sf(x, dof), p, rel_tol=1e-3)


@pytest.mark.parametrize("outcome", ["yes", "no"])
def test_chi_square_without_a_class_is_null(spark, folder, tmp_path, outcome):
    contacts = spark.read.parquet(f"{folder}/contacts.parquet").withColumn("y", F.lit(outcome))
    contacts.write.parquet(str(tmp_path / "contacts.parquet"))
    found = segments.feature_chi_square(spark, str(tmp_path)).collect()
    assert len(found) == 3 and all(r["chi_square"] is None and r["p_value"] is None for r in found)


def test_normalizing_reads_contacts_once_without_joins(spark, folder):
    plan = quality.contacts_normalized(spark, str(folder))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan
