"""Physical plans: pruned scans, no cross joins, no Python in the hot path, one exchange per key."""

from __future__ import annotations

import re

import pytest

from campaignscope.operators import current
from campaignscope.plans import campaigns, clients, quality, reports, segments, statistics, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    segments.rate_by_age_marital, segments.feature_spread_details, segments.rate_by_feature_pair,
    statistics.balance_summary_by_outcome, statistics.balance_decile_rates, campaigns.rolling_7day_rate,
    campaigns.rate_by_campaign, clients.client_contact_history, clients.campaign_client_overlap,
    reports.best_band_by_campaign,
], ids=lambda f: f.__name__)
def test_no_cross_join_and_no_python(spark, data_root, query):
    plan = _plan(query(spark, str(data_root / "sf0.001")))
    for node in ("NestedLoopJoin", "CartesianProduct", "EvalPython", "FlatMapGroupsInPandas"):
        assert node not in plan, node


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(segments.rate_by_age_marital(spark, str(data_root / "sf0.001")))
    schemas = set(re.findall(r"ReadSchema: struct<([^>]*)>", plan))
    assert schemas, plan
    for schema in schemas:
        names = {field.split(":")[0] for field in schema.split(",")}
        assert names <= {"contact_id", "revision", "age", "marital", "balance", "campaign", "y"}
        assert "agent_note" not in names


def test_deduplication_shuffles_once_by_contact(spark, data_root):
    plan = _plan(segments.current(spark, str(data_root / "sf0.001"), ["age", "y"]))
    assert plan.count("Exchange hashpartitioning(contact_id") == 1
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("query", [tables.contacts_current_upsert, quality.contacts_normalized], ids=lambda f: f.__name__)
def test_contacts_are_sorted_only_after_the_shuffle(spark, data_root, query):
    """A task that reads a file split would hold all its rows in memory to sort them."""
    above, _, below = _plan(query(spark, str(data_root / "sf0.001"))).partition("Exchange hashpartitioning(contact_id")
    assert "Sort [contact_id" in above and "FileScan parquet" in below
    assert "Sort [" not in below and "WindowGroupLimit" not in below


def test_wide_contacts_are_sorted_in_tasks_of_bounded_size(spark, data_root, monkeypatch):
    """A large table is dealt to more tasks than the session's shuffle partitions."""
    monkeypatch.setattr(current, "ROWS_PER_TASK", 10)
    folder = str(data_root / "sf0.001")
    tasks = -(-spark.read.parquet(f"{folder}/contacts.parquet").count() // 10)
    plan = _plan(quality.contacts_normalized(spark, folder))
    assert re.findall(r"Exchange hashpartitioning\(contact_id#\d+L?, (\d+)\)", plan) == [str(tasks)]


def test_profile_counts_values_in_tasks_of_bounded_size(spark, data_root):
    """A task holds the distinct values of its rows, so rows are dealt anew before they are counted."""
    below = _plan(quality.data_quality_profile(spark, str(data_root / "sf0.001"))).rpartition("HashAggregate(")[2]
    assert "REBALANCE_PARTITIONS_BY_NONE" in below
