"""Every query with reference SQL returns the same rows as DuckDB running that SQL.

Runs on the regular small tables and on the odd copy (NULLs, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from campaignscope.plans import answers, campaigns, clients, ingest, quality, reports, responses, segments, statistics
from helpers import assert_same, duckdb_rows, spark_rows

CASES = [
    (segments.rate_by_age_marital, segments.RATE_BY_AGE_MARITAL_SQL),
    (segments.first_contact_by_age, segments.FIRST_CONTACT_BY_AGE_SQL),
    (segments.feature_spread_details, segments.FEATURE_SPREAD_DETAILS_SQL),
    (segments.segment_lift, segments.SEGMENT_LIFT_SQL),
    (segments.contact_age_bands, segments.CONTACT_AGE_BANDS_SQL),
    (segments.subscriber_extract, segments.SUBSCRIBER_EXTRACT_SQL),
    (segments.segment_extract, segments.SEGMENT_EXTRACT_SQL),
    (segments.first_contact_subscribers, segments.FIRST_CONTACT_SUBSCRIBERS_SQL),
    (segments.age_histogram, segments.AGE_HISTOGRAM_SQL),
    (segments.rate_by_contact_count, segments.RATE_BY_CONTACT_COUNT_SQL),
    (segments.rate_by_feature, segments.RATE_BY_FEATURE_SQL),
    (segments.rate_by_feature_pair, segments.RATE_BY_FEATURE_PAIR_SQL),
    (segments.feature_verdicts_all, segments.FEATURE_VERDICTS_ALL_SQL),
    (segments.rate_by_hour_of_day, segments.RATE_BY_HOUR_OF_DAY_SQL),
    (segments.rate_by_month, segments.RATE_BY_MONTH_SQL),
]


for mod, fn_name, sql_name in [
    (statistics, "balance_summary_by_age_band", "BALANCE_SUMMARY_BY_AGE_BAND_SQL"),
    (statistics, "balance_summary_by_outcome", "BALANCE_SUMMARY_BY_OUTCOME_SQL"),
    (statistics, "duration_summary_by_outcome", "DURATION_SUMMARY_BY_OUTCOME_SQL"),
    (statistics, "balance_decile_rates", "BALANCE_DECILE_RATES_SQL"),
    (campaigns, "rate_by_campaign", "RATE_BY_CAMPAIGN_SQL"),
    (campaigns, "top_campaigns_by_subscribers", "TOP_CAMPAIGNS_BY_SUBSCRIBERS_SQL"),
    (campaigns, "daily_campaign_activity", "DAILY_CAMPAIGN_ACTIVITY_SQL"),
    (campaigns, "rolling_7day_rate", "ROLLING_7DAY_RATE_SQL"),
    (campaigns, "contacts_outside_campaign_window", "CONTACTS_OUTSIDE_CAMPAIGN_WINDOW_SQL"),
    (campaigns, "pending_outcomes", "PENDING_OUTCOMES_SQL"),
    (clients, "client_latest_profile", "CLIENT_LATEST_PROFILE_SQL"),
    (clients, "client_contact_history", "CLIENT_CONTACT_HISTORY_SQL"),
    (clients, "campaign_client_overlap", "CAMPAIGN_CLIENT_OVERLAP_SQL"),
    (quality, "data_quality_profile", "DATA_QUALITY_PROFILE_SQL"),
    (quality, "duplicate_contacts_report", "DUPLICATE_CONTACTS_REPORT_SQL"),
    (quality, "invalid_value_report", "INVALID_VALUE_REPORT_SQL"),
    (quality, "late_arrivals", "LATE_ARRIVALS_SQL"),
    (reports, "marketing_report_job", "MARKETING_REPORT_SQL"),
    (reports, "campaign_reports", "CAMPAIGN_REPORTS_SQL"),
    (reports, "monthly_reports", "MONTHLY_REPORTS_SQL"),
    (reports, "client_report", "CLIENT_REPORT_SQL"),
    (reports, "report_by_channel", "REPORT_BY_CHANNEL_SQL"),
    (reports, "best_band_by_campaign", "BEST_BAND_BY_CAMPAIGN_SQL"),
    (responses, "response_segments", "RESPONSE_SEGMENTS_SQL"),
    (responses, "campaign_attribution", "CAMPAIGN_ATTRIBUTION_SQL"),
    (responses, "restated_monthly_rates", "RESTATED_MONTHLY_RATES_SQL"),
    (responses, "earlier_outcome_verdicts", "EARLIER_OUTCOME_VERDICTS_SQL"),
    (responses, "next_campaign_targets", "NEXT_CAMPAIGN_TARGETS_SQL"),
    (responses, "subscription_curves", "SUBSCRIPTION_CURVES_SQL"),
    (responses, "expected_subscriptions", "EXPECTED_SUBSCRIPTIONS_SQL"),
    (ingest, "csv_column_types", "CSV_COLUMN_TYPES_SQL"),
    (answers, "outcome_summary", "OUTCOME_SUMMARY_SQL"),
    (answers, "age_summary", "AGE_SUMMARY_SQL"),
    (answers, "balance_summary", "BALANCE_SUMMARY_SQL"),
    (answers, "rate_by_age", "RATE_BY_AGE_SQL"),
    (answers, "rate_by_marital", "RATE_BY_MARITAL_SQL"),
    (answers, "age_matters", "AGE_MATTERS_SQL"),
    (answers, "marital_matters", "MARITAL_MATTERS_SQL"),
    (answers, "age_marital_matters", "AGE_MARITAL_MATTERS_SQL"),
    (answers, "best_first_contact_band", "BEST_FIRST_CONTACT_BAND_SQL"),
    (answers, "marital_filter", "MARITAL_FILTER_SQL"),
    (answers, "subscriber_ages_by_sql", "SUBSCRIBER_AGES_BY_SQL_SQL"),
    (answers, "csv_round_trip", "CSV_ROUND_TRIP_SQL"),
]:
    CASES.append((getattr(mod, fn_name), getattr(mod, sql_name)))


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, dataset, query, sql):
    folder = data_root / dataset if (data_root / dataset).exists() else data_root.parent / dataset
    if not folder.exists():
        pytest.skip(f"no {dataset} tables")
    df = query(spark, str(folder))
    assert_same(spark_rows(df), duckdb_rows(folder, sql, df.columns))
