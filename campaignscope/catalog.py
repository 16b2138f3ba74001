"""Catalog of the batch queries by name, each a function of (spark, tables folder)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import answers, campaigns, clients, ingest, models, quality, reports, responses, segments, statistics, tables

QueryFunction = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, QueryFunction] = {
    fn.__name__: fn
    for fn in (
        answers.outcome_summary, answers.age_summary, answers.balance_summary, answers.rate_by_age,
        answers.rate_by_marital, answers.age_matters, answers.marital_matters, answers.age_marital_matters,
        answers.best_first_contact_band, answers.marital_filter, answers.subscriber_ages_by_sql,
        answers.csv_round_trip,
        segments.rate_by_age_marital, segments.first_contact_by_age, segments.feature_spread_details,
        segments.segment_lift, segments.feature_chi_square, segments.contact_age_bands,
        segments.subscriber_extract, segments.segment_extract, segments.first_contact_subscribers,
        segments.age_histogram, segments.rate_by_contact_count, segments.rate_by_feature,
        segments.rate_by_feature_pair, segments.feature_verdicts_all, segments.rate_by_hour_of_day,
        segments.rate_by_month,
        statistics.balance_summary_by_age_band, statistics.balance_summary_by_outcome,
        statistics.duration_summary_by_outcome, statistics.balance_decile_rates,
        statistics.approx_balance_median, statistics.approx_balance_quantiles,
        statistics.approx_duration_percentiles_by_outcome, statistics.approx_distinct_clients_by_campaign,
        campaigns.rate_by_campaign, campaigns.top_campaigns_by_subscribers, campaigns.daily_campaign_activity,
        campaigns.rolling_7day_rate, campaigns.contacts_outside_campaign_window, campaigns.pending_outcomes,
        clients.client_latest_profile, clients.client_contact_history, clients.campaign_client_overlap,
        quality.data_quality_profile, quality.duplicate_contacts_report, quality.invalid_value_report,
        quality.late_arrivals, quality.contacts_normalized,
        reports.campaign_reports, reports.monthly_reports, reports.best_band_by_campaign, reports.client_report,
        reports.report_by_channel,
        responses.response_segments, responses.campaign_attribution, responses.restated_monthly_rates,
        responses.earlier_outcome_verdicts, responses.next_campaign_targets,
        ingest.contacts_csv_ingest, ingest.contacts_csv_quarantine, ingest.csv_file_validation, ingest.csv_column_types,
        ingest.marketing_report_csv,
        tables.contacts_current_upsert, tables.contacts_archive_by_month, tables.daily_rates_incremental,
        models.subscription_propensity_model, models.client_kmeans_segments, models.learned_feature_importance,
    )
}
QUERIES["marketing_report"] = reports.marketing_report_job
