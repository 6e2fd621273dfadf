"""Each query against its expected-result SQL at sf0.01 (DuckDB over the same Parquet files)."""

import pytest

from lakelayers.plans import analytics, audits, checks, primitives, reports, runs, upsert
from lakelayers.plans import expected_sql as R
from oracle import assert_same

CASES = {
    "check_not_null": (checks.check_not_null, R.CHECK_NOT_NULL_SQL),
    "check_unique": (checks.check_unique, R.CHECK_UNIQUE_SQL),
    "check_orphan_keys": (checks.check_orphan_keys, R.CHECK_ORPHAN_KEYS_SQL),
    "check_aggregate_coverage": (checks.check_aggregate_coverage, R.CHECK_AGGREGATE_COVERAGE_SQL),
    "check_rejection_rate": (checks.check_rejection_rate, R.CHECK_REJECTION_RATE_SQL),
    "check_partition_not_empty": (checks.check_partition_not_empty,
                                  R.CHECK_PARTITION_NOT_EMPTY_SQL),
    "recent_load_audit": (reports.recent_load_audit, R.RECENT_LOAD_AUDIT_SQL),
    "layer_key_delta": (reports.layer_key_delta, R.LAYER_KEY_DELTA_SQL),
    "revenue_trend": (reports.revenue_trend, R.REVENUE_TREND_SQL),
    "volume_reconciliation": (reports.volume_reconciliation, R.VOLUME_RECONCILIATION_SQL),
    "aggregate_reconciliation": (reports.aggregate_reconciliation,
                                 R.AGGREGATE_RECONCILIATION_SQL),
    "migration_acceptance": (reports.migration_acceptance, R.MIGRATION_ACCEPTANCE_SQL),
    "legacy_fact_diff": (reports.legacy_fact_diff, R.LEGACY_FACT_DIFF_SQL),
    "daily_revenue_signoff": (reports.daily_revenue_signoff, R.DAILY_REVENUE_SIGNOFF_SQL),
    "cohort_retention": (analytics.cohort_retention, R.COHORT_RETENTION_SQL),
    "high_water_mark": (audits.high_water_mark, R.HIGH_WATER_MARK_SQL),
    "incremental_filter": (audits.incremental_filter, R.INCREMENTAL_FILTER_SQL),
    "affected_partition_reload": (audits.affected_partition_reload,
                                  R.AFFECTED_PARTITION_RELOAD_SQL),
    "month_recompute_window": (audits.month_recompute_window, R.MONTH_RECOMPUTE_WINDOW_SQL),
    "stale_gold_months": (audits.stale_gold_months, R.STALE_GOLD_MONTHS_SQL),
    "late_row_audit": (audits.late_row_audit, R.LATE_ROW_AUDIT_SQL),
    "boundary_day_loss_audit": (audits.boundary_day_loss_audit, R.BOUNDARY_DAY_LOSS_AUDIT_SQL),
    "first_seen_date": (audits.first_seen_date, R.FIRST_SEEN_DATE_SQL),
    "change_age_profile": (audits.change_age_profile, R.CHANGE_AGE_PROFILE_SQL),
    "lookback_sizing": (audits.lookback_sizing, R.LOOKBACK_SIZING_SQL),
    "daily_backfill_replay": (audits.daily_backfill_replay, R.DAILY_BACKFILL_REPLAY_SQL),
    "customer_lifetime_summary": (analytics.customer_lifetime_summary,
                                  R.CUSTOMER_LIFETIME_SUMMARY_SQL),
    "country_monthly_revenue": (analytics.country_monthly_revenue, R.COUNTRY_MONTHLY_REVENUE_SQL),
    "order_lifecycle_durations": (analytics.order_lifecycle_durations,
                                  R.ORDER_LIFECYCLE_DURATIONS_SQL),
    "invalid_status_transitions": (analytics.invalid_status_transitions,
                                   R.INVALID_STATUS_TRANSITIONS_SQL),
    "inactive_customers": (analytics.inactive_customers, R.INACTIVE_CUSTOMERS_SQL),
    "customer_history_snapshot": (analytics.customer_history_snapshot,
                                  R.CUSTOMER_HISTORY_SNAPSHOT_SQL),
    "orders_with_customer_as_of": (analytics.orders_with_customer_as_of,
                                   R.ORDERS_WITH_CUSTOMER_AS_OF_SQL),
    "top_customers_monthly": (analytics.top_customers_monthly, R.TOP_CUSTOMERS_MONTHLY_SQL),
    "unknown_status_codes": (analytics.unknown_status_codes, R.UNKNOWN_STATUS_CODES_SQL),
    "silver_rejects": (analytics.silver_rejects, R.SILVER_REJECTS_SQL),
    "incremental_refresh_run": (runs.incremental_refresh_run, R.INCREMENTAL_REFRESH_RUN_SQL),
    "windowed_gold_refresh": (runs.windowed_gold_refresh, R.WINDOWED_GOLD_REFRESH_SQL),
    "business_date_upsert": (upsert.business_date_upsert, R.BUSINESS_DATE_UPSERT_SQL),
}


@pytest.mark.parametrize("name", list(CASES))
def test_query_matches_sql(spark, sf001, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.slow
def test_refresh_consistency_matches_sql(spark, sf001):
    assert_same(runs.refresh_consistency_check(spark, sf001), sf001,
                R.REFRESH_CONSISTENCY_CHECK_SQL)


# Queries whose answers depend on versions that move an order to another
# business date or carry no readable date, on the odd tables.
@pytest.mark.parametrize("name", ["revenue_trend", "migration_acceptance",
                                  "business_date_upsert", "change_age_profile",
                                  "daily_revenue_signoff", "cohort_retention"])
def test_query_matches_sql_on_odd_rows(spark, odd, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, odd), odd, sql)


# Reports that promise an order: what they are sorted by, and whether it falls.
SORTED = {
    "recent_load_audit": (reports.recent_load_audit, ["year", "month", "day"], True),
    "layer_key_delta": (reports.layer_key_delta, ["day"], False),
    "revenue_trend": (reports.revenue_trend, ["order_date"], True),
    "aggregate_reconciliation": (reports.aggregate_reconciliation, ["gap_pct"], True),
    "ordered_report": (primitives.ordered_report, ["revenue"], True),
}


@pytest.mark.parametrize("name", list(SORTED))
def test_report_is_sorted(spark, sf001, name):
    fn, columns, falling = SORTED[name]
    keys = [tuple(r[c] for c in columns) for r in fn(spark, sf001).collect()]
    keys = [k for k in keys if None not in k]
    assert len(set(keys)) > 1
    assert keys == sorted(keys, reverse=falling)
