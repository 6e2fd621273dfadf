"""The single-operator jobs over the small tables, with exact expectations where cheap."""

import pytest
from pyspark.sql import functions as F

from lakelayers.plans import expected_sql as R
from lakelayers.plans import primitives as P
from lakelayers.sources.readers import Sources
from oracle import assert_same

FAST = ["source_scan", "day_partition_columns_job", "month_partition_columns_job",
        "project_columns", "audit_columns", "reject_null_rows", "trailing_days_filter",
        "lookup_with_fallback_job", "fact_dimension_join", "semi_join", "anti_join",
        "versioned_left_join", "scalar_subquery", "grouped_aggregates", "count_distinct",
        "conditional_aggregates", "global_aggregate_having", "distinct_dates",
        "deduplicate_latest_job", "ordered_report", "labelled_union", "normalize_string_job",
        "normalize_email_job", "mask_email_job", "lenient_casts", "null_handling",
        "month_truncation", "date_arithmetic", "safe_percentage", "bronze_orders",
        "bronze_customers", "silver_orders", "silver_customers", "gold_daily_sales",
        "gold_customer_monthly"]


@pytest.mark.parametrize("name", FAST)
def test_primitive_runs(spark, sf0001, name):
    df = getattr(P, name)(spark, sf0001)
    df.write.format("noop").mode("overwrite").save()


def test_dynamic_overwrite_ends_equal_to_full_load(spark, sf0001):
    raw = Sources(spark, sf0001).raw_orders()
    df = P.dynamic_partition_overwrite(spark, sf0001)
    assert df.count() == raw.count()
    a = sorted(df.select("order_id", "updated_at", "landed_at").collect(), key=str)
    b = sorted(raw.select("order_id", "updated_at", "landed_at").collect(), key=str)
    assert a == b


def test_partition_filter_returns_the_month(spark, sf0001):
    raw = Sources(spark, sf0001).raw_orders()
    expected = raw.where((F.year("updated_at") == 2024) & (F.month("updated_at") == 12)).count()
    assert P.partition_filter(spark, sf0001).count() == expected


def test_scalar_subquery_matches_two_step(spark, sf0001):
    raw = Sources(spark, sf0001).raw_orders()
    mark = raw.agg(F.max("updated_at")).first()[0]
    import datetime as dt
    expected = raw.where(F.col("updated_at") >= F.lit(
        (mark - dt.timedelta(days=3)).isoformat(sep=" ")).cast("timestamp_ntz")).count()
    assert P.scalar_subquery(spark, sf0001).count() == expected


# Each single-operator job against its expected-result SQL, on the small
# tables and on the odd tables (nulls, repeated rows, repeated keys).
SQL_CASES = {
    "source_scan": (P.source_scan, R.RAW_ORDERS_SCAN_SQL),
    "partitioned_scan": (P.partitioned_scan, R.BRONZE_ORDERS_SQL),
    "dynamic_partition_overwrite": (P.dynamic_partition_overwrite, R.BRONZE_ORDERS_SQL),
    "day_partition_columns": (P.day_partition_columns_job, R.DAY_PARTITION_COLUMNS_SQL),
    "month_partition_columns": (P.month_partition_columns_job, R.MONTH_PARTITION_COLUMNS_SQL),
    "project_columns": (P.project_columns, R.PROJECT_COLUMNS_SQL),
    "reject_null_rows": (P.reject_null_rows, R.COMPLETE_ORDER_ROWS_SQL),
    "trailing_days_filter": (P.trailing_days_filter, R.TRAILING_DAYS_SQL),
    "partition_filter": (P.partition_filter, R.BRONZE_ORDERS_MONTH_SQL),
    "lookup_with_fallback": (P.lookup_with_fallback_job, R.STATUS_LABELS_SQL),
    "fact_dimension_join": (P.fact_dimension_join, R.ORDERS_WITH_CUSTOMER_SQL),
    "semi_join": (P.semi_join, R.CHANGED_DATE_ROWS_SQL),
    "anti_join": (P.anti_join, R.CUSTOMERS_WITHOUT_ORDERS_SQL),
    "versioned_left_join": (P.versioned_left_join, R.DAY_KEYS_REACHING_SILVER_SQL),
    "scalar_subquery": (P.scalar_subquery, R.ROWS_AFTER_OWN_CUTOFF_SQL),
    "grouped_aggregates": (P.grouped_aggregates, R.AMOUNT_BY_STATUS_SQL),
    "count_distinct": (P.count_distinct, R.DISTINCT_KEYS_BY_MONTH_SQL),
    "conditional_aggregates": (P.conditional_aggregates, R.VALIDATED_AND_CANCELLED_SQL),
    "global_aggregate_having": (P.global_aggregate_having, R.EMPTY_MONTH_SQL),
    "distinct_dates": (P.distinct_dates, R.CHANGE_DAYS_SQL),
    "deduplicate_latest": (P.deduplicate_latest_job, R.NEWEST_RAW_ROW_SQL),
    "labelled_union": (P.labelled_union, R.LEGACY_AND_SILVER_COUNTS_SQL),
    "normalize_string": (P.normalize_string_job, R.NORMALIZED_STATUS_SQL),
    "normalize_email": (P.normalize_email_job, R.NORMALIZED_EMAIL_SQL),
    "mask_email": (P.mask_email_job, R.MASKED_EMAIL_SQL),
    "lenient_casts": (P.lenient_casts, R.LENIENT_CASTS_SQL),
    "null_handling": (P.null_handling, R.NULL_DEFAULTS_SQL),
    "month_truncation": (P.month_truncation, R.ORDER_MONTH_SQL),
    "date_arithmetic": (P.date_arithmetic, R.DAY_OFFSETS_SQL),
    "safe_percentage": (P.safe_percentage, R.REJECTED_SHARE_BY_DAY_SQL),
    "bronze_customers": (P.bronze_customers, R.BRONZE_CUSTOMERS_SQL),
    "silver_orders": (P.silver_orders, R.SILVER_ORDERS_SQL),
    "silver_customers": (P.silver_customers, R.SILVER_CUSTOMERS_SQL),
    "gold_daily_sales": (P.gold_daily_sales, R.GOLD_DAILY_SALES_SQL),
    "gold_customer_monthly": (P.gold_customer_monthly, R.GOLD_CUSTOMER_MONTHLY_SQL),
}


@pytest.mark.parametrize("name", list(SQL_CASES))
def test_primitive_matches_sql(spark, sf0001, name):
    fn, sql = SQL_CASES[name]
    assert_same(fn(spark, sf0001), sf0001, sql)


@pytest.mark.parametrize("name", ["semi_join", "anti_join", "deduplicate_latest",
                                  "grouped_aggregates", "null_handling", "safe_percentage",
                                  "silver_orders", "gold_customer_monthly"])
def test_primitive_matches_sql_on_odd_rows(spark, odd, name):
    fn, sql = SQL_CASES[name]
    assert_same(fn(spark, odd), odd, sql)
