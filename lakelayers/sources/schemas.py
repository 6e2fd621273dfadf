"""Declared schemas of the raw inputs and of every layer table.

Timestamps carry no time zone (timestamp_ntz). Partition columns come last.
"""

from __future__ import annotations

from pyspark.sql import types as T

NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_ORDERS = _schema(
    ("order_id", T.LongType()), ("customer_id", T.LongType()), ("order_date", T.StringType()),
    ("amount", T.StringType()), ("status", T.StringType()), ("updated_at", NTZ),
    ("landed_at", NTZ))
RAW_ORDERS_REQUIRED = ["order_id", "customer_id", "order_date", "amount", "status",
                       "updated_at", "landed_at"]

RAW_CUSTOMERS = _schema(
    ("customer_id", T.LongType()), ("name", T.StringType()), ("email", T.StringType()),
    ("country", T.StringType()), ("updated_at", NTZ), ("landed_at", NTZ))
RAW_CUSTOMERS_REQUIRED = ["customer_id", "name", "email", "country", "updated_at", "landed_at"]

ORDER_STATUSES = _schema(
    ("status_code", T.StringType()), ("status_label", T.StringType()),
    ("is_terminal", T.BooleanType()), ("sort_order", T.IntegerType()))

LEGACY_FACT_ORDERS = _schema(
    ("order_id", T.LongType()), ("customer_id", T.LongType()), ("order_date", T.DateType()),
    ("amount", T.DecimalType(18, 2)), ("status_code", T.StringType()),
    ("date_partition", T.DateType()))

LEGACY_KPI_SALES = _schema(
    ("date_ref", T.DateType()), ("batch_id", T.StringType()), ("revenue", T.DecimalType(18, 2)),
    ("order_count", T.LongType()), ("loaded_at", NTZ))

_AUDIT = [("_loaded_at", NTZ), ("_run_id", T.StringType())]
_DAY_PARTS = [("year", T.IntegerType()), ("month", T.IntegerType()), ("day", T.IntegerType())]
_MONTH_PARTS = [("year", T.IntegerType()), ("month", T.IntegerType())]

# Stored Bronze keeps the raw landed_at: it orders versions that share a change time.
BRONZE_ORDERS = _schema(
    ("order_id", T.LongType()), ("customer_id", T.LongType()), ("order_date", T.DateType()),
    ("amount", T.StringType()), ("status", T.StringType()), ("updated_at", NTZ),
    ("landed_at", NTZ), *_AUDIT, *_DAY_PARTS)

BRONZE_CUSTOMERS = _schema(
    ("customer_id", T.LongType()), ("name", T.StringType()), ("email", T.StringType()),
    ("country", T.StringType()), ("updated_at", NTZ), ("landed_at", NTZ), *_AUDIT, *_DAY_PARTS)

SILVER_ORDERS = _schema(
    ("order_id", T.LongType()), ("customer_id", T.LongType()), ("order_date", T.DateType()),
    ("amount", T.DecimalType(18, 2)), ("status_code", T.StringType()),
    ("status_label", T.StringType()), ("updated_at", NTZ), *_AUDIT, *_DAY_PARTS)

SILVER_CUSTOMERS = _schema(
    ("customer_id", T.LongType()), ("name", T.StringType()), ("email", T.StringType()),
    ("email_masked", T.StringType()), ("country", T.StringType()), ("updated_at", NTZ),
    *_AUDIT, *_DAY_PARTS)

GOLD_DAILY_SALES = _schema(
    ("order_date", T.DateType()), ("order_count", T.LongType()), ("customer_count", T.LongType()),
    ("revenue", T.DecimalType(28, 2)), ("avg_basket", T.DecimalType(22, 2)),
    ("validated_revenue", T.DecimalType(28, 2)), ("cancelled_count", T.LongType()),
    ("cancellation_pct", T.DecimalType(5, 2)), ("_loaded_at", NTZ), *_MONTH_PARTS)

GOLD_CUSTOMER_MONTHLY = _schema(
    ("customer_id", T.LongType()), ("customer_name", T.StringType()), ("country", T.StringType()),
    ("month_start", T.DateType()), ("order_count", T.LongType()), ("revenue", T.DecimalType(28, 2)),
    ("avg_basket", T.DecimalType(22, 2)), ("first_order_date", T.DateType()),
    ("last_order_date", T.DateType()), ("cancelled_count", T.LongType()), ("_loaded_at", NTZ),
    *_MONTH_PARTS)

# Silver orders kept by business date: one current row per order.
SILVER_ORDERS_BY_DATE = _schema(
    ("order_id", T.LongType()), ("customer_id", T.LongType()), ("order_date", T.DateType()),
    ("amount", T.DecimalType(18, 2)), ("status_code", T.StringType()),
    ("status_label", T.StringType()), ("updated_at", NTZ), *_DAY_PARTS)

DAY_PARTITIONS = ["year", "month", "day"]
MONTH_PARTITIONS = ["year", "month"]

LAYER_TABLES = {
    "bronze_orders": (BRONZE_ORDERS, DAY_PARTITIONS),
    "bronze_customers": (BRONZE_CUSTOMERS, DAY_PARTITIONS),
    "silver_orders": (SILVER_ORDERS, DAY_PARTITIONS),
    "silver_customers": (SILVER_CUSTOMERS, DAY_PARTITIONS),
    "gold_daily_sales": (GOLD_DAILY_SALES, MONTH_PARTITIONS),
    "gold_customer_monthly": (GOLD_CUSTOMER_MONTHLY, MONTH_PARTITIONS),
}


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
