"""Expected results as SQL (DuckDB dialect), used to test the Spark plans.

Each constant is a self-contained query over the raw tables registered as
views under their own names (raw_orders, raw_customers, order_statuses,
legacy_fact_orders, legacy_kpi_sales). Run stamps (_loaded_at, _run_id) are
left out since they belong to a run, not to the data.

Half-up rounding is written in integer arithmetic, as in the Spark plans:
round(s / n, 2) = sign(s) * ((2 * |s| * 100 + n) // (2 * n)) / 100.
"""

# Newest clean version per order.
SILVER_ORDERS_SQL = r"""
SELECT order_id, customer_id, order_date, amount, c.status_code,
       coalesce(s.status_label, c.status) AS status_label, updated_at,
       CAST(year(updated_at) AS INTEGER) AS year, CAST(month(updated_at) AS INTEGER) AS month,
       CAST(day(updated_at) AS INTEGER) AS day
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
            landed_at DESC NULLS LAST, amount_text ASC NULLS LAST, status ASC NULLS LAST,
            order_date ASC NULLS LAST) AS rn
  FROM (
    SELECT order_id, customer_id,
           CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_date,
           CASE WHEN regexp_full_match(trim(amount, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) END AS amount,
           amount AS amount_text, upper(trim(status, ' ')) AS status_code, status,
           updated_at, landed_at
    FROM raw_orders WHERE customer_id IS NOT NULL AND amount IS NOT NULL) x) c
LEFT JOIN order_statuses s ON s.status_code = c.status_code
WHERE rn = 1
"""

# Newest clean version per customer; DuckDB's upper() keeps the capital sharp s,
# Unicode full case mapping (and Spark) gives 'SS'.
SILVER_CUSTOMERS_SQL = r"""
SELECT customer_id, name, email,
       CASE WHEN instr(email, '@') > 0
            THEN md5(split_part(email, '@', 1)) || '@' || split_part(email, '@', 2) END
         AS email_masked,
       country, updated_at,
       CAST(year(updated_at) AS INTEGER) AS year, CAST(month(updated_at) AS INTEGER) AS month,
       CAST(day(updated_at) AS INTEGER) AS day
FROM (
  SELECT customer_id, replace(upper(trim(name, ' ')), 'ẞ', 'SS') AS name,
         lower(trim(email, ' ')) AS email, replace(upper(trim(country, ' ')), 'ẞ', 'SS') AS country,
         updated_at,
         row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST,
            landed_at DESC NULLS LAST, email ASC NULLS LAST, name ASC NULLS LAST,
            country ASC NULLS LAST) AS rn
  FROM raw_customers WHERE customer_id IS NOT NULL) c
WHERE rn = 1
"""


def half_up(num: str, den: str, scale: int) -> str:
    """SQL for round_half_up(num / den, scale) with integer num and den."""
    f = 10 ** scale
    return (f"CASE WHEN ({den}) <> 0 THEN CAST(sign({num}) * sign({den}) * "
            f"((2 * abs(CAST({num} AS HUGEINT)) * {f} + abs(CAST({den} AS HUGEINT))) "
            f"// (2 * abs(CAST({den} AS HUGEINT)))) AS DECIMAL(38,0)) / {f}::DECIMAL(38,{scale}) END")


def mean_cents(amount: str = "amount") -> str:
    return half_up(f"sum({amount}) * 100", f"count({amount}) * 100", 2)


DAILY_MEASURES = f"""
  count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
  CAST(sum(amount) AS DECIMAL(28,2)) AS revenue,
  CAST({mean_cents()} AS DECIMAL(22,2)) AS avg_basket,
  CAST(coalesce(sum(CASE WHEN status_code = 'VALIDE' THEN amount END), 0) AS DECIMAL(28,2))
    AS validated_revenue,
  count(*) FILTER (WHERE status_code = 'ANNULE') AS cancelled_count,
  CAST({half_up("count(*) FILTER (WHERE status_code = 'ANNULE') * 100", "count(*)", 2)}
       AS DECIMAL(5,2)) AS cancellation_pct"""

GOLD_DAILY_SALES_SQL = f"""
WITH silver_orders AS ({SILVER_ORDERS_SQL})
SELECT order_date, {DAILY_MEASURES},
       CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month
FROM silver_orders GROUP BY order_date
"""

GOLD_CUSTOMER_MONTHLY_SELECT = f"""
SELECT o.customer_id, c.name AS customer_name, c.country,
       CAST(date_trunc('month', o.order_date) AS DATE) AS month_start,
       count(*) AS order_count, CAST(sum(o.amount) AS DECIMAL(28,2)) AS revenue,
       CAST({mean_cents("o.amount")} AS DECIMAL(22,2)) AS avg_basket,
       min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date,
       count(*) FILTER (WHERE o.status_code = 'ANNULE') AS cancelled_count,
       CAST(year(CAST(date_trunc('month', o.order_date) AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(date_trunc('month', o.order_date) AS DATE)) AS INTEGER) AS month
FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id
GROUP BY o.customer_id, c.name, c.country, CAST(date_trunc('month', o.order_date) AS DATE)
"""

GOLD_CUSTOMER_MONTHLY_SQL = (f"WITH silver_orders AS ({SILVER_ORDERS_SQL}), "
                             f"silver_customers AS ({SILVER_CUSTOMERS_SQL})\n"
                             + GOLD_CUSTOMER_MONTHLY_SELECT)


def _with(**ctes: str) -> str:
    return "WITH " + ",\n".join(f"{k} AS ({v})" for k, v in ctes.items())


_BASE = dict(silver_orders=SILVER_ORDERS_SQL)
_GOLD = dict(silver_orders=SILVER_ORDERS_SQL,
             gold_daily_sales="SELECT order_date, " + DAILY_MEASURES +
             " FROM silver_orders GROUP BY order_date")
_BOTH = dict(silver_orders=SILVER_ORDERS_SQL, silver_customers=SILVER_CUSTOMERS_SQL,
             gold_customer_monthly=GOLD_CUSTOMER_MONTHLY_SELECT)
_RAW_COLS = "order_id, customer_id, order_date, amount, status, updated_at, landed_at"
_ISO_DATE = ("CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
             "THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END")
_STATUS = "upper(trim(status, ' '))"

CHECK_NOT_NULL_SQL = f"SELECT {_RAW_COLS} FROM raw_orders WHERE customer_id IS NULL"

CHECK_UNIQUE_SQL = """
SELECT customer_id, count(*) AS occurrences FROM raw_customers
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1"""

CHECK_ORPHAN_KEYS_SQL = f"""
SELECT {_RAW_COLS} FROM raw_orders o
WHERE o.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)"""

CHECK_AGGREGATE_COVERAGE_SQL = _with(**_GOLD) + """
SELECT order_date, order_count FROM gold_daily_sales g
WHERE order_date IS NULL OR NOT EXISTS (
  SELECT 1 FROM silver_orders s WHERE s.order_date = g.order_date)"""

CHECK_REJECTION_RATE_SQL = _with(**_BASE) + """
SELECT n_source, n_target,
       CAST(round((n_source - n_target) * 100.0 / n_source, 2) AS DOUBLE) AS rejection_pct,
       5 AS threshold_pct
FROM (SELECT (SELECT count(DISTINCT order_id) FROM raw_orders) AS n_source,
             (SELECT count(DISTINCT order_id) FROM silver_orders) AS n_target)
WHERE n_source > 0 AND (n_source - n_target) * 100 > 5 * n_source"""

CHECK_PARTITION_NOT_EMPTY_SQL = _with(**_GOLD) + """
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month,
       count(g.order_count) AS row_count,
       count(g.order_count) = 0 AS failed
FROM (SELECT unnest(generate_series(DATE '2021-12-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS m) months
LEFT JOIN gold_daily_sales g ON date_trunc('month', g.order_date) = m
GROUP BY m"""

RECENT_LOAD_AUDIT_SQL = """
SELECT CAST(year(updated_at) AS INTEGER) AS year, CAST(month(updated_at) AS INTEGER) AS month,
       CAST(day(updated_at) AS INTEGER) AS day, count(*) AS row_count,
       max(landed_at) AS last_loaded_at
FROM raw_orders WHERE landed_at >= TIMESTAMP '2025-03-31 00:00:00'
GROUP BY 1, 2, 3"""

LAYER_KEY_DELTA_SQL = """
WITH b AS (SELECT DISTINCT CAST(updated_at AS DATE) AS day, order_id FROM raw_orders
           WHERE updated_at >= TIMESTAMP '2024-12-01' AND updated_at < TIMESTAMP '2025-01-01'
             AND order_id IS NOT NULL),
     s AS (SELECT DISTINCT order_id FROM raw_orders
           WHERE customer_id IS NOT NULL AND amount IS NOT NULL)
SELECT day, count(*) AS bronze_keys, count(s.order_id) AS silver_keys,
       count(*) - count(s.order_id) AS missing_keys
FROM b LEFT JOIN s USING (order_id) GROUP BY day"""

REVENUE_TREND_SQL = _with(**_GOLD) + """
SELECT order_date, order_count, revenue, avg_basket, cancellation_pct FROM gold_daily_sales
WHERE order_date >= DATE '2024-12-01'"""

VOLUME_RECONCILIATION_SQL = _with(**_BASE) + """
SELECT 'legacy' AS source, count(*) AS row_count, count(DISTINCT order_id) AS distinct_keys
FROM legacy_fact_orders WHERE date_partition = DATE '2024-12-02'
UNION ALL
SELECT 'silver', count(*), count(DISTINCT order_id) FROM silver_orders
WHERE CAST(updated_at AS DATE) = DATE '2024-12-02'"""

_GAP_PCT = half_up("abs(o.revenue_old - g.revenue) * 10000", "o.revenue_old * 100", 4)

AGGREGATE_RECONCILIATION_SQL = _with(**_GOLD) + f"""
, o AS (SELECT date_ref, sum(revenue) AS revenue_old FROM legacy_kpi_sales GROUP BY date_ref)
SELECT * FROM (
  SELECT o.date_ref, CAST(o.revenue_old AS DECIMAL(28,2)) AS revenue_old,
         g.revenue AS revenue_new,
         CAST(abs(o.revenue_old - g.revenue) AS DECIMAL(28,2)) AS absolute_gap,
         CAST({_GAP_PCT} AS DECIMAL(38,4)) AS gap_pct
  FROM o JOIN gold_daily_sales g ON g.order_date = o.date_ref)
WHERE gap_pct > 0.01"""

DAILY_REVENUE_SIGNOFF_SQL = _with(**_GOLD) + f"""
, old AS (SELECT date_ref, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue_old
          FROM legacy_kpi_sales GROUP BY date_ref)
, gaps AS (
  SELECT coalesce(o.date_ref, g.order_date) AS date_ref,
         CASE WHEN g.order_count IS NULL THEN 'old_only' WHEN o.date_ref IS NULL THEN 'new_only'
              ELSE 'both' END AS side,
         o.revenue_old, g.revenue AS revenue_new,
         CAST(abs(o.revenue_old - g.revenue) AS DECIMAL(28,2)) AS absolute_gap,
         CAST({_GAP_PCT} AS DECIMAL(38,4)) AS gap_pct
  FROM old o FULL JOIN gold_daily_sales g ON g.order_date = o.date_ref)
, judged AS (
  SELECT *, coalesce(absolute_gap = 0 OR absolute_gap * 10000 < abs(revenue_old), false) AS passes
  FROM gaps)
, streaks AS (
  SELECT *, count(*) FILTER (WHERE NOT passes) OVER (ORDER BY date_ref NULLS FIRST) AS streak FROM judged)
, counted AS (
  SELECT *, count(*) FILTER (WHERE passes) OVER (PARTITION BY streak ORDER BY date_ref NULLS FIRST)
    AS passing_dates FROM streaks)
SELECT date_ref, side, revenue_old, revenue_new, absolute_gap, gap_pct, passes, passing_dates,
       passing_dates >= 5 AS ready FROM counted"""

MIGRATION_ACCEPTANCE_SQL = _with(**_GOLD) + """
, o AS (SELECT date_ref, sum(revenue) AS revenue_old FROM legacy_kpi_sales GROUP BY date_ref)
, v AS (
  SELECT 'bronze_volume' AS indicator, (SELECT count(*) FROM legacy_fact_orders) AS old_value,
         (SELECT count(*) FROM raw_orders) AS new_value, 'block' AS rule, NULL AS thr
  UNION ALL SELECT 'silver_volume', (SELECT count(*) FROM legacy_fact_orders),
         (SELECT count(*) FROM silver_orders), 'investigate', 0.5
  UNION ALL SELECT 'daily_revenue', (SELECT sum(o.revenue_old) FROM o JOIN gold_daily_sales g
                                     ON g.order_date = o.date_ref),
         (SELECT sum(g.revenue) FROM o JOIN gold_daily_sales g ON g.order_date = o.date_ref),
         'investigate', 0.01
  UNION ALL SELECT 'distinct_customers',
         (SELECT count(DISTINCT customer_id) FROM legacy_fact_orders),
         (SELECT count(DISTINCT customer_id) FROM silver_orders), 'block', NULL)
SELECT indicator, CAST(old_value AS DECIMAL(38,2)) AS old_value,
       CAST(new_value AS DECIMAL(38,2)) AS new_value,
       CASE WHEN old_value <> 0 THEN CAST(abs(new_value - old_value) AS DOUBLE)
            / CAST(old_value AS DOUBLE) * 100 END AS gap_pct,
       CASE WHEN rule = 'block' THEN CASE WHEN new_value <> old_value THEN 'block' ELSE 'pass' END
            WHEN old_value = 0 THEN CASE WHEN new_value <> old_value THEN 'investigate' ELSE 'pass' END
            WHEN CAST(abs(new_value - old_value) AS DOUBLE) / CAST(old_value AS DOUBLE) * 100 >= thr
            THEN 'investigate' ELSE 'pass' END AS verdict
FROM v"""

LEGACY_FACT_DIFF_SQL = _with(**_BASE) + """
, l AS (SELECT order_id, count(*) AS legacy_rows, min(amount) AS legacy_amount,
               min(customer_id) AS c, min(order_date) AS d, min(status_code) AS s
        FROM legacy_fact_orders GROUP BY order_id)
SELECT * FROM (
  SELECT coalesce(l.order_id, n.order_id) AS order_id,
         CASE WHEN l.order_id IS NULL THEN 'missing_in_legacy'
              WHEN n.order_id IS NULL THEN 'missing_in_new'
              WHEN l.legacy_rows > 1 THEN 'duplicate_in_legacy'
              WHEN l.legacy_amount IS DISTINCT FROM n.amount OR l.c IS DISTINCT FROM n.customer_id
                OR l.d IS DISTINCT FROM n.order_date OR l.s IS DISTINCT FROM n.status_code
              THEN 'changed' END AS kind,
         coalesce(l.legacy_rows, 0) AS legacy_rows, l.legacy_amount, n.amount AS new_amount
  FROM l FULL OUTER JOIN silver_orders n ON l.order_id = n.order_id)
WHERE kind IS NOT NULL"""

HIGH_WATER_MARK_SQL = """
SELECT m AS max_updated_at, c AS cutoff, CAST(CAST(c AS DATE) AS TIMESTAMP) AS floored_cutoff
FROM (SELECT max(updated_at) AS m,
             coalesce(max(updated_at), TIMESTAMP '1900-01-01') - INTERVAL 3 DAY AS c
      FROM raw_orders WHERE landed_at < TIMESTAMP '2024-07-01')"""

INCREMENTAL_FILTER_SQL = f"""
SELECT {_RAW_COLS} FROM raw_orders
WHERE updated_at >= (SELECT CAST(CAST(coalesce(max(updated_at), TIMESTAMP '1900-01-01')
                             - INTERVAL 3 DAY AS DATE) AS TIMESTAMP)
                     FROM raw_orders WHERE landed_at < TIMESTAMP '2024-07-01')"""

AFFECTED_PARTITION_RELOAD_SQL = f"""
WITH r AS (SELECT *, {_ISO_DATE} AS business_date FROM raw_orders)
SELECT order_id, customer_id, business_date, amount, status, updated_at, landed_at FROM r
WHERE business_date IN (SELECT business_date FROM r WHERE updated_at >= TIMESTAMP '2024-12-29')
   OR (business_date IS NULL AND EXISTS (SELECT 1 FROM r WHERE business_date IS NULL
                                         AND updated_at >= TIMESTAMP '2024-12-29'))"""

_CHANGED = f"""
SELECT order_id, CAST(date_trunc('month', {_ISO_DATE}) AS DATE) AS month_start FROM raw_orders
WHERE landed_at >= TIMESTAMP '2024-07-01'
  AND updated_at >= (SELECT coalesce(max(updated_at), TIMESTAMP '1900-01-01') - INTERVAL 3 DAY
                     FROM raw_orders WHERE landed_at < TIMESTAMP '2024-07-01'
                       AND customer_id IS NOT NULL AND amount IS NOT NULL)"""
# The mart holds orders under the date of their current version, before the split and now.
_WINDOW = f"""
SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS month_start FROM ({SILVER_ORDERS_SQL})
WHERE order_date >= (SELECT CAST(date_trunc('month', coalesce(max(order_date), DATE '1900-01-01') - INTERVAL 3 DAY) AS DATE)
                     FROM ({SILVER_ORDERS_SQL.replace(
                         "FROM raw_orders", "FROM (SELECT * FROM raw_orders WHERE landed_at < TIMESTAMP '2024-07-01')")}))"""

MONTH_RECOMPUTE_WINDOW_SQL = f"""
SELECT DISTINCT 'changed' AS mode, month_start FROM ({_CHANGED})
UNION ALL SELECT 'window', month_start FROM ({_WINDOW})"""

STALE_GOLD_MONTHS_SQL = f"""
SELECT month_start, count(DISTINCT order_id) AS changed_orders FROM ({_CHANGED}) c
WHERE NOT EXISTS (SELECT 1 FROM ({_WINDOW}) w WHERE w.month_start IS NOT DISTINCT FROM c.month_start)
GROUP BY month_start"""

LATE_ROW_AUDIT_SQL = """
SELECT 'raw_orders' AS table_name, order_id AS key, updated_at, landed_at,
       epoch_us(landed_at - updated_at) / 3600e6 AS lateness_hours
FROM raw_orders WHERE updated_at IS NOT NULL AND landed_at - updated_at > INTERVAL 3 DAY
UNION ALL
SELECT 'raw_customers', customer_id, updated_at, landed_at,
       epoch_us(landed_at - updated_at) / 3600e6
FROM raw_customers WHERE updated_at IS NOT NULL AND landed_at - updated_at > INTERVAL 3 DAY"""

BOUNDARY_DAY_LOSS_AUDIT_SQL = """
WITH t AS (SELECT * FROM raw_orders WHERE landed_at < TIMESTAMP '2024-07-01'),
     c AS (SELECT max(updated_at) - INTERVAL 3 DAY AS cutoff FROM t)
SELECT CAST(c.cutoff AS DATE) AS boundary_day,
       count(t.order_id) FILTER (WHERE CAST(t.updated_at AS DATE) = CAST(c.cutoff AS DATE))
         AS rows_on_day,
       count(t.order_id) FILTER (WHERE CAST(t.updated_at AS DATE) = CAST(c.cutoff AS DATE)
                                  AND t.updated_at < c.cutoff) AS rows_lost
FROM c, t GROUP BY c.cutoff"""

FIRST_SEEN_DATE_SQL = """
SELECT order_id, CAST(min(updated_at) AS DATE) AS first_seen_date,
       count(DISTINCT updated_at) AS versions
FROM raw_orders GROUP BY order_id"""

CHANGE_AGE_PROFILE_SQL = f"""
WITH r AS (SELECT order_id, {_ISO_DATE} AS d, updated_at,
                  min(updated_at) OVER (PARTITION BY order_id) AS first_ts FROM raw_orders),
     a AS (SELECT d, CAST(updated_at AS DATE) - d AS age FROM r
           WHERE d IS NOT NULL AND updated_at IS NOT NULL AND updated_at > first_ts)
SELECT CAST(date_trunc('month', d) AS DATE) AS month_start,
       CASE WHEN age <= 3 THEN '0-3' WHEN age <= 30 THEN '4-30' WHEN age <= 365 THEN '31-365'
            ELSE '366+' END AS age_band, count(*) AS changes
FROM a GROUP BY 1, 2"""


def _run_marks(table: str, seen: str = "t.landed_at < TIMESTAMP '2026-03-01'") -> str:
    """Rows seen by daily runs, with the mark each meets (greatest earlier change time)."""
    return f"""
SELECT t.*, CASE WHEN CAST(t.landed_at AS DATE) >= DATE '2022-01-02' THEN (
         SELECT max(p.updated_at) FROM {table} p
         WHERE p.landed_at < CAST(CAST(t.landed_at AS DATE) AS TIMESTAMP)) END AS run_mark
FROM {table} t WHERE {seen}"""


LOOKBACK_SIZING_SQL = f"""
SELECT 'raw_orders' AS table_name,
       CAST(coalesce(max(CASE WHEN run_mark > updated_at
            THEN ceil(epoch_us(run_mark - updated_at) / 86400e6) ELSE 0 END), 0) AS INTEGER)
         AS min_lookback_days,
       count(*) FILTER (WHERE updated_at < run_mark - INTERVAL 3 DAY) AS missed_at_3
FROM ({_run_marks('raw_orders', 'true')}) WHERE updated_at IS NOT NULL
UNION ALL
SELECT 'raw_customers',
       CAST(coalesce(max(CASE WHEN run_mark > updated_at
            THEN ceil(epoch_us(run_mark - updated_at) / 86400e6) ELSE 0 END), 0) AS INTEGER),
       count(*) FILTER (WHERE updated_at < run_mark - INTERVAL 3 DAY)
FROM ({_run_marks('raw_customers', 'true')}) WHERE updated_at IS NOT NULL"""

_REPLAY_LOADED = f"""
SELECT {_RAW_COLS} FROM ({_run_marks('raw_orders')})
WHERE updated_at IS NOT NULL AND (run_mark IS NULL
      OR updated_at >= CAST(CAST(run_mark - INTERVAL 3 DAY AS DATE) AS TIMESTAMP))"""

DAILY_BACKFILL_REPLAY_SQL = _with(
    loaded=_REPLAY_LOADED,
    silver_orders=SILVER_ORDERS_SQL.replace("FROM raw_orders", "FROM loaded")) + """
SELECT order_date, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(sum(CASE WHEN status_code = 'VALIDE' THEN amount END), 0) AS DECIMAL(28,2))
         AS validated_revenue,
       count(*) FILTER (WHERE status_code = 'ANNULE') AS cancelled_count
FROM silver_orders GROUP BY order_date"""

CUSTOMER_LIFETIME_SUMMARY_SQL = _with(silver_orders=SILVER_ORDERS_SQL,
                                      silver_customers=SILVER_CUSTOMERS_SQL) + """
SELECT o.customer_id, c.name AS customer_name, c.country, count(*) AS order_count,
       CAST(sum(o.amount) AS DECIMAL(28,2)) AS revenue,
       count(*) FILTER (WHERE o.status_code = 'ANNULE') AS cancelled_count,
       min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date
FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id
GROUP BY o.customer_id, c.name, c.country"""

COUNTRY_MONTHLY_REVENUE_SQL = _with(**_BOTH) + f"""
SELECT country, month_start, sum(order_count) AS order_count,
       count(DISTINCT customer_id) AS customer_count,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, sum(cancelled_count) AS cancelled_count,
       CAST({half_up("sum(cancelled_count) * 100", "sum(order_count)", 2)} AS DECIMAL(5,2))
         AS cancellation_pct
FROM gold_customer_monthly GROUP BY country, month_start"""

_VERSIONS = f"""
SELECT r.order_id, r.updated_at, {_STATUS} AS status_code, s.is_terminal, s.sort_order
FROM raw_orders r LEFT JOIN order_statuses s ON s.status_code = {_STATUS}
WHERE r.updated_at IS NOT NULL"""

ORDER_LIFECYCLE_DURATIONS_SQL = f"""
WITH v AS ({_VERSIONS}),
     t AS (SELECT order_id, updated_at AS terminal_at, status_code AS terminal_status,
                  row_number() OVER (PARTITION BY order_id ORDER BY updated_at, sort_order) AS rn
           FROM v WHERE is_terminal)
SELECT f.order_id, f.first_seen, t.terminal_at, t.terminal_status,
       epoch_us(t.terminal_at - f.first_seen) / 3600e6 AS hours_to_terminal
FROM (SELECT order_id, min(updated_at) AS first_seen FROM v GROUP BY order_id) f
LEFT JOIN t ON t.order_id = f.order_id AND t.rn = 1"""

INVALID_STATUS_TRANSITIONS_SQL = f"""
WITH v AS (SELECT DISTINCT order_id, updated_at, status_code, is_terminal, sort_order
           FROM ({_VERSIONS}) WHERE sort_order IS NOT NULL),
     p AS (SELECT order_id, status_code AS to_status, updated_at AS to_at, sort_order AS to_order,
                  lag(status_code) OVER w AS from_status, lag(updated_at) OVER w AS from_at,
                  lag(sort_order) OVER w AS from_order, lag(is_terminal) OVER w AS from_terminal
           FROM v WINDOW w AS (PARTITION BY order_id ORDER BY updated_at, sort_order))
SELECT order_id, from_status, to_status, from_at, to_at,
       CASE WHEN from_terminal THEN 'from_terminal' ELSE 'backwards' END AS kind
FROM p WHERE from_status IS NOT NULL AND from_status <> to_status
  AND (from_terminal OR to_order < from_order)"""

INACTIVE_CUSTOMERS_SQL = _with(silver_orders=SILVER_ORDERS_SQL,
                               silver_customers=SILVER_CUSTOMERS_SQL) + """
SELECT * FROM (
  SELECT c.customer_id, c.name AS customer_name, c.country,
         (SELECT max(o.order_date) FROM silver_orders o WHERE o.customer_id = c.customer_id)
           AS last_order_date
  FROM silver_customers c)
WHERE last_order_date IS NULL OR last_order_date < DATE '2024-01-01'"""

_HISTORY = """
SELECT customer_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
       name, email, email_masked, country
FROM (
  SELECT customer_id, replace(upper(trim(name, ' ')), 'ẞ', 'SS') AS name,
         lower(trim(email, ' ')) AS email,
         CASE WHEN instr(lower(trim(email, ' ')), '@') > 0
              THEN md5(split_part(lower(trim(email, ' ')), '@', 1)) || '@'
                   || split_part(lower(trim(email, ' ')), '@', 2) END AS email_masked,
         replace(upper(trim(country, ' ')), 'ẞ', 'SS') AS country, updated_at,
         row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY landed_at DESC NULLS LAST,
           email ASC NULLS LAST, name ASC NULLS LAST, country ASC NULLS LAST) AS rn
  FROM raw_customers WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL)
WHERE rn = 1"""

CUSTOMER_HISTORY_SNAPSHOT_SQL = f"""
SELECT customer_id, valid_from, valid_to, valid_to IS NULL AS is_current, name, email,
       email_masked, country FROM ({_HISTORY})"""

ORDERS_WITH_CUSTOMER_AS_OF_SQL = _with(silver_orders=SILVER_ORDERS_SQL, h=_HISTORY) + """
SELECT o.order_id, o.customer_id, o.updated_at, h.name AS customer_name, h.country
FROM silver_orders o LEFT JOIN h ON h.customer_id = o.customer_id
  AND h.valid_from <= o.updated_at AND (h.valid_to IS NULL OR o.updated_at < h.valid_to)"""

TOP_CUSTOMERS_MONTHLY_SQL = _with(**_BOTH) + """
SELECT month_start, CAST(rank AS INTEGER) AS rank, customer_id, revenue,
       CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) AS revenue_share
FROM (SELECT month_start, customer_id, revenue,
             row_number() OVER (PARTITION BY month_start ORDER BY revenue DESC NULLS LAST,
                                customer_id) AS rank,
             sum(revenue) OVER (PARTITION BY month_start) AS total
      FROM gold_customer_monthly WHERE month_start IS NOT NULL)
WHERE rank <= 10"""

COHORT_RETENTION_SQL = _with(**_BOTH) + f"""
, firsts AS (SELECT customer_id, min(month_start) AS cohort_month FROM gold_customer_monthly
             WHERE month_start IS NOT NULL GROUP BY customer_id)
, sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
, active AS (
  SELECT cohort_month, datediff('month', cohort_month, month_start) AS months_since,
         count(DISTINCT customer_id) AS active_customers, sum(revenue) AS revenue
  FROM gold_customer_monthly JOIN firsts USING (customer_id) WHERE month_start IS NOT NULL GROUP BY 1, 2)
SELECT cohort_month, months_since, cohort_size, active_customers,
       CAST({half_up("active_customers * 100", "cohort_size", 2)} AS DECIMAL(5,2)) AS retention_pct,
       revenue
FROM active JOIN sizes USING (cohort_month)"""

UNKNOWN_STATUS_CODES_SQL = f"""
SELECT {_STATUS} AS status_code, count(*) AS row_count, count(DISTINCT order_id) AS order_count
FROM raw_orders WHERE {_STATUS} IS NULL
   OR {_STATUS} NOT IN (SELECT status_code FROM order_statuses)
GROUP BY 1"""

SILVER_REJECTS_SQL = f"""
SELECT {_RAW_COLS}, CASE WHEN customer_id IS NULL THEN 'null_customer' ELSE 'null_amount' END
  AS reason
FROM raw_orders WHERE customer_id IS NULL OR amount IS NULL"""

_RUN2_LOADED = f"""
SELECT {_RAW_COLS} FROM raw_orders WHERE landed_at < TIMESTAMP '2024-07-01'
UNION ALL
SELECT {_RAW_COLS} FROM raw_orders WHERE landed_at >= TIMESTAMP '2024-07-01'
  AND updated_at >= (SELECT CAST(CAST(max(updated_at) - INTERVAL 3 DAY AS DATE) AS TIMESTAMP)
                     FROM raw_orders WHERE landed_at < TIMESTAMP '2024-07-01')"""

INCREMENTAL_REFRESH_RUN_SQL = _with(
    loaded=_RUN2_LOADED,
    silver_orders=SILVER_ORDERS_SQL.replace("FROM raw_orders", "FROM loaded")) + f"""
SELECT order_date, {DAILY_MEASURES} FROM silver_orders GROUP BY order_date"""

# Dates of both marts; the newer rows count from the month of the stored mart's newest date less 3 days on.
WINDOWED_GOLD_REFRESH_SQL = _with(
    early=f"SELECT {_RAW_COLS} FROM raw_orders WHERE landed_at < TIMESTAMP '2024-07-01'",
    before=SILVER_ORDERS_SQL.replace("FROM raw_orders", "FROM early"),
    after=SILVER_ORDERS_SQL,
    win="""SELECT CAST(date_trunc('month', coalesce(max(order_date), DATE '1900-01-01') - INTERVAL 3 DAY) AS DATE)
           AS begins FROM before""") + f"""
SELECT order_date, {DAILY_MEASURES}, false AS recomputed FROM before
WHERE order_date IS NULL OR order_date < (SELECT begins FROM win) GROUP BY order_date
UNION ALL
SELECT order_date, {DAILY_MEASURES}, true AS recomputed FROM after
WHERE order_date >= (SELECT begins FROM win) GROUP BY order_date"""

# Landing batches split at each 1st of month from 2022-02-01 to 2025-04-01, then the rest.
_MONTHLY_LOADED = f"""
WITH b AS (SELECT *, CASE WHEN landed_at < TIMESTAMP '2022-02-01' THEN NULL
                          WHEN landed_at >= TIMESTAMP '2025-04-01' THEN TIMESTAMP '2025-04-01'
                          ELSE date_trunc('month', landed_at) END AS batch_start
           FROM raw_orders)
SELECT {_RAW_COLS} FROM b WHERE batch_start IS NULL OR updated_at >= CAST(CAST((
  SELECT max(p.updated_at) FROM raw_orders p WHERE p.landed_at < b.batch_start)
  - INTERVAL 3 DAY AS DATE) AS TIMESTAMP)"""

REFRESH_CONSISTENCY_CHECK_SQL = _with(
    loaded=_MONTHLY_LOADED,
    inc_silver=SILVER_ORDERS_SQL.replace("FROM raw_orders", "FROM loaded"),
    silver_orders=SILVER_ORDERS_SQL) + f"""
, i AS (SELECT order_date, {DAILY_MEASURES} FROM inc_silver GROUP BY order_date)
, f AS (SELECT order_date, {DAILY_MEASURES} FROM silver_orders GROUP BY order_date)
SELECT coalesce(i.order_date, f.order_date) AS order_date,
       CASE WHEN i.order_count IS NOT NULL AND f.order_count IS NOT NULL THEN 'both'
            WHEN i.order_count IS NOT NULL THEN 'incremental_only' ELSE 'full_only' END AS side,
       i.revenue AS revenue_incremental, f.revenue AS revenue_full
FROM i FULL OUTER JOIN f ON i.order_date IS NOT DISTINCT FROM f.order_date
WHERE i.order_count IS NULL OR f.order_count IS NULL
   OR (i.order_count, i.customer_count, i.revenue, i.avg_basket, i.validated_revenue,
       i.cancelled_count, i.cancellation_pct) IS DISTINCT FROM
      (f.order_count, f.customer_count, f.revenue, f.avg_basket, f.validated_revenue,
       f.cancelled_count, f.cancellation_pct)"""

BUSINESS_DATE_UPSERT_SQL = f"""
SELECT order_id, customer_id, order_date, amount, status_code, status_label, updated_at,
       CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(day(order_date) AS INTEGER) AS day
FROM ({SILVER_ORDERS_SQL})"""

STREAMING_LATEST_ORDER_STATE_SQL = f"""
SELECT order_id, customer_id, order_date, amount, status_code, status_label, updated_at
FROM ({SILVER_ORDERS_SQL})"""

STREAMING_DAILY_SALES_SQL = _with(**_BASE) + f"""
SELECT order_date, {DAILY_MEASURES} FROM silver_orders GROUP BY order_date"""

STREAMING_STATUS_COUNTS_SQL = f"""
SELECT CAST(landed_at AS DATE) AS landed_day, {_STATUS} AS status_code, count(*) AS row_count
FROM raw_orders GROUP BY 1, 2"""

STREAMING_LATE_QUARANTINE_SQL = f"""
WITH k AS (SELECT landed_at, max(updated_at) AS m FROM raw_orders GROUP BY landed_at),
     p AS (SELECT landed_at, max(m) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING
                                          AND 1 PRECEDING) AS prev FROM k)
SELECT {_RAW_COLS} FROM raw_orders r JOIN p USING (landed_at)
WHERE r.updated_at IS NULL OR (p.prev IS NOT NULL AND r.updated_at < least(p.prev, r.landed_at) - INTERVAL 3 DAY)"""

ORDERS_STREAM_INGEST_SQL = f"""
SELECT order_id, customer_id, {_ISO_DATE} AS order_date, amount, status, updated_at, landed_at
FROM raw_orders"""

CUSTOMERS_STREAM_INGEST_SQL = """
SELECT customer_id, name, email, country, updated_at, landed_at FROM raw_customers"""


# ---------------------------------------------------------------- single-operator jobs
# Expected results of the jobs that apply one operator to the raw tables.

_AMOUNT = ("CASE WHEN regexp_full_match(trim(amount, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
           "THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) END")
_DAY_PARTS = ("CAST(year(updated_at) AS INTEGER) AS year, "
              "CAST(month(updated_at) AS INTEGER) AS month, "
              "CAST(day(updated_at) AS INTEGER) AS day")
_UPPER_STATUS = f"replace({_STATUS}, 'ẞ', 'SS')"

RAW_ORDERS_SCAN_SQL = f"SELECT {_RAW_COLS} FROM raw_orders"

BRONZE_ORDERS_SQL = f"""
SELECT order_id, customer_id, {_ISO_DATE} AS order_date, amount, status, updated_at,
       landed_at, {_DAY_PARTS}
FROM raw_orders"""

BRONZE_CUSTOMERS_SQL = f"""
SELECT customer_id, name, email, country, updated_at, landed_at, {_DAY_PARTS}
FROM raw_customers"""

BRONZE_ORDERS_MONTH_SQL = BRONZE_ORDERS_SQL + """
WHERE year(updated_at) = 2024 AND month(updated_at) = 12"""

STATUS_LOOKUP_SQL = "SELECT status_code, status_label, is_terminal, sort_order FROM order_statuses"

DAY_PARTITION_COLUMNS_SQL = f"SELECT {_RAW_COLS}, {_DAY_PARTS} FROM raw_orders"

MONTH_PARTITION_COLUMNS_SQL = _with(**_BASE) + """
SELECT order_id, order_date, CAST(year(order_date) AS INTEGER) AS year,
       CAST(month(order_date) AS INTEGER) AS month
FROM silver_orders"""

PROJECT_COLUMNS_SQL = ("SELECT order_id, customer_id, status AS raw_status, updated_at "
                       "FROM raw_orders")

COMPLETE_ORDER_ROWS_SQL = (f"SELECT {_RAW_COLS} FROM raw_orders "
                           "WHERE customer_id IS NOT NULL AND amount IS NOT NULL")

TRAILING_DAYS_SQL = (f"SELECT {_RAW_COLS} FROM raw_orders "
                     "WHERE updated_at >= TIMESTAMP '2024-12-24 00:00:00'")

STATUS_LABELS_SQL = f"""
SELECT o.order_id, {_UPPER_STATUS} AS status_code, coalesce(s.status_label, o.status) AS status_label
FROM raw_orders o LEFT JOIN order_statuses s ON s.status_code = {_UPPER_STATUS}"""

ORDERS_WITH_CUSTOMER_SQL = _with(silver_orders=SILVER_ORDERS_SQL,
                                 silver_customers=SILVER_CUSTOMERS_SQL) + """
SELECT o.*, c.name AS customer_name, c.country
FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id"""

CHANGED_DATE_ROWS_SQL = f"""
WITH r AS (SELECT {_RAW_COLS}, {_ISO_DATE} AS business_date FROM raw_orders)
SELECT * FROM r WHERE EXISTS (
  SELECT 1 FROM r c WHERE c.updated_at >= TIMESTAMP '2024-12-29 00:00:00'
                      AND c.business_date IS NOT DISTINCT FROM r.business_date)"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT * FROM raw_customers c
WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.customer_id = c.customer_id)"""

DAY_KEYS_REACHING_SILVER_SQL = """
WITH b AS (SELECT DISTINCT CAST(updated_at AS DATE) AS day, order_id FROM raw_orders
           WHERE order_id IS NOT NULL),
     s AS (SELECT DISTINCT order_id FROM raw_orders
           WHERE customer_id IS NOT NULL AND amount IS NOT NULL)
SELECT day, count(*) AS bronze_keys, count(s.order_id) AS silver_keys
FROM b LEFT JOIN s ON b.order_id = s.order_id GROUP BY day"""

ROWS_AFTER_OWN_CUTOFF_SQL = f"""
SELECT {_RAW_COLS} FROM raw_orders
WHERE updated_at >= (SELECT max(updated_at) - INTERVAL 3 DAY FROM raw_orders)"""

AMOUNT_BY_STATUS_SQL = f"""
WITH r AS (SELECT {_UPPER_STATUS} AS status_code, {_AMOUNT} AS amount FROM raw_orders)
SELECT status_code, count(*) AS rows, sum(amount) AS total,
       CAST({half_up("sum(amount) * 100", "count(amount) * 100", 6)} AS DECIMAL(22,6)) AS mean,
       min(amount) AS smallest, max(amount) AS largest
FROM r GROUP BY status_code"""

DISTINCT_KEYS_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', {_ISO_DATE}) AS DATE) AS month_start,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM raw_orders GROUP BY 1"""

VALIDATED_AND_CANCELLED_SQL = _with(**_BASE) + """
SELECT order_date,
       CAST(coalesce(sum(amount) FILTER (WHERE status_code = 'VALIDE'), 0) AS DECIMAL(28,2))
         AS validated_revenue,
       count(*) FILTER (WHERE status_code = 'ANNULE') AS cancelled_count
FROM silver_orders GROUP BY order_date"""

EMPTY_MONTH_SQL = """
SELECT n FROM (SELECT count(*) AS n FROM raw_orders
               WHERE year(updated_at) = 2024 AND month(updated_at) = 12) WHERE n = 0"""

CHANGE_DAYS_SQL = "SELECT DISTINCT CAST(updated_at AS DATE) AS day FROM raw_orders"

# Only the ordering columns are stated: rows tied on them may differ elsewhere.
NEWEST_RAW_ROW_SQL = """
SELECT order_id, updated_at, landed_at FROM (
  SELECT order_id, updated_at, landed_at,
         row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
                            landed_at DESC NULLS LAST) AS rn
  FROM raw_orders) WHERE rn = 1"""

LEGACY_AND_SILVER_COUNTS_SQL = _with(**_BASE) + """
SELECT 'legacy' AS source, count(*) AS row_count, count(DISTINCT order_id) AS distinct_keys
FROM legacy_fact_orders
UNION ALL
SELECT 'silver', count(*), count(DISTINCT order_id) FROM silver_orders"""

NORMALIZED_STATUS_SQL = f"SELECT order_id, status, {_UPPER_STATUS} AS status_code FROM raw_orders"

NORMALIZED_EMAIL_SQL = ("SELECT customer_id, email, lower(trim(email, ' ')) AS email_normalized "
                        "FROM raw_customers")

MASKED_EMAIL_SQL = """
SELECT customer_id,
       CASE WHEN instr(lower(trim(email, ' ')), '@') > 0
            THEN md5(split_part(lower(trim(email, ' ')), '@', 1)) || '@'
                 || split_part(lower(trim(email, ' ')), '@', 2) END AS email_masked
FROM raw_customers"""

LENIENT_CASTS_SQL = f"""
SELECT order_id, amount, {_AMOUNT} AS amount_decimal, order_date, {_ISO_DATE} AS order_date_typed
FROM raw_orders"""

NULL_DEFAULTS_SQL = f"""
WITH r AS (SELECT order_id, status, {_AMOUNT} AS amt FROM raw_orders)
SELECT order_id, coalesce(amt, 0::DECIMAL(18,2)) AS amount_or_zero,
       nullif(status, '') AS status_or_null,
       CASE WHEN amt IS NULL THEN 'missing' WHEN amt <= 0 THEN 'refund_or_zero' ELSE 'sale' END
         AS amount_kind
FROM r"""

ORDER_MONTH_SQL = (f"SELECT order_id, CAST(date_trunc('month', {_ISO_DATE}) AS DATE) "
                   "AS month_start FROM raw_orders")

DAY_OFFSETS_SQL = f"""
SELECT order_id, updated_at, updated_at - INTERVAL 3 DAY AS minus_lookback,
       CAST(CAST(updated_at - INTERVAL 3 DAY AS DATE) AS TIMESTAMP) AS floored,
       CAST(CAST(updated_at AS DATE) - {_ISO_DATE} AS INTEGER) AS age_days
FROM raw_orders"""

REJECTED_SHARE_BY_DAY_SQL = f"""
SELECT CAST(updated_at AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE customer_id IS NULL OR amount IS NULL) AS rejected,
       CAST({half_up("count(*) FILTER (WHERE customer_id IS NULL OR amount IS NULL) * 100",
                     "count(*)", 2)} AS DECIMAL(5,2)) AS rejected_pct
FROM raw_orders GROUP BY 1"""

# ---------------------------------------------------------------- upkeep

_RAW_CUSTOMER_COLS = "customer_id, name, email, country, updated_at, landed_at"


def _two_runs(table: str, columns: str, bounded: bool) -> str:
    """Rows with whether a run before the split, or one after it, loads them; a bounded mark leaves later change times out."""
    bound = " AND updated_at <= TIMESTAMP '2024-07-01'" if bounded else ""
    return f"""
SELECT {columns}, landed_at < TIMESTAMP '2024-07-01' OR coalesce(updated_at >= CAST(CAST((
         SELECT coalesce(max(updated_at), TIMESTAMP '1900-01-01') FROM {table}
         WHERE landed_at < TIMESTAMP '2024-07-01'{bound}) - INTERVAL 3 DAY AS DATE) AS TIMESTAMP), false) AS loaded
FROM {table}"""


CUSTOMER_KPI_REFRESH_RUN_SQL = _with(
    loaded_orders=f"SELECT * FROM ({_two_runs('raw_orders', _RAW_COLS, True)}) WHERE loaded",
    loaded_customers=f"SELECT * FROM ({_two_runs('raw_customers', _RAW_CUSTOMER_COLS, True)}) WHERE loaded",
    silver_orders=SILVER_ORDERS_SQL.replace("FROM raw_orders", "FROM loaded_orders"),
    silver_customers=SILVER_CUSTOMERS_SQL.replace("FROM raw_customers", "FROM loaded_customers"),
    mart=GOLD_CUSTOMER_MONTHLY_SELECT) + "SELECT * EXCLUDE (year, month) FROM mart"

MISSED_ROW_REPAIR_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS table_name, CAST(year(updated_at) AS INTEGER) AS year, CAST(month(updated_at) AS INTEGER) AS month,
       CAST(day(updated_at) AS INTEGER) AS day, count(*) FILTER (WHERE NOT loaded) AS rows_missed, count(*) AS rows_stored
FROM ({_two_runs(table, columns, False)}) GROUP BY ALL HAVING count(*) FILTER (WHERE NOT loaded) > 0"""
    for name, table, columns in (("bronze_orders", "raw_orders", _RAW_COLS), ("bronze_customers", "raw_customers", _RAW_CUSTOMER_COLS)))

CUSTOMER_ERASURE_SQL = _with(**_BOTH, inactive=INACTIVE_CUSTOMERS_SQL) + "\nUNION ALL\n".join(f"""
SELECT '{name}' AS table_name, count(*) AS rows_stored,
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM inactive)) AS rows_erased FROM {table}"""
    for name, table in (("bronze_customers", "raw_customers"), ("silver_customers", "silver_customers"),
                        ("gold_customer_monthly", "gold_customer_monthly")))


def _landed_early(sql: str) -> str:
    for table in ("raw_orders", "raw_customers"):
        sql = sql.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE landed_at < TIMESTAMP '2024-07-01')")
    return sql


REFRESH_WITH_UPSTREAM_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, {refreshed} AS refreshed, count(*) AS rows_stored "
    f"FROM ({sql if refreshed else _landed_early(sql)})"
    for name, refreshed, sql in (
        ("bronze_orders", True, "SELECT 1 FROM raw_orders"), ("bronze_customers", False, "SELECT 1 FROM raw_customers"),
        ("silver_orders", True, SILVER_ORDERS_SQL), ("silver_customers", False, SILVER_CUSTOMERS_SQL),
        ("gold_daily_sales", True, GOLD_DAILY_SALES_SQL), ("gold_customer_monthly", False, GOLD_CUSTOMER_MONTHLY_SQL)))


RUN_ROLLBACK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, year, month, {day} AS day, count(*) AS row_count FROM ({_landed_early(sql)}) GROUP BY ALL"
    for name, day, sql in (
        *((f"bronze_{name}", "day", f"SELECT CAST(year(updated_at) AS INTEGER) AS year, CAST(month(updated_at) AS INTEGER) AS month, "
           f"CAST(day(updated_at) AS INTEGER) AS day FROM raw_{name}") for name in ("orders", "customers")),
        ("silver_orders", "day", SILVER_ORDERS_SQL), ("silver_customers", "day", SILVER_CUSTOMERS_SQL),
        ("gold_daily_sales", "NULL", GOLD_DAILY_SALES_SQL), ("gold_customer_monthly", "NULL", GOLD_CUSTOMER_MONTHLY_SQL)))

_LISTED = "EXISTS (SELECT 1 FROM legacy_fact_orders l WHERE l.order_id = s.order_id)"

SOURCE_DELETION_SYNC_SQL = _with(**_BASE) + f"""
SELECT order_date, count(*) FILTER (WHERE NOT listed) AS deleted_orders,
       CAST(sum(amount) FILTER (WHERE NOT listed) AS DECIMAL(28,2)) AS deleted_revenue,
       count(*) FILTER (WHERE listed) AS order_count, CAST(sum(amount) FILTER (WHERE listed) AS DECIMAL(28,2)) AS revenue
FROM (SELECT *, {_LISTED} AS listed FROM silver_orders s) GROUP BY order_date HAVING deleted_orders > 0"""

_OLDER_LABELS = SILVER_ORDERS_SQL.replace(
    "JOIN order_statuses", "JOIN (SELECT * FROM order_statuses WHERE status_code NOT IN ('EXPEDIE', 'REMBOURSE'))")

STATUS_LABEL_REFRESH_SQL = _with(**_BASE, older=_OLDER_LABELS) + """
SELECT s.year, s.month, s.day, count(*) AS row_count,
       count(*) FILTER (WHERE s.status_label IS DISTINCT FROM o.status_label) AS rows_relabelled
FROM silver_orders s JOIN older o USING (order_id) GROUP BY ALL HAVING rows_relabelled > 0"""


def _daily_runs(table: str) -> str:
    """Rows with the midnight whose run first sees them, and whether it loads them."""
    return f"""
SELECT run_at, run_at = TIMESTAMP '2022-01-02' OR coalesce(updated_at >= CAST(CAST((
         SELECT coalesce(max(p.updated_at), TIMESTAMP '1900-01-01') FROM {table} p
         WHERE p.landed_at < t.run_at - INTERVAL 1 DAY) - INTERVAL 3 DAY AS DATE) AS TIMESTAMP), false) AS loaded
FROM (SELECT *, greatest(TIMESTAMP '2022-01-02', date_trunc('day', landed_at) + INTERVAL 1 DAY) AS run_at FROM {table}) t"""


REPLAY_PROGRESS_SQL = f"""
SELECT run_at, count(*) FILTER (WHERE o) AS orders_landed, count(*) FILTER (WHERE o AND loaded) AS orders_loaded,
       count(*) FILTER (WHERE NOT o) AS customers_landed, count(*) FILTER (WHERE NOT o AND loaded) AS customers_loaded
FROM (SELECT true AS o, * FROM ({_daily_runs('raw_orders')}) UNION ALL SELECT false, * FROM ({_daily_runs('raw_customers')})
      UNION ALL SELECT NULL, TIMESTAMP '2022-01-02', false) GROUP BY run_at"""


# Every landed day's state in full, compared with the day before it.
SALES_RESTATEMENT_LOG_SQL = f"""
WITH days AS (SELECT DISTINCT CAST(landed_at AS DATE) AS landed_day FROM raw_orders),
seen AS (SELECT d.landed_day, r.* FROM days d JOIN raw_orders r ON CAST(r.landed_at AS DATE) <= d.landed_day),
silver AS ({SILVER_ORDERS_SQL.replace("FROM raw_orders", "FROM seen").replace("SELECT order_id,", "SELECT landed_day, order_id,")
            .replace("PARTITION BY order_id", "PARTITION BY landed_day, order_id")}),
states AS (SELECT landed_day, order_date, {DAILY_MEASURES} FROM silver GROUP BY landed_day, order_date),
steps AS (SELECT landed_day, lag(landed_day) OVER (ORDER BY landed_day) AS before FROM days),
pairs AS (SELECT landed_day, order_date, 1 AS sign, * EXCLUDE (landed_day, order_date) FROM states
          UNION ALL SELECT p.landed_day, s.order_date, -1, s.* EXCLUDE (landed_day, order_date) FROM steps p JOIN states s ON s.landed_day = p.before)
SELECT landed_day, order_date, {", ".join(f"CAST(sum(sign * coalesce({m}, 0)) AS {t}) AS {m}_change" for m, t in (
    ("order_count", "BIGINT"), ("customer_count", "BIGINT"), ("revenue", "DECIMAL(28,2)"),
    ("validated_revenue", "DECIMAL(28,2)"), ("cancelled_count", "BIGINT")))}
FROM pairs GROUP BY landed_day, order_date
HAVING order_count_change <> 0 OR customer_count_change <> 0 OR revenue_change <> 0 OR validated_revenue_change <> 0
    OR cancelled_count_change <> 0"""


ORDER_DATE_LOOKUP_SQL = f"""
SELECT a.order_id, a.order_date AS stored_date, b.order_date AS previous_date,
       CASE WHEN b.order_id IS NULL THEN 'new' WHEN a.order_date IS NOT DISTINCT FROM b.order_date THEN 'kept' ELSE 'moved' END AS change
FROM ({SILVER_ORDERS_SQL}) a LEFT JOIN ({_landed_early(SILVER_ORDERS_SQL)}) b ON a.order_id = b.order_id"""
