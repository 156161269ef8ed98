"""DuckDB SQL stating the version, basket and retention queries, as test oracles."""

from tidemark.plans.checked_sql import WITH_FACT

AUDIT_HISTORY = """WITH succeeded AS (
  SELECT audit_file, invalid_rows - lag(invalid_rows) OVER (
    PARTITION BY dataset ORDER BY load_date, run_timestamp, audit_file) AS invalid_change
  FROM audit_records WHERE status = 'SUCCESS'
)
SELECT a.audit_file, dataset, load_date, run_timestamp, status, total_rows, valid_rows, invalid_rows, error_message,
  CAST(row_number() OVER runs AS BIGINT) AS run_no,
  lead(a.audit_file) OVER runs IS NULL AS is_current, CAST(invalid_change AS BIGINT) AS invalid_change
FROM audit_records a LEFT JOIN succeeded s ON a.audit_file = s.audit_file
WINDOW runs AS (PARTITION BY dataset, load_date ORDER BY run_timestamp, a.audit_file)"""

STAGED_CUSTOMER_VERSIONS = WITH_FACT + """, versions AS (
  SELECT *, row_number() OVER arrival AS version,
    lag(customer_name) OVER arrival AS name_before, lag(city) OVER arrival AS city_before,
    lag(state) OVER arrival AS state_before, lag(parsed_signup_date) OVER arrival AS date_before
  FROM checked_customers
  WHERE (error_reason IS NULL OR error_reason = 'duplicate customer_id')
    AND customer_id IN (SELECT customer_id FROM staging_customers)
  WINDOW arrival AS (PARTITION BY customer_id ORDER BY load_date, source_file, line_no)
)
SELECT customer_id, CAST(version AS BIGINT) AS version, source_file, line_no, load_date, customer_name, city, state,
  parsed_signup_date AS signup_date,
  CASE WHEN version = 1 THEN [] ELSE list_filter([
    CASE WHEN coalesce(customer_name, '') <> coalesce(name_before, '') THEN 'customer_name' END,
    CASE WHEN coalesce(city, '') <> coalesce(city_before, '') THEN 'city' END,
    CASE WHEN coalesce(state, '') <> coalesce(state_before, '') THEN 'state' END,
    CASE WHEN parsed_signup_date <> date_before THEN 'signup_date' END], lambda x: x IS NOT NULL) END AS changed
FROM versions"""

MISSED_ITEM_CORRECTIONS = WITH_FACT + """, latest AS (
  SELECT * FROM checked_order_items WHERE error_reason = 'duplicate order_item_id'
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY load_date DESC, source_file DESC, line_no DESC) = 1
)
SELECT f.order_item_id, l.load_date, f.quantity AS staged_quantity, l.parsed_quantity AS latest_quantity,
  f.unit_price AS staged_unit_price, l.parsed_unit_price AS latest_unit_price,
  CAST(l.parsed_quantity * l.parsed_unit_price - f.sales_amount AS DOUBLE) AS sales_change
FROM fact_sales f JOIN latest l ON f.order_item_id = l.order_item_id
WHERE f.quantity <> l.parsed_quantity OR f.unit_price <> l.parsed_unit_price"""

PRODUCTS_BOUGHT_TOGETHER = WITH_FACT + """, baskets AS (SELECT DISTINCT order_id, product_id FROM fact_sales),
holding AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, CAST(orders AS BIGINT) AS orders,
  CAST(orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
FROM pairs JOIN holding a ON a.product_id = product_a JOIN holding b ON b.product_id = product_b"""

CUSTOMER_RETENTION = WITH_FACT + """, months AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM fact_sales
),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, month) AS INTEGER) AS months_since,
  CAST(count(*) AS BIGINT) AS customers, CAST(any_value(cohort_size) AS BIGINT) AS cohort_size,
  count(*) / CAST(any_value(cohort_size) AS DOUBLE) AS retained_share
FROM months JOIN cohorts c USING (customer_id) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, month"""
