"""DuckDB SQL stating what the round-trip writes read back, as test oracles."""

from tidemark.plans.checked_sql import WITH_FACT

LOAD_PARTITION_SCAN = """SELECT * FROM raw_order_items
WHERE load_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'"""

STAGING_SINK = WITH_FACT + """SELECT customer_id, customer_name, city, state,
  parsed_signup_date AS signup_date, load_date, source_file, line_no
FROM checked_customers WHERE error_reason IS NULL"""

REJECTED_SINK = WITH_FACT + """SELECT order_id, customer_id, store_id, order_date, status,
  load_date, source_file, line_no, error_reason
FROM checked_orders WHERE error_reason IS NOT NULL"""

CTAS_PARQUET = WITH_FACT + "SELECT DISTINCT store_id, store_name, region FROM staging_stores"

BUILD_STAR_SCHEMA = WITH_FACT + """
SELECT 'dim_products' AS table_name, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT DISTINCT product_id, product_name, category FROM staging_products)
UNION ALL SELECT 'dim_customers', count(*)
FROM (SELECT DISTINCT customer_id, customer_name, region FROM staging_customers)
UNION ALL SELECT 'dim_stores', count(*)
FROM (SELECT DISTINCT store_id, store_name, region FROM staging_stores)
UNION ALL SELECT 'dim_date', count(DISTINCT order_date) FROM staging_orders
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales"""

CSV_SCAN = """SELECT nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id,
  nullif(store_id, '') AS store_id, nullif(order_date, '') AS order_date, nullif(status, '') AS status,
  load_date, source_file, line_no
FROM raw_orders"""
