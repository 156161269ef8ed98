"""DuckDB SQL stating the star schema and the sales reports, as test oracles."""

from tidemark.plans.checked_sql import WITH_FACT

STAGING_PRODUCTS = WITH_FACT + "SELECT product_id, product_name, category, price, load_date FROM staging_products"
STAGING_CUSTOMERS = WITH_FACT + "SELECT customer_id, customer_name, region, load_date FROM staging_customers"
STAGING_STORES = WITH_FACT + "SELECT store_id, store_name, region, load_date FROM staging_stores"
STAGING_ORDERS = WITH_FACT + "SELECT order_id, customer_id, store_id, order_date, load_date FROM staging_orders"
STAGING_ORDER_ITEMS = WITH_FACT + (
    "SELECT order_item_id, order_id, product_id, quantity, unit_price, load_date FROM staging_order_items"
)

DIM_PRODUCTS = WITH_FACT + "SELECT DISTINCT product_id, product_name, category FROM staging_products"
DIM_CUSTOMERS = WITH_FACT + "SELECT DISTINCT customer_id, customer_name, region FROM staging_customers"
DIM_STORES = WITH_FACT + "SELECT DISTINCT store_id, store_name, region FROM staging_stores"
DIM_DATE = WITH_FACT + """SELECT DISTINCT order_date AS date,
  CAST(year(order_date) AS BIGINT) AS year, CAST(month(order_date) AS BIGINT) AS month,
  CAST(day(order_date) AS BIGINT) AS day
FROM staging_orders"""

FACT_SALES = WITH_FACT + "SELECT * FROM fact_sales"

SALES_BY_CATEGORY = WITH_FACT + (
    "SELECT category, sum(sales_amount) AS total_sales FROM fact_sales GROUP BY category"
)
MONTHLY_TREND = WITH_FACT + """SELECT order_year, order_month, sum(sales_amount) AS total_sales
FROM fact_sales GROUP BY order_year, order_month"""
TOP_PRODUCTS = WITH_FACT + """SELECT product_name, total_sales,
  CAST(row_number() OVER (ORDER BY total_sales DESC, product_name ASC) AS BIGINT) AS rank
FROM (SELECT product_name, sum(sales_amount) AS total_sales FROM fact_sales GROUP BY product_name)"""
TOP_CUSTOMERS = WITH_FACT + """SELECT * FROM (
  SELECT customer_id, customer_name, total_sales, orders,
    CAST(row_number() OVER (ORDER BY total_sales DESC, customer_id ASC) AS BIGINT) AS rank
  FROM (SELECT customer_id, customer_name, sum(sales_amount) AS total_sales,
               CAST(count(DISTINCT order_id) AS BIGINT) AS orders
        FROM fact_sales GROUP BY customer_id, customer_name))
WHERE rank <= 100"""
SALES_BY_STATUS = WITH_FACT + """SELECT o.status, CAST(count(*) AS BIGINT) AS items,
  CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders, sum(f.sales_amount) AS total_sales
FROM fact_sales f JOIN staging_orders o ON f.order_id = o.order_id GROUP BY o.status"""
SALES_BY_STORE_REGION = WITH_FACT + """SELECT store_region,
  CAST(count(DISTINCT store_id) AS BIGINT) AS stores, sum(sales_amount) AS total_sales
FROM fact_sales GROUP BY store_region"""
DAILY_SALES = WITH_FACT + """SELECT f.order_date, CAST(year(f.order_date) AS BIGINT) AS year,
  CAST(month(f.order_date) AS BIGINT) AS month, CAST(day(f.order_date) AS BIGINT) AS day,
  CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS items,
  sum(f.sales_amount) AS total_sales
FROM fact_sales f GROUP BY f.order_date"""
CATEGORY_MONTH_SALES = WITH_FACT + """SELECT category, order_year, order_month,
  CAST(count(*) AS BIGINT) AS items, sum(sales_amount) AS total_sales
FROM fact_sales GROUP BY category, order_year, order_month"""
ORDER_BASKET_SIZES = WITH_FACT + """SELECT items_per_order, CAST(count(*) AS BIGINT) AS orders
FROM (SELECT order_id, CAST(count(*) AS BIGINT) AS items_per_order FROM fact_sales GROUP BY order_id)
GROUP BY items_per_order"""
COMPARE_LIST_PRICES = WITH_FACT + """, prices AS (
  SELECT product_id, load_date, parsed_price FROM checked_products WHERE parsed_price > 0 AND isfinite(parsed_price)
  QUALIFY row_number() OVER (PARTITION BY product_id, load_date ORDER BY source_file DESC, line_no DESC) = 1
)
SELECT f.order_item_id, f.product_id, f.order_date, f.unit_price, p.parsed_price AS list_price,
  p.load_date AS list_price_date, f.unit_price / p.parsed_price AS price_ratio
FROM fact_sales f ASOF LEFT JOIN prices p ON f.product_id = p.product_id AND f.order_date >= p.load_date"""
