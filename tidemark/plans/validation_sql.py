"""DuckDB SQL stating the validation outcomes and the single rules, as test oracles."""

from tidemark.plans.checked_sql import (
    CHECKED_CUSTOMERS,
    CHECKED_ORDER_ITEMS,
    _blank,
    _date,
    _double,
    _int,
    _keys,
    outcome_sql,
)

VALIDATE_CUSTOMERS = outcome_sql("customers")
VALIDATE_PRODUCTS = outcome_sql("products")
VALIDATE_STORES = outcome_sql("stores")
VALIDATE_ORDERS = outcome_sql("orders")
VALIDATE_ORDER_ITEMS = outcome_sql("order_items")

FIRST_FAILURE = f"""SELECT source_file, line_no, CASE
    WHEN {_blank('order_id')} THEN 'order_id is null or blank'
    WHEN {_blank('customer_id')} THEN 'customer_id is null or blank'
    WHEN {_blank('store_id')} THEN 'store_id is null or blank'
    WHEN {_blank('order_date')} THEN 'order_date is null or blank'
    WHEN {_date('order_date')} IS NULL THEN 'order_date format invalid, expected yyyy-MM-dd'
  END AS error_reason
FROM raw_orders"""

ARRIVAL_ORDER = """SELECT source_file, line_no,
  CAST(row_number() OVER (ORDER BY load_date, source_file, line_no) AS BIGINT) AS position
FROM raw_orders"""

RULE_NOT_BLANK = f"""SELECT source_file, line_no, customer_name FROM raw_customers
WHERE {_blank('customer_name')}"""

RULE_DATE_FORMAT = f"""SELECT source_file, line_no, order_date FROM raw_orders
WHERE NOT {_blank('order_date')} AND {_date('order_date')} IS NULL"""

RULE_INT = f"""SELECT source_file, line_no, quantity, {_int('quantity')} AS parsed
FROM raw_order_items WHERE NOT {_blank('quantity')}"""

RULE_DOUBLE = f"""SELECT source_file, line_no, price, {_double('price')} AS parsed
FROM raw_products WHERE NOT {_blank('price')}"""

RULE_POSITIVE = f"""SELECT source_file, line_no, unit_price FROM raw_order_items
WHERE {_double('unit_price')} <= 0"""

RULE_UNIQUE = f"""SELECT source_file, line_no, order_id, first_source_file, first_line_no FROM (
  SELECT source_file, line_no, order_id,
    row_number() OVER w AS rn,
    first_value(source_file) OVER w AS first_source_file,
    first_value(line_no) OVER w AS first_line_no
  FROM raw_orders WHERE NOT {_blank('order_id')}
  WINDOW w AS (PARTITION BY order_id ORDER BY load_date, source_file, line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE rn > 1"""

PARENT_KEYS = f"SELECT customer_id FROM {_keys('customer_id', 'raw_customers')}"

RULE_FOREIGN_KEY = f"""SELECT source_file, line_no, product_id FROM raw_order_items
WHERE NOT {_blank('product_id')} AND product_id NOT IN {_keys('product_id', 'raw_products')}"""

SPLIT_VALID = f"""WITH {CHECKED_ORDER_ITEMS}
SELECT order_item_id, order_id, product_id, parsed_quantity AS quantity,
  parsed_unit_price AS unit_price, load_date, source_file, line_no
FROM checked_order_items WHERE error_reason IS NULL"""

SPLIT_REJECTED = f"""WITH {CHECKED_CUSTOMERS}
SELECT customer_id, customer_name, city, state, signup_date, load_date, source_file, line_no,
  error_reason
FROM checked_customers WHERE error_reason IS NOT NULL"""
