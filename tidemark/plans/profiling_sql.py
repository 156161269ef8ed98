"""DuckDB SQL stating the profiles and reconciliations, as test oracles."""

from tidemark.operators.specs import DATASET_ORDER, SPECS
from tidemark.plans.checked_sql import WITH_FACT, _blank

COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{ds}' AS dataset, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_values,
  CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') = '') AS BIGINT) AS blank_values,
  CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values,
  CAST(max(length({c})) AS INTEGER) AS max_length
FROM raw_{ds}"""
    for ds in DATASET_ORDER
    for c in SPECS[ds].header
)

DUPLICATE_KEYS_ACROSS_LOADS = "\nUNION ALL\n".join(
    f"""SELECT '{ds}' AS dataset, {SPECS[ds].key} AS key_value, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT load_date) AS BIGINT) AS loads, min(load_date) AS first_load_date,
  max(load_date) AS last_load_date,
  CAST(count(DISTINCT row({', '.join(SPECS[ds].header)})) AS BIGINT) AS versions
FROM raw_{ds} WHERE NOT {_blank(SPECS[ds].key)} GROUP BY {SPECS[ds].key} HAVING count(*) >= 2"""
    for ds in DATASET_ORDER
)

ATTRIBUTE_DRIFT = f"""WITH r AS (
  SELECT customer_id, city, state, load_date,
    row_number() OVER (PARTITION BY customer_id ORDER BY load_date, source_file, line_no) AS a,
    count(*) OVER (PARTITION BY customer_id) AS n
  FROM raw_customers WHERE NOT {_blank('customer_id')}
)
SELECT f.customer_id, f.city AS first_city, f.state AS first_state, l.city AS last_city,
  l.state AS last_state, f.load_date AS first_load_date, l.load_date AS last_load_date
FROM r f JOIN r l ON f.customer_id = l.customer_id AND f.a = 1 AND l.a = l.n
WHERE f.n >= 2 AND (f.city IS DISTINCT FROM l.city OR f.state IS DISTINCT FROM l.state)"""

ORPHANED_VALID_ITEMS = WITH_FACT + """SELECT * FROM (
  SELECT i.order_item_id, CASE
    WHEN o.order_id IS NULL THEN 'order not staged'
    WHEN p.product_id IS NULL THEN 'product not staged'
    WHEN c.customer_id IS NULL THEN 'customer not staged'
    WHEN s.store_id IS NULL THEN 'store not staged' END AS cause
  FROM staging_order_items i
  LEFT JOIN staging_orders o ON i.order_id = o.order_id
  LEFT JOIN staging_products p ON i.product_id = p.product_id
  LEFT JOIN staging_customers c ON o.customer_id = c.customer_id
  LEFT JOIN staging_stores s ON o.store_id = s.store_id)
WHERE cause IS NOT NULL"""

FACT_RECONCILIATION = WITH_FACT + """SELECT s.load_date, CAST(s.n AS BIGINT) AS staged_items,
  CAST(coalesce(f.n, 0) AS BIGINT) AS fact_rows, CAST(s.n - coalesce(f.n, 0) AS BIGINT) AS dropped_items,
  f.total AS fact_total
FROM (SELECT load_date, count(*) AS n FROM staging_order_items GROUP BY load_date) s
LEFT JOIN (SELECT load_date, count(*) AS n, sum(sales_amount) AS total FROM fact_sales GROUP BY load_date) f
USING (load_date)"""

LATE_PARENT_ARRIVALS = WITH_FACT + f""", firsts AS (
  SELECT order_id, min(load_date) AS first_load FROM raw_orders
  WHERE NOT {_blank('order_id')} GROUP BY order_id)
SELECT i.order_item_id, i.load_date AS item_load_date, f.first_load AS order_load_date,
  CAST(date_diff('day', i.load_date, f.first_load) AS INTEGER) AS days_late
FROM staging_order_items i JOIN firsts f ON i.order_id = f.order_id
WHERE f.first_load > i.load_date"""

ORDER_ARRIVAL_LAG = WITH_FACT + """SELECT CAST(date_diff('day', order_date, load_date) AS INTEGER) AS lag_days,
  CAST(count(*) AS BIGINT) AS orders FROM staging_orders GROUP BY 1"""

PRODUCT_NAME_COLLISIONS = WITH_FACT + """SELECT product_name, CAST(count(*) AS BIGINT) AS products,
  list_sort(list(product_id)) AS product_ids
FROM checked_products WHERE error_reason IS NULL GROUP BY product_name HAVING count(*) >= 2"""
