"""DuckDB SQL that states the validation results independently of the Spark code.

The fragments are common table expressions over views named like the exported
tables (``raw_customers`` ... ``raw_order_items``). They restate the rules with
window functions and regular expressions and serve as test oracles.
"""

# Blank: NULL or empty after trimming U+0020 spaces.
def _blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}, ' ') = '')"


# Text with its leading and trailing characters up to U+0020 removed.
def _trim_ws(c: str) -> str:
    return f"regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


DATE_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
DOUBLE_RE = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity"
INT_RE = "[+-]?[0-9]+"


def _date(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{DATE_RE}') THEN try_strptime({c}, '%Y-%m-%d')::DATE END"


def _double(c: str) -> str:
    t = _trim_ws(c)
    return f"CASE WHEN regexp_full_match({t}, '{DOUBLE_RE}') THEN TRY_CAST({t} AS DOUBLE) END"


def _int(c: str) -> str:
    w = f"regexp_replace(trim({c}, ' '), '[.][0-9]*$', '')"
    return f"CASE WHEN regexp_full_match({w}, '{INT_RE}') THEN TRY_CAST({w} AS INTEGER) END"


def _dup(key: str, table: str) -> str:
    return (
        f"CASE WHEN NOT {_blank(key)} THEN row_number() OVER "
        f"(PARTITION BY {key} ORDER BY load_date, source_file, line_no) END"
    )


def _keys(key: str, table: str) -> str:
    return f"(SELECT DISTINCT {key} FROM {table} WHERE NOT {_blank(key)})"


CHECKED_CUSTOMERS = f"""
checked_customers AS (
  SELECT r.*, CASE
    WHEN {_blank('customer_id')} THEN 'customer_id is null or blank'
    WHEN {_blank('customer_name')} THEN 'customer_name is null or blank'
    WHEN {_blank('signup_date')} THEN 'signup_date is null or blank'
    WHEN parsed_signup_date IS NULL THEN 'signup_date format invalid, expected yyyy-MM-dd'
    WHEN dup_rank > 1 THEN 'duplicate customer_id'
  END AS error_reason
  FROM (SELECT *, {_date('signup_date')} AS parsed_signup_date,
               {_dup('customer_id', 'raw_customers')} AS dup_rank
        FROM raw_customers) r
)"""

CHECKED_PRODUCTS = f"""
checked_products AS (
  SELECT r.*, CASE
    WHEN {_blank('product_id')} THEN 'product_id is null'
    WHEN {_blank('product_name')} THEN 'product_name is null'
    WHEN {_blank('price')} THEN 'price is null'
    WHEN parsed_price IS NULL THEN 'invalid price data type'
    WHEN parsed_price <= 0 THEN 'price must be > 0'
    WHEN dup_rank > 1 THEN 'duplicate product_id'
  END AS error_reason
  FROM (SELECT *, {_double('price')} AS parsed_price,
               {_dup('product_id', 'raw_products')} AS dup_rank
        FROM raw_products) r
)"""

CHECKED_STORES = f"""
checked_stores AS (
  SELECT r.*, CASE
    WHEN {_blank('store_id')} THEN 'store_id is null or blank'
    WHEN {_blank('store_name')} THEN 'store_name is null or blank'
    WHEN {_blank('region')} THEN 'region is null or blank'
    WHEN dup_rank > 1 THEN 'duplicate store_id'
  END AS error_reason
  FROM (SELECT *, {_dup('store_id', 'raw_stores')} AS dup_rank FROM raw_stores) r
)"""

CHECKED_ORDERS = f"""
checked_orders AS (
  SELECT r.*, CASE
    WHEN {_blank('order_id')} THEN 'order_id is null or blank'
    WHEN {_blank('customer_id')} THEN 'customer_id is null or blank'
    WHEN {_blank('store_id')} THEN 'store_id is null or blank'
    WHEN {_blank('order_date')} THEN 'order_date is null or blank'
    WHEN parsed_order_date IS NULL THEN 'order_date format invalid, expected yyyy-MM-dd'
    WHEN dup_rank > 1 THEN 'duplicate order_id'
    WHEN customer_id NOT IN {_keys('customer_id', 'raw_customers')} THEN 'invalid customer_id foreign key'
    WHEN store_id NOT IN {_keys('store_id', 'raw_stores')} THEN 'invalid store_id foreign key'
  END AS error_reason
  FROM (SELECT *, {_date('order_date')} AS parsed_order_date,
               {_dup('order_id', 'raw_orders')} AS dup_rank
        FROM raw_orders) r
)"""

CHECKED_ORDER_ITEMS = f"""
checked_order_items AS (
  SELECT r.*, CASE
    WHEN {_blank('order_item_id')} THEN 'order_item_id is null or blank'
    WHEN {_blank('order_id')} THEN 'order_id is null or blank'
    WHEN {_blank('product_id')} THEN 'product_id is null or blank'
    WHEN {_blank('quantity')} THEN 'quantity is null or blank'
    WHEN {_blank('unit_price')} THEN 'unit_price is null or blank'
    WHEN parsed_quantity IS NULL THEN 'invalid quantity data type'
    WHEN parsed_quantity <= 0 THEN 'quantity must be greater than 0'
    WHEN parsed_unit_price IS NULL THEN 'invalid unit_price data type'
    WHEN parsed_unit_price <= 0 THEN 'unit_price must be greater than 0'
    WHEN dup_rank > 1 THEN 'duplicate order_item_id'
    WHEN order_id NOT IN {_keys('order_id', 'raw_orders')} THEN 'invalid order_id foreign key'
    WHEN product_id NOT IN {_keys('product_id', 'raw_products')} THEN 'invalid product_id foreign key'
  END AS error_reason
  FROM (SELECT *, {_int('quantity')} AS parsed_quantity,
               {_double('unit_price')} AS parsed_unit_price,
               {_dup('order_item_id', 'raw_order_items')} AS dup_rank
        FROM raw_order_items) r
)"""

CHECKED = {
    "customers": CHECKED_CUSTOMERS,
    "products": CHECKED_PRODUCTS,
    "stores": CHECKED_STORES,
    "orders": CHECKED_ORDERS,
    "order_items": CHECKED_ORDER_ITEMS,
}

ALL_CHECKED = ",".join(CHECKED.values())

# Staged rows under the declared staging table schemas, and the sales fact.
STAGING_TABLES = """
staging_products AS (
  SELECT product_id, product_name, category,
         CASE WHEN isfinite(parsed_price) AND abs(round(parsed_price)) < 1e10
              THEN CAST(round(parsed_price) AS DECIMAL(10,0)) END AS price,
         load_date
  FROM checked_products WHERE error_reason IS NULL
),
staging_customers AS (
  SELECT customer_id, customer_name, CAST(NULL AS VARCHAR) AS region, load_date
  FROM checked_customers WHERE error_reason IS NULL
),
staging_stores AS (
  SELECT store_id, store_name, region, load_date FROM checked_stores WHERE error_reason IS NULL
),
staging_orders AS (
  SELECT order_id, customer_id, store_id, parsed_order_date AS order_date, load_date, status
  FROM checked_orders WHERE error_reason IS NULL
),
staging_order_items AS (
  SELECT order_item_id, order_id, product_id, parsed_quantity AS quantity,
         parsed_unit_price AS unit_price, load_date
  FROM checked_order_items WHERE error_reason IS NULL
),
fact_sales AS (
  SELECT i.order_item_id, i.order_id, i.product_id, o.customer_id, o.store_id, o.order_date,
         CAST(year(o.order_date) AS BIGINT) AS order_year,
         CAST(month(o.order_date) AS BIGINT) AS order_month,
         i.quantity, i.unit_price, CAST(i.quantity * i.unit_price AS DOUBLE) AS sales_amount,
         p.product_name, p.category, c.customer_name, c.region AS customer_region,
         s.store_name, s.region AS store_region, i.load_date
  FROM staging_order_items i
  JOIN staging_orders o ON i.order_id = o.order_id
  JOIN staging_products p ON i.product_id = p.product_id
  JOIN staging_customers c ON o.customer_id = c.customer_id
  JOIN staging_stores s ON o.store_id = s.store_id
)"""

WITH_FACT = "WITH " + ALL_CHECKED + "," + STAGING_TABLES + "\n"


def outcome_sql(dataset: str) -> str:
    """One row per raw row of ``dataset``: source_file, line_no, error_reason."""
    return (
        f"WITH {CHECKED[dataset]}\n"
        f"SELECT source_file, line_no, error_reason FROM checked_{dataset}"
    )


# Each rule's failure predicate on its own, over the columns of checked_<dataset>.
def _ref(column: str, table: str, key: str) -> str:
    return f"(NOT {_blank(column)} AND {column} NOT IN {_keys(key, table)})"


RULE_PREDICATES = {
    "customers": [
        ("customer_id is null or blank", _blank("customer_id")),
        ("customer_name is null or blank", _blank("customer_name")),
        ("signup_date is null or blank", _blank("signup_date")),
        ("signup_date format invalid, expected yyyy-MM-dd",
         f"(NOT {_blank('signup_date')} AND parsed_signup_date IS NULL)"),
        ("duplicate customer_id", "coalesce(dup_rank > 1, false)"),
    ],
    "products": [
        ("product_id is null", _blank("product_id")),
        ("product_name is null", _blank("product_name")),
        ("price is null", _blank("price")),
        ("invalid price data type", f"(NOT {_blank('price')} AND parsed_price IS NULL)"),
        ("price must be > 0", "coalesce(parsed_price <= 0, false)"),
        ("duplicate product_id", "coalesce(dup_rank > 1, false)"),
    ],
    "stores": [
        ("store_id is null or blank", _blank("store_id")),
        ("store_name is null or blank", _blank("store_name")),
        ("region is null or blank", _blank("region")),
        ("duplicate store_id", "coalesce(dup_rank > 1, false)"),
    ],
    "orders": [
        ("order_id is null or blank", _blank("order_id")),
        ("customer_id is null or blank", _blank("customer_id")),
        ("store_id is null or blank", _blank("store_id")),
        ("order_date is null or blank", _blank("order_date")),
        ("order_date format invalid, expected yyyy-MM-dd",
         f"(NOT {_blank('order_date')} AND parsed_order_date IS NULL)"),
        ("duplicate order_id", "coalesce(dup_rank > 1, false)"),
        ("invalid customer_id foreign key", _ref("customer_id", "raw_customers", "customer_id")),
        ("invalid store_id foreign key", _ref("store_id", "raw_stores", "store_id")),
    ],
    "order_items": [
        ("order_item_id is null or blank", _blank("order_item_id")),
        ("order_id is null or blank", _blank("order_id")),
        ("product_id is null or blank", _blank("product_id")),
        ("quantity is null or blank", _blank("quantity")),
        ("unit_price is null or blank", _blank("unit_price")),
        ("invalid quantity data type", f"(NOT {_blank('quantity')} AND parsed_quantity IS NULL)"),
        ("quantity must be greater than 0", "coalesce(parsed_quantity <= 0, false)"),
        ("invalid unit_price data type", f"(NOT {_blank('unit_price')} AND parsed_unit_price IS NULL)"),
        ("unit_price must be greater than 0", "coalesce(parsed_unit_price <= 0, false)"),
        ("duplicate order_item_id", "coalesce(dup_rank > 1, false)"),
        ("invalid order_id foreign key", _ref("order_id", "raw_orders", "order_id")),
        ("invalid product_id foreign key", _ref("product_id", "raw_products", "product_id")),
    ],
}


def rule_predicates(dataset: str) -> list[tuple[str, str]]:
    return RULE_PREDICATES[dataset]
