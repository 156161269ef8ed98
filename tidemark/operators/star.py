"""Declared staging tables, the four dimensions and the sales fact.

Staging tables select staged columns by name into a declared schema; a column
the data lacks (customer region) is a typed NULL. Dimensions are distinct
projections of staged rows. The fact joins staged order items to their staged
order, product, customer and store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parse import parse_whole_decimal
from tidemark.operators.skew import salted_equi_join

# Declared staging table schemas: column name and SQL type, in declared order.
STAGING_SCHEMAS: dict[str, tuple[tuple[str, str], ...]] = {
    "products": (
        ("product_id", "string"),
        ("product_name", "string"),
        ("category", "string"),
        ("price", "decimal(10,0)"),
        ("load_date", "date"),
    ),
    "customers": (
        ("customer_id", "string"),
        ("customer_name", "string"),
        ("region", "string"),
        ("load_date", "date"),
    ),
    "stores": (
        ("store_id", "string"),
        ("store_name", "string"),
        ("region", "string"),
        ("load_date", "date"),
    ),
    "orders": (
        ("order_id", "string"),
        ("customer_id", "string"),
        ("store_id", "string"),
        ("order_date", "date"),
        ("load_date", "date"),
    ),
    "order_items": (
        ("order_item_id", "string"),
        ("order_id", "string"),
        ("product_id", "string"),
        ("quantity", "int"),
        ("unit_price", "double"),
        ("load_date", "date"),
    ),
}


def staging_table(staged: DataFrame, dataset: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project staged rows onto the declared table schema of ``dataset`` by column name, then ``keep``.

    Text price becomes ``decimal(10,0)``, rounded half away from zero; a value
    that does not fit, NaN and Infinity become NULL. Missing columns are NULL.
    """
    cols = []
    for name, sql_type in STAGING_SCHEMAS[dataset]:
        if name not in staged.columns:
            cols.append(F.lit(None).cast(sql_type).alias(name))
        elif sql_type.startswith("decimal") and dict(staged.dtypes)[name] == "string":
            cols.append(parse_whole_decimal(name).alias(name))
        else:
            cols.append(F.col(name).cast(sql_type).alias(name))
    return staged.select(*cols, *keep)


def dim_products(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_name", "category").distinct()


def dim_customers(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "customer_name", "region").distinct()


def dim_stores(stores: DataFrame) -> DataFrame:
    return stores.select("store_id", "store_name", "region").distinct()


def dim_date(orders: DataFrame) -> DataFrame:
    """Observed order dates only, with 64-bit year, month and day of month."""
    return (
        orders.select(F.col("order_date").alias("date"))
        .where(F.col("date").isNotNull())
        .distinct()
        .select(
            "date",
            F.year("date").cast("long").alias("year"),
            F.month("date").cast("long").alias("month"),
            F.dayofmonth("date").cast("long").alias("day"),
        )
    )


FACT_COLUMNS = (
    "order_item_id",
    "order_id",
    "product_id",
    "customer_id",
    "store_id",
    "order_date",
    "order_year",
    "order_month",
    "quantity",
    "unit_price",
    "sales_amount",
    "product_name",
    "category",
    "customer_name",
    "customer_region",
    "store_name",
    "store_region",
    "load_date",
)


def enriched_orders(
    orders: DataFrame, customers: DataFrame, stores: DataFrame, hot: dict | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Staged orders with their customer and store attributes (inner joins), then ``keep``.

    ``hot`` maps a key column to its hot values (see :mod:`tidemark.operators.skew`);
    their rows are salted across tasks.
    """
    hot = hot or {}
    c = customers.select(
        "customer_id", "customer_name", F.col("region").alias("customer_region")
    )
    s = stores.select("store_id", "store_name", F.col("region").alias("store_region"))
    o = orders.select("order_id", "customer_id", "store_id", "order_date", *keep)
    spread = F.col("order_id")
    with_customer = salted_equi_join(o, c, "customer_id", "inner", hot.get("customer_id", {}), spread)
    return salted_equi_join(with_customer, s, "store_id", "inner", hot.get("store_id", {}), spread)


def fact_sales(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    stores: DataFrame,
    hot: dict | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per staged item whose order, product, customer and store are all staged.

    Inputs are staging tables (declared schemas). Orders are joined to customers
    and stores before the items, so the largest table is shuffled at most twice
    (by order and by product) instead of once per dimension. Staged keys are
    unique, so no join multiplies rows. Values listed in ``hot`` (per key
    column, e.g. a product on a tenth of the items) are salted across tasks.
    ``sales_amount`` is quantity times the
    item's unit price as a double; NaN and Infinity carry through.
    ``keep`` names further columns of the orders.
    """
    hot = hot or {}
    orders_full = enriched_orders(orders, customers, stores, hot, keep)
    p = products.select("product_id", "product_name", "category")
    i = items.select("order_item_id", "order_id", "product_id", "quantity", "unit_price", "load_date")
    spread = F.col("order_item_id")
    with_order = salted_equi_join(i, orders_full, "order_id", "inner", hot.get("order_id", {}), spread)
    joined = salted_equi_join(with_order, p, "product_id", "inner", hot.get("product_id", {}), spread)
    return fact_columns(joined, keep)


def fact_columns(joined: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The fact's columns from items joined to their order, product, customer and store, then ``keep``."""
    return joined.select(
        "order_item_id",
        "order_id",
        "product_id",
        "customer_id",
        "store_id",
        "order_date",
        F.year("order_date").cast("long").alias("order_year"),
        F.month("order_date").cast("long").alias("order_month"),
        "quantity",
        "unit_price",
        (F.col("quantity") * F.col("unit_price")).cast("double").alias("sales_amount"),
        "product_name",
        "category",
        "customer_name",
        "customer_region",
        "store_name",
        "store_region",
        "load_date",
        *keep,
    )
