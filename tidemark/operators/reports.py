"""Sales reports over the fact table.

All reports aggregate the fact alone (it is denormalised), with partial
aggregation before each shuffle. Sums are plain double sums, so NaN and
Infinity amounts carry into their group's total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ordering import with_position
from tidemark.operators.skew import salted_equi_join, splittable_join


def _total() -> F.Column:
    return F.sum("sales_amount").alias("total_sales")


def sales_by_category(fact: DataFrame) -> DataFrame:
    return fact.groupBy("category").agg(_total())


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Sales per order year and month; months without sales are absent."""
    return fact.groupBy("order_year", "order_month").agg(_total())


def top_products(fact: DataFrame) -> DataFrame:
    """Product names ranked by total sales, highest first (NaN above all), ties by name.

    Products sharing a name merge. There is no limit, so the ranking is a
    distributed global position rather than a window over one partition.
    """
    totals = fact.groupBy("product_name").agg(_total())
    return with_position(
        totals, [F.col("total_sales").desc(), F.col("product_name").asc()], name="rank"
    )


def top_customers(fact: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` customers with the highest sales, ranked 1..limit.

    The top rows are taken with a per-partition top-k before a single merge, so
    only ``limit`` rows per partition move; the rank is then numbered over at
    most ``limit`` rows.
    """
    order = [F.col("total_sales").desc(), F.col("customer_id").asc()]
    totals = fact.groupBy("customer_id", "customer_name").agg(
        _total(),
        F.countDistinct("order_id").alias("orders"),
    )
    top = totals.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def sales_by_status(fact: DataFrame) -> DataFrame:
    """Sales per order status, which ``fact`` has beside its own columns; status text is exact, NULL and '' are groups."""
    return fact.groupBy("status").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("order_id").alias("orders"),
        _total(),
    )


def sales_by_store_region(fact: DataFrame) -> DataFrame:
    return fact.groupBy("store_region").agg(
        F.countDistinct("store_id").alias("stores"), _total()
    )


def daily_sales(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Sales per order date with its calendar parts from the date dimension."""
    per_day = fact.groupBy("order_date").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        _total(),
    )
    cal = dates.select(F.col("date").alias("order_date"), "year", "month", "day")
    return per_day.join(cal, "order_date").select(
        "order_date", "year", "month", "day", "orders", "items", "total_sales"
    )


def finite_daily_sales(fact: DataFrame) -> DataFrame:
    """Sales per category and order date without NaN and infinite amounts; 0 where only those occur."""
    finite = F.abs("sales_amount") < F.lit(float("inf"))  # NaN is above infinity
    sales = F.coalesce(F.sum(F.when(finite, F.col("sales_amount"))), F.lit(0.0))
    return fact.groupBy("category", "order_date").agg(sales.alias("sales"))


def category_month_sales(fact: DataFrame) -> DataFrame:
    return fact.groupBy("category", "order_year", "order_month").agg(
        F.count(F.lit(1)).alias("items"), _total()
    )


def order_basket_sizes(fact: DataFrame) -> DataFrame:
    """Number of orders per basket size (fact rows per order)."""
    sizes = fact.groupBy("order_id").agg(F.count(F.lit(1)).alias("items_per_order"))
    return sizes.groupBy("items_per_order").agg(F.count(F.lit(1)).alias("orders"))


def order_values(fact: DataFrame) -> DataFrame:
    """Value of every order (sum of its fact rows) with its order month."""
    return fact.groupBy("order_id", "order_year", "order_month").agg(
        F.sum("sales_amount").alias("order_value")
    )


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of finite order values per month.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so no month's values are gathered in one place. With the
    default accuracy the rank error is at most 1/accuracy of the month's orders.
    """
    values = order_values(fact).where(
        ~F.isnan("order_value") & (F.abs("order_value") != F.lit(float("inf")))
    )
    q = F.percentile_approx("order_value", [0.5, 0.9, 0.99], accuracy)
    return (
        values.groupBy("order_year", "order_month")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select(
            "order_year",
            "order_month",
            "orders",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Fact rows and an estimate (HyperLogLog++) of distinct customers per month."""
    return fact.groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("items"),
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
    )


def products_bought_together(baskets: DataFrame) -> DataFrame:
    """Orders that hold both of two products, and how much more often than by chance (``lift``).

    ``baskets`` has one row per order and product, and is read several times, so
    it should be stored. Every pair is returned. Counting pairs means making
    them, so the work grows with the square of an order's products.
    """
    held = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.select("order_id").distinct().count()
    a = baskets.withColumnRenamed("product_id", "product_a")
    b = baskets.withColumnRenamed("product_id", "product_b")
    pairs = splittable_join(a, b, "order_id").where("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    for side in ("a", "b"):
        pairs = pairs.join(held.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders").cast("double") * total / (F.col("orders_a") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders", lift.alias("lift"))


def customer_retention(fact: DataFrame) -> DataFrame:
    """Customers with an order in each month since their first, by month of first order."""
    months = fact.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id")).alias("cohort_month")  # a row per month at most
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = months.select("month", first).groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("retained_share", F.col("customers") / F.col("cohort_size"))


def compare_list_prices(fact: DataFrame, prices: DataFrame, hot: dict) -> DataFrame:
    """Each fact row's unit price against its product's list price in force on the order date.

    ``prices`` has product_id, price and the arrival columns. The last price of a
    load date counts, so a product has one list of at most one price per date,
    and the fact is joined once, by product; ``hot`` products are split.
    """
    last = F.max_by("price", F.struct("source_file", "line_no")).alias("price")
    dated = prices.groupBy("product_id", "load_date").agg(last)
    lists = dated.groupBy("product_id").agg(F.collect_list(F.struct("load_date", "price")).alias("prices"))
    sales = fact.select("order_item_id", "product_id", "order_date", "unit_price")
    priced = salted_equi_join(sales, lists, "product_id", "left", hot, F.col("order_item_id"))
    in_force = F.array_max(F.filter("prices", lambda p: p["load_date"] <= F.col("order_date")))
    return priced.withColumn("listed", in_force).select(
        *sales.columns,
        F.col("listed.price").alias("list_price"),
        F.col("listed.load_date").alias("list_price_date"),
        (F.col("unit_price") / F.col("listed.price")).alias("price_ratio"),
    )
