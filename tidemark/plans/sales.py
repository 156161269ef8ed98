"""Star schema and sales reports from the staged rows of all raw loads.

Staging tables are declared over a run date's written staging directory; the
dimensions, the fact and the reports are lazy plans over the staged rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import forecast, reports, star
from tidemark.operators.rules import parsed_col
from tidemark.operators.specs import ARRIVAL_COLUMNS, SPECS
from tidemark.operators.validate import with_parsed
from tidemark.plans.audits import latest_load_date
from tidemark.plans.loads import Loads
from tidemark.session import ensure_checkpoint_dir, work_dir
from tidemark.sources.layers import declare_staging_table, materialize, write_layer


def declared_staging(
    spark: SparkSession, root: str, dataset: str, out: str | None = None, run_date: str | None = None
) -> DataFrame:
    """Write ``dataset``'s staged rows for the run date and declare its table over them.

    ``run_date`` defaults to the newest load date of the dataset, and ``out`` to
    a fresh folder under the checkpoint folder.
    """
    loads = Loads(spark, root)
    run_date = run_date or latest_load_date(loads, dataset)
    out = out or work_dir(spark, "staging")
    write_layer(loads.staged(dataset), out, "staging", dataset, run_date)
    return declare_staging_table(spark, out, dataset, run_date)


def staging_products(spark: SparkSession, root: str) -> DataFrame:
    """Staged products under the declared schema; price as a whole-number decimal(10,0)."""
    return declared_staging(spark, root, "products")


def staging_customers(spark: SparkSession, root: str) -> DataFrame:
    """Staged customers under the declared schema; region is NULL as loads carry none."""
    return declared_staging(spark, root, "customers")


def staging_stores(spark: SparkSession, root: str) -> DataFrame:
    """Staged stores under the declared schema."""
    return declared_staging(spark, root, "stores")


def staging_orders(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders under the declared schema, order date typed; status is not declared."""
    return declared_staging(spark, root, "orders")


def staging_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Staged items under the declared schema, quantity and unit price typed."""
    return declared_staging(spark, root, "order_items")


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_products(Loads(spark, root).staging("products"))


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_customers(Loads(spark, root).staging("customers"))


def dim_stores(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_stores(Loads(spark, root).staging("stores"))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_date(Loads(spark, root).staging("orders"))


def fact_sales(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Build the sales fact and store it as the named Parquet table ``fact_sales``."""
    path = location or work_dir(spark, "fact_sales")
    return materialize(Loads(spark, root).fact, "fact_sales", path, "replace")


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_by_category(Loads(spark, root).fact)


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_trend(Loads(spark, root).fact)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_products(Loads(spark, root).fact)


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_customers(Loads(spark, root).fact, 100)


def sales_by_status(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_by_status(Loads(spark, root).fact_with("status"))


def sales_by_store_region(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_by_store_region(Loads(spark, root).fact)


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    loads = Loads(spark, root)
    return reports.daily_sales(loads.fact, star.dim_date(loads.staging("orders")))


def category_month_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_month_sales(Loads(spark, root).fact)


def order_basket_sizes(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_basket_sizes(Loads(spark, root).fact)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_order_value_quantiles(Loads(spark, root).fact)


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_customers_by_month(Loads(spark, root).fact)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that customers buy in the same order, with their lift."""
    ensure_checkpoint_dir(spark)
    baskets = Loads(spark, root).fact.select("order_id", "product_id").distinct().checkpoint()
    return reports.products_bought_together(baskets)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_retention(Loads(spark, root).fact)


def compare_list_prices(spark: SparkSession, root: str) -> DataFrame:
    """Discounts and overcharges: each sale's unit price against the list price of its order date.

    List prices are the finite, positive prices of all raw product rows, re-sent ones included.
    """
    loads = Loads(spark, root)
    price = F.col(parsed_col("price"))
    prices = with_parsed(loads.raw("products"), SPECS["products"]).where((price > 0) & (price < float("inf")))
    prices = prices.select("product_id", price.alias("price"), *ARRIVAL_COLUMNS)
    return reports.compare_list_prices(loads.fact, prices, loads.hot("order_items").get("product_id", {}))


def forecast_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales per category for the next four weeks, and what the same method said about the last four.

    The next weeks follow the latest order date in the fact. NaN and infinite
    amounts are left out, and days without sales count as 0.
    """
    ensure_checkpoint_dir(spark)
    daily = reports.finite_daily_sales(Loads(spark, root).fact).checkpoint()
    first, last = daily.agg(F.min("order_date"), F.max("order_date")).first()
    if last is None:
        return daily.select("category", "order_date", F.col("sales").alias("actual_sales"), F.col("sales").alias("predicted_sales"))
    series = forecast.daily_series(daily, "category", "order_date", "sales", first, last)
    names = {"date": "order_date", "actual": "actual_sales", "predicted": "predicted_sales"}
    return forecast.forecast(series, "category", last).withColumnsRenamed(names)
