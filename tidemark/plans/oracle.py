"""Query name to DuckDB SQL over views named like the exported tables."""

from tidemark.plans import (
    audits_sql,
    backfill_sql,
    cleaning_sql,
    landing_sql,
    profiling_sql,
    sales_sql,
    sinks_sql,
    validation_sql,
    versions_sql,
)

ORACLE_SQL = {
    "validate_customers": validation_sql.VALIDATE_CUSTOMERS,
    "validate_products": validation_sql.VALIDATE_PRODUCTS,
    "validate_stores": validation_sql.VALIDATE_STORES,
    "validate_orders": validation_sql.VALIDATE_ORDERS,
    "validate_order_items": validation_sql.VALIDATE_ORDER_ITEMS,
    "first_failure": validation_sql.FIRST_FAILURE,
    "arrival_order": validation_sql.ARRIVAL_ORDER,
    "rule_not_blank": validation_sql.RULE_NOT_BLANK,
    "rule_date_format": validation_sql.RULE_DATE_FORMAT,
    "rule_int": validation_sql.RULE_INT,
    "rule_double": validation_sql.RULE_DOUBLE,
    "rule_positive": validation_sql.RULE_POSITIVE,
    "rule_unique": validation_sql.RULE_UNIQUE,
    "parent_keys": validation_sql.PARENT_KEYS,
    "rule_foreign_key": validation_sql.RULE_FOREIGN_KEY,
    "split_valid": validation_sql.SPLIT_VALID,
    "split_rejected": validation_sql.SPLIT_REJECTED,
    "staging_products": sales_sql.STAGING_PRODUCTS,
    "staging_customers": sales_sql.STAGING_CUSTOMERS,
    "staging_stores": sales_sql.STAGING_STORES,
    "staging_orders": sales_sql.STAGING_ORDERS,
    "staging_order_items": sales_sql.STAGING_ORDER_ITEMS,
    "dim_products": sales_sql.DIM_PRODUCTS,
    "dim_customers": sales_sql.DIM_CUSTOMERS,
    "dim_stores": sales_sql.DIM_STORES,
    "dim_date": sales_sql.DIM_DATE,
    "fact_sales": sales_sql.FACT_SALES,
    "sales_by_category": sales_sql.SALES_BY_CATEGORY,
    "monthly_trend": sales_sql.MONTHLY_TREND,
    "top_products": sales_sql.TOP_PRODUCTS,
    "top_customers": sales_sql.TOP_CUSTOMERS,
    "sales_by_status": sales_sql.SALES_BY_STATUS,
    "sales_by_store_region": sales_sql.SALES_BY_STORE_REGION,
    "daily_sales": sales_sql.DAILY_SALES,
    "category_month_sales": sales_sql.CATEGORY_MONTH_SALES,
    "order_basket_sizes": sales_sql.ORDER_BASKET_SIZES,
    "compare_list_prices": sales_sql.COMPARE_LIST_PRICES,
    "late_landed_files": landing_sql.LATE_LANDED_FILES,
    "header_drift": landing_sql.HEADER_DRIFT,
    "require_columns": landing_sql.REQUIRE_COLUMNS,
    "require_rows": landing_sql.REQUIRE_ROWS,
    "daily_gate_audit": landing_sql.DAILY_GATE_AUDIT,
    "audit_on_failure": landing_sql.AUDIT_ON_FAILURE,
    "revalidate_cleaned_rows": cleaning_sql.REVALIDATE_CLEANED_ROWS,
    "register_partitions": landing_sql.REGISTER_PARTITIONS,
    "backfill_daily_audits": backfill_sql.BACKFILL_DAILY_AUDITS,
    "stream_register_partitions": landing_sql.REGISTER_PARTITIONS,
    "audit_history": versions_sql.AUDIT_HISTORY,
    "staged_customer_versions": versions_sql.STAGED_CUSTOMER_VERSIONS,
    "missed_item_corrections": versions_sql.MISSED_ITEM_CORRECTIONS,
    "products_bought_together": versions_sql.PRODUCTS_BOUGHT_TOGETHER,
    "customer_retention": versions_sql.CUSTOMER_RETENTION,
}
