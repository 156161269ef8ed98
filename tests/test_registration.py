"""Landed loads become partitions of tables, each call adding only new ones."""

from pyspark.sql import functions as F

from tidemark.operators.specs import DATASET_ORDER
from tidemark.plans.landing import registered_partitions
from tidemark.plans.loads import Loads


def _tables(spark, data_dir, scratch, until):
    """Copies of the small tables with only the loads dated up to ``until``."""
    loads = Loads(spark, f"{data_dir}/sf0.001", until=until)
    for dataset in DATASET_ORDER:
        loads.raw(dataset).write.parquet(f"{scratch}/{until}/raw_{dataset}.parquet")
    files = loads.landed_files.where(F.col("load_date") <= until)
    files.write.parquet(f"{scratch}/{until}/landed_files.parquet")
    return f"{scratch}/{until}"


def test_a_second_call_adds_only_new_loads(spark, data_dir, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS registered")
    january, all_year = (_tables(spark, data_dir, scratch, d) for d in ("2026-01-31", "2026-12-31"))
    call = lambda root: {tuple(r) for r in registered_partitions(spark, root, f"{scratch}/landed", "registered").collect()}
    first = call(january)
    folder = spark._jvm.java.io.File(f"{scratch}/landed/orders/load_date=2026-01-05")
    written = folder.lastModified()
    second = call(all_year)
    assert first and first < second == call(all_year)
    assert folder.lastModified() == written
    assert second == {tuple(r) for r in registered_partitions(spark, f"{data_dir}/sf0.001").collect()}
    for dataset in DATASET_ORDER:
        partitions = {r[0] for r in spark.sql(f"SHOW PARTITIONS registered.landed_{dataset}").collect()}
        assert partitions == {f"load_date={day}" for name, day, *_ in second if name == dataset}
        assert spark.table(f"registered.landed_{dataset}").count() == Loads(spark, all_year).raw(dataset).count()
        # A new session's catalog finds the same loads in the folders.
        spark.sql(f"DROP TABLE registered.landed_{dataset}")
    assert call(all_year) == second
    assert spark.table("registered.landed_orders").count() == Loads(spark, all_year).raw("orders").count()
