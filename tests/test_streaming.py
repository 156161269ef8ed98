# Every row, name, key and file below is made up for these tests.
import os
import time

import pandas as pd
from tidemark.streaming.registration import start_registration


def land_file(folder, name, pdf, stamp):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pdf.to_parquet(path, index=False)
    os.utime(path, (stamp, stamp))


def item_rows(load_date, source_file, rows):
    return pd.DataFrame(
        [dict(order_item_id=r[0], order_id=r[1], product_id=r[2], quantity=r[3], unit_price=r[4],
              load_date=pd.Timestamp(load_date).date(), source_file=source_file, line_no=i + 2)
         for i, r in enumerate(rows)]
    )


def test_registration_stream_updates_rows_per_load(spark, scratch):
    landing = os.path.join(scratch, "manifest")
    now = time.time() - 100
    files = [
        ("raw/stores/load_date=2026-01-01/a.csv", "stores", "2026-01-01"),
        ("raw/stores/load_date=2026-01-02/a.csv", "stores", "2026-01-02"),
        ("raw/stores/load_date=2026-01-01/b.csv", "stores", "2026-01-01"),
    ]
    for i, (f, ds, d) in enumerate(files):
        land_file(landing, f"m{i}.parquet", pd.DataFrame([dict(source_file=f, dataset=ds, load_date=pd.Timestamp(d).date())]), now + i)
    rows = spark.createDataFrame([("stores", files[0][0], 3), ("stores", files[2][0], 2)], "dataset string, source_file string, rows long")
    schema = "source_file string, dataset string, load_date date"
    manifest = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    table = os.path.join(scratch, "table")
    start_registration(manifest, rows, table, os.path.join(scratch, "ckpt")).awaitTermination()
    got = sorted((r.load_date.isoformat(), r.file_count, r.row_count) for r in spark.read.parquet(table).collect())
    assert got == [("2026-01-01", 2, 5), ("2026-01-02", 1, 0)]
