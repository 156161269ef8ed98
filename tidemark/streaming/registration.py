"""Partition registration kept current while the manifest of landed files grows.

The manifest arrives as a stream of file records; each is joined to the static
row count of its file and folded into a streaming aggregation per
(dataset, load_date). The state store keeps one small row per load, so a file
landing after others of its date updates that load's row instead of adding
one; the checkpoint lets a stopped stream resume. Each trigger rewrites the
whole (small) result table: one row per landed load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.streaming.items import freeze


def registration_counts(manifest: DataFrame, rows_per_file: DataFrame) -> DataFrame:
    """Per (dataset, load_date): files listed so far and their raw rows."""
    return (
        manifest.select("dataset", "load_date", "source_file")
        .join(rows_per_file, ["dataset", "source_file"], "left")
        .groupBy("dataset", "load_date")
        .agg(
            F.count(F.lit(1)).alias("file_count"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("row_count"),
        )
    )


def start_registration(
    manifest: DataFrame,
    rows_per_file: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``table_path`` equal to the registration of every file landed so far.

    Every batch reads ``rows_per_file``, so it is stored beside the checkpoint at
    each start and never counted again.
    """
    rows_per_file = freeze(rows_per_file, f"{checkpoint.rstrip('/')}-rows/{uuid.uuid4().hex[:12]}")

    def publish(result: DataFrame, batch_id: int) -> None:
        result.write.mode("overwrite").parquet(table_path)

    writer = (
        registration_counts(manifest, rows_per_file)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
