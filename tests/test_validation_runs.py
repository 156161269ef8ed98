"""Validation runs over stored raw tables: the layers and the audit record that they leave."""

import pytest

from tests.helpers import raw_frame
from tidemark.plans.validation import validate_stores
from tidemark.sources.layers import read_audit, read_layer

DAY = "2026-01-02"
# Made-up stores: one is fine, one has no name, one repeats the first's id.
STORES = [("S1", "North", "Oslo", "", "N"), ("S2", None, "Oslo", "", "N"), ("S1", "North again", "Oslo", "", "N")]


def _store(spark, root, rows):
    raw_frame(spark, "stores", rows).write.mode("overwrite").parquet(f"{root}/raw_stores.parquet")


def test_a_run_writes_staged_and_rejected_rows_and_its_record(spark, scratch):
    out = f"{scratch}/out"
    _store(spark, scratch, STORES)
    found = {(r.line_no, r.error_reason) for r in validate_stores(spark, scratch, out, DAY).collect()}
    assert found == {(2, None), (3, "store_name is null or blank"), (4, "duplicate store_id")}
    assert [r.store_name for r in read_layer(spark, out, "staging", "stores", DAY).collect()] == ["North"]
    assert read_layer(spark, out, "rejected", "stores", DAY).count() == 2
    record = read_audit(spark, out, "stores", DAY).first()
    assert (record.status, record.total_rows, record.valid_rows, record.invalid_rows) == ("SUCCESS", 3, 1, 2)
