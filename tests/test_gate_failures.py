"""Audit records of landed loads that fail a gate."""

import os

from tidemark.plans.landing import daily_gate_audit, failed_daily_runs
from tidemark.sources.layers import read_audit, read_layer, write_layer


def test_failed_loads_leave_their_audit_record_and_nothing_else(spark, data_dir, scratch):
    for _ in range(2):  # a rerun replaces the records
        gates = daily_gate_audit(spark, f"{data_dir}/sf0.001", scratch).collect()
    failed = [g for g in gates if g.status == "FAILED"]
    assert failed
    assert os.listdir(scratch) == ["audit"]
    for dataset in {g.dataset for g in gates}:
        days = {d for d in os.listdir(f"{scratch}/audit/{dataset}") if d.startswith("load_date=")}
        assert days == {f"load_date={g.load_date}" for g in failed if g.dataset == dataset}
    first = failed[0]
    (record,) = read_audit(spark, scratch, first.dataset, str(first.load_date)).collect()
    assert (record.dataset, record.load_date, record.status) == (first.dataset, str(first.load_date), "FAILED")
    assert (record.total_rows, record.error_message) == (0, first.error_message)


def test_a_failed_day_keeps_no_rows_and_stops_no_other(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    runs = {(r.dataset, str(r.load_date)): r for r in failed_daily_runs(spark, root, scratch).collect()}
    (dataset, day), (_, other) = [k for k in runs if k[0] == "orders"][:2]
    for date in (day, "2025-01-01"):
        write_layer(spark.range(3), scratch, "staging", dataset, date)
    failed_daily_runs(spark, root, scratch)
    assert read_layer(spark, scratch, "staging", dataset, day).count() == 0
    assert read_layer(spark, scratch, "staging", dataset, "2025-01-01").count() == 3
    for date in (day, other):
        assert read_audit(spark, scratch, dataset, date).first().error_message == runs[dataset, date].error_message
