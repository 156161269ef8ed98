import pandas as pd
import pytest

from tests.helpers import as_rows, duck
from tidemark.plans.backfill import backfill_daily_audits
from tidemark.plans.backfill_sql import BACKFILL_DAILY_AUDITS


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_one_pass_equals_rechecking_every_date(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    got = backfill_daily_audits(spark, root).toPandas()
    exp = duck(root).execute(BACKFILL_DAILY_AUDITS).df()
    cols = ["dataset", "run_date", "total_rows", "valid_rows", "invalid_rows"]
    assert as_rows(got, cols) == as_rows(exp, cols)
