"""What was valid, stored and reported on each day, against validating that day's files from scratch."""

import datetime as dt

import pandas as pd
import pytest

from tests.helpers import duck
from tidemark.operators.specs import DATASET_ORDER
from tidemark.sources.layers import replace_tables

LANDED = "coalesce(CAST(f.landed_at AS DATE), r.load_date)"


class Past:
    """The tables as DuckDB views that show only what landed by a day."""

    def __init__(self, root):
        self.con = duck(root)
        for ds in DATASET_ORDER:
            self.con.execute(f"""CREATE TABLE all_{ds} AS SELECT r.*, {LANDED} AS landed_on
                FROM raw_{ds} r LEFT JOIN landed_files f ON r.source_file = f.source_file""")
        union = " UNION ".join(f"SELECT landed_on FROM all_{ds}" for ds in DATASET_ORDER)
        self.days = [d for d, in self.con.execute(f"SELECT CAST(landed_on AS VARCHAR) FROM ({union}) ORDER BY 1").fetchall()]

    def query(self, day, sql):
        for ds in DATASET_ORDER:
            self.con.execute(f"CREATE OR REPLACE VIEW raw_{ds} AS SELECT * EXCLUDE landed_on FROM all_{ds} WHERE landed_on <= DATE '{day}'")
        return self.con.execute(sql).fetchall()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, Past(root)


def month_ends(days):
    return [d.date().isoformat() for d in pd.date_range(days[0], pd.Timestamp(days[-1]) + pd.offsets.MonthEnd(0), freq="ME")]


def test_failed_replacement_leaves_all_tables(spark, scratch):
    one, two = spark.range(1), spark.range(2)
    replace_tables({"kept_a": one, "kept_b": one}, f"{scratch}/1")
    with pytest.raises(Exception, match="broken"):
        replace_tables({"kept_a": two, "kept_b": two.selectExpr("assert_true(id < 0, 'broken')", "id")}, f"{scratch}/2")
    assert (spark.table("kept_a").count(), spark.table("kept_b").count()) == (1, 1)
    replace_tables({"kept_a": two, "kept_b": two}, f"{scratch}/3")
    assert (spark.table("kept_a").count(), spark.table("kept_b").count()) == (2, 2)
