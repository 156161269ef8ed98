"""Brute-force DuckDB SQL for the daily backfill counts: every run date re-checks
the rows loaded up to it, with parents limited the same way. Used as a test
oracle for the one-pass computation."""

from tidemark.operators.specs import DATASET_ORDER, SPECS
from tidemark.plans.checked_sql import _blank, _date, _double, _int

_PARSED = {
    "customers": [("parsed_signup_date", _date("signup_date"))],
    "products": [("parsed_price", _double("price"))],
    "stores": [],
    "orders": [("parsed_order_date", _date("order_date"))],
    "order_items": [("parsed_quantity", _int("quantity")), ("parsed_unit_price", _double("unit_price"))],
}


def _invalid(ds: str) -> str:
    spec = SPECS[ds]
    fails = []
    for rule in spec.rules:
        c = rule.column
        if rule.kind == "blank":
            fails.append(_blank(c))
        elif rule.kind in ("date", "int", "double"):
            fails.append(f"(NOT {_blank(c)} AND parsed_{c} IS NULL)")
        elif rule.kind == "positive":
            fails.append(f"coalesce(parsed_{c} <= 0, false)")
        elif rule.kind == "unique":
            fails.append("coalesce(dup_rank > 1, false)")
        elif rule.kind == "reference":
            fails.append(
                f"(NOT {_blank(c)} AND NOT EXISTS (SELECT 1 FROM raw_{rule.parent} p "
                f"WHERE p.{rule.parent_key} = r.{c} AND p.load_date <= r.run_date))"
            )
    return " OR ".join(fails)


def _one(ds: str) -> str:
    key = SPECS[ds].key
    parsed = "".join(f", {expr} AS {name}" for name, expr in _PARSED[ds])
    return f"""SELECT '{ds}' AS dataset, run_date, CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(*) FILTER (WHERE NOT ({_invalid(ds)})) AS BIGINT) AS valid_rows,
  CAST(count(*) FILTER (WHERE {_invalid(ds)}) AS BIGINT) AS invalid_rows
FROM (
  SELECT d.run_date, x.*{parsed},
    CASE WHEN NOT {_blank('x.' + key)} THEN row_number() OVER (
      PARTITION BY d.run_date, x.{key} ORDER BY x.load_date, x.source_file, x.line_no) END AS dup_rank
  FROM (SELECT DISTINCT load_date AS run_date FROM raw_{ds}) d
  JOIN raw_{ds} x ON x.load_date <= d.run_date
) r
GROUP BY run_date"""


BACKFILL_DAILY_AUDITS = "\nUNION ALL\n".join(_one(ds) for ds in DATASET_ORDER)
