"""DuckDB SQL stating the per-dataset accounting, as test oracles."""

from tidemark.plans.checked_sql import ALL_CHECKED, CHECKED, rule_predicates

DATASETS = ("customers", "products", "stores", "orders", "order_items")


def _all(select: str) -> str:
    parts = [select.format(ds=ds) for ds in DATASETS]
    return "WITH " + ALL_CHECKED + "\n" + "\nUNION ALL\n".join(parts)


AUDIT_COUNTS = _all(
    "SELECT '{ds}' AS dataset, CAST(count(*) AS BIGINT) AS total_rows,"
    " CAST(count(*) FILTER (WHERE error_reason IS NULL) AS BIGINT) AS valid_rows,"
    " CAST(count(*) FILTER (WHERE error_reason IS NOT NULL) AS BIGINT) AS invalid_rows"
    " FROM checked_{ds}"
)

REASON_COUNTS = _all(
    "SELECT '{ds}' AS dataset, error_reason, CAST(count(*) AS BIGINT) AS rejected_rows"
    " FROM checked_{ds} WHERE error_reason IS NOT NULL GROUP BY error_reason"
)

REASON_SUMMARY = _all(
    "SELECT '{ds}' AS dataset, coalesce((SELECT string_agg(error_reason || ': ' || n, '; '"
    " ORDER BY error_reason) FROM (SELECT error_reason, count(*) AS n FROM checked_{ds}"
    " WHERE error_reason IS NOT NULL GROUP BY error_reason)), '') AS invalid_reason_summary"
)


def _rule_rows(dataset: str) -> str:
    rows = []
    for i, (reason, pred) in enumerate(rule_predicates(dataset), start=1):
        rows.append(
            f"SELECT '{dataset}' AS dataset, CAST({i} AS INTEGER) AS check_no, "
            f"'{reason}' AS error_reason, "
            f"CAST(count(*) FILTER (WHERE {pred}) AS BIGINT) AS failing_rows FROM checked_{dataset}"
        )
    return "\nUNION ALL\n".join(rows)


RULE_FAILURE_MATRIX = "WITH " + ALL_CHECKED + "\n" + "\nUNION ALL\n".join(
    _rule_rows(ds) for ds in DATASETS
)

REJECT_RATE_BY_LOAD = _all(
    "SELECT '{ds}' AS dataset, load_date, CAST(count(*) AS BIGINT) AS total_rows,"
    " CAST(count(*) FILTER (WHERE error_reason IS NOT NULL) AS BIGINT) AS rejected_rows,"
    " CAST(count(*) FILTER (WHERE error_reason IS NOT NULL) AS DOUBLE) / count(*) AS rejected_share"
    " FROM checked_{ds} GROUP BY load_date"
)

REJECTED_ROWS_BY_FILE = _all(
    "SELECT source_file, '{ds}' AS dataset, CAST(sum(n) AS BIGINT) AS total_rows,"
    " CAST(sum(n) FILTER (WHERE error_reason IS NOT NULL) AS BIGINT) AS rejected_rows,"
    " arg_min(error_reason, (-n, error_reason)) FILTER (WHERE error_reason IS NOT NULL) AS top_reason"
    " FROM (SELECT source_file, error_reason, count(*) AS n FROM checked_{ds}"
    " GROUP BY source_file, error_reason) GROUP BY source_file"
    " HAVING sum(n) FILTER (WHERE error_reason IS NOT NULL) > 0"
)


def outcome(dataset: str) -> str:
    return (
        f"WITH {CHECKED[dataset]}\nSELECT source_file, line_no, error_reason FROM checked_{dataset}"
    )
