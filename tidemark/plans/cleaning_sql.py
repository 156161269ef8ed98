"""DuckDB SQL that states which rows cleaning changes: both validations in full, joined by file and line."""

from tidemark.operators.specs import DATASET_ORDER, SPECS
from tidemark.plans.checked_sql import ALL_CHECKED


def _cleaned(dataset: str) -> str:
    trimmed = lambda c: f"trim({c}, ' ' || chr(9) || chr(10) || chr(13))"
    capitals = lambda c: f"translate({c}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    fields = ", ".join(f"{capitals(trimmed(c)) if c.endswith('_id') else trimmed(c)} AS {c}" for c in SPECS[dataset].header)
    return f"clean_{dataset} AS (SELECT * REPLACE ({fields}) FROM raw_{dataset})"


_AGAIN = ALL_CHECKED.replace("raw_", "clean_").replace("checked_", "rechecked_")

REVALIDATE_CLEANED_ROWS = (
    f"WITH {ALL_CHECKED}, {', '.join(map(_cleaned, DATASET_ORDER))}, {_AGAIN}\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{ds}' AS dataset, b.source_file, b.line_no, b.error_reason AS reason_before, a.error_reason AS reason_after
FROM checked_{ds} b JOIN rechecked_{ds} a ON b.source_file = a.source_file AND b.line_no = a.line_no
WHERE b.error_reason IS DISTINCT FROM a.error_reason"""
        for ds in DATASET_ORDER
    )
)
