"""DuckDB SQL stating the landed-file diagnostics, as test oracles."""

from tidemark.operators.specs import DATASET_ORDER, SPECS


def _list(names) -> str:
    return "[" + ", ".join(f"'{n}'" for n in names) + "]"


def _by_dataset(attr: str) -> str:
    whens = " ".join(
        f"WHEN '{ds}' THEN {_list(getattr(SPECS[ds], attr))}" for ds in DATASET_ORDER
    )
    return f"CASE dataset {whens} END"


_FILES = f"""files AS (
  SELECT *, coalesce(string_split(header, ','), []::VARCHAR[]) AS names,
         {_by_dataset('header')} AS declared, {_by_dataset('required')} AS required
  FROM landed_files
)"""

_ROWS_PER_FILE = "\nUNION ALL\n".join(
    f"SELECT '{ds}' AS dataset, source_file, count(*) AS n FROM raw_{ds} GROUP BY source_file"
    for ds in DATASET_ORDER
)
_ROWS_PER_LOAD = "\nUNION ALL\n".join(
    f"SELECT '{ds}' AS dataset, load_date, count(*) AS n FROM raw_{ds} GROUP BY load_date"
    for ds in DATASET_ORDER
)
_REQUIRED_ROWS = ", ".join(
    f"('{ds}', {i}, '{n}')" for ds in DATASET_ORDER for i, n in enumerate(SPECS[ds].required)
)


def _message(missing: str) -> str:
    return (
        "'Missing required columns: [' || array_to_string(list_transform("
        f"{missing}, lambda x: '''' || x || ''''), ', ') || ']'"
    )


LATE_LANDED_FILES = """SELECT source_file, dataset, load_date, landed_at,
  CAST(date_diff('day', load_date, CAST(landed_at AS DATE)) AS INTEGER) AS days_late
FROM landed_files WHERE CAST(landed_at AS DATE) > load_date"""

HEADER_DRIFT = f"""WITH {_FILES}
SELECT source_file, dataset, header,
  list_filter(declared, lambda x: NOT list_contains(names, x)) AS missing,
  list_filter(names, lambda x: NOT list_contains(declared, x)) AS unexpected,
  list_filter(names, lambda x: list_contains(declared, x))
    <> list_filter(declared, lambda x: list_contains(names, x)) AS reordered
FROM files WHERE header IS DISTINCT FROM array_to_string(declared, ',')"""

REQUIRE_COLUMNS = f"""WITH {_FILES},
m AS (SELECT source_file, dataset, list_filter(required, lambda x: NOT list_contains(names, x)) AS missing FROM files)
SELECT source_file, dataset, {_message('missing')} AS error_message FROM m WHERE len(missing) > 0"""

REQUIRE_ROWS = f"""WITH with_rows AS ({_ROWS_PER_FILE})
SELECT f.source_file, f.dataset, f.load_date, f.size_bytes,
  CASE WHEN f.size_bytes = 0 THEN 'zero-byte' ELSE 'header only' END AS kind
FROM landed_files f ANTI JOIN with_rows w ON f.dataset = w.dataset AND f.source_file = w.source_file"""

DAILY_GATE_AUDIT = f"""WITH {_FILES},
req(dataset, pos, name) AS (VALUES {_REQUIRED_ROWS}),
lacking AS (
  SELECT f.dataset, f.load_date, r.pos, r.name, bool_or(NOT list_contains(f.names, r.name)) AS lacks
  FROM files f JOIN req r ON f.dataset = r.dataset GROUP BY ALL
),
m AS (
  SELECT dataset, load_date,
    coalesce(list(name ORDER BY pos) FILTER (WHERE lacks), []::VARCHAR[]) AS missing
  FROM lacking GROUP BY dataset, load_date
),
rows AS ({_ROWS_PER_LOAD})
SELECT m.dataset, m.load_date,
  CASE WHEN len(missing) > 0 OR coalesce(n, 0) = 0 THEN 'FAILED' ELSE 'SUCCESS' END AS status,
  CASE WHEN len(missing) > 0 THEN {_message('missing')}
       WHEN coalesce(n, 0) = 0 THEN 'Source file is empty' END AS error_message,
  CAST(CASE WHEN len(missing) = 0 AND coalesce(n, 0) > 0 THEN n ELSE 0 END AS BIGINT) AS total_rows
FROM m LEFT JOIN rows USING (dataset, load_date)"""

REGISTER_PARTITIONS = f"""WITH per_file AS ({_ROWS_PER_FILE})
SELECT f.dataset, f.load_date, CAST(count(*) AS BIGINT) AS file_count,
  CAST(coalesce(sum(p.n), 0) AS BIGINT) AS row_count
FROM landed_files f LEFT JOIN per_file p ON f.dataset = p.dataset AND f.source_file = p.source_file
GROUP BY f.dataset, f.load_date"""

AUDIT_ON_FAILURE = f"""WITH {_FILES},
seen AS (SELECT * FROM files WHERE CAST(landed_at AS DATE) <= load_date),
req(dataset, pos, name) AS (VALUES {_REQUIRED_ROWS}),
m AS (
  SELECT s.dataset, s.load_date, r.pos, r.name, bool_or(NOT list_contains(s.names, r.name)) AS lacks
  FROM seen s JOIN req r ON s.dataset = r.dataset GROUP BY ALL
),
lacking AS (
  SELECT dataset, load_date, coalesce(list(name ORDER BY pos) FILTER (WHERE lacks), []::VARCHAR[]) AS missing
  FROM m GROUP BY dataset, load_date
),
per_file AS ({_ROWS_PER_FILE}),
filled AS (SELECT DISTINCT s.dataset, s.load_date FROM seen s JOIN per_file p ON s.dataset = p.dataset AND s.source_file = p.source_file)
SELECT d.dataset, d.load_date, 'FAILED' AS status, CAST(0 AS BIGINT) AS total_rows,
  CASE WHEN missing IS NULL THEN 'Path does not exist: raw/' || d.dataset || '/load_date=' || CAST(d.load_date AS VARCHAR)
       WHEN len(missing) > 0 THEN {_message('missing')} ELSE 'Source file is empty' END AS error_message
FROM (SELECT DISTINCT dataset, load_date FROM landed_files) d
LEFT JOIN lacking l ON d.dataset = l.dataset AND d.load_date = l.load_date
LEFT JOIN filled f ON d.dataset = f.dataset AND d.load_date = f.load_date
WHERE missing IS NULL OR len(missing) > 0 OR f.dataset IS NULL"""
