"""Reference SQL (DuckDB dialect) for the join, ingest, account and delivery queries.

Each constant is a complete query over the landing tables registered as views
under their own names. Tests compare the Spark queries with them.
"""


def _live_lines(dataset: str, table: str, name: str) -> str:
    """CTEs ``<name>_files`` and ``<name>``: live files and cleaned live lines of a dataset."""
    return rf"""
{name}_files AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY arrived_at DESC, file_id DESC) AS rk
    FROM source_files
    WHERE dataset = '{dataset}' AND NOT regexp_matches(path, '(^|/)[_.][^/]*$')
  ) WHERE rk = 1
),
{name} AS (
  SELECT DISTINCT l.line_id, l.file_id, l.line_no,
         CASE WHEN l.line_no = 1
              THEN regexp_replace(regexp_replace(l.line, '\r$', ''), '^' || chr(65279), '')
              ELSE regexp_replace(l.line, '\r$', '') END AS line,
         f.arrived_at
  FROM {table} l JOIN {name}_files f USING (file_id)
  WHERE l.line IS NOT NULL
)"""


# Comma fields with trailing empty fields dropped (a line of commas only has none).
def _fields(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '^,+$') THEN []::VARCHAR[] "
        f"ELSE string_split(regexp_replace({col}, ',+$', ''), ',') END"
    )


SIDES = (
    "WITH "
    + _live_lines("amounts", "amount_lines", "amount_live")
    + ","
    + _live_lines("profiles", "profile_lines", "profile_live")
    + r""",
lhs AS (SELECT (""" + _fields("line") + r""")[1] AS join_key, line FROM amount_live
        WHERE line <> 'id,name,amount' AND line <> ''),
rhs AS (SELECT (""" + _fields("line") + r""")[1] AS join_key, line FROM profile_live
        WHERE line <> 'id,city,occupation' AND line <> ''),
card AS (
  SELECT join_key, count(*) FILTER (WHERE side = 1) AS n_left, count(*) FILTER (WHERE side = 2) AS n_right,
         count(*) FILTER (WHERE side = 1) * count(*) FILTER (WHERE side = 2) AS n_pairs
  FROM (SELECT join_key, 1 AS side FROM lhs UNION ALL SELECT join_key, 2 AS side FROM rhs)
  GROUP BY join_key
)
"""
)

EQUI_JOIN = SIDES + """
SELECT lhs.join_key, lhs.line AS left_line, rhs.line AS right_line FROM lhs JOIN rhs USING (join_key)
"""

JOIN_KEY_CARDINALITY = SIDES + "SELECT join_key, n_left, n_right, n_pairs FROM card"

ONE_TO_ONE_JOIN = SIDES + """
SELECT lhs.join_key, lhs.line AS left_line, rhs.line AS right_line
FROM lhs JOIN rhs USING (join_key) JOIN card USING (join_key)
WHERE card.n_left = 1 AND card.n_right = 1
"""

PAIRED_KEYS = SIDES + "SELECT join_key, n_left, n_right FROM card WHERE n_left + n_right = 2"

UNMATCHED_JOIN_KEYS = SIDES + """
SELECT join_key, CASE WHEN n_right = 0 THEN 'left' ELSE 'right' END AS side,
       greatest(n_left, n_right) AS n_lines
FROM card WHERE n_left = 0 OR n_right = 0
"""

JOIN_SKEW_TOP_KEYS = SIDES + """
SELECT CAST(row_number() OVER (ORDER BY n_pairs DESC, n_left DESC, join_key) AS INTEGER) AS rank,
       join_key, n_left, n_right, n_pairs,
       n_pairs / (SELECT sum(n_pairs) FROM card WHERE n_pairs >= 1) AS share
FROM card WHERE n_pairs >= 1
ORDER BY n_pairs DESC, n_left DESC, join_key LIMIT 20
"""

TYPED = (
    "WITH "
    + _live_lines("amounts", "amount_lines", "amount_live")
    + ","
    + _live_lines("profiles", "profile_lines", "profile_live")
    + r""",
amt AS (
  SELECT line_id, file_id, CAST(p[1] AS BIGINT) AS account_id, p[2] AS name, CAST(p[3] AS DECIMAL(18,2)) AS amount
  FROM (SELECT *, string_split(line, ',') AS p FROM amount_live WHERE line <> 'id,name,amount')
  WHERE len(p) = 3 AND regexp_full_match(p[1], '[0-9]{1,18}')
        AND regexp_full_match(p[3], '-?[0-9]{1,16}(\.[0-9]{2})?')
),
prof AS (
  SELECT line_id, file_id, CAST(p[1] AS BIGINT) AS account_id, p[2] AS city, p[3] AS occupation, arrived_at
  FROM (SELECT *, string_split(line, ',') AS p FROM profile_live WHERE line <> 'id,city,occupation')
  WHERE len(p) = 3 AND regexp_full_match(p[1], '[0-9]{1,18}')
),
cur AS (
  SELECT account_id, city, occupation, arrived_at AS updated_at, line_id FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY arrived_at DESC, line_id DESC) AS rk FROM prof
  ) WHERE rk = 1
)
"""
)

AMOUNT_INGEST = TYPED + "SELECT line_id, account_id, name, amount FROM amt"

PROFILE_INGEST = TYPED + "SELECT line_id, file_id, account_id, city, occupation FROM prof"

PROFILE_UPSERT_MERGE = TYPED + "SELECT account_id, city, occupation, updated_at, line_id FROM cur"

ACCOUNT_TOTALS = TYPED + """
SELECT account_id, count(*) AS n_lines, CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount,
       min(amount) AS min_amount, max(amount) AS max_amount, count(DISTINCT name) AS n_names
FROM amt GROUP BY account_id
"""

AMOUNT_BY_CITY = TYPED + """
SELECT cur.city, count(DISTINCT amt.account_id) AS n_accounts, count(*) AS n_lines,
       CAST(sum(amt.amount) AS DECIMAL(38,2)) AS total_amount
FROM amt LEFT JOIN cur USING (account_id) GROUP BY cur.city
"""

NUMERIC_KEY_JOIN = TYPED + """
SELECT amt.account_id, amt.line_id AS amount_line_id, prof.line_id AS profile_line_id,
       amt.amount, prof.city, prof.occupation
FROM amt JOIN prof USING (account_id)
"""

AMOUNTS_WITH_CURRENT_PROFILE = TYPED + """
SELECT amt.line_id, amt.account_id, amt.name, amt.amount, cur.city, cur.occupation
FROM amt LEFT JOIN cur USING (account_id)
"""

PROFILE_CONFLICTS = TYPED + """
SELECT account_id, count(*) AS n_rows, count(DISTINCT city) AS n_cities,
       count(DISTINCT occupation) AS n_occupations, list_sort(list(DISTINCT city)) AS cities
FROM prof GROUP BY account_id
HAVING count(DISTINCT city) > 1 OR count(DISTINCT occupation) > 1
"""

DUPLICATE_AMOUNT_LINES = SIDES + """
SELECT line, count(*) AS n_rows, count(DISTINCT file_id) AS n_files
FROM amount_live WHERE line <> 'id,name,amount' AND line <> ''
GROUP BY line HAVING count(*) >= 2
"""

FIELD_COUNT_PROFILE = SIDES + """
SELECT dataset, CAST(len(fields) AS INTEGER) AS n_fields, count(*) AS n_lines,
       count(*) FILTER (WHERE is_header) AS n_header_lines
FROM (
  SELECT 'amounts' AS dataset, """ + _fields("line") + """ AS fields, line = 'id,name,amount' AS is_header FROM amount_live
  UNION ALL
  SELECT 'profiles', """ + _fields("line") + """, line = 'id,city,occupation' FROM profile_live
) GROUP BY 1, 2
"""

SOURCE_FILE_AUDIT = r"""
WITH c AS (
  SELECT *, regexp_matches(path, '(^|/)[_.][^/]*$') AS hidden,
         NOT regexp_matches(path, '(^|/)[_.][^/]*$')
         AND row_number() OVER (PARTITION BY path ORDER BY arrived_at DESC, file_id DESC) = 1 AS live
  FROM source_files
)
SELECT dataset, count(*) AS n_deliveries, count(*) FILTER (WHERE hidden) AS n_hidden,
       count(*) FILTER (WHERE live) AS n_live, count(*) FILTER (WHERE NOT hidden AND NOT live) AS n_superseded,
       count(*) FILTER (WHERE arrived_at - modified_at > INTERVAL 24 HOUR) AS n_late,
       count(*) FILTER (WHERE modified_at IS NULL) AS n_unknown_time,
       CAST(sum(size_bytes) FILTER (WHERE live) AS BIGINT) AS live_bytes,
       min(modified_at) FILTER (WHERE live) AS first_modified,
       max(modified_at) FILTER (WHERE live) AS last_modified
FROM c GROUP BY dataset
"""

LATE_FILE_REPORT = r"""
WITH late AS (
  SELECT file_id, dataset, path,
         CAST(floor((epoch_us(arrived_at) - epoch_us(modified_at)) / 1000000) AS BIGINT) AS delay_seconds
  FROM source_files
  WHERE NOT regexp_matches(path, '(^|/)[_.][^/]*$')
    AND epoch_us(arrived_at) - epoch_us(modified_at) > 86400000000
),
ids AS (
  SELECT DISTINCT file_id, line_id FROM (
    SELECT file_id, line_id FROM text_lines UNION ALL SELECT file_id, line_id FROM amount_lines
    UNION ALL SELECT file_id, line_id FROM profile_lines UNION ALL SELECT file_id, line_id FROM citation_lines)
)
SELECT late.file_id, late.dataset, late.path, late.delay_seconds,
       (SELECT count(*) FROM ids WHERE ids.file_id = late.file_id) AS n_lines
FROM late
"""

READ_DELIMITED_FIELDS = TYPED + """
SELECT line_id, """ + _fields("line") + """ AS fields, CAST(len(""" + _fields("line") + """) AS INTEGER) AS n_fields
FROM amount_live WHERE line <> 'id,name,amount'
"""

AMOUNT_QUARANTINE = TYPED + """
SELECT line_id, file_id, line FROM amount_live
WHERE line <> 'id,name,amount' AND line_id NOT IN (SELECT line_id FROM amt)
"""

PROFILE_QUARANTINE = TYPED + """
SELECT line_id, file_id, line FROM profile_live
WHERE line <> 'id,city,occupation' AND line_id NOT IN (SELECT line_id FROM prof)
"""

ACCOUNT_LEDGER = TYPED + """
SELECT line_id, account_id, row_number() OVER entries AS entry_no, amount, CAST(sum(amount) OVER entries AS DECIMAL(38,2)) AS balance
FROM amt JOIN (SELECT line_id, arrived_at FROM amount_live) USING (line_id)
WINDOW entries AS (PARTITION BY account_id ORDER BY arrived_at, line_id ROWS UNBOUNDED PRECEDING)
"""

AMOUNT_REPAIR = TYPED + r"""
SELECT line_id, account_id, name, amount, false AS repaired FROM amt
UNION ALL
SELECT line_id, CAST(field[1] AS BIGINT), CASE WHEN regexp_full_match(field[2], '"[^"]*"') THEN field[2][2:-2] ELSE field[2] END,
       CAST(field[3] AS DECIMAL(18,2)), true
FROM (
  SELECT line_id, [regexp_extract(line, pattern, 1), regexp_extract(line, pattern, 2), regexp_extract(line, pattern, 3)] AS field
  FROM amount_live, (SELECT '^ *([0-9]{1,18}),("[^"]*"|[^,]*),(-?[0-9]{1,16}(?:\.[0-9]{2})?)$' AS pattern)
  WHERE line_id NOT IN (SELECT line_id FROM amt) AND regexp_full_match(line, pattern)
)
"""

_DATASETS = {"text": "text_lines", "amounts": "amount_lines", "profiles": "profile_lines", "citations": "citation_lines"}

LANDING_COMPACTION = (
    "WITH " + ",".join(_live_lines(dataset, table, dataset) for dataset, table in _DATASETS.items())
    + ", days AS (" + " UNION ALL ".join(
        f"SELECT '{dataset}' AS dataset, string_split(path, '/')[-2] AS day, file_id FROM {dataset}_files" for dataset in _DATASETS
    ) + "), lines AS (" + " UNION ALL ".join(f"SELECT '{dataset}' AS dataset, file_id, strlen(line) + 1 AS n_bytes FROM {dataset}" for dataset in _DATASETS)
    + """)
SELECT dataset, day, count(DISTINCT file_id) AS n_files, count(n_bytes) AS n_lines, CAST(coalesce(sum(n_bytes), 0) AS BIGINT) AS n_bytes
FROM days LEFT JOIN lines USING (dataset, file_id) GROUP BY dataset, day
"""
)

LANDING_RECONCILIATION = (
    "WITH lines AS (" + " UNION ALL ".join(
        f"SELECT DISTINCT ON (line_id) '{dataset}' AS dataset, * FROM {table}" for dataset, table in _DATASETS.items()
    ) + """),
found AS (
  SELECT dataset, file_id, count(*) AS n_lines, greatest(max(line_no), 0) - count(DISTINCT line_no) FILTER (WHERE line_no > 0) AS n_missing,
         sum(coalesce(strlen(line), 0) + 1) AS found_bytes
  FROM lines GROUP BY dataset, file_id
)
SELECT dataset, file_id, coalesce(n_lines, 0) AS n_lines, CAST(coalesce(n_missing, 0) AS BIGINT) AS n_missing,
       CAST(coalesce(found_bytes, 0) AS BIGINT) AS found_bytes, size_bytes,
       CASE WHEN listed IS NULL THEN 'unlisted' WHEN size_bytes IS NULL THEN 'unknown'
            WHEN coalesce(found_bytes, 0) < size_bytes THEN 'short' WHEN found_bytes > size_bytes THEN 'long' ELSE 'match' END AS status
FROM found FULL JOIN (SELECT dataset, file_id, size_bytes, true AS listed FROM source_files) USING (dataset, file_id)
"""
)

TYPED_EQUI_JOIN = """
SELECT file_id AS join_key, l.line_id AS left_line_id, l.line_no AS left_line_no, l.line AS left_line, r.dataset AS right_dataset, r.path AS right_path,
       r.size_bytes AS right_size_bytes, r.modified_at AS right_modified_at, r.arrived_at AS right_arrived_at
FROM amount_lines l JOIN source_files r USING (file_id)
"""
