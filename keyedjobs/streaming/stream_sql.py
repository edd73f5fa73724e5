"""Reference SQL (DuckDB dialect) for the streaming jobs' final tables.

A stream reads each visible path at its earliest delivery. Tests compare the
tables the streaming jobs leave behind with these queries.
"""

from keyedjobs.plans import citation_sql as _citation_sql
from keyedjobs.plans import table_sql as _table_sql
from keyedjobs.plans import text_sql as _text_sql


def _first_deliveries(dataset: str, name: str) -> str:
    return rf"""
{name} AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY arrived_at, file_id) AS rk
    FROM source_files
    WHERE dataset = '{dataset}' AND NOT regexp_matches(path, '(^|/)[_.][^/]*$')
  ) WHERE rk = 1
)"""


def _clean(col: str) -> str:
    return (
        rf"CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace({col}, '\r$', ''), '^' || chr(65279), '') "
        rf"ELSE regexp_replace({col}, '\r$', '') END"
    )


STREAMING_CITATION_DEDUP = "WITH " + _first_deliveries("citations", "ff") + """
SELECT DISTINCT l.line_id, l.file_id, l.line_no, l.line
FROM citation_lines l JOIN ff USING (file_id) WHERE l.line IS NOT NULL
"""

WINDOWED_WORD_COUNT = "WITH " + _first_deliveries("text", "ff") + r""",
rows AS (
  SELECT """ + _clean("l.line") + r""" AS line,
         to_timestamp(floor(epoch_us(ff.modified_at) / 3600000000) * 3600) AS window_start, ff.arrived_at
  FROM text_lines l JOIN ff USING (file_id)
  WHERE l.line IS NOT NULL AND ff.modified_at IS NOT NULL
),
timed AS (SELECT *, window_start + INTERVAL 1 HOUR AS window_end FROM rows)
SELECT window_start, window_end, word, count(*) AS n
FROM (SELECT window_start, window_end, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
      FROM timed WHERE arrived_at <= window_end + INTERVAL 6 HOUR)
GROUP BY 1, 2, 3
"""

STREAMING_AMOUNT_ENRICHMENT = "WITH " + _first_deliveries("amounts", "fa") + "," + _first_deliveries("profiles", "fp") + r""",
al AS (SELECT l.line_id, l.line_no, l.line, fa.arrived_at FROM amount_lines l JOIN fa USING (file_id) WHERE l.line IS NOT NULL),
pl AS (SELECT l.line_id, l.line_no, l.line, fp.arrived_at FROM profile_lines l JOIN fp USING (file_id) WHERE l.line IS NOT NULL),
amt AS (
  SELECT line_id, CAST(p[1] AS BIGINT) AS account_id, CAST(p[3] AS DECIMAL(18,2)) AS amount, arrived_at
  FROM (SELECT line_id, arrived_at, string_split(""" + _clean("line") + r""", ',') AS p, """ + _clean("line") + r""" AS c FROM al)
  WHERE c <> 'id,name,amount' AND len(p) = 3 AND regexp_full_match(p[1], '[0-9]{1,18}')
        AND regexp_full_match(p[3], '-?[0-9]{1,16}(\.[0-9]{2})?')
),
prof AS (
  SELECT line_id, CAST(p[1] AS BIGINT) AS account_id, p[2] AS city, p[3] AS occupation, arrived_at
  FROM (SELECT line_id, arrived_at, string_split(""" + _clean("line") + r""", ',') AS p, """ + _clean("line") + r""" AS c FROM pl)
  WHERE c <> 'id,city,occupation' AND len(p) = 3 AND regexp_full_match(p[1], '[0-9]{1,18}')
),
matched AS (
  SELECT a.line_id, a.account_id, a.amount, p.city, p.occupation, p.line_id AS profile_line_id,
         row_number() OVER (PARTITION BY a.line_id ORDER BY p.arrived_at DESC NULLS LAST, p.line_id DESC NULLS LAST) AS rk
  FROM amt a LEFT JOIN prof p ON p.account_id = a.account_id AND p.arrived_at <= a.arrived_at
)
SELECT line_id, account_id, amount, city, occupation, profile_line_id FROM matched WHERE rk = 1
"""


def _earliest(sql: str) -> str:
    """The same query over each path's earliest delivery instead of its latest."""
    latest = "ORDER BY arrived_at DESC, file_id DESC"
    assert latest in sql
    return sql.replace(latest, "ORDER BY arrived_at, file_id")


STREAMING_WORD_COUNT = _earliest(_text_sql.WORD_COUNT)

STREAMING_REVERSE_CITATIONS = _earliest(_citation_sql.REVERSE_CITATIONS)

STREAMING_OVERDRAFT_ALERTS = f"""
SELECT account_id, arg_min(line_id, place) AS line_id, arg_min(balance, place) AS balance, min(place).arrived_at AS arrived_at
FROM (SELECT *, {{'arrived_at': arrived_at, 'line_id': line_id}} AS place
      FROM ({_earliest(_table_sql.ACCOUNT_LEDGER)}) JOIN (SELECT line_id, arrived_at FROM amount_lines JOIN source_files USING (file_id)) USING (line_id))
WHERE balance < 0 GROUP BY account_id
"""
