"""Reference SQL (DuckDB dialect) for the citation queries.

Each constant is a complete query over the landing tables registered as views
under their own names. Tests compare the Spark queries with them.
"""

from keyedjobs.plans.table_sql import _fields, _live_lines

EDGES = (
    "WITH "
    + _live_lines("citations", "citation_lines", "cite_live")
    + r""",
fl AS (SELECT line_id, line, """ + _fields("line") + r""" AS f FROM cite_live WHERE line <> '"CITING","CITED"'),
edges AS (SELECT line_id, f[1] AS citing, f[2] AS cited FROM fl WHERE len(f) >= 2),
valid AS (
  SELECT line_id, CAST(f[1] AS BIGINT) AS citing, CAST(f[2] AS BIGINT) AS cited FROM fl
  WHERE len(f) = 2 AND regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[2], '[0-9]{1,18}')
),
g_all AS (SELECT DISTINCT citing, cited FROM valid),
g AS (SELECT * FROM g_all WHERE citing <> cited)
"""
)

CITATION_EDGE_INGEST = EDGES.replace(
    "SELECT line_id, CAST(f[1] AS BIGINT) AS citing", "SELECT line_id, file_id, CAST(f[1] AS BIGINT) AS citing"
).replace(
    "fl AS (SELECT line_id, line,", "fl AS (SELECT line_id, file_id, line,"
) + "SELECT line_id, file_id, citing, cited FROM valid"

REVERSE_CITATIONS = EDGES + "SELECT cited, list_sort(list(citing)) AS citing_ids FROM edges GROUP BY cited"

FORWARD_CITATIONS = EDGES + "SELECT citing, list_sort(list(cited)) AS cited_ids FROM edges GROUP BY citing"

IN_DEGREE = EDGES + "SELECT cited, count(*) AS n_edges, count(DISTINCT citing) AS n_citers FROM edges GROUP BY cited"

OUT_DEGREE = EDGES + "SELECT citing, count(*) AS n_edges, count(DISTINCT cited) AS n_cited FROM edges GROUP BY citing"

IN_DEGREE_HISTOGRAM = EDGES + """
SELECT n_edges, count(*) AS n_patents FROM (SELECT cited, count(*) AS n_edges FROM edges GROUP BY cited) GROUP BY n_edges
"""

REPEATED_EDGES = EDGES + "SELECT citing, cited, count(*) AS n FROM edges GROUP BY citing, cited HAVING count(*) >= 2"

SELF_CITATIONS = EDGES + "SELECT citing AS patent, count(*) AS n FROM edges WHERE citing = cited GROUP BY citing"

DISTINCT_REVERSE_CITATIONS = EDGES + """
SELECT cited, list_sort(list(citing)) AS citing_ids, count(*) AS n_citers FROM g_all GROUP BY cited
"""

TOP_CITED = EDGES + """
SELECT CAST(row_number() OVER (ORDER BY n_citers DESC, cited) AS INTEGER) AS rank, cited, n_citers
FROM (SELECT cited, count(*) AS n_citers FROM g_all GROUP BY cited)
ORDER BY n_citers DESC, cited LIMIT 100
"""

RECIPROCAL_CITATIONS = EDGES + """
SELECT a.citing AS patent_a, a.cited AS patent_b FROM g a JOIN g b ON a.citing = b.cited AND a.cited = b.citing
WHERE a.citing < a.cited
"""

CO_CITATION_PAIRS = EDGES + """
SELECT a.cited AS cited_a, b.cited AS cited_b, count(*) AS n_common
FROM g a JOIN g b ON a.citing = b.citing AND a.cited < b.cited
GROUP BY 1, 2 HAVING count(*) >= 2
"""

BIBLIOGRAPHIC_COUPLING = EDGES + """
SELECT a.citing AS citing_a, b.citing AS citing_b, count(*) AS n_shared
FROM g a JOIN g b ON a.cited = b.cited AND a.citing < b.citing
GROUP BY 1, 2 HAVING count(*) >= 3
"""

SECOND_GENERATION_CITATIONS = EDGES + """
, two AS (SELECT DISTINCT a.citing AS z, b.cited AS x FROM g a JOIN g b ON a.cited = b.citing WHERE a.citing <> b.cited)
SELECT d.cited AS patent, d.n_direct,
       coalesce(s.n_second, 0) AS n_second, coalesce(o.n_only, 0) AS n_second_only
FROM (SELECT cited, count(*) AS n_direct FROM g GROUP BY cited) d
LEFT JOIN (SELECT x, count(*) AS n_second FROM two GROUP BY x) s ON s.x = d.cited
LEFT JOIN (SELECT x, count(*) AS n_only FROM two WHERE NOT EXISTS
           (SELECT 1 FROM g WHERE g.citing = two.z AND g.cited = two.x) GROUP BY x) o ON o.x = d.cited
"""

CITATION_REACH_3_HOPS = EDGES + """
, r1 AS (SELECT citing AS src, cited AS dst FROM g),
w2 AS (SELECT DISTINCT g.citing AS src, r1.dst FROM g JOIN r1 ON g.cited = r1.src),
w3 AS (SELECT DISTINCT g.citing AS src, w2.dst FROM g JOIN w2 ON g.cited = w2.src),
d AS (
  SELECT src, dst, min(d) AS d FROM (
    SELECT *, 1 AS d FROM r1 UNION ALL SELECT *, 2 FROM w2 UNION ALL SELECT *, 3 FROM w3)
  WHERE src <> dst GROUP BY src, dst
)
SELECT dst AS patent, count(*) FILTER (WHERE d <= 1) AS n_within_1,
       count(*) FILTER (WHERE d <= 2) AS n_within_2, count(*) AS n_within_3
FROM d GROUP BY dst
"""

CITATION_QUARANTINE = CITATION_EDGE_INGEST.rsplit("SELECT line_id, file_id, citing, cited FROM valid", 1)[0] + """
SELECT line_id, file_id, line FROM cite_live
WHERE line <> '"CITING","CITED"' AND line_id NOT IN (SELECT line_id FROM valid)
"""

CITATION_DISRUPTION = EDGES + """,
citing AS (
  SELECT later.cited AS patent, EXISTS (
    SELECT 1 FROM g reference JOIN g together ON together.cited = reference.cited
    WHERE reference.citing = later.cited AND together.citing = later.citing
  ) AS together
  FROM g later WHERE later.cited IN (SELECT citing FROM g)
)
SELECT patent, count(*) FILTER (WHERE NOT together) AS n_alone, count(*) FILTER (WHERE together) AS n_together,
       (n_alone - n_together) / count(*) AS disruption
FROM citing GROUP BY patent
"""
