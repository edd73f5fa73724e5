"""Reference SQL (DuckDB dialect) stating what the text queries return.

Each constant is a complete query over the landing tables registered as views
under their own names (source_files, text_lines). Tests run them in DuckDB and
compare with the Spark queries of ``text_queries``.
"""

# Live text files and their cleaned lines, tokens with positions, distinct words.
LIVE_TEXT = r"""
WITH live_files AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY arrived_at DESC, file_id DESC) AS rk
    FROM source_files
    WHERE dataset = 'text' AND NOT regexp_matches(path, '(^|/)[_.][^/]*$')
  ) WHERE rk = 1
),
lines AS (
  SELECT l.line_id, l.file_id, l.line_no,
         CASE WHEN l.line_no = 1
              THEN regexp_replace(regexp_replace(l.line, '\r$', ''), '^' || chr(65279), '')
              ELSE regexp_replace(l.line, '\r$', '') END AS line
  FROM text_lines l JOIN live_files f USING (file_id)
  WHERE l.line IS NOT NULL
),
line_toks AS (
  SELECT line_id, file_id, line, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM lines
),
toks AS (
  SELECT line_id, file_id, CAST(pos AS INTEGER) AS position, toks[pos + 1] AS word
  FROM (SELECT line_id, file_id, toks, unnest(range(len(toks))) AS pos FROM line_toks)
),
wc AS (SELECT word, count(*) AS n FROM toks GROUP BY word),
vocab AS (
  SELECT word, array_to_string(list_sort(regexp_extract_all(word, '(?s).')), '') AS signature,
         CAST(length(word) AS INTEGER) AS n_chars
  FROM wc
),
groups AS (
  SELECT signature, count(*) AS n_words, list_sort(list(word)) AS words
  FROM vocab GROUP BY signature HAVING count(*) >= 2
)
"""

READ_TEXT_LINES = LIVE_TEXT + r"""
SELECT line_id, CAST(pos AS INTEGER) AS piece, pieces[pos + 1] AS line
FROM (SELECT line_id, pieces, unnest(range(len(pieces))) AS pos
      FROM (SELECT line_id, string_split(line, chr(13)) AS pieces FROM lines))
"""

TOKENIZE_LINES = LIVE_TEXT + "SELECT line_id, position, word FROM toks"

WORD_SIGNATURES = LIVE_TEXT + "SELECT word, signature, n_chars FROM vocab"

WORD_COUNT = LIVE_TEXT + "SELECT word, n FROM wc"

ANAGRAM_COUNT = LIVE_TEXT + "SELECT signature, n_words FROM groups"

ANAGRAM_LIST = LIVE_TEXT + "SELECT signature, words FROM groups"

ANAGRAM_COUNT_SPLIT_COMMAS = LIVE_TEXT + r"""
SELECT signature, sum(len(regexp_extract_all(word, '[^,]+'))) AS n_pieces
FROM vocab GROUP BY signature HAVING sum(len(regexp_extract_all(word, '[^,]+'))) >= 2
"""

LARGEST_ANAGRAM_GROUPS = LIVE_TEXT + r"""
SELECT CAST(row_number() OVER (ORDER BY n_words DESC, signature) AS INTEGER) AS rank,
       signature, n_words, words
FROM groups ORDER BY n_words DESC, signature LIMIT 20
"""

ANAGRAM_PAIRS = LIVE_TEXT + r"""
SELECT a.signature, a.word AS word_a, b.word AS word_b
FROM vocab a JOIN vocab b ON a.signature = b.signature AND a.word < b.word
"""

ANAGRAM_GROUPS_ACROSS_FILES = LIVE_TEXT + r"""
, fw AS (
  SELECT DISTINCT t.file_id, t.word, v.signature FROM toks t JOIN vocab v USING (word)
), per_file AS (
  SELECT signature, file_id, count(*) AS k FROM fw GROUP BY signature, file_id
)
SELECT g.signature, g.n_words, count(*) AS n_files, max(p.k) AS max_words_in_one_file
FROM groups g JOIN per_file p USING (signature)
GROUP BY g.signature, g.n_words
"""

ANAGRAM_GROUP_FREQUENCY = LIVE_TEXT + r"""
SELECT v.signature, count(*) AS n_words, sum(w.n) AS n_occurrences,
       arg_min(v.word, (-w.n, v.word)) AS top_word, max(w.n) AS top_n
FROM vocab v JOIN wc w USING (word)
GROUP BY v.signature HAVING count(*) >= 2
"""

FILE_TEXT_STATS = LIVE_TEXT + r"""
, ls AS (
  SELECT file_id, count(*) AS n_lines, count(*) FILTER (WHERE len(toks) = 0) AS n_blank_lines,
         sum(len(toks)) AS n_tokens, max(length(line)) AS max_line_chars
  FROM line_toks GROUP BY file_id
), fw AS (
  SELECT file_id, count(DISTINCT word) AS n_words FROM toks GROUP BY file_id
)
SELECT f.file_id, f.path,
       CAST(coalesce(ls.n_lines, 0) AS BIGINT) AS n_lines,
       CAST(coalesce(ls.n_blank_lines, 0) AS BIGINT) AS n_blank_lines,
       CAST(coalesce(ls.n_tokens, 0) AS BIGINT) AS n_tokens,
       CAST(coalesce(fw.n_words, 0) AS BIGINT) AS n_words,
       CAST(coalesce(ls.max_line_chars, 0) AS BIGINT) AS max_line_chars
FROM live_files f LEFT JOIN ls USING (file_id) LEFT JOIN fw USING (file_id)
"""

WORD_COUNT_BY_FILE = LIVE_TEXT + "SELECT file_id, word, count(*) AS n FROM toks GROUP BY file_id, word"

INVERTED_INDEX = LIVE_TEXT + r"""
SELECT word, list_sort(list(DISTINCT file_id)) AS file_ids, count(*) AS n FROM toks GROUP BY word
"""

DOCUMENT_FREQUENCY = LIVE_TEXT + r"""
SELECT word, count(DISTINCT file_id) AS n_files, count(DISTINCT line_id) AS n_lines
FROM toks GROUP BY word
"""

WORD_FIRST_SEEN = LIVE_TEXT + r"""
SELECT t.word, min(f.modified_at) AS first_modified, min(f.arrived_at) AS first_arrived,
       count(DISTINCT t.file_id) AS n_files
FROM toks t JOIN live_files f USING (file_id) GROUP BY t.word
"""

DUPLICATE_LINES = LIVE_TEXT + r"""
SELECT line, count(*) AS n_rows, count(DISTINCT file_id) AS n_files
FROM line_toks WHERE len(toks) > 0 GROUP BY line HAVING count(*) >= 2
"""

TF_IDF = LIVE_TEXT + r"""
, wf AS (SELECT file_id, word, count(*) AS n FROM toks GROUP BY file_id, word),
ft AS (SELECT file_id, sum(n) AS total FROM wf GROUP BY file_id),
df AS (SELECT word, count(*) AS df FROM wf GROUP BY word),
nd AS (SELECT count(*) AS n_docs FROM ft)
SELECT wf.file_id, wf.word, wf.n / ft.total AS tf, ln(nd.n_docs / df.df) AS idf,
       (wf.n / ft.total) * ln(nd.n_docs / df.df) AS tf_idf
FROM wf JOIN ft USING (file_id) JOIN df USING (word) CROSS JOIN nd
"""

TOP_WORDS = LIVE_TEXT + r"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM wc ORDER BY n DESC, word LIMIT 100
"""

TOP_WORDS_PER_FILE = LIVE_TEXT + r"""
SELECT file_id, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT file_id, word, n, row_number() OVER (PARTITION BY file_id ORDER BY n DESC, word) AS rank
  FROM (SELECT file_id, word, count(*) AS n FROM toks GROUP BY file_id, word)
) WHERE rank <= 10
"""

BIGRAM_COUNT = LIVE_TEXT + r"""
SELECT toks[i] AS first, toks[i + 1] AS second, count(*) AS n
FROM (SELECT toks, unnest(range(1, len(toks))) AS i FROM line_toks WHERE len(toks) >= 2)
GROUP BY 1, 2
"""

TOKEN_LENGTH_HISTOGRAM = LIVE_TEXT + r"""
SELECT CAST(length(word) AS INTEGER) AS n_chars, sum(n) AS n_tokens, count(*) AS n_words
FROM wc GROUP BY 1
"""

CHARACTER_FREQUENCY = LIVE_TEXT + r"""
SELECT CAST(unicode(c) AS INTEGER) AS code_point, c AS character, sum(n) AS n
FROM (SELECT unnest(regexp_extract_all(word, '(?s).')) AS c, n FROM wc) GROUP BY c
"""

CORPUS_SUMMARY = LIVE_TEXT + r"""
SELECT (SELECT count(*) FROM live_files) AS n_files,
       count(*) AS n_lines,
       count(*) FILTER (WHERE len(toks) = 0) AS n_blank_lines,
       CAST(coalesce(sum(len(toks)), 0) AS BIGINT) AS n_tokens,
       (SELECT count(*) FROM wc) AS n_words,
       CAST(coalesce(sum(strlen(line)), 0) AS BIGINT) AS n_bytes,
       CAST(coalesce(max(len(toks)), 0) AS BIGINT) AS max_tokens_per_line
FROM line_toks
"""

WORD_COLLOCATIONS = "WITH pairs AS (" + BIGRAM_COUNT + r"""),
counted AS (
  SELECT *, sum(n) OVER (PARTITION BY first) AS n_first, sum(n) OVER (PARTITION BY second) AS n_second, sum(n) OVER () AS total
  FROM pairs
),
cells AS (
  SELECT first, second, unnest([
    {'o': n, 'e': n_first * n_second / total},
    {'o': n_first - n, 'e': n_first * (total - n_second) / total},
    {'o': n_second - n, 'e': (total - n_first) * n_second / total},
    {'o': total - n_first - n_second + n, 'e': (total - n_first) * (total - n_second) / total}
  ]) AS cell FROM counted
),
scores AS (SELECT first, second, 2 * sum(CASE WHEN cell.o > 0 THEN cell.o * ln(cell.o / cell.e) ELSE 0 END) AS score FROM cells GROUP BY ALL)
SELECT first, second, n, CAST(n_first AS BIGINT) AS n_first, CAST(n_second AS BIGINT) AS n_second, score
FROM counted JOIN scores USING (first, second) WHERE n >= 2 AND n * total > n_first * n_second AND score >= 10.83
"""

ANAGRAM_LIST_SPLIT_COMMAS = LIVE_TEXT + r"""
SELECT signature, list_sort(list(word)) AS words
FROM vocab GROUP BY signature HAVING sum(len(regexp_extract_all(word, '[^,]+'))) >= 2
"""

CORPUS_GROWTH = r"""
WITH visible AS (
  SELECT *, CAST(arrived_at AS DATE) AS arrived FROM source_files WHERE dataset = 'text' AND NOT regexp_matches(path, '(^|/)[_.][^/]*$')
),
live AS (
  SELECT day, file_id FROM (SELECT DISTINCT arrived AS day FROM visible) JOIN visible ON arrived <= day
  QUALIFY row_number() OVER (PARTITION BY day, path ORDER BY arrived_at DESC, file_id DESC) = 1
),
words AS (
  SELECT file_id, unnest(regexp_extract_all(regexp_replace(line, '^' || chr(65279), CASE WHEN line_no = 1 THEN '' ELSE chr(65279) END), '[^ \t\n\r\f]+')) AS word
  FROM (SELECT DISTINCT ON (line_id) * FROM text_lines)
)
SELECT day, count(DISTINCT file_id) AS n_files, count(word) AS n_tokens, count(DISTINCT word) AS n_words
FROM live LEFT JOIN words USING (file_id) GROUP BY day
"""
