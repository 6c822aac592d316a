-- What dropping lines shared by five documents leaves of each document (DuckDB dialect).
WITH lines AS (
  SELECT doc_id, u.position, u.line,
         translate(trim(u.line, E' \t\n\x0b\f\r'),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents) AS d,
       LATERAL (SELECT unnest(d.parts) AS line, unnest(range(len(d.parts))) AS position) AS u
), repeated AS (
  SELECT key, max(doc_id) AS keeper
  FROM lines WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (keeper IS NOT NULL AND keeper <> doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position)
                       FILTER (keeper IS NULL OR keeper = doc_id), '')) AS kept_sha256
FROM lines LEFT JOIN repeated USING (key)
GROUP BY doc_id
