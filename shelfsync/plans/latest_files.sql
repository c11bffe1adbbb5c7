-- Newest file (greatest timestamp, ties by smallest id) per URI and per (symbol, language).
WITH u AS (
  SELECT uri, id, timestamp, row_number() OVER (PARTITION BY uri ORDER BY timestamp DESC, id) AS rn FROM file_store),
i AS (SELECT id, timestamp, languages, unnest(identifiers) AS i FROM file_store),
s AS (SELECT i.value AS symbol, unnest(languages) AS lang, id, timestamp FROM i
      WHERE i.type = 'symbol' AND i.value NOT IN ('', ' ', '***')),
sr AS (SELECT *, row_number() OVER (PARTITION BY symbol, lang ORDER BY timestamp DESC, id) AS rn FROM s)
SELECT 'uri' AS kind, NULL::VARCHAR AS symbol, NULL::VARCHAR AS lang, uri, id AS file_id, timestamp FROM u WHERE rn = 1
UNION ALL
SELECT 'symbol', symbol, lang, NULL, id, timestamp FROM sr WHERE rn = 1
