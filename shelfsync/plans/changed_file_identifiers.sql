-- Distinct symbols (placeholders left out) and URIs of files stored or updated in December 2025.
WITH c AS (
  SELECT * FROM file_store
  WHERE timestamp BETWEEN TIMESTAMPTZ '2025-12-01 00:00:00+00' AND TIMESTAMPTZ '2025-12-31 23:59:59+00'
     OR updated BETWEEN TIMESTAMPTZ '2025-12-01 00:00:00+00' AND TIMESTAMPTZ '2025-12-31 23:59:59+00'),
i AS (SELECT unnest(identifiers) AS i FROM c)
SELECT DISTINCT 'symbol' AS kind, i.value AS value FROM i
WHERE i.type = 'symbol' AND i.value NOT IN ('', ' ', '***')
UNION
SELECT DISTINCT 'uri', uri FROM c
