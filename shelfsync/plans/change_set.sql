-- Keys the sync window 2025-12-01 .. 2026-01-01 must consider: modified records, bibs with
-- changed files, and unrestored tombstones; a live reason wins, 'modified' over 'files'.
WITH m AS (
  SELECT 'bib' AS record_type, id FROM bib_records
  WHERE updated BETWEEN TIMESTAMPTZ '2025-12-01 00:00:00+00' AND TIMESTAMPTZ '2026-01-01 00:00:00+00'
  UNION ALL
  SELECT 'auth', id FROM auth_records
  WHERE updated BETWEEN TIMESTAMPTZ '2025-12-01 00:00:00+00' AND TIMESTAMPTZ '2026-01-01 00:00:00+00'),
c AS (
  SELECT * FROM file_store
  WHERE timestamp BETWEEN TIMESTAMPTZ '2025-12-01 00:00:00+00' AND TIMESTAMPTZ '2026-01-01 00:00:00+00'
     OR updated BETWEEN TIMESTAMPTZ '2025-12-01 00:00:00+00' AND TIMESTAMPTZ '2026-01-01 00:00:00+00'),
syms AS (SELECT DISTINCT i.value AS v FROM (SELECT unnest(identifiers) AS i FROM c)
         WHERE i.type = 'symbol' AND i.value NOT IN ('', ' ', '***')),
uris AS (SELECT DISTINCT uri AS v FROM c),
v191 AS (SELECT id, unnest(flatten(list_transform(list_filter(datafields, lambda f: f.tag = '191'),
           lambda f: list_transform(f.subfields, lambda s: s.value)))) AS v FROM bib_records),
v561 AS (SELECT id, unnest(flatten(list_transform(list_filter(datafields, lambda f: f.tag = '561'),
           lambda f: list_transform(f.subfields, lambda s: s.value)))) AS v FROM bib_records),
fb AS (SELECT DISTINCT 'bib' AS record_type, id FROM v191 JOIN syms USING (v)
       UNION SELECT 'bib', id FROM v561 JOIN uris USING (v)),
t AS (
  SELECT DISTINCT record_type, id FROM deletion_history
  WHERE deleted IS NOT NULL
    AND deleted.time BETWEEN TIMESTAMPTZ '2025-12-01 00:00:00+00' AND TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND (deleted."user" IS NULL OR deleted."user" <> 'HZN')
    AND (restored IS NULL OR restored.time IS NULL OR restored.time < deleted.time)),
a AS (SELECT record_type, id, 'modified' AS reason, false AS is_tombstone, 0 AS prio FROM m
      UNION ALL SELECT record_type, id, 'files', false, 1 FROM fb
      UNION ALL SELECT record_type, id, 'deleted', true, 2 FROM t)
SELECT record_type, id, arg_min(reason, prio) AS reason, arg_min(is_tombstone, prio) AS is_tombstone
FROM a GROUP BY record_type, id
