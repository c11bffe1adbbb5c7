-- Bibs where a 191 subfield value is a changed symbol, or a 561 subfield value a changed URI.
WITH c AS (
  SELECT * FROM file_store
  WHERE timestamp BETWEEN TIMESTAMPTZ '2025-12-01 00:00:00+00' AND TIMESTAMPTZ '2025-12-31 23:59:59+00'
     OR updated BETWEEN TIMESTAMPTZ '2025-12-01 00:00:00+00' AND TIMESTAMPTZ '2025-12-31 23:59:59+00'),
syms AS (SELECT DISTINCT i.value AS v FROM (SELECT unnest(identifiers) AS i FROM c)
         WHERE i.type = 'symbol' AND i.value NOT IN ('', ' ', '***')),
uris AS (SELECT DISTINCT uri AS v FROM c),
v191 AS (SELECT DISTINCT id, unnest(flatten(list_transform(list_filter(datafields, lambda f: f.tag = '191'),
           lambda f: list_transform(f.subfields, lambda s: s.value)))) AS v FROM bib_records),
v561 AS (SELECT DISTINCT id, unnest(flatten(list_transform(list_filter(datafields, lambda f: f.tag = '561'),
           lambda f: list_transform(f.subfields, lambda s: s.value)))) AS v FROM bib_records),
bs AS (SELECT DISTINCT id FROM v191 JOIN syms USING (v)),
bu AS (SELECT DISTINCT id FROM v561 JOIN uris USING (v))
SELECT coalesce(bs.id, bu.id) AS id, bs.id IS NOT NULL AS by_symbol, bu.id IS NOT NULL AS by_uri
FROM bs FULL OUTER JOIN bu ON bs.id = bu.id
