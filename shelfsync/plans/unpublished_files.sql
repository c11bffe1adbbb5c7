-- Stored files that are attached to no bib (drafts aside), by symbol or by 561 URI, and why.
WITH v AS (
  SELECT id,
    flatten(list_transform(list_filter(datafields, lambda f: f.tag = '191'),
      lambda f: list_transform(list_filter(f.subfields, lambda s: s.code = 'a'), lambda s: s.value))) AS a191,
    flatten(list_transform(list_filter(datafields, lambda f: f.tag = '191'),
      lambda f: list_transform(list_filter(f.subfields, lambda s: s.code = 'z'), lambda s: s.value))) AS z191,
    flatten(list_transform(list_filter(datafields, lambda f: f.tag = '091'),
      lambda f: list_transform(list_filter(f.subfields, lambda s: s.code = 'a'), lambda s: s.value))) AS a091,
    flatten(list_transform(list_filter(datafields, lambda f: f.tag = '561'),
      lambda f: list_transform(list_filter(f.subfields, lambda s: s.code = 'u'), lambda s: s.value))) AS u561
  FROM bib_records
  WHERE NOT starts_with(lower(coalesce(list_filter(list_filter(datafields, lambda f: f.tag = '245')[1].subfields,
    lambda s: s.code = 'a' AND s.value IS NOT NULL)[1].value, '')), 'work in progress')),
embargoed AS (
  SELECT id FROM (SELECT id, unnest(a191) AS symbol FROM v) JOIN symbol_blacklist USING (symbol)
  UNION SELECT id FROM v WHERE list_contains(a091, 'RES')),
symbols AS (SELECT * FROM (
    SELECT id, generate_subscripts(a191 || z191, 1) AS pos, unnest(a191 || z191) AS symbol, id IN (FROM embargoed) AS barred FROM v)
  WHERE symbol NOT IN ('', ' ', '***')),
names AS (SELECT id AS file_id, timestamp, languages, i.value AS symbol
          FROM (SELECT id, timestamp, languages, unnest(identifiers) AS i FROM file_store) WHERE i.type = 'symbol'),
newest AS (
  SELECT symbol, lang, arg_min(file_id, (-epoch_us(timestamp), file_id)) AS file_id
  FROM (SELECT symbol, file_id, timestamp, unnest(languages) AS lang FROM names)
  WHERE lang IN ('AR', 'ZH', 'EN', 'FR', 'RU', 'ES', 'DE') GROUP BY ALL),
uris AS (SELECT DISTINCT unnest(u561) AS uri FROM v),
attached AS (
  SELECT arg_min(file_id, pos) AS file_id FROM symbols JOIN newest USING (symbol) WHERE NOT barred GROUP BY id, lang
  UNION SELECT arg_min(id, (-epoch_us(timestamp), id)) FROM file_store JOIN uris USING (uri) GROUP BY uri),
named AS (SELECT file_id, bool_and(barred) AS barred FROM names JOIN symbols USING (symbol) GROUP BY file_id)
SELECT f.id AS file_id, f.uri, f.size,
  CASE WHEN u.uri IS NOT NULL OR NOT n.barred THEN 'passed_over' WHEN n.barred THEN 'embargoed' ELSE 'unnamed' END AS reason
FROM file_store f LEFT JOIN uris u ON u.uri = f.uri LEFT JOIN named n ON n.file_id = f.id
WHERE f.id NOT IN (SELECT file_id FROM attached)
