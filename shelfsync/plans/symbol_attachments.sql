-- Per bib (not embargoed) and language: the newest file of the first symbol (191$a then $z,
-- record order, placeholders skipped) that has a file in that language.
WITH v AS (
  SELECT id,
    flatten(list_transform(list_filter(datafields, lambda f: f.tag = '191'),
      lambda f: list_transform(list_filter(f.subfields, lambda s: s.code = 'a'), lambda s: s.value))) AS a191,
    flatten(list_transform(list_filter(datafields, lambda f: f.tag = '191'),
      lambda f: list_transform(list_filter(f.subfields, lambda s: s.code = 'z'), lambda s: s.value))) AS z191,
    flatten(list_transform(list_filter(datafields, lambda f: f.tag = '091'),
      lambda f: list_transform(list_filter(f.subfields, lambda s: s.code = 'a'), lambda s: s.value))) AS a091
  FROM bib_records),
emb AS (SELECT DISTINCT id FROM (SELECT id, unnest(a191) AS sym FROM v) x JOIN symbol_blacklist b ON b.symbol = x.sym
        UNION SELECT id FROM v WHERE list_contains(a091, 'RES')),
syms AS (SELECT id, generate_subscripts(a191 || z191, 1) AS pos, unnest(a191 || z191) AS sym FROM v
         WHERE id NOT IN (SELECT id FROM emb)),
fi AS (SELECT id, uri, timestamp, languages, unnest(identifiers) AS i FROM file_store),
fl AS (SELECT i.value AS sym, unnest(languages) AS lang, id, uri, timestamp FROM fi
       WHERE i.type = 'symbol' AND i.value NOT IN ('', ' ', '***')),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sym, lang ORDER BY timestamp DESC, id) AS rn FROM fl)
           WHERE rn = 1 AND lang IN ('AR', 'ZH', 'EN', 'FR', 'RU', 'ES', 'DE')),
hits AS (SELECT s.id, l.lang, l.id AS file_id, l.uri,
                row_number() OVER (PARTITION BY s.id, l.lang ORDER BY s.pos) AS rn
         FROM syms s JOIN latest l ON l.sym = s.sym
         WHERE s.sym NOT IN ('', ' ', '***'))
SELECT h.id, h.lang, h.file_id, 'https://' || h.uri AS url,
  CASE h.lang WHEN 'AR' THEN 'العربية' WHEN 'ZH' THEN '中文' WHEN 'EN' THEN 'English' WHEN 'FR' THEN 'Français'
              WHEN 'RU' THEN 'Русский' WHEN 'ES' THEN 'Español' WHEN 'DE' THEN 'Other' END AS label,
  array_to_string(list_transform(CASE WHEN len(v.a191 || v.z191) > 3 THEN (v.a191 || v.z191)[1:1] ELSE v.a191 || v.z191 END,
                                 lambda x: translate(x, ' /[]*:;', '__^^!#%')), '--') || '-' || h.lang || '.pdf' AS name
FROM hits h JOIN v ON v.id = h.id
WHERE h.rn = 1
