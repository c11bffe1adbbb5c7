-- Bibs with a published copy where a catalogue 856 off the file hosts (not a thumbnail) has a
-- subfield value, null and blank ones aside, that no published 856 holds under the same code.
-- Published 856s count if they link to the public host or share both indicators with a catalogue 856.
WITH r AS (
  SELECT page_id, collection AS record_type, unnest(regexp_extract_all(xml, '<record>(.*?)</record>', 1)) AS rec
  FROM target_pages WHERE collection = 'bib'),
k AS (
  SELECT rec,
    TRY_CAST(replace(replace(replace(replace(regexp_extract(rec, '<controlfield tag="001">([^<]*)</controlfield>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&') AS BIGINT) AS target_id,
    list_filter(list_transform(flatten(list_transform(
        regexp_extract_all(rec, '<datafield tag="035"[^>]*>(.*?)</datafield>', 1),
        lambda c: regexp_extract_all(c, '<subfield code="a">([^<]*)</subfield>', 1))),
      lambda v: replace(replace(replace(replace(v, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&')), lambda v: starts_with(v, '(DHL'))[1] AS first035
  FROM r),
t AS (
  SELECT rec, target_id,
    CASE WHEN starts_with(first035, '(DHL)') AND regexp_full_match(substr(first035, 6), '[+-]?[0-9]+')
         THEN TRY_CAST(substr(first035, 6) AS BIGINT) END AS source_id
  FROM k),
one AS (SELECT * FROM (SELECT source_id AS id, rec, row_number() OVER (PARTITION BY source_id ORDER BY target_id NULLS LAST) AS rn
                       FROM t WHERE source_id IS NOT NULL) WHERE rn = 1),
pairs AS (SELECT one.id, one.rec, b.datafields FROM one JOIN bib_records b ON b.id = one.id),
src AS (SELECT id, unnest(list_filter(datafields, lambda f: f.tag = '856')) AS f FROM pairs),
ext AS (SELECT id, f FROM src
        WHERE coalesce(list_filter(f.subfields, lambda s: s.code = '3')[1].value, '') <> 'Thumbnail'
          AND regexp_extract(coalesce(list_filter(f.subfields, lambda s: s.code = 'u')[1].value, ''), '//([^/]*)', 1)
              NOT IN ('docs.archive-a.example.org', 'files.depot-b.example.net', 'store.repo-c.example.com',
                      'media.vault-d.example.org')),
es AS (SELECT id, unnest(f.subfields) AS s FROM ext),
tf AS (SELECT id, f FROM (SELECT id, unnest(regexp_extract_all(rec, '<datafield tag="856"[^>]*>.*?</datafield>')) AS f FROM pairs) a
       WHERE contains(regexp_extract(f, '<subfield code="u">([^<]*)<', 1), 'digital.target-lib.example.org')
          OR EXISTS (SELECT 1 FROM src WHERE src.id = a.id
                     AND replace(coalesce(src.f.ind1, ' '), '_', ' ') = regexp_extract(a.f, 'ind1="([^"]*)"', 1)
                     AND replace(coalesce(src.f.ind2, ' '), '_', ' ') = regexp_extract(a.f, 'ind2="([^"]*)"', 1))),
tv AS (SELECT DISTINCT id, replace(replace(replace(replace(regexp_extract(s, 'code="([^"]*)"', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&') AS code, replace(replace(replace(replace(regexp_extract(s, '>([^<]*)<', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&') AS value
       FROM (SELECT id, unnest(regexp_extract_all(f, '<subfield [^>]*>[^<]*</subfield>')) AS s FROM tf))
SELECT DISTINCT es.id, '856' AS tag FROM es
WHERE trim(es.s.value) <> '' AND NOT EXISTS (SELECT 1 FROM tv WHERE tv.id = es.id AND tv.code = es.s.code AND tv.value = es.s.value)
