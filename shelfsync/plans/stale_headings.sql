-- Links of the published copies whose authority is gone or whose heading reads differently now.
-- Equal NFC forms are equal NFD forms.
WITH r AS (
  SELECT page_id, collection AS record_type, unnest(regexp_extract_all(xml, '<record>(.*?)</record>', 1)) AS rec
  FROM target_pages),
k AS (
  SELECT page_id, record_type, rec,
    TRY_CAST(replace(replace(replace(replace(regexp_extract(rec, '<controlfield tag="001">([^<]*)</controlfield>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&') AS BIGINT) AS target_id,
    list_filter(list_transform(flatten(list_transform(
        regexp_extract_all(rec, '<datafield tag="035"[^>]*>(.*?)</datafield>', 1),
        lambda c: regexp_extract_all(c, '<subfield code="a">([^<]*)</subfield>', 1))),
      lambda v: replace(replace(replace(replace(v, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&')), lambda v: starts_with(v, '(DHL'))[1] AS first035,
    CASE record_type WHEN 'bib' THEN '(DHL)' ELSE '(DHLAUTH)' END AS prefix
  FROM r),
t AS (
  SELECT page_id, record_type, rec, target_id,
    CASE WHEN starts_with(first035, prefix) AND regexp_full_match(substr(first035, length(prefix) + 1), '[+-]?[0-9]+')
         THEN TRY_CAST(substr(first035, length(prefix) + 1) AS BIGINT) END AS source_id,
    len(list_filter(regexp_extract_all(rec, '<datafield tag="980"[^>]*>(.*?)</datafield>', 1),
                    lambda c: regexp_matches(c, '<subfield code="[ac]">DELETED</subfield>'))) > 0 AS is_deleted,
    coalesce(replace(replace(replace(replace(regexp_extract(regexp_extract_all(rec, '<datafield tag="980"[^>]*>(.*?)</datafield>', 1)[1], '<subfield code="a">([^<]*)</subfield>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), '') AS first980a,
    CASE WHEN strpos(rec, '<controlfield tag="005">') > 0
         THEN replace(replace(replace(replace(regexp_extract(rec, '<controlfield tag="005">([^<]*)</controlfield>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&') END AS raw005
  FROM k),
one AS (SELECT *, row_number() OVER (PARTITION BY record_type, source_id ORDER BY target_id NULLS LAST) AS rn
        FROM t WHERE source_id IS NOT NULL),
f AS (SELECT record_type, source_id AS id, unnest(regexp_extract_all(rec, '<datafield [^>]*>(.*?)</datafield>', 1)) AS c
      FROM one WHERE rn = 1 AND NOT is_deleted),
l AS (SELECT record_type, id, TRY_CAST(regexp_extract(c, '<subfield code="0">\(DHLAUTH\)([+-]?[0-9]+)</subfield>', 1) AS BIGINT) AS auth_id,
             regexp_extract_all(c, '<subfield code="([^"]*)">[^<]*</subfield>', 1) AS codes,
             regexp_extract_all(c, '<subfield code="[^"]*">([^<]*)</subfield>', 1) AS shown
      FROM f WHERE regexp_matches(regexp_extract(c, '<subfield code="0">[^<]*</subfield>'), '>\(DHLAUTH\)[+-]?[0-9]+<')),
h AS (SELECT id AS auth_id, list_filter(datafields, lambda x: starts_with(x.tag, '1'))[1] AS head FROM auth_records),
s AS (SELECT record_type, id, auth_id, unnest(codes) AS code, replace(replace(replace(replace(unnest(shown), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&') AS value FROM l),
j AS (SELECT s.*, h.head IS NOT NULL AS found, list_filter(h.head.subfields, lambda y: y.code = s.code)[1].value AS want
      FROM s LEFT JOIN h ON h.auth_id = s.auth_id),
g AS (SELECT record_type, id, auth_id, bool_or(found) AS found,
             bool_or(coalesce(nfc_normalize(value) <> nfc_normalize(want), false)) AS differs
      FROM j GROUP BY record_type, id, auth_id)
SELECT record_type, id, auth_id, CASE WHEN found THEN 'stale' ELSE 'missing' END AS status FROM g WHERE NOT found OR differs
