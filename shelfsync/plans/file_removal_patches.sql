-- One removal request per keyed published record and name of a file it holds on the public host
-- (856 not a thumbnail; name = last URL segment, percent-decoded once).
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
f AS (SELECT record_type, source_id, unnest(regexp_extract_all(rec, '<datafield tag="856"[^>]*>(.*?)</datafield>', 1)) AS c
      FROM t WHERE source_id IS NOT NULL),
u AS (SELECT record_type, source_id,
             replace(replace(replace(replace(regexp_extract(c, '<subfield code="3">([^<]*)</subfield>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&') AS three,
             unnest(list_transform(regexp_extract_all(c, '<subfield code="u">([^<]*)</subfield>', 1), lambda v: replace(replace(replace(replace(v, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'))) AS u
      FROM f),
n AS (SELECT DISTINCT record_type, source_id, url_decode(string_split(u, '/')[-1]) AS filename FROM u
      WHERE regexp_extract(u, '//([^/]*)', 1) = 'digital.target-lib.example.org' AND three <> 'Thumbnail')
SELECT record_type, source_id, filename,
       CASE record_type WHEN 'bib' THEN '(DHL)' ELSE '(DHLAUTH)' END || source_id::VARCHAR AS ident,
       regexp_extract(filename, '(\.[^.]*)$', 1) AS ext, 'EXPUNGE' AS command, 'correct' AS mode
FROM n
