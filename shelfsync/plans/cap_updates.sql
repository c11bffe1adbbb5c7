-- Create and delete actions in run order (live first, oldest first, then type and id): 1000 go out.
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
  FROM k), live AS (SELECT 'bib' AS record_type, id, updated,
                 coalesce(list_filter(list_filter(datafields, lambda f: f.tag = '245')[1].subfields,
                                      lambda s: s.code = 'a' AND s.value IS NOT NULL)[1].value, '') AS title
          FROM bib_records
          UNION ALL
          SELECT 'auth', id, updated,
                 coalesce(list_filter(list_filter(datafields, lambda f: f.tag = '245')[1].subfields,
                                      lambda s: s.code = 'a' AND s.value IS NOT NULL)[1].value, '')
          FROM auth_records), one AS (SELECT * FROM (SELECT record_type, source_id AS id, target_id, first980a,
                  row_number() OVER (PARTITION BY record_type, source_id ORDER BY target_id NULLS LAST) AS rn
                  FROM t WHERE source_id IS NOT NULL) WHERE rn = 1), tomb AS (SELECT DISTINCT h.record_type, h.id, h.deleted.time AS deleted_time FROM deletion_history h
          WHERE h.deleted IS NOT NULL AND (h.deleted."user" IS NULL OR h.deleted."user" <> 'HZN')
            AND (h.restored IS NULL OR h.restored.time IS NULL OR h.restored.time < h.deleted.time)
            AND NOT EXISTS (SELECT 1 FROM live l WHERE l.record_type = h.record_type AND l.id = h.id)), presence AS (
  SELECT l.record_type, l.id, CASE WHEN one.id IS NULL THEN 'NEW' ELSE 'COMPARE' END AS action,
         one.target_id, false AS is_tombstone, l.updated
  FROM live l LEFT JOIN one ON one.record_type = l.record_type AND one.id = l.id
  WHERE one.id IS NOT NULL OR NOT starts_with(lower(l.title), 'work in progress')
  UNION ALL
  SELECT tomb.record_type, tomb.id, 'DELETE', one.target_id, true, tomb.deleted_time
  FROM tomb JOIN one ON one.record_type = tomb.record_type AND one.id = tomb.id
  WHERE one.first980a <> 'DELETED'),
a AS (SELECT *, row_number() OVER (ORDER BY is_tombstone, updated, record_type, id) AS rn
      FROM presence WHERE action IN ('NEW', 'DELETE'))
SELECT record_type, id, action, CASE WHEN rn <= 1000 THEN 'send' ELSE 'queue' END AS outcome FROM a
