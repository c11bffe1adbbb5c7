-- Published copies beyond the lowest-numbered one for a catalogue record.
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
  FROM k)
, c AS (SELECT record_type, source_id, target_id,
             row_number() OVER (PARTITION BY record_type, source_id ORDER BY target_id NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY record_type, source_id) AS n_copies,
             min(target_id) OVER (PARTITION BY record_type, source_id) AS kept_target_id
      FROM t WHERE source_id IS NOT NULL)
SELECT record_type, source_id, target_id, kept_target_id, n_copies FROM c WHERE rn > 1
