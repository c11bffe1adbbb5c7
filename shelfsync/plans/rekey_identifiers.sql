-- Rewritten 035 fields: in each 035 with $a, the first $a value v moves to a new $z and $a
-- becomes L + id + 'X' (L = v's first character if A-Z); then 035 $a prefix + id is appended.
WITH r AS (
  SELECT 'bib' AS record_type, id, datafields, '(DHL)' AS prefix FROM bib_records
  UNION ALL SELECT 'auth', id, datafields, '(DHLAUTH)' FROM auth_records),
g AS (
  SELECT record_type, id,
    list_transform(list_filter(datafields, lambda x: x.tag = '035'), lambda f:
      CASE WHEN list_position(list_transform(f.subfields, lambda s: s.code), 'a') IS NULL
           THEN list_transform(f.subfields, lambda s: {'code': s.code, 'value': s.value})
           ELSE list_transform(f.subfields, lambda s, i: {'code': s.code, 'value':
                  CASE WHEN i = list_position(list_transform(f.subfields, lambda s2: s2.code), 'a')
                       THEN CASE WHEN regexp_full_match(left(list_filter(f.subfields, lambda s3: s3.code = 'a')[1].value, 1), '[A-Z]')
                                 THEN left(list_filter(f.subfields, lambda s3: s3.code = 'a')[1].value, 1) ELSE '' END
                            || id::VARCHAR || 'X'
                       ELSE s.value END})
                || [{'code': 'z', 'value': list_filter(f.subfields, lambda s3: s3.code = 'a')[1].value}]
      END)
    || [[{'code': 'a', 'value': prefix || id::VARCHAR}]] AS fields
  FROM r),
f AS (SELECT record_type, id, generate_subscripts(fields, 1) - 1 AS field_pos, unnest(fields) AS sf FROM g),
s AS (SELECT record_type, id, field_pos, generate_subscripts(sf, 1) - 1 AS sub_pos, unnest(sf) AS s FROM f)
SELECT record_type, id, field_pos, sub_pos, s.code AS code, s.value AS value FROM s
