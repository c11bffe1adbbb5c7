-- Subfields left after dropping blank unlinked subfields (null, empty or Unicode white space)
-- and then empty fields; indicator '_' reads as ' '. Positions count after the removals.
WITH r AS (
  SELECT 'bib' AS record_type, id, datafields FROM bib_records
  UNION ALL SELECT 'auth', id, datafields FROM auth_records),
c AS (
  SELECT record_type, id, list_filter(list_transform(datafields, lambda f: {
      'tag': f.tag,
      'ind1': CASE WHEN f.ind1 = '_' THEN ' ' ELSE f.ind1 END,
      'ind2': CASE WHEN f.ind2 = '_' THEN ' ' ELSE f.ind2 END,
      'subfields': list_filter(f.subfields, lambda s: s.xref IS NOT NULL OR (s.value IS NOT NULL
          AND NOT regexp_full_match(s.value, '[\t\n\x0B\f\r\x{85}\p{Z}]*')))}),
    lambda f: len(f.subfields) > 0) AS df
  FROM r),
f AS (SELECT record_type, id, generate_subscripts(df, 1) - 1 AS field_pos, unnest(df) AS f FROM c),
s AS (SELECT record_type, id, field_pos, f.tag AS tag, f.ind1 AS ind1, f.ind2 AS ind2,
             generate_subscripts(f.subfields, 1) - 1 AS sub_pos, unnest(f.subfields) AS s FROM f)
SELECT record_type, id, field_pos, tag, ind1, ind2, sub_pos, s.code AS code, s.value AS value, s.xref AS xref FROM s
