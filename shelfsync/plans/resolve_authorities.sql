-- Each linked bib subfield with the first same-code value of its authority's heading
-- (first field whose tag starts with '1'); null when the authority, heading or code is missing.
WITH f AS (SELECT id, generate_subscripts(datafields, 1) - 1 AS field_pos, unnest(datafields) AS f FROM bib_records),
s AS (SELECT id, field_pos, f.tag AS tag, generate_subscripts(f.subfields, 1) - 1 AS sub_pos,
             unnest(f.subfields) AS s FROM f),
l AS (SELECT id, field_pos, sub_pos, tag, s.code AS code, s.xref AS xref FROM s WHERE s.xref IS NOT NULL),
h AS (SELECT id AS auth_id, list_filter(datafields, lambda x: starts_with(x.tag, '1'))[1] AS head FROM auth_records)
SELECT l.id, l.field_pos, l.sub_pos, l.tag, l.code, l.xref,
       list_filter(h.head.subfields, lambda y: y.code = l.code)[1].value AS value
FROM l LEFT JOIN h ON h.auth_id = l.xref
