-- One row per subfield of every bib datafield, with 0-based field and subfield positions.
WITH f AS (
  SELECT id, generate_subscripts(datafields, 1) - 1 AS field_pos, unnest(datafields) AS f FROM bib_records),
s AS (
  SELECT id, field_pos, f.tag AS tag, f.ind1 AS ind1, f.ind2 AS ind2,
         generate_subscripts(f.subfields, 1) - 1 AS sub_pos, unnest(f.subfields) AS s
  FROM f)
SELECT id, field_pos, tag, ind1, ind2, sub_pos, s.code AS code, s.value AS value, s.xref AS xref FROM s
