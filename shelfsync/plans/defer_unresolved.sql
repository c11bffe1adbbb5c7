-- Per bib: whether some link cannot be resolved (authority absent, no heading, or no
-- subfield of the same code in the heading), and how many such links.
WITH f AS (SELECT id, unnest(datafields) AS f FROM bib_records),
s AS (SELECT id, unnest(f.subfields) AS s FROM f),
l AS (SELECT id, s.code AS code, s.xref AS xref FROM s WHERE s.xref IS NOT NULL),
h AS (SELECT id AS auth_id, list_filter(datafields, lambda x: starts_with(x.tag, '1'))[1] AS head FROM auth_records),
u AS (SELECT l.id, count(*) AS n FROM l LEFT JOIN h ON h.auth_id = l.xref
      WHERE h.head IS NULL OR len(list_filter(h.head.subfields, lambda y: y.code = l.code)) = 0
      GROUP BY l.id)
SELECT b.id, coalesce(u.n, 0) > 0 AS unresolved, coalesce(u.n, 0)::INT AS n_unresolved
FROM bib_records b LEFT JOIN u ON u.id = b.id
