-- Bibs whose first 245$a (first 245, first non-null $a) does not start 'work in progress' in any case.
WITH t AS (
  SELECT id, coalesce(list_filter(list_filter(datafields, lambda f: f.tag = '245')[1].subfields,
                                  lambda s: s.code = 'a' AND s.value IS NOT NULL)[1].value, '') AS title
  FROM bib_records)
SELECT id, title FROM t WHERE NOT starts_with(lower(title), 'work in progress')
