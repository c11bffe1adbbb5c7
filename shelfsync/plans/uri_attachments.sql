-- Per 561$u naming a stored file: the newest file with that URI, named from its cleaned file
-- name (or the URI tail); a name seen earlier in the bib becomes base_<n>.ext.
WITH us AS (
  SELECT id, flatten(list_transform(list_filter(datafields, lambda f: f.tag = '561'),
      lambda f: list_transform(list_filter(f.subfields, lambda s: s.code = 'u'), lambda s: s.value))) AS us
  FROM bib_records),
u AS (SELECT id, generate_subscripts(us, 1) AS upos, unnest(us) AS uri FROM us),
lf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uri ORDER BY timestamp DESC, id) AS rn FROM file_store)
       WHERE rn = 1),
h AS (SELECT u.id, u.upos, lf.id AS file_id, lf.uri, lf.languages,
             coalesce(lf.filename, string_split(u.uri, '/')[-1]) AS fname
      FROM u JOIN lf ON lf.uri = u.uri),
n AS (SELECT *, (row_number() OVER (PARTITION BY id ORDER BY upos) - 1)::INT AS n, string_split(fname, '.') AS parts FROM h),
c AS (SELECT *, translate(array_to_string(parts[1:len(parts) - 1], '-') || '.' || parts[-1], ' [];', '_^^!') AS name0 FROM n),
b AS (SELECT *, array_to_string(string_split(name0, '.')[1:len(string_split(name0, '.')) - 1], '') AS base,
             string_split(name0, '.')[-1] AS ext FROM c),
d AS (SELECT *, coalesce(list_contains(list(name0) OVER (PARTITION BY id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), name0), false) AS dup FROM b)
SELECT id, n, file_id, 'https://' || uri AS url,
  array_to_string(list_transform(languages, lambda l: CASE l WHEN 'AR' THEN 'العربية' WHEN 'ZH' THEN '中文'
      WHEN 'EN' THEN 'English' WHEN 'FR' THEN 'Français' WHEN 'RU' THEN 'Русский' WHEN 'ES' THEN 'Español'
      WHEN 'DE' THEN 'Other' ELSE '' END), ', ') AS langs,
  CASE WHEN dup THEN base || '_' || n::VARCHAR || '.' || ext ELSE name0 END AS name
FROM d
