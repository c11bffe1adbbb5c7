-- Bibs linking a corporate body from a 710, with a title, last edited by a named editor (not
-- a bulk edit) since 2025-07-01.
SELECT 'bib' AS record_type, id, updated, "user" FROM bib_records
WHERE len(list_filter(datafields, lambda f: f.tag = '710'
          AND len(list_filter(f.subfields, lambda s: s.xref IS NOT NULL)) > 0)) > 0
  AND coalesce(list_filter(list_filter(datafields, lambda f: f.tag = '245')[1].subfields,
                           lambda s: s.code = 'a' AND s.value IS NOT NULL)[1].value, '') <> ''
  AND "user" IS NOT NULL AND "user" <> '' AND NOT starts_with("user", 'batch_edit')
  AND updated >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
