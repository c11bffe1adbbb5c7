-- Both record types with a non-null id, updated and datafields list; the latest copy per key.
WITH r AS (SELECT 'bib' AS record_type, * FROM bib_records UNION ALL SELECT 'auth', * FROM auth_records),
k AS (SELECT *, row_number() OVER (PARTITION BY record_type, id ORDER BY updated DESC) AS rn FROM r
      WHERE id IS NOT NULL AND updated IS NOT NULL AND datafields IS NOT NULL)
SELECT record_type, id, updated, "user", controlfields, datafields, len(datafields)::INT AS n_fields FROM k WHERE rn = 1
