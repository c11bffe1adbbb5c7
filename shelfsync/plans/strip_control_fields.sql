-- Control fields of every record without 001 and 005, in stored order.
SELECT 'bib' AS record_type, id, list_filter(controlfields, lambda c: c.tag NOT IN ('001', '005')) AS controlfields
FROM bib_records
UNION ALL
SELECT 'auth', id, list_filter(controlfields, lambda c: c.tag NOT IN ('001', '005')) FROM auth_records
