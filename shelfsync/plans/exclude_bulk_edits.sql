-- Records not last edited by a bulk-edit user; a null user reads as 'system'.
SELECT record_type, id, user_norm FROM (
  SELECT 'bib' AS record_type, id, coalesce("user", 'system') AS user_norm FROM bib_records
  UNION ALL
  SELECT 'auth', id, coalesce("user", 'system') FROM auth_records)
WHERE NOT starts_with(user_norm, 'batch_edit')
