-- Deletions since 2025-10-01 whose id is not live in its type's table; restores ignored.
SELECT DISTINCT h.record_type, h.id, h.deleted.time AS deleted_time, h.deleted."user" AS deleted_user
FROM deletion_history h
WHERE h.deleted.time >= TIMESTAMPTZ '2025-10-01 00:00:00+00'
  AND NOT (h.record_type = 'bib' AND h.id IN (SELECT id FROM bib_records))
  AND NOT (h.record_type = 'auth' AND h.id IN (SELECT id FROM auth_records))
