-- Deletions in 2025-10-01 .. 2026-01-01 (inclusive), not by HZN, not restored since.
SELECT DISTINCT record_type, id, deleted.time AS deleted_time, deleted."user" AS deleted_user, 'DELETED' AS marker
FROM deletion_history
WHERE deleted IS NOT NULL
  AND deleted.time BETWEEN TIMESTAMPTZ '2025-10-01 00:00:00+00' AND TIMESTAMPTZ '2026-01-01 00:00:00+00'
  AND (deleted."user" IS NULL OR deleted."user" <> 'HZN')
  AND (restored IS NULL OR restored.time IS NULL OR restored.time < deleted.time)
