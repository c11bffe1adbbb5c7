-- The selection (bibs updated since 2025-12-15) plus every bib sync_job queued: live ids as
-- they are, deleted ones as tombstones, vanished ones dropped; the selection wins.
WITH sel AS (SELECT id FROM bib_records WHERE updated >= TIMESTAMPTZ '2025-12-15 00:00:00+00'),
q AS (SELECT DISTINCT record_id AS id FROM backlog_queue WHERE source = 'sync_job' AND record_type = 'bib'),
del AS (SELECT DISTINCT id FROM deletion_history WHERE record_type = 'bib' AND deleted IS NOT NULL)
SELECT id, 'selection' AS origin, false AS is_tombstone FROM sel
UNION ALL
SELECT id, 'queue', false FROM q WHERE id IN (SELECT id FROM bib_records) AND id NOT IN (SELECT id FROM sel)
UNION ALL
SELECT id, 'queue', true FROM q
WHERE id NOT IN (SELECT id FROM bib_records) AND id IN (SELECT id FROM del) AND id NOT IN (SELECT id FROM sel)
