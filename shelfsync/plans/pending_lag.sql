-- Per record type: the sync job's last logged submission, the first update after it, and the
-- whole seconds from that update to 2026-01-01 (0 when nothing waits).
WITH l AS (SELECT record_type, max(time) AS last_time FROM export_log
           WHERE source = 'sync_job' AND time IS NOT NULL GROUP BY record_type),
r AS (SELECT 'bib' AS record_type, updated FROM bib_records UNION ALL SELECT 'auth', updated FROM auth_records),
t AS (SELECT * FROM (VALUES ('bib'), ('auth')) v(record_type)),
f AS (SELECT t.record_type, l.last_time,
             (SELECT min(r.updated) FROM r WHERE r.record_type = t.record_type
                AND (l.last_time IS NULL OR r.updated > l.last_time)) AS first_pending
      FROM t LEFT JOIN l ON l.record_type = t.record_type)
SELECT record_type, last_time, first_pending,
       coalesce(trunc((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(first_pending)) / 1000000), 0)::BIGINT
         AS pending_seconds
FROM f
