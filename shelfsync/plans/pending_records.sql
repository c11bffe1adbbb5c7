-- Records updated after their type's last sync_job submission, ranked oldest first (ties by id).
WITH l AS (SELECT record_type, max(time) AS last_time FROM export_log
           WHERE source = 'sync_job' AND time IS NOT NULL GROUP BY record_type),
r AS (SELECT 'bib' AS record_type, id, updated FROM bib_records UNION ALL SELECT 'auth', id, updated FROM auth_records),
p AS (SELECT r.* FROM r LEFT JOIN l ON l.record_type = r.record_type
      WHERE l.last_time IS NULL OR r.updated > l.last_time)
SELECT record_type, id, updated, row_number() OVER (PARTITION BY record_type ORDER BY updated, id) AS rank FROM p
