-- Accepted submissions that no callback answered within a day, once that day was over by 2026.
WITH subs AS (
  SELECT DISTINCT source, record_type, record_id, export_id, export_start, time, time + INTERVAL 1 DAY AS deadline
  FROM export_log WHERE record_id IS NOT NULL AND time IS NOT NULL AND response_code = 200)
SELECT * FROM subs s
WHERE deadline <= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND NOT EXISTS (
  SELECT 1 FROM import_callbacks c
  WHERE c.record_type = s.record_type AND c.record_id = s.record_id AND c.nonce IS NOT NULL AND c.time <= s.deadline
    AND CASE WHEN s.export_id IS NOT NULL THEN c.nonce.export_id = s.export_id
             ELSE left(c.nonce.export_start, 19) = strftime(s.export_start, '%Y-%m-%d %H:%M:%S') END)
