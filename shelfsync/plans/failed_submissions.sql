-- Records whose latest submission was refused, or accepted and failed on import.
WITH s AS (SELECT DISTINCT source, record_type, record_id, export_id, export_start, time FROM export_log
           WHERE record_id IS NOT NULL),
m AS (SELECT s.*, c.time AS callback_time, c.results[1].success AS success,
             row_number() OVER (PARTITION BY s.source, s.record_type, s.record_id, s.export_id, s.export_start, s.time
                                ORDER BY c.time DESC NULLS LAST, c.results[1].success DESC NULLS LAST) AS rn
      FROM s LEFT JOIN import_callbacks c
        ON c.record_type = s.record_type AND c.record_id = s.record_id AND c.nonce IS NOT NULL
       AND CASE WHEN s.export_id IS NOT NULL THEN c.nonce.export_id = s.export_id
                ELSE left(c.nonce.export_start, 19) = strftime(s.export_start, '%Y-%m-%d %H:%M:%S') END),
k AS (SELECT * FROM m WHERE rn = 1),
e AS (SELECT e.record_type, e.record_id, e.time, coalesce(e.response_code = 200, false) AS ok, coalesce(NOT k.success, false) AS failed
      FROM export_log e LEFT JOIN k ON k.record_type = e.record_type AND k.record_id = e.record_id AND k.source IS NOT DISTINCT FROM e.source AND k.export_id IS NOT DISTINCT FROM e.export_id AND k.export_start IS NOT DISTINCT FROM e.export_start AND k.time IS NOT DISTINCT FROM e.time
      WHERE e.record_id IS NOT NULL AND e.time IS NOT NULL),
g AS (SELECT record_type, record_id, time, bool_or(ok) AS ok, bool_and(failed OR NOT ok) AS failed,
             row_number() OVER (PARTITION BY record_type, record_id ORDER BY time DESC) AS latest
      FROM e GROUP BY record_type, record_id, time)
SELECT record_type, record_id, time, CASE WHEN ok THEN 'import_failed' ELSE 'rejected' END AS reason,
       EXISTS (SELECT 1 FROM backlog_queue q WHERE q.record_type = g.record_type AND q.record_id = g.record_id) AS queued
FROM g WHERE latest = 1 AND failed
