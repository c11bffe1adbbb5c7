-- Every past run: its submissions by type, those refused or failed on import, and its end.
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
e AS (SELECT e.*, k.success FROM (SELECT DISTINCT * FROM export_log) e
      LEFT JOIN k ON k.record_type = e.record_type AND k.record_id = e.record_id AND k.source IS NOT DISTINCT FROM e.source AND k.export_id IS NOT DISTINCT FROM e.export_id AND k.export_start IS NOT DISTINCT FROM e.export_start AND k.time IS NOT DISTINCT FROM e.time)
SELECT source, record_type, export_start, max(export_end) FILTER (record_id IS NULL) AS export_end,
       max(time) FILTER (record_id IS NOT NULL) AS last_time, count(record_id) AS submissions,
       count(record_id) FILTER (export_type = 'NEW') AS created, count(record_id) FILTER (export_type = 'UPDATE') AS updated,
       count(record_id) FILTER (export_type = 'DELETE') AS deleted,
       count(record_id) FILTER (response_code IS DISTINCT FROM 200) AS rejected,
       count(record_id) FILTER (response_code = 200 AND success = false) AS import_failed
FROM e GROUP BY source, record_type, export_start
