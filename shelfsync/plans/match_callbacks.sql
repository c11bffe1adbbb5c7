-- Each distinct logged submission with its latest matching callback (same type and id, and the
-- same export id, or the same run start to the second when the submission has no export id).
WITH s AS (SELECT DISTINCT source, record_type, record_id, export_id, export_start, time FROM export_log
           WHERE record_id IS NOT NULL),
m AS (SELECT s.*, c.time AS callback_time, c.results[1].success AS success,
             row_number() OVER (PARTITION BY s.source, s.record_type, s.record_id, s.export_id, s.export_start, s.time
                                ORDER BY c.time DESC NULLS LAST, c.results[1].success DESC NULLS LAST) AS rn
      FROM s LEFT JOIN import_callbacks c
        ON c.record_type = s.record_type AND c.record_id = s.record_id AND c.nonce IS NOT NULL
       AND CASE WHEN s.export_id IS NOT NULL THEN c.nonce.export_id = s.export_id
                ELSE left(c.nonce.export_start, 19) = strftime(s.export_start, '%Y-%m-%d %H:%M:%S') END)
SELECT source, record_type, record_id, export_id, export_start, time, callback_time, success FROM m WHERE rn = 1
