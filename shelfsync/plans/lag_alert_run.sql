-- Alert rows at 2026-01-01: breaching collections, unless every one was alerted within 21600 s.
WITH l AS (SELECT record_type, max(time) AS last_time FROM export_log
           WHERE source = 'sync_job' AND time IS NOT NULL GROUP BY record_type),
r AS (SELECT 'bib' AS record_type, updated FROM bib_records UNION ALL SELECT 'auth', updated FROM auth_records),
t AS (SELECT * FROM (VALUES ('bib', 'bibs'), ('auth', 'auths')) v(record_type, collection)),
f AS (SELECT t.record_type, t.collection,
             (SELECT max(r.updated) FROM r WHERE r.record_type = t.record_type) AS newest,
             (SELECT min(r.updated) FROM r WHERE r.record_type = t.record_type
                AND (l.last_time IS NULL OR r.updated > l.last_time)) AS first_pending
      FROM t LEFT JOIN l ON l.record_type = t.record_type),
g AS (SELECT collection, newest,
             coalesce(trunc((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(first_pending)) / 1000000), 0)::BIGINT
               AS pending_seconds FROM f),
b AS (SELECT collection, pending_seconds FROM g
      WHERE epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(newest) <= 7200000000 AND pending_seconds > 7200),
recent AS (SELECT DISTINCT collection FROM lag_alerts
           WHERE epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(time) < 21600000000),
silent AS (SELECT count(*) = count(recent.collection) AS s FROM b LEFT JOIN recent USING (collection))
SELECT TIMESTAMPTZ '2026-01-01 00:00:00+00' AS time, collection, pending_seconds AS pending_time,
       (pending_seconds // 60)::BIGINT AS minutes, max(pending_seconds // 60) OVER ()::BIGINT AS subject_minutes
FROM b, silent WHERE NOT silent.s
