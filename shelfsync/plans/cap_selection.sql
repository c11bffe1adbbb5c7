-- Bibs updated since 2025-12-01 in id order: the first 500 are sent, the rest queued.
WITH s AS (SELECT id, row_number() OVER (ORDER BY id) AS rn FROM bib_records
           WHERE updated >= TIMESTAMPTZ '2025-12-01 00:00:00+00')
SELECT id, CASE WHEN rn <= 500 THEN 'send' ELSE 'queue' END AS outcome FROM s
