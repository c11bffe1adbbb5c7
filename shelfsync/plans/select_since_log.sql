-- Bibs updated at or after the start of export_job's last finished bib run.
WITH b AS (SELECT max(export_start) AS bound FROM export_log
           WHERE source = 'export_job' AND record_type = 'bib' AND export_end IS NOT NULL)
SELECT id, updated, bound FROM bib_records, b WHERE updated >= bound
