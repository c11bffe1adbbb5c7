-- Records of both types updated within 2025-12-01 .. 2025-12-15, both bounds inclusive.
SELECT 'bib' AS record_type, id, updated FROM bib_records
WHERE updated BETWEEN TIMESTAMPTZ '2025-12-01 00:00:00+00' AND TIMESTAMPTZ '2025-12-15 00:00:00+00'
UNION ALL
SELECT 'auth', id, updated FROM auth_records
WHERE updated BETWEEN TIMESTAMPTZ '2025-12-01 00:00:00+00' AND TIMESTAMPTZ '2025-12-15 00:00:00+00'
