"""Default run parameters of the scheduled jobs.

A deployment passes its own values to the operators; these defaults describe the runs
made against the bundled snapshot (taken just after 2026-01-01 UTC).
"""

from __future__ import annotations

# Sync: one month of changes, both bounds inclusive.
SYNC_SINCE = "2025-12-01 00:00:00"
SYNC_TO = "2026-01-01 00:00:00"
# File changes looked at by the file-driven part of change capture.
FILES_SINCE = "2025-12-01 00:00:00"
FILES_TO = "2025-12-31 23:59:59"
# Tombstone windows: export looks back from a bound, sync over a closed window.
TOMBSTONE_SINCE = "2025-10-01 00:00:00"
TOMBSTONE_TO = "2026-01-01 00:00:00"
# A two-week window for ad-hoc selection.
MODIFIED_SINCE = "2025-12-01 00:00:00"
MODIFIED_TO = "2025-12-15 00:00:00"
# Selection the export job caps, and the selection sync tops up from the queue.
EXPORT_SINCE = "2025-12-01 00:00:00"
DRAIN_SINCE = "2025-12-15 00:00:00"
# Monitoring clock and limits.
AS_OF = "2026-01-01 00:00:00"
LAG_THRESHOLD = 7200
ACTIVE_WITHIN = 7200
ALERT_FREQUENCY = 21600
# Jobs as named in the export log and the queue.
SYNC_JOB = "sync_job"
EXPORT_JOB = "export_job"
BACKFILL_JOB = "backfill_job"
# Limits: records an export run sends, actions a sync run sends.
EXPORT_LIMIT = 500
UPDATE_LIMIT = 1000
# Run start stamped on submissions built by the sync run.
RUN_START = "2026-01-01 00:00:00"
# Backfill: first id and range width (0 means 1,000).
BACKFILL_START = 0
BACKFILL_STEP = 0
# Records per bulk payload.
BATCH_SIZE = 100
