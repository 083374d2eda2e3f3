"""Parameters of the reproducible runs over a table directory.

Jobs that stamp the processing time or need a report day, mark or zone take
these unless the caller passes others, so two runs over the same tables give
byte-identical results.  Production callers pass their own values.
"""

# Processing time stamped on fact rows and ledger rows.
FIXED_NOW = "2026-05-01 00:00:00"
# Start mark of the scans after a mark.
REFERENCE_MARK = "2026-03-20 11:17:42.318"
# Day of the one-day log reports.
REPORT_DAY = "2026-03-29"
# Zone of advertisers that report on local days.
LOCAL_ZONE = "Asia/Ho_Chi_Minh"
# Inclusive UTC date range of a backfill.
BACKFILL_FROM = "2026-03-10"
BACKFILL_TO = "2026-03-12"
# Lateness allowance of the streaming jobs.
LATENESS = "4 days"
# Ledger pipeline of the hourly incremental job.
PIPELINE = "tracking_etl"
# Fallback of empty batches and of a ledger without successful runs.
EPOCH = "1970-01-01 00:00:00"
# Time window [start, end) of synthetic events: the log's coverage.
SYNTH_START = "2026-03-01 00:00:00"
SYNTH_END = "2026-05-01 00:00:00"
# Synthetic events per job when no size is given: the log's own ratio
# (about 1.5 million events per 20,000 jobs).
EVENTS_PER_JOB = 75
