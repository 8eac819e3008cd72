"""Structured Streaming jobs.

Each ``follow_*`` function takes a streaming DataFrame and a location, and returns a writer that can be started
with any trigger. The matching ``stream_*`` job replays the unprocessed rows of a stored table through it in
batches, like a backfill, and returns the final table.

Downloads and messages can arrive arbitrarily late and must not be dropped, so these jobs use Spark's keyed state
without a watermark. Each micro-batch reads and writes only the affected keys. The output tables are write-only
and updated by key, so reprocessing a batch after a restart is idempotent.
"""
