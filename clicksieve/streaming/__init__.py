"""Structured Streaming jobs.

Each has two entry points. ``start_*`` takes any streaming DataFrame and returns the running query.
``stream_*`` replays a stored table through it in micro-batches and returns the final result.
Restarting a job with the same output directory resumes it with exactly-once semantics.

No job sets a watermark, because late clicks must never be dropped. State therefore grows with the
stream and is kept on disk in RocksDB unless the session configures another state store.
"""
