"""Structured Streaming jobs.

Each ``start_*`` function takes a stream, an output folder and a ``StreamConfig``, and returns the
running query. When restarted with the same folders, a query resumes from its checkpoint with
exactly-once semantics. No job sets a watermark: records can be months late and must still count.
"""
