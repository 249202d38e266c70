"""Structured Streaming jobs for scoring, monitoring and online learning.

Each ``start_*`` function takes a streaming DataFrame and a directory for its checkpoint and state,
and returns the running query. By default the query processes all available data and stops; pass
an ``interval`` such as ``"1 minute"`` to keep it running. When restarted with the same directory,
it resumes with exactly-once semantics. The matching ``read_*`` function returns the result as of
the last committed batch.
"""
