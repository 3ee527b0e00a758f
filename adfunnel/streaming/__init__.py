"""Structured Streaming jobs: continuous landing, rollups, funnel and alerts.

Each job is a ``writeStream.foreachBatch`` over a file (or any) source: every
micro-batch runs the same idempotent batch job (anti-join appends, upserts that
recompute the touched keys from a stored table), so replaying a micro-batch after
a restart from the checkpoint neither loses nor double counts anything.
"""
