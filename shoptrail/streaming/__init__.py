"""Structured Streaming jobs.

These jobs do not use watermarks to drop rows: a watermark depends on micro-batch boundaries, and a single
click dated years ahead would advance it past all other clicks. Jobs with a late-data rule compare event time
with arrival time instead, so results are independent of batch boundaries and restarts.
"""
