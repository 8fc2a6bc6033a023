"""Structured Streaming jobs.

Starting a job returns a running query that resumes from its checkpoint. Unless state expiry is configured,
jobs never drop late messages, so their final tables are independent of delivery order and
micro-batch boundaries.
"""
