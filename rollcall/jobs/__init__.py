"""Batch jobs that apply operators between a source and a sink and return a summary report.

A job with multiple outputs reads its input once per output, because the input can be a full table
that is too large to cache on the executors. Pass a `load_id` to make such a job idempotent: a retry
after a failure writes only the missing outputs.
"""
