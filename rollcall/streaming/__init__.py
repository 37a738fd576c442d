"""Structured Streaming jobs. Each `start_*` function returns the running `StreamingQuery`.

No job sets a watermark, so late rows are never dropped. Each module documents the state it keeps
and why the cost stays manageable.
"""
