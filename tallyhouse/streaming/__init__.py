"""Structured Streaming jobs that update tables incrementally as files land.

Each job processes the files that have arrived since its last run on the same `output` and returns
the current table; with `every="1 minute"` it keeps running instead. Rows may be late, duplicated or
out of order, so no job drops rows based on a watermark.
"""
