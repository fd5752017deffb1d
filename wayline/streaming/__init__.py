"""Structured Streaming jobs that incrementally update stored tables.

The jobs accept arbitrarily late data, so they use no watermark. Their results are independent of
batch boundaries, arrival order and restarts.
"""
