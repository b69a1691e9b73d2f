"""Structured Streaming jobs that incrementally update stored tables.

Station data can arrive months late, so late rows are never dropped and there is no watermark to evict state. The
jobs therefore keep their state in the stored tables rather than on the executors: each micro-batch is aggregated,
looks up only the affected keys, and writes its changes under its own batch ID.
"""
