"""Structured Streaming jobs that incrementally update stored tables.

Events can arrive weeks late and must still be processed, so no job sets a watermark. State is stored
in RocksDB instead of on the heap, and each micro-batch writes only the rows that it changed. Batch sizes,
arrival order and restarts do not affect a job's final result.
"""
