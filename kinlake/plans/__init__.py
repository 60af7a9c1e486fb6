"""Batch jobs that move data from the source stores through the lake into the warehouse."""
