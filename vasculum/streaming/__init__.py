"""Structured Streaming jobs that ingest new files from input folders and incrementally update stored tables.

Each takes ``(spark, source)`` like a batch job, processes all available input, and returns its table.
When restarted with the same ``output``, it resumes from its checkpoint without data loss or double counting.
"""
