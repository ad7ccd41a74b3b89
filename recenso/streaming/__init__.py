"""Structured Streaming jobs that incrementally update stored tables.

Each job reads a table's folder as a stream and checkpoints its progress in the `warehouse`, so a later
call with the same warehouse resumes where the last one stopped. By default, a job processes all
available files and returns the stored result. If `interval` is set, it keeps polling instead.
"""
