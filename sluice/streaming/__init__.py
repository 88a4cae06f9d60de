"""Restartable Structured Streaming versions of the ingest jobs.

Each job reads a landing folder as a file stream, keeps its progress in a
checkpoint folder and writes through an exactly-once path, so stopping and
restarting it (or losing executors) neither loses nor repeats rows.
"""
