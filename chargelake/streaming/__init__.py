"""Structured Streaming jobs for the lake's layers, restartable with exactly-once semantics."""
