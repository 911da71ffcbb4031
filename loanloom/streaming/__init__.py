"""Structured Streaming versions of the scoring and monitoring jobs.

Duplicates and late rows can arrive after any delay, so no watermarks are used: seen IDs are
kept in the RocksDB state store, and results are updated in place. Sinks are idempotent: writes
are keyed by micro-batch number, so a batch replayed after a restart overwrites its earlier attempt.
"""
