"""Structured Streaming jobs: ingest, de-duplication, upserts, failure windows and history.

Every job reads arriving files with a declared schema (no inference), keeps its progress in a
checkpoint folder, and writes idempotently, so it can be stopped and restarted any number of
times without loss or duplicates. Jobs run with ``trigger(availableNow=True)`` by default:
each run processes what has arrived and stops, which suits scheduled incremental loads;
pass ``continuous=True`` to keep a query running with a processing-time trigger.
"""

__all__ = [
]
