"""Structured Streaming versions of the warehouse jobs.

Most jobs must accept rows that arrive months late, so a watermark cannot bound their state store.
These jobs keep their state in warehouse tables instead and reuse the batch merge logic in ``foreachBatch``.
"""
