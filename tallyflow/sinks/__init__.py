"""Deliveries: console previews, per-batch text and key/value folders, Parquet tables
keyed by micro-batch and a versioned wide-column cell store with a rejects table.

Every writer is idempotent per batch id: replaying a micro-batch after a failure
rewrites the same folder instead of appending a second copy.
"""
