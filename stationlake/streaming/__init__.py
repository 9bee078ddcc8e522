"""Structured Streaming jobs that consume files from the landing directory.

Files can arrive weeks late and none may be discarded, so no watermark could safely evict state. The
jobs therefore keep their state in tables instead of the state store. Each micro-batch publishes its
state changes and its report in a single release. Merges are idempotent and order-independent, so
replaying or reordering batches produces the same tables.
"""
