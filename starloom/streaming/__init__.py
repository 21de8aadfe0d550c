"""Structured Streaming jobs that incrementally update tables from raw data.

No job uses a watermark, because late data must never be dropped. State that would grow unbounded
with order volume is kept in partitioned tables instead of the state store.
"""
