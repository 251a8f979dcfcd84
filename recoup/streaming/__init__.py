"""Structured Streaming jobs that incrementally update tables from incoming feeds.

Events can arrive weeks late or be redelivered at any time, and none may be dropped, so event-time state
cannot be bounded by a watermark. State is stored in tables instead, and each micro-batch reads only the
time range and loans that it affects. Micro-batch processing is idempotent, so replays are safe.
"""
