"""Structured Streaming jobs that incrementally update tables as feed data arrives.

Closures are reported months late and must still be paid, so no stream has a watermark. State grows
with the number of distinct businesses, closure IDs, streets or dates, not with duplicates or elapsed time.
"""
