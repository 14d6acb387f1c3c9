"""Structured Streaming jobs that update tables incrementally.

No job uses a watermark. Session ids must remain unique indefinitely and a late hit must still
update its visit, so late data is never dropped.
"""
