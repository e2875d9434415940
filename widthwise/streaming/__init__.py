"""Structured Streaming jobs that process the feed incrementally.

No job uses a watermark, because rosters can arrive weeks late and late rows must not be dropped.
"""
