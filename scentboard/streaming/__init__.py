"""Structured Streaming jobs that update output tables incrementally.

No job uses a watermark, because late rows must never be dropped. Each job stores its checkpoint
alongside its table and resumes from it when restarted on the same directory.
"""
