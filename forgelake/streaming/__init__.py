"""Structured Streaming jobs that incrementally update stored tables as file drops arrive.

Rows can arrive years late and must never be discarded, so the jobs use no watermarks and keep their state in
stored tables. Every job recovers from its checkpoint with exactly-once semantics.
"""
