"""Structured Streaming jobs that incrementally update tables as new files arrive.

These jobs do not use watermarks: corrections can arrive weeks late, and late data must not be dropped.
"""
