"""Structured Streaming jobs that incrementally update tables as exports, edits and logs arrive."""
