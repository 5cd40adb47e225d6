"""Structured Streaming jobs that keep tables up to date between nightly runs.

Rows can arrive any number of weeks late and must still be processed, so no job uses a watermark.
"""
