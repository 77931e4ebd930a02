"""Structured Streaming jobs that incrementally update lakehouse tables as raw files arrive."""
