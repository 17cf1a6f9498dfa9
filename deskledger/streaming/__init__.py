"""Structured Streaming jobs that update stored tables as files arrive."""
