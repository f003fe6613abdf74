"""Structured Streaming sinks, keyed state and query runners."""
