"""Structured Streaming plumbing: run a query to completion and replay-safe sinks."""
