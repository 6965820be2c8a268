"""Structured Streaming helpers: the runner that drains or keeps queries
running into durable sinks, and the per-key sequence-alert operator."""
