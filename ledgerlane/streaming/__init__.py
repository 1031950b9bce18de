"""Structured Streaming: pane publication, running totals and their sinks."""
