"""Structured Streaming jobs: log files arriving in a folder, and change records on topics."""
