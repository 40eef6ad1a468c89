"""Structured Streaming jobs that keep the stored tables and derived state
current as exchange responses land."""
