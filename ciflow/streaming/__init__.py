"""Structured Streaming jobs whose state and outputs survive restarts."""
