"""Structured Streaming jobs that keep tables current across stops and restarts."""
