"""Structured Streaming jobs that keep stores current as daily files land."""
