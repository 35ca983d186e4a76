"""Structured Streaming jobs. Each builder returns a ``StreamJob`` that has not been started."""
