"""Structured Streaming jobs and their delivery guarantees."""
