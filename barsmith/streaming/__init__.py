"""Structured Streaming versions of the bar operators."""
