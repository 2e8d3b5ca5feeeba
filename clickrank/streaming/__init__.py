"""Micro-batch scoring and training on Structured Streaming."""
