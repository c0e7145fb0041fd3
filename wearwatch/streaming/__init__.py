"""Structured Streaming versions of request scoring and feature maintenance."""
