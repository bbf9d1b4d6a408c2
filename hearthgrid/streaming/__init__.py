"""Structured Streaming jobs of the intake."""
