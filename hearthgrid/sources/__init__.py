"""Readers of the raw inputs and the store of the model tables."""
