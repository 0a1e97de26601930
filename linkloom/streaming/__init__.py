"""Structured Streaming jobs that keep tables up to date and tolerate out-of-order data."""
