"""Reusable query plan patterns that keep jobs load-balanced and fault-tolerant on a cluster."""
