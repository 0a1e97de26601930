"""Idempotent batch jobs that take paths and write tables."""
