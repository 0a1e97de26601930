"""Readers and writers: crawl tables, edge-list text, rank text and published tables."""
