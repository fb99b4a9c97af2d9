"""Structured Streaming loads: the export into staging, daily counts, and the feed into a current table."""
