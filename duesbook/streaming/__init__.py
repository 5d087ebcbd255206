"""Structured Streaming jobs that keep stored tables up to date as payments, changes and workbooks arrive."""
