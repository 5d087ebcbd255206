"""Workbook ingestion and export. Each workbook a club uploads is a self-contained dataset."""
