"""Ingestion of delivered files into bronze tables, and maintenance of those tables."""
