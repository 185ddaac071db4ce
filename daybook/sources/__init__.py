"""Source specs and readers for landing areas, the vendor's text format, holidays and loaded tables."""
