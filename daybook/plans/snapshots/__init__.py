"""Typed daily tables with one row per record and day."""
