"""Scoring models that rank journal entries for review."""
