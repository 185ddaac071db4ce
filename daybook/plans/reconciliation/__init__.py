"""Reconciliation of cancelled journal entries with their reversals."""
