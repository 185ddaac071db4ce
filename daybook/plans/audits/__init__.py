"""Data quality audits: queries that should return no rows, and the handling of their failures."""
