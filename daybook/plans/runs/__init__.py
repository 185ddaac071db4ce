"""Pipeline runs that build multiple tables."""
