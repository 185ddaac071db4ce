-- The rows that the snapshots are built from.
SELECT * FROM all_extracts
