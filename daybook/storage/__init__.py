"""Storage layer: Parquet tables published through a commit marker, scratch space and a reporting database."""
