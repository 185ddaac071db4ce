"""SCD Type 2 history tables for clients and accounts, and lookups against them."""
