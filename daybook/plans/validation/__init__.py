"""Data-quality rules for accounts, clients, parties, addresses and journal entries."""
