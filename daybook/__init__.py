"""Daybook: a PySpark warehouse for the daily back-office extracts of a brokerage.

Vendor files are loaded as text (bronze), cast into typed daily snapshots (silver), and then reconciled,
audited and checked against data-quality rules (gold). The jobs are defined in ``daybook.plans``.
"""

__version__ = "0.1.0"
