"""End-to-end loads: one table, or every table of a manifest group, with a load ledger."""

__all__ = [
]
