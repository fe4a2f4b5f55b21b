"""Operators on tables: catalog lookups, reconciliation, change capture, runs and metrics."""
