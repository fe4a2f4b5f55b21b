"""Sources: relational reads over JDBC, landed files, document exports and lake discovery."""

from tablesync.sources.discovery import discover
from tablesync.sources.files import quarantine, read_documents, read_files

__all__ = [
    "discover",
    "quarantine",
    "read_documents",
    "read_files",
]
