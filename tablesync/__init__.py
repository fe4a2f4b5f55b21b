"""tablesync: move relational tables into an analytical store and keep them correct there.

Everything is expressed with the public DataFrame, SQL and Structured Streaming APIs:

- ``sources``: parallel JDBC extraction (single query, key ranges, hash buckets), landed files,
  document exports and lake-zone discovery.
- ``functions``: column-level building blocks (decimal clamping, stable hash buckets, load windows,
  row fingerprints, type names).
- ``sinks``: append, staged reload, day/month partitioned writes, schema evolution, retention.
- ``operators``: catalog lookups, reconciliation, de-duplication, change-capture analytics,
  run/ledger analytics and metric alignment/incident detection.
- ``plans``: end-to-end table loads and group loads that combine the pieces above.
- ``streaming``: change-capture replication, change-log archiving and metric streams.
- ``jobs``: ready-made reports over a folder of tables, one function per report.
"""

__version__ = "0.1.0"
