"""Ready-made reports and jobs over a folder of tables.

Each function takes ``(spark, root)``, where ``root`` is a folder holding one Parquet dataset per
table (``<root>/movements.parquet`` and so on), and returns a DataFrame. Jobs that write do so
below the session's ``spark.checkpoint.dir``. Where a report's result can be stated in plain SQL,
the module holds that SQL as a ``*_SQL`` constant, used by the test suite as an independent check.
"""
