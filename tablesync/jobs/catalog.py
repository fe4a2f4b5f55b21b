"""Catalog jobs: primary keys, size tiers, hash columns, load plans and manifest checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.operators import catalog
from tablesync.tables import table


def primary_key_columns(spark: SparkSession, root: str) -> DataFrame:
    """Primary key of every catalogued table, columns in key order."""
    return catalog.primary_keys(
        table(spark, root, "src_tab_columns"), table(spark, root, "src_constraints"), table(spark, root, "src_cons_columns")
    )


PRIMARY_KEY_COLUMNS_SQL = """
WITH t AS (SELECT DISTINCT owner, table_name FROM src_tab_columns),
p AS (SELECT DISTINCT owner, table_name, constraint_name FROM src_constraints WHERE constraint_type = 'P'),
cc AS (SELECT DISTINCT owner, constraint_name, column_name, position FROM src_cons_columns),
k AS (SELECT p.owner, p.table_name, p.constraint_name,
             list(cc.column_name ORDER BY cc.position) AS key_columns,
             arg_min(cc.column_name, cc.position) AS first_column
      FROM p JOIN cc ON p.owner = cc.owner AND p.constraint_name = cc.constraint_name
      GROUP BY 1, 2, 3)
SELECT t.owner, t.table_name, k.constraint_name, k.key_columns, k.first_column
FROM t LEFT JOIN k ON t.owner = k.owner AND t.table_name = k.table_name
"""


def table_size_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Row estimate of every catalogued table and the hash buckets it calls for."""
    return catalog.size_tiers(table(spark, root, "src_tab_columns"), table(spark, root, "src_tab_stats"))


TABLE_SIZE_TIERS_SQL = """
WITH t AS (SELECT DISTINCT owner, table_name FROM src_tab_columns),
s AS (SELECT owner, table_name, max(num_rows) AS num_rows FROM src_tab_stats
      WHERE partition_name IS NULL GROUP BY 1, 2)
SELECT t.owner, t.table_name, CAST(s.num_rows AS BIGINT) AS num_rows,
       CAST(CASE WHEN s.num_rows IS NULL OR s.num_rows <= 10000000 THEN 8
                 WHEN s.num_rows <= 200000000 THEN 16 ELSE 32 END AS INTEGER) AS buckets
FROM t LEFT JOIN s ON t.owner = s.owner AND t.table_name = s.table_name
"""


def hash_column_choice(spark: SparkSession, root: str) -> DataFrame:
    """The column a hash-split read of each catalogued table would bucket on."""
    return catalog.hash_columns(table(spark, root, "src_tab_columns"))


HASH_COLUMN_CHOICE_SQL = """
WITH t AS (SELECT DISTINCT owner, table_name FROM src_tab_columns),
n AS (SELECT owner, table_name, column_name, column_id,
             CASE WHEN regexp_matches(lower(column_name), 'id|cod|num|nro|doc') THEN 0 ELSE 1 END AS hint
      FROM src_tab_columns WHERE upper(data_type) IN ('NUMBER', 'FLOAT', 'BINARY_DOUBLE', 'BINARY_FLOAT')),
c AS (SELECT owner, table_name, arg_min(column_name, (hint, column_id, column_name)) AS hash_column
      FROM n GROUP BY 1, 2)
SELECT t.owner, t.table_name, c.hash_column
FROM t LEFT JOIN c ON t.owner = c.owner AND t.table_name = c.table_name
"""


def load_plan(spark: SparkSession, root: str) -> DataFrame:
    """For every manifest entry: split method, split column and number of parallel reads."""
    return catalog.load_plan(
        table(spark, root, "table_specs"),
        table(spark, root, "src_tab_columns"),
        table(spark, root, "src_constraints"),
        table(spark, root, "src_cons_columns"),
        table(spark, root, "src_tab_stats"),
    )


LOAD_PLAN_SQL = """
WITH cols AS (SELECT DISTINCT upper(trim(owner) || '.' || trim(table_name)) AS tname, owner, table_name,
                     upper(column_name) AS ucol, column_name, upper(data_type) AS dtype, column_id
              FROM src_tab_columns),
known AS (SELECT DISTINCT tname FROM cols),
p AS (SELECT DISTINCT owner, table_name, constraint_name FROM src_constraints WHERE constraint_type = 'P'),
cc AS (SELECT DISTINCT owner, constraint_name, column_name, position FROM src_cons_columns),
pk AS (SELECT upper(trim(p.owner) || '.' || trim(p.table_name)) AS tname,
              arg_min(cc.column_name, cc.position) AS pk_column
       FROM p JOIN cc ON p.owner = cc.owner AND p.constraint_name = cc.constraint_name GROUP BY 1),
pkn AS (SELECT pk.tname, pk.pk_column,
               bool_or(cols.dtype = 'NUMBER') AS pk_numeric
        FROM pk LEFT JOIN cols ON cols.tname = pk.tname AND cols.ucol = upper(pk.pk_column) GROUP BY 1, 2),
hc AS (SELECT tname, arg_min(column_name, (CASE WHEN regexp_matches(lower(column_name), 'id|cod|num|nro|doc')
                                                 THEN 0 ELSE 1 END, column_id, column_name)) AS hash_column
       FROM cols WHERE dtype IN ('NUMBER', 'FLOAT', 'BINARY_DOUBLE', 'BINARY_FLOAT') GROUP BY 1),
st AS (SELECT upper(trim(owner) || '.' || trim(table_name)) AS tname, max(num_rows) AS num_rows
       FROM src_tab_stats WHERE partition_name IS NULL GROUP BY 1),
e AS (SELECT s.group_name, s.oracle_name, s.reload, s.date_column, upper(trim(s.oracle_name)) AS tname FROM table_specs s),
j AS (SELECT e.*, (k.tname IS NOT NULL) AS known, coalesce(pkn.pk_numeric, false) AS pk_numeric, pkn.pk_column,
             hc.hash_column, st.num_rows
      FROM e LEFT JOIN known k ON k.tname = e.tname LEFT JOIN pkn ON pkn.tname = e.tname
      LEFT JOIN hc ON hc.tname = e.tname LEFT JOIN st ON st.tname = e.tname),
s AS (SELECT *, CASE WHEN NOT known THEN 'none'
                     WHEN contains(group_name, '_heavy_') THEN CASE WHEN pk_numeric THEN 'key' ELSE 'single' END
                     WHEN hash_column IS NOT NULL THEN 'hash' ELSE 'single' END AS split
      FROM j)
SELECT group_name, oracle_name, split,
       CASE split WHEN 'key' THEN pk_column WHEN 'hash' THEN hash_column END AS split_column,
       CAST(CASE WHEN split = 'none' THEN NULL WHEN split = 'key' THEN 32 WHEN split = 'single' THEN 1
                 WHEN coalesce(length(trim(date_column)), 0) > 0 AND NOT coalesce(reload, false) THEN 8
                 WHEN num_rows IS NULL OR num_rows <= 10000000 THEN 8 WHEN num_rows <= 200000000 THEN 16
                 ELSE 32 END AS INTEGER) AS n_reads
FROM s
"""


def manifest_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every manifest entry with its problems, before any load starts."""
    return catalog.manifest_problems(table(spark, root, "table_specs"), table(spark, root, "src_tab_columns"))


MANIFEST_VALIDATION_SQL = """
WITH cols AS (SELECT upper(trim(owner) || '.' || trim(table_name)) AS tname, list(DISTINCT upper(trim(column_name))) AS cols
              FROM src_tab_columns GROUP BY 1),
j AS (SELECT s.*, c.cols FROM table_specs s LEFT JOIN cols c ON c.tname = upper(trim(s.oracle_name))),
p AS (SELECT group_name, oracle_name, bq_name,
             list_sort(list_distinct(list_filter([
               CASE WHEN cols IS NULL THEN 'unknown_table' END,
               CASE WHEN cols IS NOT NULL AND coalesce(length(trim(date_column)), 0) > 0
                         AND NOT list_contains(cols, upper(trim(date_column))) THEN 'unknown_date_column' END,
               CASE WHEN cols IS NOT NULL AND coalesce(length(trim(month_column)), 0) > 0
                         AND NOT list_contains(cols, upper(trim(month_column))) THEN 'unknown_month_column' END,
               CASE WHEN start_date IS NOT NULL AND length(trim(start_date)) > 0
                         AND (NOT regexp_matches(trim(start_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                              OR try_strptime(trim(start_date), '%Y-%m-%d') IS NULL) THEN 'bad_start_date' END
             ], lambda x: x IS NOT NULL))) AS problems
      FROM j)
SELECT group_name, oracle_name, bq_name, problems, len(problems) = 0 AS valid FROM p
"""


def target_partition_plan(spark: SparkSession, root: str) -> DataFrame:
    """How the target of every manifest entry is partitioned: by month of an override column, by day, or not at all."""
    plan = catalog.partition_plan(table(spark, root, "table_specs"), table(spark, root, "src_tab_columns"))
    return plan.select("group_name", "oracle_name", "bq_name", "granularity", "partition_column", "warning")


TARGET_PARTITION_PLAN_SQL = r"""
WITH s AS (SELECT *, row_number() OVER () AS id, upper(trim(oracle_name)) AS tname, nullif(upper(trim(month_column)), '') AS m,
                  nullif(upper(trim(date_column)), '') AS d, regexp_extract(query, '^\s*select\s+(.*?)\s+from\s', 1, 'is') AS listed FROM table_specs),
w AS (SELECT *, CASE WHEN m IS NOT NULL THEN m WHEN day_partitioned THEN d END AS deciding FROM s),
c AS (SELECT upper(trim(owner) || '.' || trim(table_name)) AS tname, upper(trim(column_name)) AS name, min(column_name) AS column_name FROM src_tab_columns GROUP BY ALL),
p AS (SELECT w.*, c.column_name AS partition_column FROM w LEFT JOIN c ON c.tname = w.tname AND c.name = w.deciding
      AND (trim(listed) = '*' OR list_contains(list_transform(string_split(listed, ','), lambda x: upper(trim(x))), c.name)))
SELECT group_name, oracle_name, bq_name, CASE WHEN partition_column IS NULL THEN 'none' WHEN m IS NOT NULL THEN 'month' ELSE 'day' END AS granularity,
       partition_column, CASE WHEN partition_column IS NULL AND deciding IS NOT NULL THEN 'column_not_loaded'
                              WHEN m IS NULL AND day_partitioned AND d IS NULL THEN 'no_date_column' END AS warning
FROM p
"""
