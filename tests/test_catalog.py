from tablesync.operators import catalog

COLS = "owner string, table_name string, column_name string, data_type string, data_precision int, data_scale int, nullable string, column_id int"


def _columns(spark):
    rows = [
        ("A", "T1", "AMOUNT", "NUMBER", None, None, "Y", 2),
        ("A", "T1", "ID_T1", "NUMBER", 12, 0, "N", 1),
        ("A", "T1", "NAME", "VARCHAR2", None, None, "Y", 3),
        ("A", "T2", "NAME", "VARCHAR2", None, None, "Y", 1),
        ("A", "T2", "QTY", "FLOAT", 126, None, "Y", 2),
        ("A", "T3", "NAME", "VARCHAR2", None, None, "Y", 1),
        ("A", "T4", "K2", "NUMBER", None, None, "N", 1),
        ("A", "T4", "K1", "DATE", None, None, "N", 2),
    ]
    return spark.createDataFrame(rows, COLS)


def test_primary_keys_in_position_order_whatever_the_row_order(spark):
    constraints = spark.createDataFrame(
        [("A", "PK_T4", "P", "T4"), ("A", "UK_T1", "U", "T1"), ("A", "PK_T1", "P", "T1"), ("A", "C1", "C", "T2")],
        "owner string, constraint_name string, constraint_type string, table_name string")
    cons_cols = spark.createDataFrame(
        [("A", "PK_T4", "K1", 2), ("A", "PK_T4", "K2", 1), ("A", "PK_T1", "ID_T1", 1), ("A", "UK_T1", "NAME", 1),
         ("A", "C1", "QTY", None)],
        "owner string, constraint_name string, column_name string, position int")
    got = {r.table_name: (r.constraint_name, r.key_columns, r.first_column)
           for r in catalog.primary_keys(_columns(spark), constraints, cons_cols).collect()}
    assert got == {"T1": ("PK_T1", ["ID_T1"], "ID_T1"), "T2": (None, None, None), "T3": (None, None, None),
                   "T4": ("PK_T4", ["K2", "K1"], "K2")}


def test_size_tiers_boundaries_and_partition_rows_ignored(spark):
    cols = spark.createDataFrame([("A", f"T{i}", "C", "NUMBER", None, None, "Y", 1) for i in range(7)], COLS)
    stats = spark.createDataFrame(
        [("A", "T0", None, None), ("A", "T1", None, 10_000_000), ("A", "T2", None, 10_000_001),
         ("A", "T3", None, 200_000_000), ("A", "T4", None, 200_000_001), ("A", "T5", "P1", 999_999_999)],
        "owner string, table_name string, partition_name string, num_rows long")
    got = {r.table_name: (r.num_rows, r.buckets) for r in catalog.size_tiers(cols, stats).collect()}
    assert got == {"T0": (None, 8), "T1": (10_000_000, 8), "T2": (10_000_001, 16), "T3": (200_000_000, 16),
                   "T4": (200_000_001, 32), "T5": (None, 8), "T6": (None, 8)}


def test_hash_column_prefers_key_like_names(spark):
    got = {r.table_name: r.hash_column for r in catalog.hash_columns(_columns(spark)).collect()}
    assert got == {"T1": "ID_T1", "T2": "QTY", "T3": None, "T4": "K2"}


def test_equal_depth_bounds_cover_every_row_once_and_balance(spark):
    # Skewed keys: a dense block and a sparse tail.
    df = spark.range(0, 50_000).union(spark.range(10_000_000, 10_050_000, 1000)).withColumnRenamed("id", "k")
    bounds = catalog.equal_depth_bounds(df, "k", 32).orderBy("split").collect()
    assert bounds[0].range_lo == 0 and bounds[-1].range_hi == 10_049_000
    for a, b in zip(bounds, bounds[1:]):
        assert b.range_lo == a.range_hi + 1
    n = df.count()
    for b in bounds:
        rows = df.where((df.k >= b.range_lo) & (df.k <= b.range_hi)).count()
        assert abs(rows - n / 32) <= 0.01 * n


def test_split_balance_counts_equal_width_ranges(spark):
    df = spark.createDataFrame([(k,) for k in [1, 2, 3, 100]], "k long")
    got = catalog.split_balance(spark, df, "k", 4).orderBy("split").collect()
    assert [(r.range_lo, r.range_hi, r.rows) for r in got] == [(1, 25, 3), (26, 50, 0), (51, 75, 0), (76, 100, 1)]
    assert abs(sum(r.share for r in got) - 1.0) < 1e-9
