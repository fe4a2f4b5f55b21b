"""Source-catalog operators: keys, hash columns, size tiers, split bounds and load plans.

Every operator works on the whole catalog at once (one pass, grouped by table), instead of one
lookup query per table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Oracle data types that a hash-split read may bucket on.
NUMERIC_TYPES = ("NUMBER", "FLOAT", "BINARY_DOUBLE", "BINARY_FLOAT")

#: Name fragments that mark a column as a good hash key (identifiers, codes, numbers, documents).
KEY_NAME_HINTS = ("id", "cod", "num", "nro", "doc")

#: Row-count tiers for hash-bucket counts: (upper bound inclusive, buckets); above the last, 32.
SIZE_TIERS = ((10_000_000, 8), (200_000_000, 16))
LARGEST_TIER_BUCKETS = 32


def bucket_count(num_rows: int | None) -> int:
    """Buckets for a table of ``num_rows`` rows; one of unknown size is in the lowest tier."""
    return next((buckets for most, buckets in SIZE_TIERS if (num_rows or 0) <= most), LARGEST_TIER_BUCKETS)


def catalog_tables(columns: DataFrame) -> DataFrame:
    """Distinct ``(owner, table_name)`` of the column catalog."""
    return columns.select("owner", "table_name").distinct()


def primary_keys(columns: DataFrame, constraints: DataFrame, cons_columns: DataFrame) -> DataFrame:
    """Primary key of every catalogued table: ``constraint_name``, ``key_columns`` in position order, ``first_column``.

    Tables without a type ``P`` constraint get NULLs. Unique, check and foreign keys are ignored.
    """
    pk = constraints.where(F.col("constraint_type") == "P").select("owner", "table_name", "constraint_name").distinct()
    cols = cons_columns.select("owner", "constraint_name", "column_name", "position").dropDuplicates(
        ["owner", "constraint_name", "column_name"]
    )
    keyed = (
        pk.join(cols, ["owner", "constraint_name"], "inner")
        .groupBy("owner", "table_name", "constraint_name")
        .agg(
            F.sort_array(F.collect_list(F.struct(F.col("position"), F.col("column_name")))).alias("k"),
        )
        .select(
            "owner",
            "table_name",
            "constraint_name",
            F.transform("k", lambda x: x["column_name"]).alias("key_columns"),
            F.col("k")[0]["column_name"].alias("first_column"),
        )
    )
    # A table with several primary-key rows keeps the one with the smallest constraint name.
    keyed = keyed.groupBy("owner", "table_name").agg(
        F.min_by(F.struct("constraint_name", "key_columns", "first_column"), F.col("constraint_name")).alias("pk")
    )
    return catalog_tables(columns).join(keyed, ["owner", "table_name"], "left").select(
        "owner",
        "table_name",
        F.col("pk.constraint_name").alias("constraint_name"),
        F.col("pk.key_columns").alias("key_columns"),
        F.col("pk.first_column").alias("first_column"),
    )


def buckets_for(num_rows: Column) -> Column:
    """Bucket count for a row estimate: 8 up to 10 M rows or unknown, 16 up to 200 M, otherwise 32."""
    expr = F.when(num_rows.isNull(), F.lit(SIZE_TIERS[0][1]))
    for bound, buckets in SIZE_TIERS:
        expr = expr.when(num_rows <= bound, F.lit(buckets))
    return expr.otherwise(F.lit(LARGEST_TIER_BUCKETS)).cast("int")


def size_tiers(columns: DataFrame, statistics: DataFrame) -> DataFrame:
    """Row estimate of every catalogued table from its table-level statistics, and its bucket count."""
    table_level = (
        statistics.where(F.col("partition_name").isNull())
        .groupBy("owner", "table_name")
        .agg(F.max("num_rows").alias("num_rows"))
    )
    return (
        catalog_tables(columns)
        .join(table_level, ["owner", "table_name"], "left")
        .select("owner", "table_name", F.col("num_rows").cast("long").alias("num_rows"),
                buckets_for(F.col("num_rows")).alias("buckets"))
    )


def _hinted(name: Column) -> Column:
    lowered = F.lower(name)
    cond = F.lit(False)
    for h in KEY_NAME_HINTS:
        cond = cond | lowered.contains(h)
    return cond


def hash_columns(columns: DataFrame) -> DataFrame:
    """The column a hash-split read of each table would bucket on, or NULL if it has no numeric column.

    The first numeric column (by ``column_id``) whose lower-cased name contains a key hint wins;
    otherwise the first numeric column.
    """
    numeric = columns.where(F.upper(F.col("data_type")).isin(*NUMERIC_TYPES)).select(
        "owner", "table_name", "column_name", "column_id"
    )
    ranked = numeric.select(
        "owner",
        "table_name",
        "column_name",
        F.struct(F.when(_hinted(F.col("column_name")), 0).otherwise(1).alias("hint"), F.col("column_id"),
                 F.col("column_name")).alias("rank"),
    )
    chosen = ranked.groupBy("owner", "table_name").agg(F.min_by("column_name", "rank").alias("hash_column"))
    return catalog_tables(columns).join(chosen, ["owner", "table_name"], "left")


def key_bounds(df: DataFrame, column: str) -> DataFrame:
    """One row ``(lo, hi)``: least and greatest non-null key, truncated to integers; NULLs when empty."""
    c = F.col(f"`{column}`")
    return df.agg(F.min(c).cast("long").alias("lo"), F.max(c).cast("long").alias("hi"))


def equal_depth_bounds(df: DataFrame, column: str, n: int = 32, accuracy: int = 10_000) -> DataFrame:
    """Key boundaries of ``n`` contiguous ranges holding nearly equal row counts.

    Quantiles come from one distributed approximate-percentile aggregation (rank error at most
    ``1/accuracy`` of the rows per boundary); the first range starts at the least key and the last
    ends at the greatest, so every row falls into exactly one range.
    """
    c = F.col(f"`{column}`")
    probs = [i / n for i in range(1, n)]
    agg = df.where(c.isNotNull()).agg(
        F.min(c).cast("long").alias("lo"),
        F.max(c).cast("long").alias("hi"),
        F.percentile_approx(c, probs, accuracy).alias("q"),
    )
    edges = F.concat(F.array(F.col("lo")), F.transform("q", lambda x: x.cast("long")), F.array(F.col("hi") + 1))
    return (
        agg.where(F.col("lo").isNotNull())
        .select(F.posexplode(F.sequence(F.lit(0), F.lit(n - 1))).alias("i", "split"), edges.alias("e"))
        .select(
            F.col("split").cast("int").alias("split"),
            F.col("e")[F.col("split")].alias("range_lo"),
            (F.col("e")[F.col("split") + 1] - 1).alias("range_hi"),
        )
    )


def split_balance(spark: SparkSession, df: DataFrame, column: str, n: int = 32) -> DataFrame:
    """How evenly ``n`` equal-width key ranges divide the table: rows and share per split."""
    c = F.col(f"`{column}`")
    bounds = df.agg(F.min(c).cast("long").alias("lo"), F.max(c).cast("long").alias("hi"), F.count(F.lit(1)).alias("n"))
    lo, hi, total = bounds.first()
    splits = spark.range(n).select(F.col("id").cast("int").alias("split"))
    if lo is None:
        return splits.select("split", F.lit(None).cast("long").alias("range_lo"), F.lit(None).cast("long").alias("range_hi"),
                             F.lit(0).cast("long").alias("rows"), F.lit(None).cast("double").alias("share"))
    width = -(-(hi - lo + 1) // n)
    counts = (
        df.where(c.isNotNull())
        .groupBy(F.floor((c - F.lit(lo)) / F.lit(width)).cast("int").alias("split"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return splits.join(counts, "split", "left").select(
        "split",
        (F.lit(lo) + F.col("split") * F.lit(width)).cast("long").alias("range_lo"),
        (F.lit(lo) + F.col("split") * F.lit(width) + F.lit(width - 1)).cast("long").alias("range_hi"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        (F.coalesce("rows", F.lit(0)) / F.lit(total)).cast("double").alias("share"),
    )


def _spec_name(specs: DataFrame) -> Column:
    return F.upper(F.trim(F.col("oracle_name")))


def _catalog_name() -> Column:
    return F.upper(F.concat_ws(".", F.trim(F.col("owner")), F.trim(F.col("table_name"))))


def load_plan(
    specs: DataFrame,
    columns: DataFrame,
    constraints: DataFrame,
    cons_columns: DataFrame,
    statistics: DataFrame,
) -> DataFrame:
    """How every manifest entry will be read: ``split`` (key, hash, single or none), column and reads.

    Heavy groups split on the first primary-key column when it is a NUMBER (32 ranges), else read
    in one partition. Light groups hash on the column of :func:`hash_columns`, with 8 buckets for
    incremental loads and the size tier for full loads. Entries whose table is not catalogued get
    ``none``.
    """
    known = catalog_tables(columns).select(_catalog_name().alias("tname")).distinct()
    types = columns.select(
        _catalog_name().alias("tname"), F.upper(F.col("column_name")).alias("ucol"), F.upper("data_type").alias("dtype")
    ).dropDuplicates(["tname", "ucol"])
    pks = primary_keys(columns, constraints, cons_columns).select(
        _catalog_name().alias("tname"), "first_column"
    )
    pk_numeric = (
        pks.join(types, (pks["tname"] == types["tname"]) & (F.upper(pks["first_column"]) == types["ucol"]), "left")
        .select(pks["tname"], pks["first_column"].alias("pk_column"), (types["dtype"] == "NUMBER").alias("pk_numeric"))
    )
    hashed = hash_columns(columns).select(_catalog_name().alias("tname"), "hash_column")
    tiers = size_tiers(columns, statistics).select(_catalog_name().alias("tname"), "buckets")
    info = known.join(pk_numeric, "tname", "left").join(hashed, "tname", "left").join(tiers, "tname", "left")

    entries = specs.select(
        "group_name",
        "oracle_name",
        "reload",
        "date_column",
        _spec_name(specs).alias("tname"),
        F.monotonically_increasing_id().alias("__row"),
    )
    planned = entries.join(info, "tname", "left").withColumn("__known", F.col("buckets").isNotNull())
    heavy = F.col("group_name").contains("_heavy_")
    incremental = (F.coalesce(F.length(F.trim("date_column")), F.lit(0)) > 0) & ~F.coalesce(F.col("reload"), F.lit(False))
    split = (
        F.when(~F.col("__known"), "none")
        .when(heavy, F.when(F.coalesce("pk_numeric", F.lit(False)), "key").otherwise("single"))
        .when(F.col("hash_column").isNotNull(), "hash")
        .otherwise("single")
    )
    column = F.when(split == "key", F.col("pk_column")).when(split == "hash", F.col("hash_column"))
    reads = (
        F.when(split == "none", F.lit(None))
        .when(split == "key", F.lit(32))
        .when(split == "single", F.lit(1))
        .when(incremental, F.lit(8))
        .otherwise(F.col("buckets"))
    )
    return planned.select(
        "group_name",
        "oracle_name",
        split.alias("split"),
        column.alias("split_column"),
        reads.cast("int").alias("n_reads"),
    )


def checked_manifest(specs: DataFrame, columns: DataFrame) -> DataFrame:
    """Every manifest entry with a sorted array of problem codes and a ``valid`` flag.

    Codes: ``unknown_table``, ``unknown_date_column``, ``unknown_month_column`` and
    ``bad_start_date`` (neither blank nor a valid ``yyyy-MM-dd`` calendar date). Column checks
    are skipped for unknown tables.
    """
    cat = columns.select(_catalog_name().alias("tname"), F.upper(F.trim("column_name")).alias("ucol"))
    per_table = cat.groupBy("tname").agg(F.collect_set("ucol").alias("cols"))
    entries = specs.select("*", _spec_name(specs).alias("tname"))
    joined = entries.join(per_table, "tname", "left")

    def unknown(col: str, code: str) -> Column:
        name = F.upper(F.trim(F.col(col)))
        is_set = F.coalesce(F.length(name), F.lit(0)) > 0
        return F.when(F.col("cols").isNotNull() & is_set & ~F.array_contains(F.col("cols"), name), F.lit(code))

    start = F.trim(F.col("start_date"))
    bad_start = (
        F.col("start_date").isNotNull()
        & (F.length(start) > 0)
        & (~start.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") | F.try_to_date(start, "yyyy-MM-dd").isNull()
           | (F.date_format(F.try_to_date(start, "yyyy-MM-dd"), "yyyy-MM-dd") != start))
    )
    codes = F.array(
        F.when(F.col("cols").isNull(), F.lit("unknown_table")),
        unknown("date_column", "unknown_date_column"),
        unknown("month_column", "unknown_month_column"),
        F.when(bad_start, F.lit("bad_start_date")),
    )
    problems = F.array_sort(F.array_distinct(F.filter(codes, lambda x: x.isNotNull())))
    return joined.select(*specs.columns, problems.alias("problems"), (F.size(problems) == 0).alias("valid"))


def manifest_problems(specs: DataFrame, columns: DataFrame) -> DataFrame:
    """:func:`checked_manifest` with only the names of each entry."""
    return checked_manifest(specs, columns).select("group_name", "oracle_name", "bq_name", "problems", "valid")


def partition_plan(specs: DataFrame, columns: DataFrame) -> DataFrame:
    """Every manifest entry with how its target is partitioned: ``granularity``, ``partition_column`` and ``warning``.

    ``month_column`` alone decides if it is set; otherwise ``date_column`` does for entries partitioned by day. The
    deciding column must be among those that the entry's query returns: all of the table's, or the ones it lists. The
    entry's own columns come along; names are compared without regard to case or surrounding blanks.
    """
    known = columns.groupBy(_catalog_name().alias("tname")).agg(
        F.collect_set(F.struct(F.upper(F.trim("column_name")).alias("name"), "column_name")).alias("known"))
    listed = F.regexp_extract("query", r"(?is)^\s*select\s+(.*?)\s+from\s", 1)
    names = F.transform(F.split(listed, ","), lambda x: F.upper(F.trim(x)))
    month, date = (F.nullif(F.trim(F.col(c)), F.lit("")) for c in ("month_column", "date_column"))
    by_day = month.isNull() & F.coalesce("day_partitioned", F.lit(False))
    deciding = F.upper(F.when(month.isNotNull(), month).when(by_day, date))
    loaded = F.filter("known", lambda c: (c["name"] == deciding) & (F.trim(listed).endswith("*") | F.array_contains(names, c["name"])))
    column = F.array_min(F.transform(loaded, lambda c: c["column_name"]))
    planned = specs.withColumn("tname", _spec_name(specs)).join(known, "tname", "left").withColumn("partition_column", column)
    found = F.col("partition_column").isNotNull()
    return planned.select(
        *specs.columns, F.when(~found, "none").when(month.isNotNull(), "month").otherwise("day").alias("granularity"), "partition_column",
        F.when(~found & deciding.isNotNull(), "column_not_loaded").when(by_day & date.isNull(), "no_date_column").alias("warning"))


def key_lookup(columns: DataFrame, constraints: DataFrame, cons_columns: DataFrame):
    """A function from a manifest entry to its table's first primary-key column (or None).

    The catalog's keys are gathered once: one row per catalogued table, which is metadata bounded
    by the number of source tables, not by data.
    """
    keys = {
        (r.owner.upper(), r.table_name.upper()): r.first_column
        for r in primary_keys(columns, constraints, cons_columns).where(F.col("first_column").isNotNull()).collect()
    }
    return lambda spec: keys.get((spec.owner, spec.table))


def size_lookup(columns: DataFrame, statistics: DataFrame):
    """A function from a manifest entry to its table's row estimate (or None), gathered once."""
    sizes = {
        (r.owner.upper(), r.table_name.upper()): r.num_rows
        for r in size_tiers(columns, statistics).where(F.col("num_rows").isNotNull()).collect()
    }
    return lambda spec: sizes.get((spec.owner, spec.table))
