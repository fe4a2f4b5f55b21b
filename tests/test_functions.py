import datetime as dt
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tablesync.functions import (
    bucket_of,
    clamp_decimals,
    clamped_type,
    first_load_window,
    fixed_window,
    overflows,
    parse_start_date,
    since_watermark,
)

UTC = dt.timezone.utc


def test_clamp_rounds_half_away_from_zero_and_nulls_overflow(spark):
    values = ["1.0000000005", "-1.0000000005", "1.0000000004", "12345678901234567890",
              "9999999999999999999.9999999995", None]
    df = spark.createDataFrame([(i, Decimal(v) if v else None) for i, v in enumerate(values)], "i int, v decimal(38,10)")
    out = clamp_decimals(df).orderBy("i")
    assert out.schema["v"].dataType == DecimalType(28, 9)
    got = [r.v for r in out.collect()]
    assert got == [Decimal("1.000000001"), Decimal("-1.000000001"), Decimal("1.000000000"), None, None, None]
    assert [r.o for r in df.select(overflows("v").alias("o")).orderBy("i").collect()] == [
        False, False, False, True, True, False]


def test_clamp_error_mode_raises(spark):
    df = spark.createDataFrame([(Decimal("12345678901234567890"),)], "v decimal(38,10)")
    with pytest.raises(Exception):
        clamp_decimals(df, on_overflow="error").collect()


@pytest.mark.parametrize("given,expected", [((38, 0), (28, 0)), ((20, 12), (20, 9)), ((10, 2), (10, 2))])
def test_clamped_types(given, expected):
    assert clamped_type(DecimalType(*given)) == DecimalType(*expected)


def test_clamp_keeps_other_columns_and_order(spark):
    df = spark.createDataFrame([(1, "a", Decimal("1.5"), 2.0)], "a int, b string, c decimal(38,10), d double")
    out = clamp_decimals(df)
    assert out.columns == ["a", "b", "c", "d"]
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["int", "string", "decimal(28,9)", "double"]


def test_bucket_is_md5_prefix_modulo_and_nulls_share_a_bucket(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, -7), (4, 5), (5, None)], "id int, c int")
    got = {r.id: r.b for r in df.select("id", bucket_of("c", 8).alias("b")).collect()}
    con = duckdb.connect()

    def expected(text):
        return con.sql(f"SELECT CAST(('0x' || substr(md5('{text}'), 1, 8))::UBIGINT % 8 AS INT)").fetchall()[0][0]

    assert got[1] == got[4] == expected("5")
    assert got[2] == got[5] == expected("NULL")
    assert got[3] == expected("-7")
    assert all(0 <= b < 8 for b in got.values())


def _window_rows(spark):
    stamps = [
        dt.datetime(2023, 6, 1, 0, 0, tzinfo=UTC),
        dt.datetime(2023, 5, 31, 23, 59, 59, 999999, tzinfo=UTC),
        dt.datetime(2023, 6, 1, 0, 0, 0, 1, tzinfo=UTC),
        dt.datetime(2024, 6, 19, 23, 59, 59, tzinfo=UTC),
        dt.datetime(2024, 6, 20, 0, 0, tzinfo=UTC),
        dt.datetime(2024, 6, 20, 12, 0, tzinfo=UTC),
        dt.datetime(2024, 6, 21, 0, 0, tzinfo=UTC),
        None,
    ]
    return spark.createDataFrame(list(enumerate(stamps)), "id int, c timestamp")


def _ids(df, cond):
    return sorted(r.id for r in df.where(cond).collect())


def test_fixed_window_is_open_at_both_ends(spark):
    df = _window_rows(spark)
    assert _ids(df, fixed_window("c", "2023-06-01", "2024-06-21")) == [2, 3]


def test_first_load_window_includes_start_midnight(spark):
    df = _window_rows(spark)
    assert _ids(df, first_load_window("c", "2023-06-01", "2024-06-21")) == [0, 2, 3, 4, 5]
    assert _ids(df, first_load_window("c", None, "2024-06-21")) == [0, 1, 2, 3, 4, 5]


def test_since_watermark_rereads_the_watermark_day_after_midnight(spark):
    df = _window_rows(spark)
    assert _ids(df, since_watermark("c", "2024-06-20", "2024-06-21")) == [5]
    assert _ids(df, since_watermark("c", "2024-06-20", "2024-06-21", inclusive=True)) == [4, 5]


@pytest.mark.parametrize("text,expected", [(None, None), ("", None), ("   ", None), ("2023-06-01", dt.date(2023, 6, 1)),
                                           (" 2023-06-01 ", dt.date(2023, 6, 1))])
def test_parse_start_date(text, expected):
    assert parse_start_date(text) == expected


@pytest.mark.parametrize("text", ["2023-13-01", "01/02/2023", "2023-6-1"])
def test_parse_start_date_rejects_malformed(text):
    with pytest.raises(ValueError):
        parse_start_date(text)


def test_filters_reach_the_parquet_scan(spark, scratch):
    df = _window_rows(spark).where(F.col("c").isNotNull())
    df.write.parquet(f"{scratch}/w")
    plan = spark.read.parquet(f"{scratch}/w").where(fixed_window("c", "2023-06-01", "2024-06-21"))._jdf \
        .queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(c), GreaterThan(c," in plan
