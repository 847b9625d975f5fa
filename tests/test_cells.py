"""Cell conversions on hand-built rows, including the awkward ones."""

import datetime as dt

from pyspark.sql import functions as F

from casereports.functions import cells


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_dates(spark):
    values = ["20250115", "2025-01-15", "2025-01-15 10:00:00", "20250230", "202501", "junk",
              "15/03/2024", "45000", "", None, "2025-1-5", " 20250115"]
    got = one_col(spark, values, cells.parse_report_date)
    d = dt.date(2025, 1, 15)
    assert got == [d, d, d, None, None, None, None, None, None, None, None, None]


def test_serious_flag(spark):
    values = ["serious", "SERIOUS", "Serious", "serious ", "1", "not serious", None, "Yes"]
    assert one_col(spark, values, cells.flag_serious) == [True, True, True, False, False, False, False, False]


def test_age_and_band(spark):
    values = ["70", "30", "17", "17.5", "0", "64", "64.5", "120", "121", "unk", "45d", " 40", "-3", None, "1e2"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(cells.parse_age(F.col("v")).alias("a")).select("a", cells.age_band(F.col("a")).alias("g")).collect()
    assert [r.a for r in rows] == [70.0, 30.0, 17.0, 17.5, 0.0, 64.0, 64.5, 120.0, 121.0, None, None, 40.0, -3.0, None, None]
    assert [r.g for r in rows] == ["65+", "18-64", "0-17", "18-64", None, "18-64", "65+", "65+", None, None, None,
                                   "18-64", None, None, None]


def test_missing_markers_are_exact(spark):
    values = ["NA", "na", " NA", "N/A", "", "null", "Null", "NaN", "nan ", "x"]
    got = one_col(spark, values, cells.null_if_missing_marker)
    assert got == [None, "na", " NA", None, None, None, "Null", None, "nan ", "x"]


def test_version(spark):
    values = ["1", " 2 ", "x", None, "-1", "1.0"]
    assert one_col(spark, values, cells.report_version) == [1, 2, None, None, None, None]


def test_plain_dates_are_read_without_a_pattern(spark):
    dates = spark.range(1).selectExpr("cast(id AS string) AS c").select(cells.parse_report_date(F.col("c")))
    assert dates._jdf.queryExecution().optimizedPlan().toString().count("gettimestamp") == 1
    assert one_col(spark, ["20250115\n", "2025-01-15\n", "2025-01-15 "], cells.parse_report_date) == [None] * 3


def test_long_date_text(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 5),)], "d date")
    assert df.select(cells.render_long_date(F.col("d"))).first()[0] == "January 05, 2025"
