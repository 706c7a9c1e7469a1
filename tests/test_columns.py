import datetime as dt
import math

from pyspark.sql import functions as F

from mercato.functions.columns import (clean_status, days_between, delayed_flag,
                                       exact_sum, parse_timestamp, purchase_frequency, safe_amount)
from mercato.functions.names import table_name_from_file


def test_parse_timestamp_is_strict(spark):
    cases = {
        "2021-03-01 23:50:00": dt.datetime(2021, 3, 1, 23, 50),
        "2021-03-01T23:50:00": dt.datetime(2021, 3, 1, 23, 50),
        "2021-03-05": dt.datetime(2021, 3, 5),
        "2020-02-29": dt.datetime(2020, 2, 29),
        "2020-02-30 10:00:00": None, "0000-00-00 00:00:00": None, "not-a-date": None,
        "31/12/2020 14:00": None, "N/A": None, "": None, "2020-03": None,
        " 2021-03-01 10:00:00": None, "2021-03-01 24:00:00": None,
        "2021-03-01 10:00:00.5": None,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "s string") \
        .select("s", parse_timestamp("s").alias("t")).collect()
    assert {r.s: r.t for r in rows} == cases


def test_status_amount_and_day_functions(spark):
    df = spark.createDataFrame(
        [(" Delivered ", "abc", "2021-03-01 23:50:00", "2021-03-02 00:10:00", "2021-03-02 00:00:00")],
        "s string, v string, a string, b string, e string")
    r = df.select(clean_status("s").alias("s"), safe_amount("v").alias("v"),
                  days_between(parse_timestamp("a"), parse_timestamp("b")).alias("d"),
                  delayed_flag(parse_timestamp("b"), parse_timestamp("e")).alias("late"),
                  delayed_flag(F.lit(None).cast("timestamp_ntz"), parse_timestamp("e")).alias("n"),
                  ).first()
    assert (r.s, r.v, r.d, r.late, r.n) == ("delivered", 0.0, 1, 1, None)


def test_purchase_frequency(spark):
    df = spark.createDataFrame(
        [(3, dt.datetime(2021, 3, 1, 23, 50), dt.datetime(2021, 3, 5, 20)),
         (1, dt.datetime(2021, 3, 1, 10), dt.datetime(2021, 3, 1, 10))],
        "n long, a timestamp_ntz, b timestamp_ntz")
    got = [r.f for r in df.select(purchase_frequency("n", "a", "b").alias("f")).collect()]
    assert got == [0.75, 1.0]


def test_table_names_from_file_names(spark):
    names = {"Sales Q1-2021.csv": "sales_q1_2021", "2021 data.csv": "t_2021_data",
             "a__b__.csv": "a_b", "preço.csv": "pre_o", "---.csv": "table_data",
             "orders.csv": "orders"}
    df = spark.createDataFrame([(k,) for k in names], "f string")
    got = {r.f: r.t for r in df.select("f", table_name_from_file("f").alias("t")).collect()}
    assert got == names


def test_text_that_only_looks_like_a_value(spark):
    df = spark.createDataFrame([("12d",), ("1.5F ",), ("12",), ("1e3",), (None,), ("x",)], "v string")
    assert [r[0] for r in df.select(safe_amount("v")).collect()] == [0, 0, 12, 1000, 0, 0]
    times = spark.createDataFrame([("2021-03-01\n",), ("2021-03-01",)], "t string")
    assert [r[0] for r in times.select(parse_timestamp("t").isNull()).collect()] == [True, False]


def test_typed_timestamps_pass_unchanged(spark):
    row = spark.range(1).selectExpr("timestamp_ntz'2021-03-01 10:00:00.25' AS t", "date'2021-03-02' AS d")
    assert row.where(parse_timestamp("t") == F.col("t")).count() == 1
    assert row.where(parse_timestamp("d") == F.col("d").cast("timestamp_ntz")).count() == 1


def test_sums_keep_amounts_that_no_decimal_holds(spark):
    rows = [("a", 0.1), ("a", 0.2), ("b", 1e30), ("b", 1.0), ("c", math.inf), ("d", None)]
    got = {r.k: r.s for r in spark.createDataFrame(rows, "k string, v double")
           .groupBy("k").agg(exact_sum("v").alias("s")).collect()}
    assert got == {"a": 0.3, "b": 1e30, "c": math.inf, "d": None}
