"""Building blocks: versioned folders, distributed row numbering, time arithmetic, rule expressions."""

import datetime
import os

from pyspark.sql import functions as F

from concord.functions import ordering, rules, timing


def test_number_rows_matches_a_sort(spark):
    df = spark.range(5000).select(((F.col("id") * 7919) % 5000).alias("k"), (F.col("id") % 3).alias("g")).repartition(13)
    numbered = ordering.number_rows(df, ["g", "k"])
    got = [(r.g, r.k) for r in numbered.orderBy("seq").collect()]
    assert got == sorted(got)
    assert [r.seq for r in numbered.orderBy("seq").collect()] == list(range(5000))


def test_previous_in_order(spark):
    df = spark.createDataFrame([(3, 30), (1, 10), (2, 20), (5, 10)], "run_id BIGINT, t BIGINT")
    prev = {r.run_id: r.prev for r in ordering.with_previous(df, ["t", "run_id"], "run_id", "prev").collect()}
    assert prev == {1: None, 5: 1, 2: 5, 3: 2}


def test_time_arithmetic_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame(
            [(datetime.datetime(2024, 3, 10, 1, 30), datetime.datetime(2024, 3, 10, 3, 30, 0, 123))],
            "s TIMESTAMP_NTZ, e TIMESTAMP_NTZ",
        ).select(timing.seconds_between("s", "e").alias("d"), timing.micros_between("e", "s").alias("m")).first()
        assert row.d == 7200.000123 and row.m == -7200000123
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_rules_never_return_null(spark):
    df = spark.createDataFrame([(None, None, None)], "customer_id STRING, email STRING, status STRING")
    row = df.select(
        rules.email_ok("email").alias("e"), rules.status_ok("status").alias("s"), rules.is_blank("customer_id").alias("b")
    ).first()
    assert (row.e, row.s, row.b) == (False, False, True)
    assert df.select(rules.first_failure().getField("reason").alias("r")).first().r == "missing_customer_id"
