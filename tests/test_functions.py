"""Column functions on small made-up values, including invalid text and
times inside a daylight-saving gap."""

import datetime as dt


from waferline import functions as wf


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"x {ddl}")


def test_parse_timestamp_accepts_iso_forms_and_nulls_bad_text(spark):
    texts = ["2025-03-05T10:00:00", "2025-03-05 10:00:00.123456", "2025-03-05T10:00:00.5",
             "2025-02-30T10:00:00", "2025-03-05 25:00:00", "n/a", "", None]
    got = [r[0] for r in one_column(spark, texts, "string")
           .select(wf.parse_timestamp("x")).collect()]
    assert got[:3] == [dt.datetime(2025, 3, 5, 10), dt.datetime(2025, 3, 5, 10, 0, 0, 123456),
                       dt.datetime(2025, 3, 5, 10, 0, 0, 500000)]
    assert got[3:] == [None] * 5


def test_iso_text_round_trips(spark):
    ts = [dt.datetime(2025, 3, 9, 2, 31, 0, 7), dt.datetime(2025, 1, 1), None]
    df = one_column(spark, ts, "timestamp_ntz").select("x", wf.format_iso_timestamp("x").alias("t"))
    rows = df.collect()
    assert [r.t for r in rows] == ["2025-03-09T02:31:00.000007", "2025-01-01T00:00:00.000000", None]
    back = df.select(wf.parse_timestamp("t").alias("y"), "x").collect()
    assert all(r.x == r.y for r in back)


def test_run_dates_and_keys(spark):
    got = one_column(spark, ["2025-03-07", "2025-02-30", "x"], "string") \
        .select(wf.parse_run_date("x").alias("d")).select("d", wf.date_key("d")).collect()
    assert [tuple(r) for r in got] == [(dt.date(2025, 3, 7), "20250307"), (None, None),
                                       (None, None)]


def test_wall_clock_arithmetic_ignores_the_session_zone(spark):
    a, b = dt.datetime(2025, 3, 9, 1, 30), dt.datetime(2025, 3, 9, 2, 30, 0, 250000)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(a, b)], "a timestamp_ntz, b timestamp_ntz")
        row = df.select(wf.micros_between("a", "b").alias("us"),
                        wf.seconds_between("a", "b").alias("s"), wf.hour_key("b").alias("h"),
                        wf.hour_start(wf.hour_key("b")).alias("hs")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.us == 3_600_250_000 and row.s == 3600.25
    assert row.hs == dt.datetime(2025, 3, 9, 2, 0)
    assert row.h == (dt.date(2025, 3, 9) - dt.date(1970, 1, 1)).days * 24 + 2


def test_labels_floor_and_failure(spark):
    df = spark.createDataFrame(
        [("Etch", -3.0, "None"), (None, 4.5, "Etch_Anomaly"), (None, None, None)],
        "step string, y double, reason string")
    rows = df.select(wf.failure_label("step").alias("l"), wf.floor_at_zero("y").alias("f"),
                     wf.is_failed("reason").alias("bad")).collect()
    assert [tuple(r) for r in rows] == [("Etch_Anomaly", 0.0, False), ("None", 4.5, True),
                                        ("None", None, False)]


def test_percent_text(spark):
    got = one_column(spark, [92.125, 87.3333333, 1234.5, None], "double") \
        .select(wf.format_percent("x")).collect()
    assert [r[0] for r in got] == ["92.12%", "87.33%", "1234.50%", None]
