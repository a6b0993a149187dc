"""Files written and read back: framings, headers, quoting, bad files,
date-partitioned rewrites and reruns of the daily ETL."""

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import assert_same_rows, data_root, rows_of
from tests.fixture_rows import frames
from waferline import schemas
from waferline.operators import sensors
from waferline.plans.daily_etl import run_daily_etl, run_daily_etl_from_files
from waferline.plans.warehouse_load import load_warehouse
from waferline.sources import facts, feeds, landing, warehouse
from waferline.sources import tables as t

ROOT = data_root("odd")


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_yield_csv_round_trip_keeps_text_and_numbers(spark, tmp_dir):
    y = t.yield_results(spark, ROOT)
    feeds.write_feed_csv(y, f"{tmp_dir}/yield_results")
    back = feeds.scan_yield_csv(spark, f"{tmp_dir}/yield_results")
    assert_same_rows(rows_of(back.select(*y.columns)), rows_of(y))
    assert back.where(F.col("failure_reason_code") == "None").count() == \
        y.where(F.col("failure_reason_code") == "None").count()


def test_sensor_csv_keeps_trailing_spaces(spark, tmp_dir):
    r = t.sensor_readings(spark, ROOT)
    feeds.write_feed_csv(r, f"{tmp_dir}/sensor")
    back = feeds.scan_sensor_csv(spark, f"{tmp_dir}/sensor").select(*r.columns)
    assert back.where(F.col("equipment_id").endswith(" ")).count() == \
        r.where(F.col("equipment_id").endswith(" ")).count()
    assert_same_rows(rows_of(back), rows_of(r))


def test_csv_with_reordered_header_is_rejected(spark, tmp_dir):
    _write(f"{tmp_dir}/y/dt=2025-01-01/a.csv",
           "batch_id,wafer_id,final_yield_percentage,failure_reason_code\nB1,W1,90,None\n")
    with pytest.raises(Exception):
        feeds.scan_yield_csv(spark, f"{tmp_dir}/y").collect()


def test_bad_field_is_null_and_row_kept(spark, tmp_dir):
    _write(f"{tmp_dir}/s/dt=2025-01-01/a.csv",
           "timestamp,equipment_id,wafer_id,sensor_name,sensor_value\n"
           "2025-01-01T08:00:00,T1,W1,Pressure_Torr,abc\n"
           "not-a-time,T1,W1,Pressure_Torr,50.5\n"
           "2025-01-01T08:00:01.25,T1,W1,Pressure_Torr,51\n")
    rows = sorted(feeds.scan_sensor_csv(spark, f"{tmp_dir}/s").collect(), key=lambda r: r.wafer_id
                  + str(r.sensor_value))
    assert len(rows) == 3
    assert {r.sensor_value for r in rows} == {None, 50.5, 51.0}
    assert dt.datetime(2025, 1, 1, 8, 0, 1, 250000) in {r.timestamp for r in rows}


def test_json_framings_read_the_same_rows(spark, tmp_dir):
    logs = t.wafer_logs(spark, ROOT)
    feeds.write_wafer_json(logs, f"{tmp_dir}/lines")
    lines = feeds.scan_wafer_json(spark, f"{tmp_dir}/lines", "lines")
    assert_same_rows(rows_of(lines.select(*logs.columns)), rows_of(logs))
    # an indented array per file, as a generator might write it
    _write(f"{tmp_dir}/arr/dt=2025-01-01/a.json",
           '[\n  {"wafer_id": "W1", "batch_id": "B", "process_flow": [\n'
           '    {"step_id": 1, "step_name": "Lithography", "equipment_id": "T",\n'
           '     "start_time": "2025-01-01T08:00:00", "end_time": "2025-01-01T08:02:00.5",'
           ' "duration_sec": 120}]},\n'
           '  {"wafer_id": "W2", "batch_id": null, "process_flow": []},\n'
           '  {"wafer_id": "W3"}\n]\n')
    arr = feeds.scan_wafer_json(spark, f"{tmp_dir}/arr", "array").orderBy("wafer_id").collect()
    assert [r.wafer_id for r in arr] == ["W1", "W2", "W3"]
    assert arr[0].process_flow[0].end_time == dt.datetime(2025, 1, 1, 8, 2, 0, 500000)
    assert arr[1].process_flow == [] and arr[2].process_flow is None


def test_dimension_csv_binds_by_position_and_keeps_quoted_commas(spark, tmp_dir):
    _write(f"{tmp_dir}/dim.csv",
           'EQUIPMENT_ID,TYPE,MODEL,INSTALLED\n'
           'ET-1,Etcher,"Elmora ""LTX"", rev 1",2024-01-02\n'
           'ET-2,,"a, b, c",\n')
    warehouse.load_dimension_csv(spark, f"{tmp_dir}/dim.csv", "dim_pos_test",
                                 schemas.DIM_EQUIPMENT, location=f"{tmp_dir}/dim_table")
    table = warehouse.load_dimension_csv(spark, f"{tmp_dir}/dim.csv", "dim_pos_test",
                                 schemas.DIM_EQUIPMENT, location=f"{tmp_dir}/dim_table")
    rows = sorted(tuple(r) for r in spark.table("dim_pos_test").collect())
    assert rows == [("ET-1", "Etcher", 'Elmora "LTX", rev 1', dt.date(2024, 1, 2)),
                    ("ET-2", None, "a, b, c", None)]
    assert table.count() == 2


def test_malformed_csv_file_is_skipped_whole(spark, tmp_dir):
    head = "wafer_id,batch_id,final_yield_percentage,failure_reason_code\n"
    _write(f"{tmp_dir}/y/dt=2025-01-01/a.csv", head + "W1,B,90,None\nW2,B,80,Etch_Anomaly\n")
    _write(f"{tmp_dir}/y/dt=2025-01-02/b.csv", head + "W3,B,90,None\nW4,B,80,Etch,EXTRA\n")
    rows, bad = warehouse.load_csv_skipping_bad_files(spark, f"{tmp_dir}/y",
                                                      schemas.with_dt(schemas.YIELD_RESULTS))
    assert sorted(r.wafer_id for r in rows.collect()) == ["W1", "W2"]
    assert [r.file_path.endswith("b.csv") for r in bad.collect()] == [True]


def test_fact_load_matches_names_and_skips_junk_files(spark, tmp_dir):
    src = f"{tmp_dir}/src"
    df = spark.createDataFrame([("W1", "B1", 91.0, "X", dt.date(2025, 1, 1))],
                               "WAFER_ID string, BATCH_ID string, FINAL_YIELD_PERCENTAGE double, "
                               "EXTRA string, dt date")
    df.write.partitionBy("dt").parquet(src)
    _write(f"{src}/dt=2025-01-01/junk.parquet", "this is not parquet")  # made-up corrupt file
    table = warehouse.load_fact_by_name(spark, src, "fact_name_test", schemas.FACT_WAFER_YIELD,
                                        location=f"{tmp_dir}/table")
    warehouse.load_fact_by_name(spark, src, "fact_name_test", schemas.FACT_WAFER_YIELD,
                                location=f"{tmp_dir}/table")
    rows = [r.asDict() for r in table.collect()]
    assert rows == [{"wafer_id": "W1", "batch_id": "B1", "final_yield_percentage": 91.0,
                     "failure_reason_code": None, "dt": dt.date(2025, 1, 1)}]


def test_rewriting_dates_keeps_the_others(spark, tmp_dir):
    path = f"{tmp_dir}/fact"
    day1 = spark.createDataFrame([("a", dt.date(2025, 1, 1)), ("b", dt.date(2025, 1, 1))],
                                 "v string, dt date")
    day2 = spark.createDataFrame([("c", dt.date(2025, 1, 2))], "v string, dt date")
    facts.write_partitioned_fact(day1, path)
    facts.write_partitioned_fact(day2, path)
    facts.write_partitioned_fact(day1.where("v = 'a'"), path)
    assert sorted((r.v, r.dt.day) for r in spark.read.parquet(path).collect()) == \
        [("a", 1), ("c", 2)]
    empty = day1.where("false")
    facts.write_partitioned_fact(empty, path, dates=[dt.date(2025, 1, 2)])
    assert sorted((r.v, r.dt.day) for r in spark.read.parquet(path).collect()) == [("a", 1)]


def test_daily_etl_reruns_are_safe(spark, tmp_dir):
    f = frames(spark)
    args = (f["sensor_readings"], f["wafer_logs"], f["yield_results"], tmp_dir)
    first = rows_of(run_daily_etl(*args))
    second = rows_of(run_daily_etl(*args))
    assert_same_rows(second, first)
    assert len(first) == 5
    # day 2 reprocessed with its readings and logs gone: it ends empty, day 1 stays
    no_day2 = [x.where(F.col("dt") != dt.date(2025, 1, 2)) for x in args[:3]]
    run_daily_etl(*no_day2, tmp_dir, dates=[dt.date(2025, 1, 2)])
    stored = spark.read.parquet(f"{tmp_dir}/fact_process_measurements")
    assert sorted({r.dt.day for r in stored.collect()}) == [1]
    assert stored.count() == 4
    assert spark.read.parquet(f"{tmp_dir}/fact_wafer_yield").where("dt = date'2025-01-02'").count() == 0


def test_dated_feed_reads_only_its_date(spark, tmp_dir):
    r = t.sensor_readings(spark, ROOT)
    feeds.write_feed_csv(r, f"{tmp_dir}/transactional/sensor")
    # Listing this folder of another date fails: its layout contradicts the others.
    clash = f"{tmp_dir}/transactional/sensor/dt=2025-03-11/other=1"
    feeds.write_feed_csv(r.limit(1), clash)
    with pytest.raises(Exception):
        feeds.scan_sensor_csv(spark, f"{tmp_dir}/transactional/sensor").count()
    one = feeds.scan_dated_feed(spark, tmp_dir, "2025-03-10", layout="lake")
    assert {f.split("dt=")[1][:10] for f in one.inputFiles()} == {"2025-03-10"}
    assert one.count() == r.where("dt = date'2025-03-10'").count()
    assert feeds.scan_dated_feed(spark, tmp_dir, "2030-01-01", layout="lake").count() == 0


def test_landing_refuses_a_second_copy_of_a_date_and_replaces_dimensions(spark, tmp_dir):
    y = t.yield_results(spark, ROOT).where("dt = date'2025-03-10'")
    landing.land_feed(y, tmp_dir, "yield", "2025-03-10")
    with pytest.raises(Exception):
        landing.land_feed(y, tmp_dir, "yield", "2025-03-10")
    back = feeds.scan_yield_csv(spark, f"{tmp_dir}/transactional/yield")
    assert_same_rows(rows_of(back.select(*y.columns)), rows_of(y))
    dim = t.dim_equipment(spark, ROOT)
    landing.land_dimension(dim.limit(3), tmp_dir, "dim_equipment")
    landing.land_dimension(dim, tmp_dir, "dim_equipment")
    again = warehouse.read_dimension_csv(spark, f"{tmp_dir}/dimensions/dim_equipment",
                                         schemas.DIM_EQUIPMENT)
    assert again.count() == dim.count()


def test_daily_etl_from_raw_files_in_either_layout(spark, tmp_dir):
    f = frames(spark)
    lake, flat = f"{tmp_dir}/lake", f"{tmp_dir}/flat"
    for feed, df in (("sensor", f["sensor_readings"]), ("yield", f["yield_results"]),
                     ("wafer", f["wafer_logs"])):
        for d in ("2025-01-01", "2025-01-02"):
            day = df.where(F.col("dt") == F.lit(d).cast("date"))
            target = landing.land_feed(day.coalesce(1), lake, feed, d)
            prefix, ext, _ = feeds.FEEDS[feed]
            part = [p for p in os.listdir(target) if p.startswith("part-")][0]
            os.makedirs(flat, exist_ok=True)
            with open(f"{target}/{part}") as src, \
                    open(f"{flat}/{prefix}_{d.replace('-', '')}.{ext}", "w") as dst:
                dst.write(src.read())
    want = rows_of(sensors.fact_process_measurements(f["sensor_readings"], f["wafer_logs"]))
    for layout, root in (("lake", lake), ("flat", flat)):
        got = run_daily_etl_from_files(spark, root, f"{tmp_dir}/out-{layout}",
                                       ["2025-01-01", "2025-01-02"], layout=layout)
        assert_same_rows(rows_of(got), want)


def test_part_damaged_parquet_file_is_skipped_whole(spark, tmp_dir):
    src = f"{tmp_dir}/src"
    for day, name in ((1, "good"), (2, "bad")):
        (spark.range(200_000).selectExpr(
            "uuid() AS wafer_id", f"'{name}' AS batch_id", "rand() AS final_yield_percentage",
            "'None' AS failure_reason_code")
         .coalesce(1).write.option("parquet.block.size", 1 << 20).parquet(f"{src}/dt=2025-01-0{day}"))
    # Damage made for the test: a stretch of the second day's data is overwritten.
    part = next(Path(f"{src}/dt=2025-01-02").glob("*.parquet"))
    raw = bytearray(part.read_bytes())
    raw[len(raw) * 2 // 3:len(raw) * 2 // 3 + 50_000] = b"x" * 50_000
    part.write_bytes(raw)
    os.remove(part.with_name(f".{part.name}.crc"))
    old = f"{tmp_dir}/old"
    (spark.createDataFrame([("W1", "old", 90.0, "None", dt.date(2025, 1, 2))],
                           "wafer_id string, batch_id string, final_yield_percentage double, "
                           "failure_reason_code string, dt date")
     .write.partitionBy("dt").parquet(old))
    for root in (old, src):
        table = warehouse.load_fact_by_name(spark, root, "part_damaged_test",
                                            schemas.FACT_WAFER_YIELD, location=f"{tmp_dir}/table")
    assert {r.batch_id: r["count"] for r in table.groupBy("batch_id").count().collect()} == \
        {"good": 200_000, "old": 1}


def test_csv_file_with_another_header_is_skipped(spark, tmp_dir):
    _write(f"{tmp_dir}/y/dt=2025-01-01/a.csv", "wafer_id,n\nW1,1\n")
    _write(f"{tmp_dir}/y/dt=2025-01-02/b.csv", "n,wafer_id\n2,W2\n")
    rows, bad = warehouse.load_csv_skipping_bad_files(
        spark, f"{tmp_dir}/y", T.StructType.fromDDL("wafer_id string, n int, dt date"))
    assert [r.wafer_id for r in rows.collect()] == ["W1"]
    assert [r.file_path[-5:] for r in bad.collect()] == ["b.csv"]


def test_damaged_dimension_keeps_its_table(spark, tmp_dir):
    def load(text):
        _write(f"{tmp_dir}/{len(text)}.csv", text)
        return load_warehouse(spark, {"dim_process_steps": f"{tmp_dir}/{len(text)}.csv"}, {},
                              "kept_dimension_test", f"{tmp_dir}/db").first().row_count

    assert load("id,name,seconds\n1,Etch,180\n2,CMP,150\n") == 2
    assert load("id,name,seconds\n1,Etch,180,9\n") == 2
    assert load("id,name,seconds\n3,Etch,180\n") == 1
