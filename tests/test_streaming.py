"""Streams stopped and restarted from their checkpoint, with files
arriving in several rounds, end equal to the batch results."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_root, rows_of
from waferline import schemas
from waferline.operators import intervals, sensors, steps, yields
from waferline.sources import landing
from waferline.sources import tables as t
from waferline.streaming import facts as sf
from waferline.streaming import landing as sl
from waferline.streaming import readings as sr
from waferline.streaming import yields as sy
from waferline.streaming.common import file_stream

ROOT = data_root("odd")


def _land(df, path, part, n=3):
    """Write ``df`` as ``n`` more files into a stream's source folder."""
    df.repartition(n).write.mode("append").parquet(f"{path}")


def _rounds(df, k=3):
    """Split rows into ``k`` arrival rounds at random (fixed seed)."""
    tagged = df.withColumn("_r", (F.rand(11) * k).cast("int"))
    return [tagged.where(F.col("_r") == i).drop("_r") for i in range(k)]


def _forget_last_commit(checkpoint):
    """Make a stream run its last batch again."""
    commits = Path(checkpoint, "commits")
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    for name in (str(last), f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)


def test_dedup_over_restarts(spark, tmp_dir):
    r = t.sensor_readings(spark, ROOT)
    src, sink, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/sink", f"{tmp_dir}/ckpt"
    for i, part in enumerate(_rounds(r.union(r.limit(500)))):
        _land(part, src, i)
        stream = file_stream(spark, src, schemas.DATED["sensor_readings"], max_files_per_trigger=2)
        sr.dedupe_reading_stream(stream, sink, ckpt)
    got = rows_of(spark.read.parquet(sink).select(*r.columns))
    assert_same_rows(got, rows_of(r.distinct()))
    _forget_last_commit(ckpt)
    sr.dedupe_reading_stream(stream, sink, ckpt)
    assert_same_rows(rows_of(spark.read.parquet(sink).select(*r.columns)), got)


def test_repeats_are_found_with_one_shuffle(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (2, "b"), (3, "c")], "a int, b string")
    before = spark.createDataFrame([(2, "b"), (4, None)], "a int, b string")
    unseen = sr.unseen_rows(rows, before)
    assert sorted(tuple(r) for r in unseen.collect()) == [(1, None), (3, "c")]
    assert unseen._jdf.queryExecution().sparkPlan().toString().count("Join") == 0


def test_staged_files_are_sorted_by_wafer_and_tool(spark, tmp_dir):
    day, hour = dt.date(2025, 1, 1), dt.datetime(2025, 1, 1, 5)
    rows = [(hour + dt.timedelta(minutes=i), f"T{i % 3}", f"W{i * 7 % 5}", "Pressure_Torr", float(i), day)
            for i in range(60)]
    batch = spark.createDataFrame(rows, schemas.DATED["sensor_readings"]).coalesce(1)
    sf.stage_batch(batch.withColumn("_feed", F.lit("sensor_readings")), 0, tmp_dir, ["sensor_readings"])
    stored = spark.read.parquet(f"{tmp_dir}/sensor_readings")
    got = [(r.wafer_id, r.equipment_id, r.timestamp) for r in stored.coalesce(1).collect()]
    assert len(stored.inputFiles()) == 1 and got == sorted(got) and len(got) == 60


def test_yield_kpi_over_restarts(spark, tmp_dir):
    y = t.yield_results(spark, ROOT)
    src, runs, kpi, ckpt = (f"{tmp_dir}/{x}" for x in ("src", "runs", "kpi", "ckpt"))
    for i, part in enumerate(_rounds(y)):
        _land(part, src, i)
        sy.yield_kpi_stream(file_stream(spark, src, schemas.DATED["yield_results"], max_files_per_trigger=1),
                            runs, kpi, ckpt)
    want = yields.average_wafer_yield(yields.fact_wafer_yield(y))
    assert_same_rows(rows_of(sy.read_yield_kpi(spark, kpi)), rows_of(want))


def test_feed_readiness_over_restarts(spark, tmp_dir):
    lf = t.landed_files(spark, ROOT)
    src, sink, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/sink", f"{tmp_dir}/ckpt"
    for i, part in enumerate(_rounds(lf)):
        _land(part, src, i)
        sl.feed_readiness_stream(file_stream(spark, src, schemas.LANDED_FILES, max_files_per_trigger=1), sink, ckpt)
    assert_same_rows(rows_of(sl.read_feed_readiness(spark, sink)),
                     rows_of(landing.feed_completeness(lf)))


def test_step_stats_with_readings_before_logs(spark, tmp_dir):
    r, logs = t.sensor_readings(spark, ROOT), t.wafer_logs(spark, ROOT)
    base = tmp_dir
    # readings land first, their logs only in the second round
    rounds = [(r, logs.where("false")), (r.where("false"), logs)]
    for i, (rr, ll) in enumerate(rounds):
        _land(rr, f"{base}/r", i)
        _land(ll, f"{base}/l", i)
        sf.step_stats_stream(
            file_stream(spark, f"{base}/r", schemas.DATED["sensor_readings"], max_files_per_trigger=2),
            file_stream(spark, f"{base}/l", schemas.DATED["wafer_logs"], max_files_per_trigger=2),
            f"{base}/staging", f"{base}/sink", f"{base}/ckpt")
    want = sensors.step_sensor_stats(intervals.interval_join_readings(r, steps.wafer_steps(logs)))
    got = sf.read_step_stats(spark, f"{base}/sink").select(*want.columns)
    assert_same_rows(rows_of(got), rows_of(want))


def test_step_stats_of_steps_and_readings_in_pieces(spark, tmp_dir):
    # Both feeds in random pieces, some rows of each again; then the last batch is run
    # again, as after a failure before its commit.
    r, logs = t.sensor_readings(spark, ROOT), t.wafer_logs(spark, ROOT)
    for rr, ll in zip(_rounds(r), _rounds(logs.union(logs.limit(40)))):
        _land(rr, f"{tmp_dir}/r", 0)
        _land(ll, f"{tmp_dir}/l", 0)

    def run():
        sf.step_stats_stream(file_stream(spark, f"{tmp_dir}/r", schemas.DATED["sensor_readings"], max_files_per_trigger=4),
                             file_stream(spark, f"{tmp_dir}/l", schemas.DATED["wafer_logs"], max_files_per_trigger=4),
                             f"{tmp_dir}/staging", f"{tmp_dir}/sink", f"{tmp_dir}/ckpt")

    run()
    want = rows_of(sensors.step_sensor_stats(intervals.interval_join_readings(r, steps.wafer_steps(logs))))
    columns = ["dt", "wafer_id", "step_id", "equipment_id", "sensor_name", "avg_value", "min_value",
               "max_value", "stddev_value", "n_values"]
    assert_same_rows(rows_of(sf.read_step_stats(spark, f"{tmp_dir}/sink").select(*columns)), want)
    _forget_last_commit(f"{tmp_dir}/ckpt")
    run()
    assert_same_rows(rows_of(sf.read_step_stats(spark, f"{tmp_dir}/sink").select(*columns)), want)


def test_incremental_etl_builds_dates_once_ready(spark, tmp_dir):
    r, logs, y = (t.sensor_readings(spark, ROOT), t.wafer_logs(spark, ROOT),
                  t.yield_results(spark, ROOT))
    late_day = dt.date(2025, 3, 12)
    first = [x.where(F.col("dt") != late_day) for x in (r, logs, y)]
    # the yield feed of one date arrives a round late
    second = [r.where(F.col("dt") == late_day), logs.where(F.col("dt") == late_day),
              y.where("false")]
    third = [r.where("false"), logs.where("false"), y.where(F.col("dt") == late_day)]
    names = ("sensor_readings", "wafer_logs", "yield_results")
    out = f"{tmp_dir}/out"
    for i, batch in enumerate([first, second, third]):
        for name, part in zip(names, batch):
            _land(part, f"{tmp_dir}/{name}", i)
        streams = [file_stream(spark, f"{tmp_dir}/{n}", schemas.DATED[n], max_files_per_trigger=2) for n in names]
        sf.incremental_etl_stream(*streams, f"{tmp_dir}/staging", out, f"{tmp_dir}/ckpt")
        stored = spark.read.parquet(f"{out}/fact_process_measurements")
        if i == 1:
            assert stored.where(F.col("dt") == late_day).count() == 0
    ready = r.select("dt").intersect(logs.select("dt")).intersect(y.select("dt"))
    want = sensors.fact_process_measurements(r, logs).join(ready, "dt", "left_semi")
    got = spark.read.parquet(f"{out}/fact_process_measurements").select(*want.columns)
    assert_same_rows(rows_of(got), rows_of(want))
    fy = spark.read.parquet(f"{out}/fact_wafer_yield").select(*schemas.FACT_WAFER_YIELD.fieldNames())
    assert_same_rows(rows_of(fy), rows_of(yields.fact_wafer_yield(y).join(ready, "dt", "left_semi")
                                          .select(*schemas.FACT_WAFER_YIELD.fieldNames())))


def test_incremental_etl_reads_a_dated_lake_in_place(spark, tmp_dir):
    from waferline.sources import feeds
    r, logs, y = (t.sensor_readings(spark, ROOT), t.wafer_logs(spark, ROOT),
                  t.yield_results(spark, ROOT))
    lake, out, ckpt = f"{tmp_dir}/lake", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    days = sorted({row.dt for row in logs.select("dt").distinct().collect()})
    halves = [days[: len(days) // 2], days[len(days) // 2:]]
    for part in halves:
        keep = F.col("dt").isin(part)
        feeds.write_feed_csv(r.where(keep), f"{lake}/transactional/sensor", mode="append")
        feeds.write_feed_csv(y.where(keep), f"{lake}/transactional/yield", mode="append")
        feeds.write_wafer_json(logs.where(keep), f"{lake}/transactional/wafer", mode="append")
        csv = {"header": "true"}
        streams = [
            file_stream(spark, f"{lake}/transactional/sensor", schemas.DATED["sensor_readings"],
                        fmt="csv", options=csv),
            file_stream(spark, f"{lake}/transactional/wafer", schemas.DATED["wafer_logs"],
                        fmt="json"),
            file_stream(spark, f"{lake}/transactional/yield", schemas.DATED["yield_results"],
                        fmt="csv", options=csv)]
        sf.incremental_etl_stream(*streams, None, out, ckpt, lake_root=lake)
    ready = r.select("dt").intersect(logs.select("dt")).intersect(y.select("dt")) \
        .where(F.col("dt").isin(days))
    want = sensors.fact_process_measurements(r, logs).join(ready, "dt", "left_semi")
    got = spark.read.parquet(f"{out}/fact_process_measurements").select(*want.columns)
    assert_same_rows(rows_of(got), rows_of(want))


def test_earlier_readings_meet_only_steps_of_their_run(spark, tmp_dir, monkeypatch):
    # Every reading lands first with half of the logs, then the other half.
    day, start = dt.date(2025, 1, 1), dt.datetime(2025, 1, 1, 5)
    runs = [f"W{i}" for i in range(60)]
    readings = spark.createDataFrame(
        [(start + dt.timedelta(minutes=m), "T1", w, "Pressure_Torr", float(m), day) for w in runs for m in range(3)],
        schemas.DATED["sensor_readings"])
    end = start + dt.timedelta(minutes=9)
    logs = spark.createDataFrame(
        [(w, "B1", start, end, [(1, "Etch", "T1", start, end, 540)], day) for w in runs],
        schemas.DATED["wafer_logs"])
    joined = []

    def join(some_readings, some_steps):
        joined.append(some_readings.count())
        return intervals.interval_join_readings(some_readings, some_steps)

    monkeypatch.setattr(sf, "interval_join_readings", join)
    even = F.substring("wafer_id", 2, 9).cast("int") % 2 == 0
    for rr, ll in [(readings, logs.where(even)), (readings.where("false"), logs.where(~even))]:
        _land(rr, f"{tmp_dir}/r", 0)
        _land(ll, f"{tmp_dir}/l", 0)
        sf.step_stats_stream(file_stream(spark, f"{tmp_dir}/r", schemas.DATED["sensor_readings"]),
                             file_stream(spark, f"{tmp_dir}/l", schemas.DATED["wafer_logs"]),
                             f"{tmp_dir}/staging", f"{tmp_dir}/sink", f"{tmp_dir}/ckpt")
    assert sum(joined) == readings.count()
    want = sensors.step_sensor_stats(intervals.interval_join_readings(readings, steps.wafer_steps(logs)))
    assert_same_rows(rows_of(sf.read_step_stats(spark, f"{tmp_dir}/sink").select(*want.columns)), rows_of(want))
