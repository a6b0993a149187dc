"""Landing files with their contents, and the run from raw files to the report,
against files parsed one by one with Python's own readers."""

import csv
import datetime as dt
import io
import json
import os

import pytest

from tests.conftest import assert_same_rows, data_root, duck, duck_rows, rows_of
from waferline import schemas
from waferline.operators.reports import ETCH_MART_SQL
from waferline.plans.raw_files import report_from_raw_files
from waferline.sources import tables as t
from waferline.sources.arrivals import LANDED_CONTENTS_SQL, land_and_read_back, open_store, store_file
from waferline.sources.filetexts import read_csv_texts, read_json_texts

COLUMNS = "arrival_id long, run_date date, file_name string, arrived_at timestamp_ntz, content string"
DAY = dt.date(2025, 3, 10)


def arrivals(spark, *rows):
    """``(id, name, minute of arrival, content)``; the files are made up for the test."""
    return spark.createDataFrame(
        [(i, DAY, name, dt.datetime(2025, 3, 11, 0, minute), content)
         for i, name, minute, content in rows], COLUMNS)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_landed_contents_match_reference_sql(spark, tmp_dir, name):
    root = data_root(name)
    want = duck_rows(duck(root), LANDED_CONTENTS_SQL)
    got = land_and_read_back(t.file_arrivals(spark, root), tmp_dir)
    assert_same_rows(rows_of(got), want)
    # Again, in another order, into the same lake.
    again = t.file_arrivals(spark, root).orderBy("content").repartition(3)
    assert_same_rows(rows_of(land_and_read_back(again, tmp_dir)), want)


def test_first_feed_file_and_last_dimension_stand(spark, tmp_dir):
    sent = arrivals(spark, (4, "yield_a.csv", 1, ""), (3, "yield_a.csv", 2, "late"),
                    (9, "my_dim_x.csv", 5, "old\r\n"), (7, "my_dim_x.csv", 6, "é\r\nlast"),
                    (8, "my_dim_x.csv", 6, "tie"), (1, "plain", 0, "x"))
    got = {r.target: tuple(r)[1:] for r in land_and_read_back(sent, tmp_dir).collect()}
    assert got == {"transactional/yield/dt=2025-03-10/yield_a.csv": (4, "", 2, 1),
                   "dimensions/my_dim_x.csv": (8, "tie", 3, 0),
                   "transactional/plain/dt=2025-03-10/plain": (1, "x", 1, 0)}


def test_a_feed_file_of_the_lake_is_never_overwritten(spark, tmp_dir):
    land_and_read_back(arrivals(spark, (1, "yield_a.csv", 1, "first"), (2, "dim_a.csv", 1, "a")), tmp_dir)
    later = arrivals(spark, (5, "yield_a.csv", 1, "second"), (6, "dim_a.csv", 1, "b"))
    got = {r.target.rsplit("/")[-1]: tuple(r)[1:] for r in land_and_read_back(later, tmp_dir).collect()}
    assert got == {"yield_a.csv": (None, "first", 1, 1), "dim_a.csv": (6, "b", 1, 0)}
    store, root = open_store(tmp_dir)
    assert not store_file(store, f"{root}/dimensions/dim_a.csv", b"c", replace=False)
    assert store_file(store, f"{root}/dimensions/dim_a.csv", b"b", replace=False)
    assert not [f for _, _, files in os.walk(tmp_dir) for f in files if f.startswith(".yield")]


# --- parsing -------------------------------------------------------------------

def parsed(spark, read, schema, *texts, **options):
    files = spark.createDataFrame(list(enumerate(texts)), "i int, content string")
    rows = read(files, schema, **options).orderBy("i").collect()
    return [[tuple(x) for x in r.rows] if r.readable else None for r in rows]


def test_csv_texts_are_read_whole_or_not_at_all(spark):
    head = "wafer_id,batch_id,final_yield_percentage,failure_reason_code"
    got = parsed(spark, read_csv_texts, schemas.YIELD_RESULTS,
                 f"{head}\nW1, B ,90.5,None\r\nW2,,ERR,\n", f"{head}\nW1,B,1,x,y\nW2,B,1,x\n",
                 f"{head}\nW1,B,1", head.replace("wafer_id,batch_id", "batch_id,wafer_id") + "\nB,W1,1,x",
                 "", None, head, f"{head}\n\nW1,B,1,x\n", f'{head}\nW1,B,1,"x', f"{head}\nW1,B,1,x")
    assert got == [[("W1", " B ", 90.5, "None"), ("W2", None, None, None)], None, None, None,
                   None, None, [], None, None, [("W1", "B", 1.0, "x")]]


def test_dimension_texts_bind_by_position(spark):
    got = parsed(spark, read_csv_texts, schemas.DIM_EQUIPMENT,
                 'A,B,C,D\r\nT1,Etcher,"a ""b"", c\r\nd",2020-01-02\r\nT2,,x,soon\r\n', "A,B,C,D\nT1,x,y\n",
                 by_position=True)
    assert got == [[("T1", "Etcher", 'a "b", c\r\nd', dt.date(2020, 1, 2)), ("T2", None, "x", None)], None]


def test_json_texts_must_be_one_complete_array(spark):
    step = '{"step_id": 2, "step_name": "Etch", "start_time": "2025-03-10T01:02:03.5", "end_time": "bad"}'
    record = '{"wafer_id": "W1", "process_flow": [%s]}' % step
    got = parsed(spark, read_json_texts, schemas.WAFER_LOGS, f"[\n{record}, {{\"wafer_id\": \"W2\"}}]\r\n",
                 f"[{record}", record, f"[{record}][{record}]", "[]", "", "null")
    steps = [(2, "Etch", None, dt.datetime(2025, 3, 10, 1, 2, 3, 500000), None, None)]
    assert got[0][0][:4] == ("W1", None, None, None) and [tuple(s) for s in got[0][0][4]] == steps
    assert got[0][1] == ("W2", None, None, None, None)
    assert got[1:] == [None, None, None, [], None, None]


# --- from raw files to the report ---------------------------------------------

def _value(text, kind):
    if not text:
        return None
    if kind.typeName() == "string":
        return text
    parse = {"double": float, "date": dt.date.fromisoformat, "timestamp_ntz": dt.datetime.fromisoformat}
    try:
        return parse[kind.typeName()](text)
    except ValueError:
        return None


def expected_report(root):
    """The report rows, from files picked and parsed in plain Python."""
    con = duck(root)
    con.execute(f"CREATE TABLE landed AS {LANDED_CONTENTS_SQL}")
    files = con.execute("SELECT target, content FROM landed WHERE content <> ''").fetchall()
    dated = [(*target.split("/")[1:3], content) for target, content in files if "dt=" in target]
    ready = set.intersection(*[{day for feed, day, _ in dated if feed == f} for f in ("sensor", "yield", "wafer")])
    tables = {"sensor": [], "yield": [], "wafer": []}
    kinds = {"sensor": schemas.SENSOR_READINGS, "yield": schemas.YIELD_RESULTS}
    for feed, day, content in dated:
        if day not in ready:
            continue
        if feed == "wafer":
            try:
                tables[feed] += [(r["wafer_id"], r["batch_id"], json.dumps(r["process_flow"]), day[3:])
                                 for r in json.loads(content)]
            except ValueError:
                pass
            continue
        head, *lines = csv.reader(io.StringIO(content, newline=""))
        names = kinds[feed].fieldNames()
        if head == names and all(len(x) == len(names) for x in lines):
            tables[feed] += [(*[_value(x, f.dataType) for x, f in zip(line, kinds[feed])], day[3:])
                             for line in lines]
    tools = list(csv.reader(io.StringIO(dict(files)["dimensions/dim_equipment.csv"], newline="")))[1:]
    out = duck(root)
    for view in ("sensor_readings", "yield_results", "wafer_logs", "dim_equipment"):
        out.execute(f"CREATE TEMP TABLE {view} AS SELECT * FROM {view} LIMIT 0")
    out.executemany("INSERT INTO temp.sensor_readings VALUES (?, ?, ?, ?, ?, ?)", tables["sensor"])
    out.executemany("INSERT INTO temp.yield_results VALUES (?, ?, ?, ?, ?)", tables["yield"])
    flow = ("STRUCT(step_id INTEGER, step_name VARCHAR, equipment_id VARCHAR, start_time TIMESTAMP, "
            "end_time TIMESTAMP, duration_sec INTEGER)[]")
    out.executemany("INSERT INTO temp.wafer_logs (wafer_id, batch_id, process_flow, dt) "
                    f"VALUES (?, ?, CAST(CAST(? AS JSON) AS {flow}), ?)", tables["wafer"])
    out.executemany("INSERT INTO temp.dim_equipment VALUES (?, ?, ?, ?)", [[x or None for x in r] for r in tools])
    return duck_rows(out, ETCH_MART_SQL)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_report_from_raw_files(spark, tmp_dir, name):
    root = data_root(name)
    want = expected_report(root)
    assert want
    sent = t.file_arrivals(spark, root)
    run = lambda rows: rows_of(report_from_raw_files(rows, f"{tmp_dir}/lake", f"{tmp_dir}/facts"))
    assert_same_rows(run(sent), want)
    refused = sent.where("file_name LIKE 'yield%'").selectExpr(
        "arrival_id + 1000000 AS arrival_id", "run_date", "file_name",
        "arrived_at + INTERVAL 90 DAYS AS arrived_at", "'none' AS content")
    assert_same_rows(run(sent.union(refused)), want)
    assert spark.read.parquet(f"{tmp_dir}/facts/skipped_files").count() > 0


def test_report_without_a_ready_date(spark, tmp_dir):
    got = report_from_raw_files(arrivals(spark, (1, "dim_equipment.csv", 1, "a,b,c,d\n")),
                                f"{tmp_dir}/lake", f"{tmp_dir}/facts")
    assert got.count() == 0
