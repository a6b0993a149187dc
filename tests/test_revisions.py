"""The history of the equipment list and the review of files sent again."""

import csv
import datetime as dt
import io
from collections import Counter

from tests.conftest import assert_same_rows, data_root, rows_of
from tests.test_raw_files import arrivals
from waferline.sources import tables as t
from waferline.sources.revisions import equipment_history, resent_file_review, store_equipment_history

HEAD = "equipment_id,tool_type,model_name,install_date\n"
YIELD = "wafer_id,batch_id,final_yield_percentage,failure_reason_code\n"


def minute(m):
    return None if m is None else dt.datetime(2025, 3, 11, 0, m)


def test_versions_of_a_tool(spark, tmp_dir):
    # Tool lists made up for the test: T1 changes, T2 leaves and returns.
    one, two = "T1,Etcher,A,2020-01-01\n", "T2,,\"B, long\",soon\n"
    lists = [(1, 1, HEAD + one + two + two), (2, 2, HEAD + one), (3, 3, ""), (4, 4, HEAD + one + "T3,x\n"),
             (5, 5, HEAD + "T9,x,x,\n"), (6, 5, HEAD + two + "T1,Etcher,C,2020-01-01\r\n")]
    sent = arrivals(spark, *[(i, "dim_equipment.csv", m, text) for i, m, text in lists],
                    (9, "dim_process_steps.csv", 3, "a"))
    day = dt.date(2020, 1, 1)
    want = [("T1", "Etcher", "A", day, minute(1), minute(5)), ("T2", None, "B, long", None, minute(1), minute(2)),
            ("T2", None, "B, long", None, minute(5), None), ("T1", "Etcher", "C", day, minute(5), None)]
    assert_same_rows(rows_of(equipment_history(sent)), want)
    latest = sent.union(arrivals(spark, (12, "dim_equipment.csv", 30, lists[-1][2])))
    for _ in range(2):
        table = store_equipment_history(latest.repartition(3), "tool_versions", f"{tmp_dir}/versions")
    assert_same_rows(rows_of(table), want)
    spark.sql("DROP TABLE tool_versions")


def test_history_of_the_given_lists(spark):
    """Against a walk through the lists in order."""
    sent = t.file_arrivals(spark, data_root("odd"))
    lists = {}
    for r in sent.where("file_name = 'dim_equipment.csv'").orderBy("arrived_at", "arrival_id").collect():
        rows = list(csv.reader(io.StringIO(r.content or "", newline="")))
        if rows and all(len(row) == 4 for row in rows):
            lists[r.arrived_at] = {tuple(x or None for x in row) for row in rows[1:]}
    running, want = {}, []
    for at, tools in lists.items():
        want += [(*tool, running.pop(tool), at) for tool in set(running) - tools]
        running.update({tool: at for tool in tools - set(running)})
    want += [(*tool, since, None) for tool, since in running.items()]
    got = [(*r[:3], r[3] and r[3].isoformat(), *r[4:]) for r in rows_of(equipment_history(sent))]
    assert_same_rows(got, want)


def test_resent_files(spark):
    # Yields made up for the test.
    a, b, c = "W1,B,90.5,None\n", "W2,,ERR,\n", "W3,B,1,x\n"
    sent = arrivals(
        spark, (1, "yield_a.csv", 1, YIELD + a + a + a + b), (2, "yield_a.csv", 2, (YIELD + b + a + c).replace("\n", "\r\n")),
        (3, "yield_a.csv", 2, ""), (4, "yield_b.csv", 1, YIELD + "W1,B\n"), (5, "yield_b.csv", 2, YIELD + a),
        (6, "yield_c.csv", 1, YIELD + a), (7, "other_a.csv", 1, ""), (8, "other_a.csv", 2, "x"),
        (10, "wafer_a.json", 1, '[{"wafer_id": "W1", "process_flow": [{"step_id": 1}, {"step_id": 2}]}]'),
        (11, "wafer_a.json", 2, '[{"wafer_id": "W1", "process_flow": [{"step_id": 2}, {"step_id": 1}]}]'))
    got = {r.arrival_id: tuple(r)[2:] for r in resent_file_review(sent).select(
        "arrival_id", "target", "stored_arrival_id", "stored_readable", "sent_readable", "n_gained", "n_lost").collect()}
    assert got == {2: (1, True, True, 1, 2), 3: (1, True, False, 0, 4), 5: (4, False, True, 1, 0),
                   11: (10, True, True, 1, 1)}


def test_review_of_the_given_yield_files(spark):
    """Rows gained and lost, against counts of text lines."""
    sent = t.file_arrivals(spark, data_root("sf0.001"))
    texts = {r.arrival_id: r.content or "" for r in sent.where("file_name LIKE 'yield%'").collect()}
    reviews = resent_file_review(sent).where("target LIKE '%/yield/%'").collect()
    for r in reviews:
        new, old = (Counter(texts[i].split("\n" if "\r" not in texts[i] else "\r\n")[1:]) if fine else Counter()
                    for i, fine in ((r.arrival_id, r.sent_readable), (r.stored_arrival_id, r.stored_readable)))
        new.pop("", None), old.pop("", None)
        assert (r.n_gained, r.n_lost) == (sum((new - old).values()), sum((old - new).values()))
