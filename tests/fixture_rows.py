"""A small hand-made fab: two days, three wafers, eleven readings.

All ids, times and values are made up for the tests.  Each reading is
placed to test one rule of the step assignment (see the ``case`` notes).
"""

import datetime as dt

from waferline import schemas

D1, D2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)


def ts(day, hms, micros=0):
    h, m, s = (int(x) for x in hms.split(":"))
    return dt.datetime(day.year, day.month, day.day, h, m, s, micros)


def step(step_id, name, tool, day, start, end):
    s, e = ts(day, start), ts(day, end)
    return (step_id, name, tool, s, e, int((e - s).total_seconds()))


LOGS = [
    ("WA", "B1", ts(D1, "08:00:00"), ts(D1, "08:05:00"),
     [step(1, "Lithography", "LITHO_TOOL_01", D1, "08:00:00", "08:02:00"),
      step(2, "Etch", "ETCH_TOOL_01", D1, "08:02:00", "08:05:00")], D1),
    ("WB", "B1", ts(D1, "08:02:00"), ts(D1, "08:09:00"),
     [step(2, "Etch", "ETCH_TOOL_01", D1, "08:02:00", "08:05:00"),
      step(3, "Deposition", "DEP_TOOL_01", D1, "08:05:00", "08:09:00")], D1),
    ("WC", "B1", None, None, [], D1),
    ("WA", "B2", ts(D2, "08:02:00"), ts(D2, "08:05:00"),
     [step(2, "Etch", "ETCH_TOOL_02", D2, "08:02:00", "08:05:00")], D2),
]

READINGS = [
    # (timestamp, tool, wafer, sensor, value, dt) -- case
    (ts(D1, "08:01:00"), "LITHO_TOOL_01", "WA", "Gas_Flow_sccm", 100.0, D1),  # one sensor
    (ts(D1, "08:02:00"), "ETCH_TOOL_01", "WA", "Pressure_Torr", 48.0, D1),    # start included
    (ts(D1, "08:03:00"), "ETCH_TOOL_01", "WA", "Pressure_Torr", 50.0, D1),
    (ts(D1, "08:04:00"), "ETCH_TOOL_01", "WA", "Pressure_Torr", None, D1),    # NULL value
    (ts(D1, "08:05:00"), "ETCH_TOOL_01", "WA", "Pressure_Torr", 52.0, D1),    # end included
    (ts(D1, "08:05:00", 1), "ETCH_TOOL_01", "WA", "Pressure_Torr", 999.0, D1),  # too late
    (ts(D1, "08:03:00"), "ETCH_TOOL_02", "WA", "Pressure_Torr", 999.0, D1),   # wrong tool
    (ts(D1, "08:03:00"), "ETCH_TOOL_01", "WA", "RF_Power_W", 1000.0, D1),     # single reading
    (ts(D1, "08:03:00"), "ETCH_TOOL_01", "WB", "Pressure_Torr", 60.0, D1),    # same time as WA
    (ts(D1, "08:04:00"), "ETCH_TOOL_01", "WB", "Pressure_Torr", 80.0, D1),
    (ts(D2, "08:03:00"), "ETCH_TOOL_02", "WA", "Pressure_Torr", 55.0, D2),    # id reused
]

YIELDS = [
    ("WA", "B1", 94.0, "None", D1),
    ("WB", "B1", 80.0, "Etch_Anomaly", D1),
    ("WC", "B1", 90.0, None, D1),
    ("WA", "B2", 88.0, "Etch_Anomaly", D2),
]

DIM_EQUIPMENT = [
    ("LITHO_TOOL_01", "Lithography", "L1", dt.date(2020, 1, 1)),
    ("ETCH_TOOL_01", "Etcher", "E1", dt.date(2020, 1, 1)),
    ("ETCH_TOOL_02", "Etcher", "E2", None),
    ("DEP_TOOL_01", "Deposition", "D1", dt.date(2020, 1, 1)),
]


def frames(spark):
    return {
        "wafer_logs": spark.createDataFrame(LOGS, schemas.DATED["wafer_logs"]),
        "sensor_readings": spark.createDataFrame(READINGS, schemas.DATED["sensor_readings"]),
        "yield_results": spark.createDataFrame(YIELDS, schemas.DATED["yield_results"]),
        "dim_equipment": spark.createDataFrame(DIM_EQUIPMENT, schemas.DIM_EQUIPMENT),
    }
