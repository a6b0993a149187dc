"""Declared schemas of the raw feeds, the dimensions and the fact tables.

Reading with a declared schema avoids an inference pass over every file
and makes a changed feed fail loudly instead of silently re-typing.
Timestamps are wall-clock values with no zone, so they are
``timestamp_ntz`` and results do not depend on the session time zone.
"""

from pyspark.sql import types as T

# The three main sensors of the process tools, in report order.
MAIN_SENSORS = ("Pressure_Torr", "RF_Power_W", "Gas_Flow_sccm")

# Text the yield feed uses for "no failure"; it is a value, not NULL.
NO_FAILURE = "None"

STEP_STRUCT = T.StructType([
    T.StructField("step_id", T.IntegerType()),
    T.StructField("step_name", T.StringType()),
    T.StructField("equipment_id", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("duration_sec", T.IntegerType()),
])

SENSOR_READINGS = T.StructType([
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("equipment_id", T.StringType()),
    T.StructField("wafer_id", T.StringType()),
    T.StructField("sensor_name", T.StringType()),
    T.StructField("sensor_value", T.DoubleType()),
])

WAFER_LOGS = T.StructType([
    T.StructField("wafer_id", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("process_flow", T.ArrayType(STEP_STRUCT)),
])

YIELD_RESULTS = T.StructType([
    T.StructField("wafer_id", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("final_yield_percentage", T.DoubleType()),
    T.StructField("failure_reason_code", T.StringType()),
])

STEP_LOSSES = T.StructType([
    T.StructField("wafer_id", T.StringType()),
    T.StructField("step_id", T.IntegerType()),
    T.StructField("step_name", T.StringType()),
    T.StructField("base_yield", T.DoubleType()),
    T.StructField("loss", T.DoubleType()),
])

DIM_EQUIPMENT = T.StructType([
    T.StructField("equipment_id", T.StringType()),
    T.StructField("tool_type", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("install_date", T.DateType()),
])

DIM_PROCESS_STEPS = T.StructType([
    T.StructField("process_step_id", T.IntegerType()),
    T.StructField("step_name", T.StringType()),
    T.StructField("target_duration_sec", T.IntegerType()),
])

LANDED_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

FILE_ARRIVALS = T.StructType([
    T.StructField("arrival_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])

DT = T.StructField("dt", T.DateType())


def with_dt(schema: T.StructType) -> T.StructType:
    """The schema of a dated feed: its columns followed by the run date."""
    return T.StructType(list(schema.fields) + [DT])


# Feeds as stored in the lake (each row carries its run date).
DATED = {
    "sensor_readings": with_dt(SENSOR_READINGS),
    "wafer_logs": with_dt(WAFER_LOGS),
    "yield_results": with_dt(YIELD_RESULTS),
    "step_losses": with_dt(STEP_LOSSES),
}

TABLES = {
    **DATED,
    "dim_equipment": DIM_EQUIPMENT,
    "dim_process_steps": DIM_PROCESS_STEPS,
    "landed_files": LANDED_FILES,
    "file_arrivals": FILE_ARRIVALS,
}

STEP_COLUMNS = ["dt", "wafer_id", "step_id", "step_name", "equipment_id",
                "start_time", "end_time", "duration_sec"]

READING_COLUMNS = ["dt", "timestamp", "equipment_id", "wafer_id",
                   "sensor_name", "sensor_value"]

FACT_WAFER_YIELD_COLUMNS = ["dt", "wafer_id", "batch_id",
                            "final_yield_percentage", "failure_reason_code"]


def measurement_columns(sensors=MAIN_SENSORS, stats=("avg", "max", "stddev")):
    """Wide statistic column names, ``<sensor>_<stat>``, sensor-major."""
    return [f"{s}_{k}" for s in sensors for k in stats]


FACT_PROCESS_MEASUREMENTS_COLUMNS = (
    ["dt", "wafer_id", "step_id", "step_name", "equipment_id", "duration_sec"]
    + measurement_columns()
)


FACT_WAFER_YIELD = T.StructType([
    DT,
    T.StructField("wafer_id", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("final_yield_percentage", T.DoubleType()),
    T.StructField("failure_reason_code", T.StringType()),
])

FACT_PROCESS_MEASUREMENTS = T.StructType(
    [DT,
     T.StructField("wafer_id", T.StringType()),
     T.StructField("step_id", T.IntegerType()),
     T.StructField("step_name", T.StringType()),
     T.StructField("equipment_id", T.StringType()),
     T.StructField("duration_sec", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in measurement_columns()]
)
