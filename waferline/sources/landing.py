"""The landing area: where raw files arrive before they enter the lake.

The listing of landed files (path, size, arrival time) tells which feeds
have arrived for which run date, how late they were, and where each file
belongs in the lake layout::

    transactional/<feed>/dt=<yyyy-MM-dd>/<prefix>_<yyyyMMdd>_<chunk>.<ext>
    dimensions/<name>.csv
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.functions import date_key, micros_between, parse_run_date
from waferline.sources import feeds

# Feed folder name -> file-name prefix of its files.
FEED_PREFIXES = {"sensor": "sensor_readings", "yield": "yield_results", "wafer": "wafer_logs"}


def file_name(path) -> F.Column:
    """Text after the last ``/`` of a path."""
    return F.substring_index(path, "/", -1)


def qualifying_feed_files(landed: DataFrame) -> DataFrame:
    """Landed feed files that count as a delivery: under
    ``transactional/<feed>/dt=<date>/``, named with the feed's prefix and not
    empty.  Markers, hidden files and zero-byte files do not count."""
    parts = F.split(F.col("path"), "/")
    feeds = F.create_map(*[x for k, v in FEED_PREFIXES.items() for x in (F.lit(k), F.lit(v))])
    prefix = feeds[parts[1]]
    dt_text = F.regexp_extract(F.col("path"), r"^transactional/[^/]*/dt=(\d{4}-\d{2}-\d{2})/", 1)
    return (landed.select("path", "size_bytes", "landed_at", parts[1].alias("feed"),
                          dt_text.alias("dt_text"), prefix.alias("prefix"))
            .where(F.col("path").startswith("transactional/") & (F.col("dt_text") != "")
                   & F.col("prefix").isNotNull()
                   & F.col("path").startswith(F.concat(F.lit("transactional/"), F.col("feed"),
                                                       F.lit("/dt="), F.col("dt_text"), F.lit("/")))
                   & file_name(F.col("path")).startswith(F.col("prefix"))
                   & (F.col("size_bytes") > 0))
            .withColumn("dt", parse_run_date("dt_text")))


def feed_arrivals(landed: DataFrame) -> DataFrame:
    """Per feed and run date: files, first and last arrival, and hours from
    the end of the run date to the last arrival (negative if earlier)."""
    q = qualifying_feed_files(landed).where(F.col("dt").isNotNull())
    due = F.date_add("dt", 1).cast("timestamp_ntz")
    return (q.groupBy("feed", "dt")
            .agg(F.count_distinct("path").alias("n_files"), F.min("landed_at").alias("first_at"),
                 F.max("landed_at").alias("last_at"))
            .withColumn("hours_late",
                        micros_between(due, F.col("last_at")).cast("double")
                        / F.lit(3_600_000_000.0)))


def feed_completeness(landed: DataFrame, feeds=tuple(FEED_PREFIXES)) -> DataFrame:
    """Per run date seen in the landing area: whether every feed has
    landed, which are missing (sorted) and, when ready, the moment the
    last of them first landed."""
    dated = F.regexp_extract(F.col("path"), r"^transactional/.*?dt=(\d{4}-\d{2}-\d{2})", 1)
    dates = (landed.select(dated.alias("dt_text")).where(F.col("dt_text") != "")
             .select(parse_run_date("dt_text").alias("dt")).where(F.col("dt").isNotNull())
             .distinct())
    firsts = (qualifying_feed_files(landed).groupBy("dt")
              .agg(*[F.min(F.when(F.col("feed") == f, F.col("landed_at"))).alias(f"first_{f}")
                     for f in feeds]))
    j = dates.join(firsts, "dt", "left")
    missing = F.array_compact(F.array(*[F.when(F.col(f"first_{f}").isNull(), F.lit(f))
                                        for f in sorted(feeds)]))
    ready = F.size(missing) == 0
    return j.select("dt", ready.alias("ready"), missing.alias("missing"),
                    F.when(ready, F.greatest(*[F.col(f"first_{f}") for f in feeds]))
                    .alias("ready_at"))


def landing_plan(landed: DataFrame) -> DataFrame:
    """Where each landed path goes in the lake and whether it may replace
    what is there.

    A file whose name contains ``dim_`` is a dimension and replaces
    ``dimensions/<name>``.  Any other file is a feed file for the run date
    in its ``dt=`` folder, placed under ``transactional/<feed>/dt=<date>/``
    and never overwritten: landing the same path again is refused.
    """
    name = file_name(F.col("path"))
    is_dim = name.contains("dim_")
    feed = F.substring_index(name, "_", 1)
    date = F.nullif(F.regexp_extract(F.col("path"), r"dt=(\d{4}-\d{2}-\d{2})", 1), F.lit(""))
    per_path = landed.groupBy("path").agg(F.count(F.lit(1)).alias("arrivals"))
    return per_path.select(
        "path", name.alias("file_name"),
        F.when(is_dim, F.concat(F.lit("dimensions/"), name))
        .otherwise(F.concat(F.lit("transactional/"), feed, F.lit("/dt="), date, F.lit("/"), name))
        .alias("target"),
        is_dim.alias("replace"),
        "arrivals",
        F.when(is_dim, F.lit(0)).otherwise(F.col("arrivals") - 1).cast("bigint").alias("refused"))


def land_feed(df: DataFrame, lake_root: str, feed: str, date) -> str:
    """Land one run date of a feed in the lake as headered CSV (readings,
    yields) or JSON lines (logs) under
    ``transactional/<feed>/dt=<date>/``.  A date already landed is never
    overwritten: the write fails instead (a correction goes through a new
    run of the ETL, not a silent replacement)."""
    target = f"{lake_root.rstrip('/')}/transactional/{feed}/dt={date}"
    rows = df.drop("dt") if "dt" in df.columns else df
    if feeds.FEEDS[feed][1] == "csv":
        rows.write.mode("errorifexists").options(**feeds.CSV_WRITE_OPTIONS).csv(target)
    else:
        rows.write.mode("errorifexists").option("timestampNTZFormat", feeds.ISO_TS).json(target)
    return target


def land_dimension(df: DataFrame, lake_root: str, name: str) -> str:
    """Land a dimension as one headered CSV under ``dimensions/<name>``,
    replacing what was there (dimensions are re-sent whole each day)."""
    target = f"{lake_root.rstrip('/')}/dimensions/{name}"
    df.coalesce(1).write.mode("overwrite").options(**feeds.CSV_WRITE_OPTIONS).csv(target)
    return target


def run_date_keys(landed: DataFrame) -> DataFrame:
    """Per distinct dated path: the run date in its ``dt=`` folder, the
    ``yyyyMMdd`` key, and whether the file name carries that key."""
    paths = landed.select("path").where(F.col("path").contains("dt=")).distinct()
    first_after = F.expr("substring(path, instr(path, 'dt=') + 3, 10)")
    dt = parse_run_date("dt_text")
    key = date_key(dt)
    return (paths.select("path", first_after.alias("dt_text"))
            .select("path", "dt_text", dt.alias("dt"), key.alias("date_key"))
            .withColumn("name_matches",
                        F.when(F.col("date_key").isNotNull(),
                               file_name(F.col("path")).contains(F.col("date_key")))))


# Reference SQL (DuckDB dialect), used by the tests.

QUALIFYING_FEED_FILES_CTE = """
q AS (
    SELECT f.feed, f.prefix, l.path, l.landed_at,
           try_strptime(
               regexp_extract(l.path, '^transactional/[^/]*/dt=(\\d{4}-\\d{2}-\\d{2})/', 1),
               '%Y-%m-%d')::DATE AS dt
    FROM landed_files l
    JOIN (VALUES ('sensor', 'sensor_readings'), ('yield', 'yield_results'),
                 ('wafer', 'wafer_logs')) f(feed, prefix)
      ON l.path LIKE 'transactional/' || f.feed || '/dt=%'
     AND regexp_matches(l.path, '^transactional/[^/]*/dt=\\d{4}-\\d{2}-\\d{2}/')
     AND split_part(l.path, '/', 2) = f.feed
     AND starts_with(regexp_extract(l.path, '[^/]*$'), f.prefix)
     AND l.size_bytes > 0
)"""

FEED_ARRIVALS_SQL = f"""
WITH {QUALIFYING_FEED_FILES_CTE}
SELECT feed, dt, count(DISTINCT path) AS n_files, min(landed_at) AS first_at,
       max(landed_at) AS last_at,
       (epoch_us(max(landed_at)) - epoch_us((dt + 1)::TIMESTAMP)) / 3600e6 AS hours_late
FROM q WHERE dt IS NOT NULL GROUP BY feed, dt
"""

FEED_COMPLETENESS_SQL = f"""
WITH {QUALIFYING_FEED_FILES_CTE},
dates AS (
    SELECT DISTINCT try_strptime(
               regexp_extract(path, '^transactional/.*?dt=(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1),
               '%Y-%m-%d')::DATE AS dt
    FROM landed_files WHERE regexp_matches(path, '^transactional/.*dt=\\d{{4}}-\\d{{2}}-\\d{{2}}')
),
firsts AS (SELECT dt, feed, min(landed_at) AS first_at FROM q GROUP BY 1, 2),
m AS (
    SELECT d.dt,
           list_filter(['sensor', 'wafer', 'yield'],
                       lambda x: NOT list_contains(
                           list(f.feed) FILTER (WHERE f.feed IS NOT NULL), x))
               AS missing,
           max(f.first_at) AS last_first
    FROM dates d LEFT JOIN firsts f ON f.dt = d.dt
    WHERE d.dt IS NOT NULL GROUP BY d.dt
)
SELECT dt, len(missing) = 0 AS ready, missing,
       CASE WHEN len(missing) = 0 THEN last_first END AS ready_at
FROM m
"""

LANDING_PLAN_SQL = """
WITH p AS (SELECT path, count(*) AS arrivals FROM landed_files GROUP BY path),
n AS (SELECT *, regexp_extract(path, '[^/]*$') AS file_name,
             nullif(regexp_extract(path, 'dt=(\\d{4}-\\d{2}-\\d{2})', 1), '') AS d FROM p)
SELECT path, file_name,
       CASE WHEN contains(file_name, 'dim_') THEN 'dimensions/' || file_name
            ELSE 'transactional/' || split_part(file_name, '_', 1) || '/dt=' || d || '/'
                 || file_name END AS target,
       contains(file_name, 'dim_') AS replace, arrivals,
       CASE WHEN contains(file_name, 'dim_') THEN 0 ELSE arrivals - 1 END AS refused
FROM n
"""

RUN_DATE_KEYS_SQL = """
WITH p AS (SELECT DISTINCT path FROM landed_files WHERE contains(path, 'dt=')),
t AS (SELECT path, substr(path, instr(path, 'dt=') + 3, 10) AS dt_text FROM p),
d AS (SELECT *, try_strptime(dt_text, '%Y-%m-%d')::DATE AS dt FROM t)
SELECT path, dt_text, dt, strftime(dt, '%Y%m%d') AS date_key,
       CASE WHEN dt IS NOT NULL
            THEN contains(regexp_extract(path, '[^/]*$'), strftime(dt, '%Y%m%d')) END
           AS name_matches
FROM d
"""
