"""Unsupervised excursion finding: unusual steps and tool yield shifts."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waferline.operators.common import bounded_broadcast
from waferline.schemas import MAIN_SENSORS
from waferline.session import reliable_checkpoint

# Scale that turns a median absolute deviation into a standard deviation
# for normally distributed values.
MAD_TO_SD = 1.4826


def step_anomaly_scores(fact_measurements: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Score each step for unusual sensor behaviour, without labels.

    Every statistic of a step (mean, peak and spread of each main sensor,
    and its duration) is compared with the same statistic over all steps of
    that route step on the same tool type of work (same ``step_id``) by a
    robust z-score, ``|x - median| / (1.4826 * MAD)``; the step's score is
    its largest z-score and ``driver`` names the statistic behind it.
    Medians and MADs are approximate percentiles, aggregated per step id.
    The measures are computed once, and both small tables are stored and
    counted before they are joined back, so steps are not shuffled on their id.
    """
    measures = ([f"{s}_{m}" for s in MAIN_SENSORS for m in ("avg", "max", "stddev")]
                + ["duration_sec"])
    m = reliable_checkpoint(fact_measurements.select(
        "dt", "wafer_id", "step_id", "step_name", "equipment_id",
        *[F.col(c).cast("double").alias(c) for c in measures]))
    medians = reliable_checkpoint(m.groupBy("step_id").agg(*[
        F.percentile_approx(c, 0.5, accuracy).alias(f"{c}__med") for c in measures]))
    dev = m.join(bounded_broadcast(medians), "step_id")
    mads = (dev.select("step_id", *[F.abs(F.col(c) - F.col(f"{c}__med")).alias(c)
                                    for c in measures])
            .groupBy("step_id").agg(*[F.percentile_approx(c, 0.5, accuracy).alias(f"{c}__mad")
                                      for c in measures]))
    scored = dev.join(bounded_broadcast(reliable_checkpoint(mads)), "step_id")
    zs = [F.struct(F.try_divide(F.abs(F.col(c) - F.col(f"{c}__med")),
                                F.lit(MAD_TO_SD) * F.col(f"{c}__mad")).alias("z"),
                   F.lit(c).alias("measure")) for c in measures]
    worst = F.greatest(*zs)
    return (scored.select("dt", "wafer_id", "step_id", "step_name", "equipment_id",
                          worst["z"].alias("anomaly_score"), worst["measure"].alias("driver"))
            .withColumn("driver", F.when(F.col("anomaly_score").isNotNull(), F.col("driver"))))


def _best_splits(daily: DataFrame, min_days: int, min_score: float) -> DataFrame:
    """Best split date of every active (tool, segment), from running sums
    over the segment's days: a two-sample t-score of the run yields before
    the date against from it on."""
    seg = ["equipment_id", "seg"]
    order = Window.partitionBy(*seg).orderBy("dt")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*seg)
    c = (daily.where("active")
         .withColumn("nb", F.coalesce(F.sum("n").over(before), F.lit(0)))
         .withColumn("sb", F.coalesce(F.sum("s").over(before), F.lit(0.0)))
         .withColumn("qb", F.coalesce(F.sum("q").over(before), F.lit(0.0)))
         .withColumn("db", F.row_number().over(order) - 1)
         .withColumn("days", F.count(F.lit(1)).over(whole))
         .withColumn("na", F.sum("n").over(whole) - F.col("nb"))
         .withColumn("sa", F.sum("s").over(whole) - F.col("sb"))
         .withColumn("qa", F.sum("q").over(whole) - F.col("qb")))
    mb, ma = F.col("sb") / F.col("nb"), F.col("sa") / F.col("na")
    ssb = F.col("qb") - F.col("nb") * mb * mb
    ssa = F.col("qa") - F.col("na") * ma * ma
    pooled = F.try_divide(ssb + ssa, F.col("nb") + F.col("na") - 2)
    spread = F.lit(1.0) / F.col("nb") + F.lit(1.0) / F.col("na")
    se = F.sqrt(F.greatest(pooled, F.lit(0.0)) * spread)
    cand = (c.where((F.col("db") >= min_days) & (F.col("days") - F.col("db") >= min_days)
                    & (F.col("nb") >= 2) & (F.col("na") >= 2))
            .select(*seg, F.col("dt").alias("change_dt"), mb.alias("mean_before"),
                    ma.alias("mean_after"), (ma - mb).alias("shift"),
                    F.col("nb").alias("runs_before"), F.col("na").alias("runs_after"),
                    F.try_divide(F.abs(ma - mb), se).alias("score")))
    best = Window.partitionBy(*seg).orderBy(F.col("score").desc_nulls_last(), "change_dt")
    return (cand.withColumn("_r", F.row_number().over(best))
            .where((F.col("_r") == 1) & (F.col("score") >= min_score)).drop("_r"))


def tool_yield_changepoints(steps: DataFrame, fact_yield: DataFrame, min_days: int = 3,
                            min_score: float = 3.0) -> DataFrame:
    """Dates where the mean final yield of the runs a tool processed shifts.

    Runs are averaged per tool and run date first (a small table: tools
    times days).  Binary segmentation: each level splits every segment of a
    tool at its best date, a two-sample t-score of at least ``min_score``
    with ``min_days`` days on each side; segments without such a date stop,
    and levels go on until none has one.
    The per-level segment table is checkpointed, so lineage stays short.
    Returns every change point with the means on either side within its
    segment and the level at which it was found.
    """
    runs = (steps.where(F.col("equipment_id").isNotNull())
            .select("dt", "wafer_id", "equipment_id").distinct()
            .join(fact_yield.select("dt", "wafer_id", "final_yield_percentage"), ["dt", "wafer_id"])
            .where(F.col("final_yield_percentage").isNotNull()))
    y = F.col("final_yield_percentage")
    daily = reliable_checkpoint(
        runs.groupBy("equipment_id", "dt")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("s"), F.sum(y * y).alias("q"))
        .withColumn("seg", F.lit(1).cast("long")).withColumn("active", F.lit(True)))
    found = None
    for level in itertools.count(1):
        splits = reliable_checkpoint(_best_splits(daily, min_days, min_score)
                                     .withColumn("level", F.lit(level)))
        if splits.limit(1).count() == 0:
            break
        found = splits if found is None else found.unionByName(splits)
        cut = splits.select("equipment_id", "seg", "change_dt")
        daily = reliable_checkpoint(
            daily.join(cut, ["equipment_id", "seg"], "left")
            .select("equipment_id", "dt", "n", "s", "q",
                    F.when(F.col("change_dt").isNull(), F.col("seg"))
                    .otherwise(F.xxhash64("seg", F.col("dt") >= F.col("change_dt")))
                    .alias("seg"),
                    (F.col("active") & F.col("change_dt").isNotNull()).alias("active")))
    if found is None:
        return _best_splits(daily, min_days, min_score).withColumn("level", F.lit(1)) \
            .drop("seg").limit(0)
    return found.drop("seg")
