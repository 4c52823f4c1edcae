"""Nearest-neighbour propensity matching with replacement, as a distributed as-of join.

Each treated row is paired with the control whose score is closest; among equally close
controls the lower score wins, then the smallest key.  Controls are first reduced to one
row per distinct score (smallest key) and treated rows to their distinct scores, so
tightly packed or clipped scores collapse early.  The distinct scores of both arms are
range-partitioned by score and frozen with a checkpoint; within a range partition a
running window finds the nearest control at or below and at or above every treated
score, and a small table of each partition's lowest and highest control fills in
neighbours that lie in other partitions.  Matches are then joined back to the treated
rows by score.  No pair is ever formed beyond the two neighbours of a score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import broadcast_if_small, cut_lineage


def nearest_match(scored: DataFrame, key: str = "record_id", partitions: int | None = None) -> DataFrame:
    """``treated_id, control_id, distance, y_t, y_c`` for every treated row."""
    spark = scored.sparkSession
    n_out = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    controls = (
        scored.filter(F.col("t") == 0)
        .groupBy("e_hat")
        .agg(F.min_by(F.struct(F.col(key).alias("cid"), F.col("y").alias("yc")), F.col(key)).alias("c"))
        .select("e_hat", F.lit(0).alias("kind"), "c")
    )
    treated_scores = scored.filter(F.col("t") == 1).select("e_hat").distinct()
    points = controls.unionByName(
        treated_scores.select("e_hat", F.lit(1).alias("kind"), F.lit(None).cast(controls.schema["c"].dataType).alias("c"))
    )
    ranged = cut_lineage(points.repartitionByRange(n_out, "e_hat", "kind").withColumn("pid", F.spark_partition_id()))
    ctrl = F.when(F.col("kind") == 0, F.struct(F.col("e_hat").alias("e"), F.col("c.cid").alias("cid"), F.col("c.yc").alias("yc")))
    up = Window.partitionBy("pid").orderBy("e_hat", "kind").rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy("pid").orderBy(F.col("e_hat").desc(), F.col("kind").desc()).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select(
        "pid", "e_hat", "kind",
        F.last(ctrl, ignorenulls=True).over(up).alias("prev"),
        F.last(ctrl, ignorenulls=True).over(down).alias("next"),
    ).filter(F.col("kind") == 1)
    bounds = ranged.filter(F.col("kind") == 0).groupBy("pid").agg(
        F.min_by(F.struct(F.col("e_hat").alias("e"), F.col("c.cid").alias("cid"), F.col("c.yc").alias("yc")), "e_hat").alias("lowest"),
        F.max_by(F.struct(F.col("e_hat").alias("e"), F.col("c.cid").alias("cid"), F.col("c.yc").alias("yc")), "e_hat").alias("highest"),
    )
    pids = ranged.select("pid").distinct().join(bounds, "pid", "left")
    before = Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(F.col("pid").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = pids.select(
        "pid",
        F.last("highest", ignorenulls=True).over(before).alias("prev_carry"),
        F.last("lowest", ignorenulls=True).over(after).alias("next_carry"),
    )
    cand = local.join(broadcast_if_small(carry), "pid").select(
        "e_hat",
        F.coalesce("prev", "prev_carry").alias("prev"),
        F.coalesce("next", "next_carry").alias("next"),
    )
    d_prev = F.col("e_hat") - F.col("prev.e")
    d_next = F.col("next.e") - F.col("e_hat")
    take_prev = F.col("next").isNull() | (F.col("prev").isNotNull() & (d_prev <= d_next))
    best = cand.filter(F.col("prev").isNotNull() | F.col("next").isNotNull()).select(
        "e_hat", F.when(take_prev, F.col("prev")).otherwise(F.col("next")).alias("m")
    )
    treated = scored.filter(F.col("t") == 1).select(F.col(key).alias("treated_id"), "e_hat", F.col("y").alias("y_t"))
    pairs = treated.join(best, "e_hat")
    return pairs.select(
        "treated_id",
        F.col("m.cid").alias("control_id"),
        F.abs(F.col("e_hat") - F.col("m.e")).alias("distance"),
        "y_t",
        F.col("m.yc").alias("y_c"),
    )


def caliper_match(pairs: DataFrame, caliper: float | None) -> DataFrame:
    """Pairs whose score gap is within ``caliper`` (raw units); ``None`` keeps all."""
    return pairs if caliper is None else pairs.filter(F.col("distance") <= F.lit(caliper))
