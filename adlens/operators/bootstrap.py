"""Bootstrap intervals that stream through Spark aggregates.

Means use the Poisson bootstrap (Hanley and MacGibbon, 2006) over random blocks of rows:
every block gets, for every replicate, an independent Poisson(1) count derived from a hash
of ``(seed, replicate, block)``, so a replicate is ``sum(w x) / sum(w)``.  The draws depend
only on the seed and the keys, never on partitioning.  Other statistics written as a
weighted aggregate get such a count for every row.

Quantile statistics (the median) are resampled exactly in rank space: the r-th order
statistic of a with-replacement resample of m sorted values is the value at rank
``ceil(m U)``, ``U ~ Beta(r, m - r + 1)``; only the ranks a replicate needs are looked
up, in the exact order statistics of ``adlens.operators.ranking``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.operators.ranking import value_offsets
from adlens.session import ship_package

#: Blocks that the values of a group are summed up in before they are resampled.
BLOCKS = 1 << 14

_BLOCKS_AT_ONCE = 1 << 11
_TWO53 = float(2**53)


def _poisson_thresholds(max_k: int = 20) -> list[float]:
    cdf, term, out = 0.0, math.exp(-1.0), []
    for k in range(max_k):
        cdf += term
        out.append(cdf)
        term /= k + 1
    return out


def uniform_hash(seed: int, rep: Column, key: Column, salt: str) -> Column:
    """A uniform draw in [0, 1) from the hash of ``(salt, seed, rep, key)``."""
    h = F.xxhash64(F.lit(salt), F.lit(seed), rep, key)
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_TWO53)


def poisson_weight(u: Column) -> Column:
    """Poisson(1) count for a uniform draw, by comparing it with the CDF steps."""
    total = F.lit(0)
    for c in _poisson_thresholds():
        total = total + (u >= F.lit(c)).cast("int")
    return total


def replicate_weights(df: DataFrame, key: str, n_resamples: int, seed: int, salt: str = "boot") -> DataFrame:
    """One row per input row and replicate with a positive Poisson weight ``w``."""
    spark = df.sparkSession
    spread = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rep = F.explode(F.sequence(F.lit(0), F.lit(n_resamples - 1))).alias("rep")
    # Each input row becomes n_resamples rows, so spread the (narrow) input over the
    # cluster first; the draws depend on keys only, so this does not change results.
    exploded = df.repartition(spread).select("*", rep)
    w = poisson_weight(uniform_hash(seed, F.col("rep"), F.col(key), salt))
    return exploded.withColumn("w", w).filter(F.col("w") > 0)


def _percentiles(stat: str, ci: float) -> list[Column]:
    alpha = (100 - ci) / 200.0
    return [
        F.percentile(F.col(stat), F.lit(alpha)).alias("ci_lo"),
        F.percentile(F.col(stat), F.lit(1 - alpha)).alias("ci_hi"),
    ]


_MIX1 = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xBF58476D1CE4E5B9)
_MIX3 = np.uint64(0x94D049BB133111EB)


def poisson_counts(keys: np.ndarray, reps: np.ndarray, seed: int) -> np.ndarray:
    """Poisson(1) counts, shape ``(len(keys), len(reps))``, from a keyed 64-bit mix.

    The count of a row in a replicate depends only on ``(seed, replicate, key)``.
    """
    with np.errstate(over="ignore"):
        k = keys.astype(np.uint64)[:, None] * _MIX1
        r = (reps.astype(np.uint64)[None, :] + np.uint64(seed) * _MIX3) * _MIX2
        z = k ^ r
        z = (z ^ (z >> np.uint64(30))) * _MIX2
        z = (z ^ (z >> np.uint64(27))) * _MIX3
        z = z ^ (z >> np.uint64(31))
    u = (z >> np.uint64(11)).astype(np.float64) / _TWO53
    return np.searchsorted(np.asarray(_poisson_thresholds()), u, side="right").astype(np.float64)


def _replicates(vals: DataFrame, groups: list[str], n_resamples: int, seed: int) -> DataFrame:
    """``groups..., rep, sw, swx``: per replicate the resampled number of values and their sum.

    ``vals`` holds ``groups``, ``__key`` and ``__x``.  Values are summed up in random blocks by
    their key, and blocks are resampled instead of values.  Their sums vary as the values do,
    so with ``BLOCKS`` of them a bound moves by about a hundredth of a standard error.
    """
    reps = np.arange(n_resamples)

    @F.pandas_udf("struct<sw: array<double>, swx: array<double>>")
    def resample(key: pd.Series, n: pd.Series, total: pd.Series) -> pd.DataFrame:
        weights = (poisson_counts(np.asarray(k), reps, seed) for k in key)
        sums = [(np.asarray(c, float) @ w, np.asarray(x, float) @ w) for w, c, x in zip(weights, n, total)]
        return pd.DataFrame({"sw": [s[0] for s in sums], "swx": [s[1] for s in sums]})

    blocks = vals.groupBy(*groups, F.pmod(F.xxhash64("__key"), F.lit(BLOCKS)).alias("__block")).agg(
        F.count("*").alias("n"), F.sum("__x").alias("total")
    )
    # Groups draw independently of each other.
    block = F.struct(F.xxhash64("__block", *groups).alias("key"), "n", "total")
    lists = blocks.groupBy(*groups, F.pmod("__block", F.lit(BLOCKS // _BLOCKS_AT_ONCE)).alias("__part")).agg(F.array_sort(F.collect_list(block)).alias("b"))
    sums = _spread(lists).select(*groups, resample("b.key", "b.n", "b.total").alias("s"))
    each = sums.select(*groups, F.posexplode(F.arrays_zip("s.sw", "s.swx")).alias("rep", "r"))
    return each.groupBy(*groups, "rep").agg(F.sum("r.sw").alias("sw"), F.sum("r.swx").alias("swx"))


def _spread(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n)


def bootstrap_mean(
    df: DataFrame, value: str, key: str, groups: list[str] | None = None,
    n_resamples: int = 2000, ci: float = 95, seed: int = 7,
) -> DataFrame:
    """``groups..., n, point, ci_lo, ci_hi``: mean of non-null values and its interval.

    The rows are read once to sum up blocks and once for the mean; resampling costs the
    same however many rows there are.
    """
    ship_package(df.sparkSession)
    groups = groups or []
    vals = df.filter(F.col(value).isNotNull()).select(*groups, F.col(key).alias("__key"), F.col(value).cast("double").alias("__x"))
    reps = _replicates(vals, groups, n_resamples, seed).withColumn("stat", F.try_divide("swx", "sw"))
    point = vals.groupBy(*groups).agg(F.count("*").alias("n"), F.avg("__x").alias("point"))
    if not groups:
        return point.crossJoin(reps.agg(*_percentiles("stat", ci))).select("n", "point", "ci_lo", "ci_hi")
    bounds = reps.groupBy(*groups).agg(*_percentiles("stat", ci))
    return point.join(bounds, groups, "left").select(*groups, "n", "point", "ci_lo", "ci_hi")


def bootstrap_diff(
    df: DataFrame, value: str, in_a: Column, key: str, n_resamples: int = 2000, ci: float = 95, seed: int = 7,
) -> DataFrame:
    """``n_a, n_b, point, ci_lo, ci_hi`` for mean(a) - mean(b), resampled independently."""
    ship_package(df.sparkSession)
    vals = df.filter(F.col(value).isNotNull()).select(
        F.col(key).alias("__key"), F.col(value).cast("double").alias("__x"), F.coalesce(in_a, F.lit(False)).alias("a")
    )
    mean = F.try_divide("swx", "sw")
    reps = _replicates(vals, ["a"], n_resamples, seed).groupBy("rep").agg(
        (F.sum(F.when(F.col("a"), mean)) - F.sum(F.when(~F.col("a"), mean))).alias("stat")
    )
    point = vals.agg(
        F.count_if("a").alias("n_a"), F.count_if(~F.col("a")).alias("n_b"),
        (F.avg(F.when(F.col("a"), F.col("__x"))) - F.avg(F.when(~F.col("a"), F.col("__x")))).alias("point"),
    )
    return point.crossJoin(reps.agg(*_percentiles("stat", ci))).select("n_a", "n_b", "point", "ci_lo", "ci_hi")


@dataclass(frozen=True)
class Quantile:
    """The q-quantile with linear interpolation between order statistics (0.5: the median)."""

    q: float = 0.5


WeightedStatistic = Callable[[Column, Column], Column]


def _order_stat_ranks(seed: int, q: float):
    @F.pandas_udf(T.StructType([T.StructField("j1", T.LongType()), T.StructField("j2", T.LongType()), T.StructField("frac", T.DoubleType())]))
    def ranks(m: pd.Series, rep: pd.Series, salt: pd.Series) -> pd.DataFrame:
        j1 = np.zeros(len(m), dtype=np.int64)
        j2 = np.zeros(len(m), dtype=np.int64)
        frac = np.zeros(len(m))
        for i, (mi, ri, si) in enumerate(zip(m, rep, salt)):
            mi = int(mi)
            h = (mi - 1) * q + 1
            r = int(math.floor(h))
            frac[i] = h - r
            rng = np.random.default_rng([seed, int(ri), int(si) & 0xFFFFFFFF, (int(si) >> 32) & 0xFFFFFFFF])
            u1 = rng.beta(r, mi - r + 1)
            u2 = u1 + (1 - u1) * rng.beta(1, mi - r) if r < mi else u1
            j1[i] = min(max(int(math.ceil(mi * u1)), 1), mi)
            j2[i] = min(max(int(math.ceil(mi * u2)), 1), mi)
        return pd.DataFrame({"j1": j1, "j2": j2, "frac": frac})

    return ranks


def bootstrap_quantile(
    df: DataFrame, value: str, groups: list[str], stat: Quantile = Quantile(0.5),
    n_resamples: int = 2000, ci: float = 95, seed: int = 7,
) -> DataFrame:
    """``groups..., m, point, ci_lo, ci_hi`` for a quantile of the non-null values."""
    ship_package(df.sparkSession)
    vals = df.filter(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("x"))
    vo = value_offsets(vals, groups, "x")
    sizes = vo.select(*groups, "total").distinct()
    reps = sizes.select(*groups, "total", F.explode(F.sequence(F.lit(0), F.lit(n_resamples - 1))).alias("rep"))
    salt = F.xxhash64(*[F.col(g) for g in groups]) if groups else F.lit(0).cast("bigint")
    reps = reps.select("*", _order_stat_ranks(seed, stat.q)(F.col("total"), F.col("rep"), salt).alias("r")).select(
        *groups, "rep", "r.j1", "r.j2", "r.frac"
    )
    span = reps.groupBy(*groups).agg(F.min("j1").alias("lo"), F.max("j2").alias("hi"))
    start = F.greatest(F.col("below") + 1, F.col("lo"))
    stop = F.least(F.col("below") + F.col("cnt"), F.col("hi"))
    needed = vo.join(span, groups).filter(start <= stop).select(*groups, "x", F.explode(F.sequence(start, stop)).alias("j"))
    v1 = needed.select(*groups, F.col("j").alias("j1"), F.col("x").alias("x1"))
    v2 = needed.select(*groups, F.col("j").alias("j2"), F.col("x").alias("x2"))
    stats = reps.join(v1, [*groups, "j1"]).join(v2, [*groups, "j2"]).select(
        *groups, (F.col("x1") + F.col("frac") * (F.col("x2") - F.col("x1"))).alias("stat")
    )
    bounds = stats.groupBy(*groups).agg(*_percentiles("stat", ci)) if groups else stats.agg(*_percentiles("stat", ci))
    # The point lies at or between two ranks of the values themselves.
    rank = (F.col("total") - 1) * stat.q + 1
    at = {name: (F.col("below") < r) & (r <= F.col("below") + F.col("cnt")) for name, r in (("x1", F.floor(rank)), ("x2", F.ceil(rank)))}
    ends = [F.max(F.when(hit, F.col("x"))).alias(name) for name, hit in at.items()]
    point = vo.filter(at["x1"] | at["x2"]).groupBy(*groups, F.col("total").alias("m")).agg(*ends, F.first(rank - F.floor(rank)).alias("part"))
    point = point.select(*groups, "m", (F.col("x1") + F.col("part") * (F.col("x2") - F.col("x1"))).alias("point"))
    if not groups:
        return point.crossJoin(bounds).select("m", "point", "ci_lo", "ci_hi")
    return point.join(bounds, groups, "left").select(*groups, "m", "point", "ci_lo", "ci_hi")


def bootstrap_weighted(
    df: DataFrame, value: str, key: str, groups: list[str], statistic: WeightedStatistic,
    n_resamples: int = 2000, ci: float = 95, seed: int = 7,
) -> DataFrame:
    """Any statistic written as an aggregate of ``(value, weight)`` columns, Poisson-resampled."""
    vals = df.filter(F.col(value).isNotNull()).select(*groups, key, F.col(value).cast("double").alias("x"))
    reps = replicate_weights(vals, key, n_resamples, seed).groupBy(*groups, "rep").agg(
        statistic(F.col("x"), F.col("w")).alias("stat")
    )
    bounds = reps.groupBy(*groups).agg(*_percentiles("stat", ci))
    point = vals.groupBy(*groups).agg(F.count("*").alias("m"), statistic(F.col("x"), F.lit(1)).alias("point"))
    return point.join(bounds, groups, "left").select(*groups, "m", "point", "ci_lo", "ci_hi")
