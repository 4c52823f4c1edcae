"""Diagnostics of a scored study: overlap, calibration, covariate balance, forest rows,
and pre-flight and positivity checks of the study rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators.crossfit import column_matrix
from adlens.operators.features import FLAG_COLUMNS, TREATMENTS, FeatureSpec, is_study_row, model_places, require_fit_confounders
from adlens.session import ship_package

#: What is known of an arm's values of a feature, weighted by ``one`` (before matching) and ``matched`` (after).
ARM_SUMS = [f"{weight}_{part}" for weight in ("one", "matched") for part in ("n", "rows", "sum", "squares", "min", "max")]


def propensity_overlap(scored: DataFrame, n_bins: int = 60) -> DataFrame:
    """Per arm, a density histogram of ``e_hat`` over the arm's own range (empty bins kept)."""
    arms = scored.groupBy("t").agg(F.min("e_hat").alias("mn"), F.max("e_hat").alias("mx"), F.count("*").alias("n_arm"))
    arms = arms.select(
        "t", "n_arm",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    )
    width = (F.col("hi") - F.col("lo")) / n_bins
    arms = arms.withColumn("width", width)
    b = F.least(F.floor((F.col("e_hat") - F.col("lo")) / (F.col("hi") - F.col("lo")) * n_bins), F.lit(n_bins - 1)).cast("int")
    counts = scored.select("t", "e_hat").join(F.broadcast(arms), "t").groupBy("t", b.alias("bin")).agg(F.count("*").alias("count"))
    grid = arms.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    out = grid.join(counts, ["t", "bin"], "left").select(
        F.col("t").cast("int").alias("t"), F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("lo"),
        F.when(F.col("bin") == n_bins - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "n_arm", "width",
    )
    return out.select("t", "bin", "lo", "hi", "count", (F.col("count") / (F.col("n_arm") * F.col("width"))).alias("density"))


def propensity_calibration(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Mean score and treated share in equal right-closed bins on [0, 1]."""
    b = sum((F.col("e_hat") > F.lit(i / n_bins)).cast("int") for i in range(1, n_bins))
    return scored.groupBy(b.cast("int").alias("bin")).agg(
        F.count("*").alias("n"), F.avg("e_hat").alias("mean_e"), F.avg(F.col("t").cast("double")).alias("mean_t")
    )


def _arm_sums(counted: DataFrame) -> DataFrame:
    """``feature, t`` and ``ARM_SUMS`` of features in long form with the columns of ``matched_rows``."""
    x, sums = F.col("value"), []
    for weight in ("one", "matched"):
        w = F.col(weight).cast("double")
        in_use = F.when(w > 0, x)
        sums += [F.sum(w), F.count(in_use), F.sum(w * x), F.sum(w * x * x), F.min(in_use), F.max(in_use)]
    return counted.groupBy("feature", "t").agg(*[total.alias(name) for name, total in zip(ARM_SUMS, sums)])


def _weighted_sums(x: np.ndarray, places: list[tuple[int, int]], group: np.ndarray, n: int, weight: np.ndarray) -> list[np.ndarray]:
    """The ``ARM_SUMS`` of one weight, each with a row for every one of ``n`` groups and a column per feature."""
    used = weight > 0
    rows = np.bincount(group[used], minlength=n)[:, None]
    parts = []
    for place, levels in places:
        value = x[:, place]
        if levels:
            at = group * (levels + 1) + value.astype(np.intp)
            total, hits = (np.bincount(i, w, n * (levels + 1)).reshape(n, -1)[:, 1:] for i, w in ((at, weight), (at[used], None)))
            parts.append([total, total, np.where(rows > 0, hits == rows, np.inf), np.where(rows > 0, hits > 0, -np.inf)])
        else:
            low, high = np.full(n, np.inf), np.full(n, -np.inf)
            np.minimum.at(low, group[used], value[used])
            np.maximum.at(high, group[used], value[used])
            parts.append([v[:, None] for v in (np.bincount(group, weight * value, n), np.bincount(group, weight * value * value, n), low, high)])
    sums = [np.hstack(part) for part in zip(*parts)]
    return [np.broadcast_to(v, sums[0].shape).astype(float) for v in (np.bincount(group, weight, n)[:, None], rows)] + sums


def feature_sums(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """``stratum, feature, t`` and ``ARM_SUMS`` of rows that hold their ``model_columns`` as an array ``x``.

    ``rows`` has the columns ``stratum, t, one, matched, x``.  A partition adds up its rows, so
    there is never a row per campaign and feature, and a category's features are counted by its number.
    """
    ship_package(rows.sparkSession)
    merge = [{"min": np.minimum, "max": np.maximum}.get(name.rsplit("_", 1)[1], np.add) for name in ARM_SUMS]
    plain, levels = model_places(spec, spec.sources)
    names, places = spec.names, [(i, 0) for i in plain] + list(levels)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            stratum, t, *weights = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("stratum", "t", "one", "matched"))
            keys, group = np.unique(stratum.astype(np.int64) * 2 + t, return_inverse=True)
            new = [s for w in weights for s in _weighted_sums(column_matrix(batch, "x"), places, group, len(keys), w)]
            for i, key in enumerate(keys.tolist()):
                own = [s[i] for s in new]
                found[key] = [add(a, b) for add, a, b in zip(merge, found[key], own)] if key in found else own
        for key, values in found.items():
            stratum, t = divmod(key, 2)
            keys = {"stratum": pa.array([stratum] * len(names), pa.int32()), "feature": pa.array(names, pa.string()), "t": pa.array([t] * len(names), pa.int32())}
            yield pa.RecordBatch.from_pydict(keys | dict(zip(ARM_SUMS, map(pa.array, values))))

    schema = "stratum int, feature string, t int, " + ", ".join(f"{name} double" for name in ARM_SUMS)
    weights = [F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in ("one", "matched")]
    parts = rows.select(F.col("stratum").cast("int"), F.col("t").cast("int"), *weights, "x").mapInArrow(sums, schema)
    total = {"min": F.min, "max": F.max}
    return parts.groupBy("stratum", "feature", "t").agg(*[total.get(name.rsplit("_", 1)[1], F.sum)(name).alias(name) for name in ARM_SUMS])


def _of_arm(arm: int, name: str) -> Column:
    return F.max(F.when(F.col("t") == arm, F.col(name)))


def _moments(arm: int, weight: str) -> Column:
    """Weighted mean and variance of one arm's values; both are null if its weights sum to 0."""
    total = F.nullif(_of_arm(arm, f"{weight}_n"), F.lit(0.0))
    mean, square = _of_arm(arm, f"{weight}_sum") / total, _of_arm(arm, f"{weight}_squares") / total
    # Rounding must not make equal values vary.
    equal = _of_arm(arm, f"{weight}_min") == _of_arm(arm, f"{weight}_max")
    variance = F.when(mean.isNotNull(), F.when(equal, 0.0).otherwise(F.greatest(square - mean * mean, F.lit(0.0))))
    return F.struct(mean.alias("mean"), variance.alias("var"))


def _smd(treated: str, control: str) -> Column:
    spread = F.sqrt((F.col(f"{treated}.var") + F.col(f"{control}.var")) / 2)
    return F.when(spread > 0, (F.col(f"{treated}.mean") - F.col(f"{control}.mean")) / spread).otherwise(F.lit(0.0))


def matched_rows(scored: DataFrame, pairs: DataFrame) -> DataFrame:
    """``record_id, t, one, matched``: how often a row counts before and after matching.

    After matching, a row counts once per pair that it is part of.
    """
    uses = pairs.select(F.explode(F.array("treated_id", "control_id")).alias("record_id")).groupBy("record_id").agg(F.count("*").alias("matched"))
    return scored.select("record_id", "t", F.lit(1).alias("one")).join(uses, "record_id", "left")


def balance_table(features_long: DataFrame, scored: DataFrame, pairs: DataFrame) -> DataFrame:
    """Standardized mean differences of every feature before and after matching."""
    return balance_of(_arm_sums(features_long.join(matched_rows(scored, pairs), "record_id", "left")))


def balance_of(sums: DataFrame) -> DataFrame:
    """``balance_table`` from the ``ARM_SUMS`` of every feature."""
    out = sums.groupBy("feature").agg(
        _moments(1, "one").alias("all_t"), _moments(0, "one").alias("all_c"),
        _moments(1, "matched").alias("matched_t"), _moments(0, "matched").alias("matched_c"),
    )
    out = out.select("feature", _smd("all_t", "all_c").alias("smd_before"), _smd("matched_t", "matched_c").alias("smd_after"))
    return out.select("*", (F.abs("smd_before") - F.abs("smd_after")).alias("abs_improvement"))


def matched_strata(strata: DataFrame, pairs: DataFrame, stratum: str = "duration_days") -> DataFrame:
    """``matched_rows`` of every stratum that a row counts in.

    ``strata`` holds ``record_id, t`` and the stratum of every row.  A pair belongs to the
    stratum of its treated row, wherever its control comes from.
    """
    own = strata.select("record_id", stratum, "t", F.lit(1).alias("one"), F.lit(0).alias("matched"))
    owned = pairs.join(strata.select(F.col("record_id").alias("treated_id"), stratum), "treated_id")
    sides = F.explode(F.array(F.struct(F.col("treated_id").alias("record_id"), F.lit(1).alias("t")), F.struct(F.col("control_id").alias("record_id"), F.lit(0).alias("t"))))
    used = owned.select(stratum, sides.alias("side")).select("side.record_id", stratum, "side.t", F.lit(0).alias("one"), F.lit(1).alias("matched"))
    return own.unionByName(used).groupBy("record_id", stratum, "t").agg(F.sum("one").alias("one"), F.sum("matched").alias("matched"))


def stratum_balance(sums: DataFrame, stratum: str = "duration_days") -> DataFrame:
    """``balance_of`` for every stratum, with the numbers of treated, control and matched control rows.

    ``sums`` holds the ``ARM_SUMS`` of every stratum and feature.  Differences are null
    where a side has no rows.
    """
    count = lambda arm, name: F.coalesce(_of_arm(arm, name), F.lit(0)).cast("bigint")
    out = sums.withColumnRenamed("stratum", stratum).groupBy(stratum, "feature").agg(
        count(1, "one_n").alias("n_t"), count(0, "one_n").alias("n_c"), count(0, "matched_rows").alias("n_matched"),
        _moments(1, "one").alias("all_t"), _moments(0, "one").alias("all_c"),
        _moments(1, "matched").alias("matched_t"), _moments(0, "matched").alias("matched_c"),
    )
    both = lambda t, c, name: F.when(F.col(f"{t}.mean").isNotNull() & F.col(f"{c}.mean").isNotNull(), _smd(t, c)).alias(name)
    out = out.select(stratum, "feature", "n_t", "n_c", "n_matched", both("all_t", "all_c", "smd_before"), both("matched_t", "matched_c", "smd_after"))
    return out.select("*", (F.abs("smd_before") - F.abs("smd_after")).alias("abs_improvement"))


def balance_share(balance: DataFrame, threshold: float = 0.1) -> DataFrame:
    """How many features are balanced after matching (|SMD| below the threshold)."""
    n = F.count("*")
    good = F.count_if(F.abs("smd_after") < threshold)
    return balance.agg(n.alias("n_features"), good.alias("n_balanced"), F.when(n > 0, good / n).alias("share_balanced"))


def top_imbalanced(balance: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` features with the largest |SMD| before matching."""
    from pyspark.sql import Window

    order = [F.abs("smd_before").desc(), F.col("feature").asc()]
    top = balance.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "feature", "smd_before", "smd_after", "abs_improvement")


def forest_table(estimates: DataFrame) -> DataFrame:
    """Forest-plot rows: position, estimate, interval presence and error-bar lengths."""
    has = F.col("ci_lo").isNotNull() & F.col("ci_hi").isNotNull()
    return estimates.select(
        "pos", "method", "estimate", has.alias("has_ci"),
        F.when(has, F.col("estimate") - F.col("ci_lo")).alias("err_lo"),
        F.when(has, F.col("ci_hi") - F.col("estimate")).alias("err_hi"),
    )


POSITIVITY_CELLS = ["target_audience", "customer_segment", "language", "brand", "in_festival_window"]


def positivity_check(study: DataFrame) -> DataFrame:
    """Cells of the categorical confounders with no treated or no control rows, per treatment.

    Each study row is expanded to one row per treatment (the festival treatment leaves
    its own window flag out of the cell), then a single partial aggregate counts both
    arms of every cell; a hot cell collapses map-side before the shuffle.
    """
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("treatment"), TREATMENTS[name].predicate().cast("int").alias("flag"),
            *[(F.lit(None).cast("boolean") if name == "festival_vs_not" and c == "in_festival_window" else F.col(c)).alias(c)
              for c in POSITIVITY_CELLS],
        )
        for name in FLAG_COLUMNS
    ])
    long = study.select(F.inline(rows))
    cells = long.groupBy("treatment", *POSITIVITY_CELLS).agg(
        F.count_if(F.col("flag") == 1).alias("n_treated"), F.count_if(F.col("flag") == 0).alias("n_control")
    )
    return cells.filter((F.col("n_treated") == 0) | (F.col("n_control") == 0))


def preflight_checks(enriched: DataFrame, confounders: list[str], min_n: int = 100) -> DataFrame:
    """Refuse mediator confounders; then every treatment arm's size and the dropped rows.

    The arm sizes and the count of enriched rows that are not study rows come from one
    aggregate over the enriched rows, so no join between them is needed.
    """
    require_fit_confounders(confounders)
    keep = is_study_row()
    aggs, rows = [F.count_if(~keep).alias("n_dropped")], []
    for i, name in enumerate(FLAG_COLUMNS):
        flag = TREATMENTS[name].predicate()
        aggs += [F.count_if(keep & flag).alias(f"t{i}"), F.count_if(keep & ~flag).alias(f"c{i}")]
        rows += [
            F.struct(F.lit(name).alias("treatment"), F.lit(1).alias("arm"), F.col(f"t{i}").alias("n"), F.col("n_dropped")),
            F.struct(F.lit(name).alias("treatment"), F.lit(0).alias("arm"), F.col(f"c{i}").alias("n"), F.col("n_dropped")),
        ]
    out = enriched.agg(*aggs).select(F.inline(F.array(*rows)))
    n = F.col("n").cast("bigint")
    return out.select("treatment", F.col("arm").cast("int").alias("arm"), n.alias("n"), (n >= min_n).alias("ok"),
                      F.col("n_dropped").cast("bigint").alias("n_dropped"))


def _positivity_sql() -> str:
    from adlens.operators.features import study_sql

    return study_sql("""
SELECT treatment, target_audience, customer_segment, language, brand, in_festival_window,
       count(*) FILTER (WHERE flag = 1) AS n_treated, count(*) FILTER (WHERE flag = 0) AS n_control
FROM cells GROUP BY ALL
HAVING count(*) FILTER (WHERE flag = 1) = 0 OR count(*) FILTER (WHERE flag = 0) = 0""", """
cells AS (
  SELECT 'influencer_vs_other' AS treatment, CAST(coalesce(campaign_type = 'Influencer', false) AS INTEGER) AS flag,
         target_audience, customer_segment, language, brand, in_festival_window FROM study
  UNION ALL
  SELECT 'multi_vs_single', CAST(coalesce(channel_mode = 'multi', false) AS INTEGER),
         target_audience, customer_segment, language, brand, in_festival_window FROM study
  UNION ALL
  SELECT 'festival_vs_not', CAST(coalesce(in_festival_window, false) AS INTEGER),
         target_audience, customer_segment, language, brand, CAST(NULL AS BOOLEAN) FROM study
)""")


def _preflight_sql(min_n: int = 100) -> str:
    from adlens.operators.features import study_sql

    return study_sql(f"""
SELECT g.treatment, g.arm, CAST(coalesce(c.n, 0) AS BIGINT) AS n, coalesce(c.n, 0) >= {min_n} AS ok,
       (SELECT count(*) FROM enriched) - (SELECT count(*) FROM study) AS n_dropped
FROM grid g LEFT JOIN counts c ON g.treatment = c.treatment AND g.arm = c.flag""", """
grid AS (
  SELECT * FROM (VALUES ('influencer_vs_other', 1), ('influencer_vs_other', 0), ('multi_vs_single', 1),
                        ('multi_vs_single', 0), ('festival_vs_not', 1), ('festival_vs_not', 0)) AS v(treatment, arm)
),
counts AS (SELECT treatment, flag, count(*) AS n FROM arms GROUP BY ALL)""")


# DuckDB statements of the pre-flight and positivity checks, used by the tests.
POSITIVITY_CHECK_SQL = _positivity_sql()
PREFLIGHT_CHECKS_SQL = _preflight_sql()
