"""Effect estimators over a scored table ``(t, y, e_hat, mu0, mu1)``.

Each is one aggregate over the scored rows (the matched estimate over the pairs), and
returns rows of ``method, estimand, estimate, ci_lo, ci_hi, n_t, n_c``; unknown counts
and bounds are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.operators.matching import caliper_match

ESTIMATE_COLUMNS = ["method", "estimand", "estimate", "ci_lo", "ci_hi", "n_t", "n_c"]


def _row(method: str, estimand: str, estimate: Column, ci_lo: Column | None, ci_hi: Column | None,
         n_t: Column | None, n_c: Column | None) -> list[Column]:
    nul = F.lit(None)
    return [
        F.lit(method).alias("method"), F.lit(estimand).alias("estimand"),
        estimate.cast("double").alias("estimate"),
        (ci_lo if ci_lo is not None else nul).cast("double").alias("ci_lo"),
        (ci_hi if ci_hi is not None else nul).cast("double").alias("ci_hi"),
        (n_t if n_t is not None else nul).cast("bigint").alias("n_t"),
        (n_c if n_c is not None else nul).cast("bigint").alias("n_c"),
    ]


def _arm_counts() -> tuple[Column, Column]:
    return F.count_if(F.col("t") == 1), F.count_if(F.col("t") == 0)


def _naive() -> Column:
    return F.avg(F.when(F.col("t") == 1, F.col("y"))) - F.avg(F.when(F.col("t") == 0, F.col("y")))


def _ipw() -> Column:
    t, y, e = F.col("t"), F.col("y"), F.col("e_hat")
    return F.avg(t * y / e - (1 - t) * y / (1 - e))


def _g_comp() -> Column:
    return F.avg(F.col("mu1") - F.col("mu0"))


def naive_diff(scored: DataFrame) -> DataFrame:
    """Treated mean minus control mean outcome (confounded baseline)."""
    return scored.agg(*_row("Naive diff", "naive", _naive(), None, None, *_arm_counts()))


def psi() -> Column:
    """Per-row AIPW influence term."""
    t, y, e = F.col("t"), F.col("y"), F.col("e_hat")
    return F.col("mu1") - F.col("mu0") + t * (y - F.col("mu1")) / e - (1 - t) * (y - F.col("mu0")) / (1 - e)


def ipw_ate(scored: DataFrame) -> DataFrame:
    """Horvitz-Thompson inverse-propensity-weighted ATE (unnormalised weights)."""
    return scored.agg(*_row("IPW ATE", "ATE", _ipw(), None, None, *_arm_counts()))


def g_comp_ate(scored: DataFrame) -> DataFrame:
    """Outcome-regression ATE: mean of ``mu1 - mu0``."""
    return scored.agg(*_row("Outcome reg ATE", "ATE", _g_comp(), None, None, None, None))


def aipw_ate(scored: DataFrame, ci: DataFrame | None = None) -> DataFrame:
    """Doubly robust AIPW ATE; ``ci`` (one row ``ci_lo, ci_hi``) attaches an interval."""
    n_t, n_c = _arm_counts()
    point = scored.agg(*_row("AIPW ATE (headline)", "ATE", F.avg(psi()), None, None, n_t, n_c))
    if ci is None:
        return point
    return point.drop("ci_lo", "ci_hi").crossJoin(F.broadcast(ci.select("ci_lo", "ci_hi"))).select(*ESTIMATE_COLUMNS)


def matched_att(pairs: DataFrame, caliper: float | None = None) -> DataFrame:
    """Mean treated-minus-matched-control outcome; both counts are the number of pairs."""
    kept = caliper_match(pairs, caliper)
    n = F.count("*")
    return kept.agg(*_row(f"Matched ATT (caliper={caliper})", "ATT", F.avg(F.col("y_t") - F.col("y_c")), None, None, n, n))


def segment_effects(scored: DataFrame, segments: list[str]) -> DataFrame:
    """``segment_by, level, n_t, n_c, estimate, se, ci_lo, ci_hi``: the AIPW effect within every level of each segment column.

    The row ``all`` covers every row.  Models are not refitted per segment.  A level with a
    single row has no standard error.
    """
    levels = [F.struct(F.lit("all").alias("segment_by"), F.lit(None).cast("string").alias("level"))]
    levels += [F.struct(F.lit(c).alias("segment_by"), F.col(c).cast("string").alias("level")) for c in segments]
    n_t, n_c = _arm_counts()
    out = scored.select("t", psi().alias("psi"), F.inline(F.array(*levels))).groupBy("segment_by", "level").agg(
        n_t.alias("n_t"), n_c.alias("n_c"), F.avg("psi").alias("estimate"), (F.stddev_samp("psi") / F.sqrt(F.count("*"))).alias("se")
    )
    return out.select("*", (F.col("estimate") - 1.96 * F.col("se")).alias("ci_lo"), (F.col("estimate") + 1.96 * F.col("se")).alias("ci_hi"))


def targeted() -> Column:
    """True for rows whose predicted outcome is better with the treatment than without."""
    return F.col("mu1") > F.col("mu0")


def policy_values(scored: DataFrame) -> DataFrame:
    """``policy, n, share_treated, value, observed, gain, gain_se`` of treating no row, every row, or the targeted ones.

    ``value`` is the mean outcome to expect under the policy, doubly robust like the AIPW
    estimate: the prediction of the arm that the policy chooses, corrected by the residual of
    rows that were in that arm.  ``gain`` compares it with the outcome as observed.
    """
    t, y, e = F.col("t"), F.col("y"), F.col("e_hat")
    treated = F.col("mu1") + t * (y - F.col("mu1")) / e
    untreated = F.col("mu0") + (1 - t) * (y - F.col("mu0")) / (1 - e)
    policies = F.array(*[
        F.struct(F.lit(name).alias("policy"), treat.alias("treat"), F.when(treat, treated).otherwise(untreated).alias("expected"))
        for name, treat in (("none", F.lit(False)), ("all", F.lit(True)), ("targeted", targeted()))
    ])
    return scored.select("y", F.inline(policies)).groupBy("policy").agg(
        F.count("*").alias("n"), F.avg(F.col("treat").cast("double")).alias("share_treated"), F.avg("expected").alias("value"),
        F.avg("y").alias("observed"), F.avg(F.col("expected") - F.col("y")).alias("gain"),
        (F.stddev_samp(F.col("expected") - F.col("y")) / F.sqrt(F.count("*"))).alias("gain_se"),
    )


CALIPERS = (None, 0.1, 0.05, 0.01, 0.005)


def caliper_sweep(pairs: DataFrame, calipers: tuple = CALIPERS) -> DataFrame:
    """Matched ATT and pair count at each caliper, from one pass over the pairs."""
    diff = F.col("y_t") - F.col("y_c")
    aggs = []
    for i, c in enumerate(calipers):
        inside = F.lit(True) if c is None else F.col("distance") <= F.lit(c)
        aggs += [F.avg(F.when(inside, diff)).alias(f"a{i}"), F.count_if(inside).alias(f"n{i}")]
    wide = pairs.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit("None" if c is None else repr(c)).alias("caliper"), F.col(f"a{i}").alias("matched_att"), F.col(f"n{i}").alias("n_pairs"))
        for i, c in enumerate(calipers)
    ])
    return wide.select(F.inline(rows))


def causal_estimates(scored: DataFrame, pairs: DataFrame, aipw_ci: DataFrame | None) -> DataFrame:
    """The five estimates in order: naive, matched ATT, IPW, outcome regression, AIPW.

    All but the matched one come from a single aggregate over the scored rows.
    """
    interval = [F.lit(None), F.lit(None)]
    n_t, n_c = _arm_counts()
    totals = scored.agg(
        _naive().alias("naive"), _ipw().alias("ipw"), _g_comp().alias("g_comp"), F.avg(psi()).alias("aipw"), n_t.alias("arm_t"), n_c.alias("arm_c"),
    ).crossJoin(F.broadcast(matched_att(pairs).select(F.struct("*").alias("matched"))))
    if aipw_ci is not None:
        totals = totals.crossJoin(F.broadcast(aipw_ci.select(F.col("ci_lo").alias("low"), F.col("ci_hi").alias("high"))))
        interval = [F.col("low"), F.col("high")]
    arms = [F.col("arm_t"), F.col("arm_c")]
    rows = [
        F.struct(*_row("Naive diff", "naive", F.col("naive"), None, None, *arms)),
        F.col("matched"),
        F.struct(*_row("IPW ATE", "ATE", F.col("ipw"), None, None, *arms)),
        F.struct(*_row("Outcome reg ATE", "ATE", F.col("g_comp"), None, None, None, None)),
        F.struct(*_row("AIPW ATE (headline)", "ATE", F.col("aipw"), *interval, *arms)),
    ]
    numbered = totals.select(F.posexplode(F.array(*rows)).alias("place", "estimate"))
    return numbered.select((F.col("place") + 1).cast("int").alias("pos"), "estimate.*")


def e_value_columns(mean_t: Column, mean_c: Column) -> tuple[Column, Column]:
    """Risk ratio (inverted below 1) and E-value from two arm means."""
    raw = mean_t / F.greatest(mean_c, F.lit(1e-9))
    rr = F.when(raw < 1, 1 / raw).otherwise(raw)
    ok = (mean_t > 0) & mean_c.isNotNull()
    rr = F.when(ok, rr)
    return rr, F.when(ok, rr + F.sqrt(rr * (rr - 1)))


ESTIMATE_SCHEMA = T.StructType(
    [
        T.StructField("method", T.StringType()), T.StructField("estimand", T.StringType()),
        T.StructField("estimate", T.DoubleType()), T.StructField("ci_lo", T.DoubleType()),
        T.StructField("ci_hi", T.DoubleType()), T.StructField("n_t", T.LongType()), T.StructField("n_c", T.LongType()),
    ]
)
