"""Causal studies of a binary treatment on the conversion rate.

A study runs the pre-flight checks, cross-fits propensity and outcome models, keeps
the scored table (checkpointed) and derives every estimate and diagnostic from it:
the naive difference, matched ATT, IPW, outcome regression and AIPW with a bootstrap
interval, plus balance, caliper sweep, placebo runs and the E-value.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators import bootstrap, crossfit, diagnostics, estimators, features
from adlens.operators.features import DEFAULT_CONFOUNDERS, FLAG_COLUMNS, TREATMENTS, Treatment
from adlens.operators.matching import nearest_match
from adlens.session import broadcast_if_small, cut_lineage, stored_rows

AIPW_RESAMPLES = 500


def stratum_scores(study: DataFrame, flag: Column, stratum: str = "duration_days", clip: tuple[float, float] = (0.01, 0.99)) -> DataFrame:
    """Scored table whose nuisances are stratum shares and arm means (no model fits).

    ``e_hat`` is the treated share of the row's stratum, clipped; ``mu1``/``mu0`` the
    stratum's treated/control mean outcome, or that arm's overall mean when the stratum
    has none of the arm.
    """
    rows = study.select("record_id", stratum, flag.cast("int").alias("t"), F.col(features.OUTCOME).alias("y"))
    per = rows.groupBy(stratum).agg(
        F.avg(F.col("t").cast("double")).alias("share"),
        F.avg(F.when(F.col("t") == 1, F.col("y"))).alias("s_mu1"),
        F.avg(F.when(F.col("t") == 0, F.col("y"))).alias("s_mu0"),
    )
    overall = rows.agg(
        F.avg(F.when(F.col("t") == 1, F.col("y"))).alias("o_mu1"), F.avg(F.when(F.col("t") == 0, F.col("y"))).alias("o_mu0")
    )
    per = per.crossJoin(F.broadcast(overall))
    out = rows.join(broadcast_if_small(per), stratum)
    lo, hi = clip
    return out.select(
        "record_id", "t", "y",
        F.least(F.greatest(F.col("share"), F.lit(lo)), F.lit(hi)).alias("e_hat"),
        F.coalesce("s_mu0", "o_mu0").alias("mu0"),
        F.coalesce("s_mu1", "o_mu1").alias("mu1"),
    )


def nuisance_summary(scored: DataFrame) -> DataFrame:
    return scored.agg(
        F.count("*").alias("n"), F.min("e_hat").alias("e_min"), F.max("e_hat").alias("e_max"),
        F.avg("e_hat").alias("e_mean"), F.avg("mu0").alias("mu0_mean"), F.avg("mu1").alias("mu1_mean"),
    )


def aipw_interval(scored: DataFrame, n_resamples: int = AIPW_RESAMPLES, seed: int = 7) -> DataFrame:
    """``estimate, ci_lo, ci_hi, n``: AIPW with a bootstrap interval over the psi terms."""
    with_psi = scored.select("record_id", estimators.psi().alias("psi"))
    b = bootstrap.bootstrap_mean(with_psi, "psi", "record_id", None, n_resamples, 95, seed)
    return b.select(F.col("point").alias("estimate"), "ci_lo", "ci_hi", "n")


def estimates_of(scored: DataFrame, seed: int = 7, pairs: DataFrame | None = None) -> DataFrame:
    """The five estimates of one scored table (``pos`` 1-5); ``pairs`` are its matches, if already at hand."""
    pairs = nearest_match(scored) if pairs is None else pairs
    return estimators.causal_estimates(scored, pairs, aipw_interval(scored, seed=seed))


@dataclass(frozen=True)
class Trial:
    """A treatment to cross-fit: a boolean flag, the confounders of its models, and its folds."""

    name: str
    flag: Column
    confounders: list[str]
    k: int = 5
    seed: int = 7


@dataclass
class StudyRun:
    treatment: str
    fit: crossfit.CrossFit


def cross_fit_trials(study: DataFrame, trials: list[Trial], clip: tuple[float, float] | None = (0.01, 0.99)) -> dict[str, StudyRun]:
    """Cross-fit the default learners for several treatments on the study rows, all in the same passes."""
    for trial in trials:
        features.require_fit_confounders(trial.confounders)
    spec = features.build_features(study, list(dict.fromkeys(c for t in trials for c in t.confounders)))
    rows = spec.frame.select(
        "record_id", F.col(features.OUTCOME).alias("y"), F.array(*[t.flag.cast("int") for t in trials]).alias("t"),
        F.array(*features.model_columns(spec).values()).cast("array<double>").alias("x"),
    )
    splits = list(dict.fromkeys((t.k, t.seed) for t in trials))
    for i, (k, seed) in enumerate(splits):
        rows = features.with_fold(rows, f"fold{i}", k, seed)
    folds = F.array(*[F.col(f"fold{splits.index((t.k, t.seed))}") for t in trials])
    wide = crossfit.packed(rows.select("record_id", "y", "t", "x", folds.alias("fold")))
    runs = [crossfit.Run(t.k, *features.model_places(spec, t.confounders)) for t in trials]
    return {t.name: StudyRun(t.name, fit) for t, fit in zip(trials, crossfit.cross_fit_runs(wide, runs, clip))}


def cross_fit_treatment(
    study: DataFrame, flag: Column, confounders: list[str], k: int = 5, seed: int = 7,
    clip: tuple[float, float] | None = (0.01, 0.99), name: str = "custom",
) -> StudyRun:
    """Cross-fit the default learners for one treatment on the study rows."""
    return cross_fit_trials(study, [Trial(name, flag, confounders, k, seed)], clip)[name]


def standard_trials(names: list[str] | None = None, k: int = 5, seed: int = 7) -> list[Trial]:
    """The pre-specified treatments, or those named."""
    return [Trial(name, TREATMENTS[name].predicate(), TREATMENTS[name].confounders(), k, seed) for name in names or TREATMENTS]


def causal_study(enriched: DataFrame, k: int = 5, seed: int = 7, min_n: int = 100) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """Pre-flight, cross-fit and the five estimates for each pre-specified treatment.

    Returns the summary (``treatment, pos, ...``), the scored table per treatment and the
    pre-flight table with the size of every arm.
    """
    features.require_fit_confounders(DEFAULT_CONFOUNDERS)
    rows = stored_rows(features.study_inputs(enriched))
    preflight = cut_lineage(diagnostics.preflight_checks(rows, DEFAULT_CONFOUNDERS, min_n))
    study = features.model_rows(rows)
    scored = {name: run.fit.scored for name, run in cross_fit_trials(study, standard_trials(None, k, seed)).items()}
    estimates = [estimates_of(rows, seed).select(F.lit(name).alias("treatment"), "*") for name, rows in scored.items()]
    return reduce(DataFrame.unionByName, estimates), scored, preflight


def custom_treatment_effects(enriched: DataFrame, predicate: Column, uses: tuple[str, ...] = (), k: int = 5, seed: int = 7) -> DataFrame:
    """The five estimates for a caller-defined treatment (a boolean row predicate).

    ``uses`` names the columns the predicate is made from; they leave the confounders.
    A predicate that is constant on the study rows is an error.
    """
    study = stored_rows(features.study_rows(enriched))
    flag = F.coalesce(predicate, F.lit(False))
    arms = study.agg(F.count_if(flag).alias("n_t"), F.count_if(~flag).alias("n_c")).first()
    if arms["n_t"] == 0 or arms["n_c"] == 0:
        raise ValueError("the treatment predicate is constant on the study rows")
    treatment = Treatment("custom", lambda: flag, tuple(uses))
    run = cross_fit_treatment(study, flag, treatment.confounders(), k, seed)
    return estimates_of(run.fit.scored, seed)


def placebo_trials(study: DataFrame, n_placebo: int = 2, k: int = 3, seed: int = 7) -> tuple[DataFrame, list[Trial]]:
    """The study with ``n_placebo`` random halves marked in columns of their own, and the trials of these."""
    trials = []
    for i in range(1, n_placebo + 1):
        study = features.with_placebo(study, f"placebo_{i}", seed + i)
        trials.append(Trial(f"placebo_{i}", F.col(f"placebo_{i}") == 1, DEFAULT_CONFOUNDERS, k, seed + i - 1))
    return stored_rows(study), trials


def placebo_estimates(runs: list[StudyRun]) -> DataFrame:
    """``run, n_treated, estimate, se`` of every placebo run, numbered from 1."""
    rows = [
        run.fit.scored.select(estimators.psi().alias("psi"), "t").agg(
            F.lit(i).alias("run"), F.count_if(F.col("t") == 1).alias("n_treated"),
            F.avg("psi").alias("estimate"), (F.stddev_samp("psi") / F.sqrt(F.count("*"))).alias("se"),
        )
        for i, run in enumerate(runs, 1)
    ]
    return reduce(DataFrame.unionByName, rows)


def placebo_test(study: DataFrame, n_placebo: int = 2, k: int = 3, seed: int = 7) -> DataFrame:
    """Random half marked treated, models refitted, AIPW re-estimated: should be near 0."""
    study, trials = placebo_trials(study, n_placebo, k, seed)
    return placebo_estimates(list(cross_fit_trials(study, trials).values()))


def arm_means(flags: DataFrame) -> DataFrame:
    """``treatment, mean_t, mean_c, n_t, n_c`` of every pre-specified treatment.

    One aggregate over the flags table computes all arms at once (a partial aggregate,
    so the scan happens once whatever the number of treatments); ``inline`` then turns
    the single wide row into one row per treatment.
    """
    aggs, rows = [], []
    for i, (name, flag) in enumerate(FLAG_COLUMNS.items()):
        f = F.col(flag)
        aggs += [
            F.avg(F.when(f == 1, F.col("y"))).alias(f"mt{i}"), F.avg(F.when(f == 0, F.col("y"))).alias(f"mc{i}"),
            F.count_if(f == 1).alias(f"nt{i}"), F.count_if(f == 0).alias(f"nc{i}"),
        ]
        rows.append(F.struct(
            F.lit(name).alias("treatment"), F.col(f"mt{i}").alias("mean_t"), F.col(f"mc{i}").alias("mean_c"),
            F.col(f"nt{i}").alias("n_t"), F.col(f"nc{i}").alias("n_c"),
        ))
    return flags.agg(*aggs).select(F.inline(F.array(*rows)))


def naive_by_treatment(flags: DataFrame) -> DataFrame:
    """Naive difference of each pre-specified treatment from the flags table."""
    return arm_means(flags).select(
        "treatment", F.lit("Naive diff").alias("method"), F.lit("naive").alias("estimand"),
        (F.col("mean_t") - F.col("mean_c")).alias("estimate"),
        F.lit(None).cast("double").alias("ci_lo"), F.lit(None).cast("double").alias("ci_hi"), "n_t", "n_c",
    )


def e_values(flags: DataFrame) -> DataFrame:
    """E-value of each treatment from the naive risk-ratio proxy of conversion rates."""
    means = arm_means(flags)
    rr, ev = estimators.e_value_columns(F.col("mean_t"), F.col("mean_c"))
    return means.select("treatment", "mean_t", "mean_c", rr.alias("rr"), ev.alias("e_value"))


# DuckDB statements of the naive comparisons, used by the tests.
NAIVE_DIFF_SQL = features.study_sql("""
SELECT treatment, 'Naive diff' AS method, 'naive' AS estimand,
       avg(y) FILTER (WHERE flag = 1) - avg(y) FILTER (WHERE flag = 0) AS estimate,
       CAST(NULL AS DOUBLE) AS ci_lo, CAST(NULL AS DOUBLE) AS ci_hi,
       count(*) FILTER (WHERE flag = 1) AS n_t, count(*) FILTER (WHERE flag = 0) AS n_c
FROM arms GROUP BY treatment""")

E_VALUE_SQL = features.study_sql("""
SELECT treatment, mean_t, mean_c, rr, rr + sqrt(rr * (rr - 1)) AS e_value
FROM (
  SELECT treatment, mean_t, mean_c,
         CASE WHEN mean_t > 0 AND mean_c IS NOT NULL
              THEN greatest(mean_t / greatest(mean_c, 1e-9), greatest(mean_c, 1e-9) / mean_t) END AS rr
  FROM means
)""", """
means AS (
  SELECT treatment, avg(y) FILTER (WHERE flag = 1) AS mean_t, avg(y) FILTER (WHERE flag = 0) AS mean_c
  FROM arms GROUP BY treatment
)""")
