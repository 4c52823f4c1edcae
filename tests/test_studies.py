"""Whole studies on made-up campaigns with an effect that is known."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.operators import diagnostics, estimators, features
from adlens.operators.matching import nearest_match
from adlens.plans import jobs, study as studies
from adlens.plans.findings import export_findings
from adlens.plans.warehouse import ensure_database

EFFECT = 0.05
HAND = [(1, 1, 0.5, 0.5, 0.25, 0.5), (2, 1, 0.75, 0.75, 0.5, 0.625), (3, 0, 0.25, 0.375, 0.25, 0.5), (4, 0, 0.5, 0.625, 0.375, 0.625)]


@pytest.fixture(scope="module")
def enriched(spark):
    """Influencer campaigns convert better, and go more often to an audience that converts better anyway."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(4000):
        young, summer, multi = (bool(x) for x in rng.random(3) < (0.5, 0.3, 0.4))
        influencer = bool(rng.random() < (0.7 if young else 0.2))
        rate = 0.1 + EFFECT * influencer + 0.1 * young + rng.normal(scale=0.02)
        rows.append((
            i, float(rate), "Influencer" if influencer else "Email", "multi" if multi else "single", "Email, Video" if multi else "Email", "young" if young else "old",
            f"s{i % 3}", f"l{i % 2}", f"b{i % 4}", int(rng.choice([15, 30])), float(rng.gamma(2, 100)), summer,
        ))
    rows.append((4000, None, "Email", "single", None, None, "s0", "l0", "b0", 15, 1.0, False))
    schema = "record_id bigint, conv_rate double, campaign_type string, channel_mode string, channel_used string, target_audience string, customer_segment string, language string, brand string, duration_days int, acquisition_cost double, in_festival_window boolean"
    return spark.createDataFrame(rows, schema).repartition(5).cache()


def test_causal_study_finds_the_effect(enriched):
    summary, scored, preflight = studies.causal_study(enriched)
    rows = {(r.treatment, r.pos): r for r in summary.collect()}
    assert sorted(rows) == sorted((t, pos) for t in features.TREATMENTS for pos in range(1, 6))
    aipw = rows["influencer_vs_other", 5]
    assert aipw.ci_lo < EFFECT < aipw.ci_hi and aipw.ci_hi - aipw.ci_lo < 0.005
    assert abs(rows["influencer_vs_other", 1].estimate - EFFECT) > 0.03
    for other in ("multi_vs_single", "festival_vs_not"):
        assert abs(rows[other, 5].estimate) < 0.003
    arms = {(r.treatment, r.arm): r.n for r in preflight.collect()}
    assert all((rows[t, 1].n_t, rows[t, 1].n_c) == (arms[t, 1], arms[t, 0]) for t in features.TREATMENTS)
    assert all(rows.count() == 4000 for rows in scored.values())


def test_treatments_fitted_together_score_as_if_alone(enriched):
    study = features.study_rows(enriched)
    marked, placebos = studies.placebo_trials(study)
    together = studies.cross_fit_trials(marked, studies.standard_trials() + placebos)
    for trial in studies.standard_trials(["festival_vs_not"]) + placebos[1:]:
        alone = studies.cross_fit_treatment(marked, trial.flag, trial.confounders, trial.k, trial.seed).fit.scored
        a, b = (np.array(sorted(map(tuple, df.select("record_id", "t", "y", "fold", "e_hat", "mu0", "mu1").collect()))) for df in (alone, together[trial.name].fit.scored))
        assert np.allclose(a, b, atol=1e-9)


def test_placebo_effects_are_near_zero(enriched):
    rows = studies.placebo_test(features.study_rows(enriched)).collect()
    assert [(r.run, r.n_treated) for r in rows] == [(1, 2000), (2, 2000)]
    assert all(abs(r.estimate) <= 4 * r.se and r.se < 0.01 for r in rows)


def test_custom_treatment_finds_the_effect_and_refuses_a_constant(enriched):
    rows = studies.custom_treatment_effects(enriched, F.col("campaign_type") == "Influencer", ("campaign_type",)).collect()
    assert abs(rows[4].estimate - EFFECT) < 0.003
    with pytest.raises(ValueError, match="constant"):
        studies.custom_treatment_effects(enriched, F.lit(True))


def test_estimates_in_one_table_equal_each_alone(spark):
    scored = spark.createDataFrame(HAND, "record_id bigint, t int, y double, e_hat double, mu0 double, mu1 double")
    pairs = nearest_match(scored)
    interval = spark.createDataFrame([(0.1, 0.3)], "ci_lo double, ci_hi double")
    table = estimators.causal_estimates(scored, pairs, interval).collect()
    alone = [estimators.naive_diff(scored), estimators.matched_att(pairs), estimators.ipw_ate(scored), estimators.g_comp_ate(scored), estimators.aipw_ate(scored, interval)]
    assert [tuple(r)[1:] for r in table] == [tuple(a.first()) for a in alone]
    forest = diagnostics.forest_table(spark.createDataFrame(table)).collect()
    assert [r.has_ci for r in forest] == [False] * 4 + [True]
    assert math.isclose(forest[4].err_lo + forest[4].err_hi, 0.2) and forest[0].err_lo is None
    summary = studies.nuisance_summary(scored).first()
    assert tuple(summary) == (4, 0.375, 0.75, 0.5625, 0.34375, 0.5625)
    got = studies.aipw_interval(scored).first()
    assert got.n == 4 and got.ci_lo <= got.estimate <= got.ci_hi and math.isclose(got.estimate, table[4].estimate)


def test_feature_matrix_by_hand(spark, enriched):
    long = features.feature_long(features.build_features(features.study_rows(enriched))).filter("record_id = 7").collect()
    values = {r.feature: r.value for r in long}
    row = enriched.filter("record_id = 7").first()
    ones = {f"{c}_{row[c]}" for c in ("target_audience", "customer_segment", "language", "brand")}
    assert {f for f, v in values.items() if v == 1.0} - {"in_festival_window_True"} == ones & set(values)
    assert len(values) == 2 + 1 + 2 + 1 + 3 + 1


def test_findings_replace_only_the_treatments_rerun(spark, enriched):
    db = ensure_database(spark, "findings_test")
    index = {(r.table_name, r.treatment): r.n_rows for r in export_findings(spark, enriched, db).collect()}
    assert index["findings_estimates", "multi_vs_single"] == 5 and index["findings_placebo", "multi_vs_single"] == 2
    before = {r.treatment: r.estimate for r in spark.table(f"{db}.findings_estimates").filter("pos = 1").collect()}
    swapped = enriched.withColumn("campaign_type", F.when(F.col("campaign_type") == "Email", "Influencer").otherwise("Email"))
    export_findings(spark, swapped, db, ["influencer_vs_other"])
    after = {r.treatment: r.estimate for r in spark.table(f"{db}.findings_estimates").filter("pos = 1").collect()}
    assert math.isclose(after.pop("influencer_vs_other"), -before.pop("influencer_vs_other")) and after == before


def test_scores_export_keeps_every_treatment(spark, sf0001):
    scores = jobs.nuisance_scores_export_job(spark, sf0001)
    n = jobs.study_frame(spark, sf0001).count()
    assert {r.treatment: r["count"] for r in scores.groupBy("treatment").count().collect()} == {t: n for t in features.TREATMENTS}
